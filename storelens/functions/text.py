"""Text normalisation of codes, search terms, names and comments.

Spark has no Unicode normalisation function, so the normal forms are
Arrow-batched pandas UDFs over Python's ``unicodedata``; everything that the
JVM can do (trimming, case, regex tokenising) stays in built-in expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import col

# Ship these UDFs' code with each task, so executors run them without the
# package being installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word: a letter, then letters or combining marks, with apostrophes allowed
# only between letters (don't, l'été).
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*(?:['’]\p{L}[\p{L}\p{M}]*)*"


def _nfkc_lower(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).lower()


def _fold(s: str | None) -> str | None:
    """NFKC, accents removed (marks after canonical decomposition), lower-cased."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s)
    s = "".join(ch for ch in unicodedata.normalize("NFD", s)
                if not unicodedata.combining(ch))
    return s.lower()


@F.pandas_udf(T.StringType())
def nfkc_lower_udf(s: pd.Series) -> pd.Series:
    return s.map(_nfkc_lower, na_action="ignore")


@F.pandas_udf(T.StringType())
def nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def collapse_spaces(c: str | Column) -> Column:
    """Trim and collapse runs of white space to one space."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def code(c: str | Column) -> Column:
    """A text code such as a payment method: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def search_key(c: str | Column) -> Column:
    """Folded form of a free-text term: case, accents and spacing removed; null if empty."""
    v = collapse_spaces(fold_udf(col(c)))
    return F.when(v == "", None).otherwise(v)


def name_key(c: str | Column) -> Column:
    """Comparable form of a person's name: NFKC, spacing collapsed, lower-cased."""
    return collapse_spaces(nfkc_lower_udf(col(c)))


def words(c: str | Column) -> Column:
    """Array of the words of a text after NFKC and lower-casing."""
    return F.regexp_extract_all(nfkc_lower_udf(col(c)), F.lit(WORD_PATTERN), 0)
