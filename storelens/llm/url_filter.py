"""URL filters: listed rules first, then logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIZES = (2, 3, 4)  # characters of an n-gram


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash sign, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), LETTERS, LETTERS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is a host and the start of a path, as in ``example.com/en/``, with its verdict. It fits the host and all
    its subdomains. Of rules of one length, the first one given wins. The rules become part of the
    query's plan, so they should be a short list.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: -len(r[0]))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for rule, verdict in ordered], F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(host: Column, path: Column) -> Column:
    """All n-grams of host and path, marked by which of the two they come from. All digits count as 0."""
    def of(text: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), F.translate(F.lower(text), "123456789", "0" * 9), F.lit("$"))
        found = [F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in SIZES]
        return F.transform(F.concat(*found), lambda gram: F.concat(F.lit(mark), gram))

    return F.concat(of(host, "h"), of(path, "p"))


def learn(labelled: DataFrame, url_col: str = "url", label_col: str = "label", strength: float = 0.01) -> PipelineModel:
    """Fit the model on a table of addresses with labels 1 (block) and 0 (allow).

    Rows with another label or none are left out. Needs both labels.
    """
    url = F.col(url_col)
    rows = labelled.filter(F.col(label_col).isin(0, 1)) \
        .select(F.col(label_col).cast("double").alias("label"), _grams(host_of(url), path_of(url)).alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(regParam=strength, probabilityCol="chance"),
    ]).fit(rows)


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = (), least: float = 0.5,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every row by its address.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``chance``, the model's probability that the address
    is one to block. A rule that fits decides; else addresses are blocked from ``least`` on. Null
    addresses and those without ``://`` have an empty host and path, which the model judges like others.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(parts.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    chance = F.get(vector_to_array("chance"), 1)
    found = rule_of(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(found["verdict"], F.when(chance >= least, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", found["rule"].alias("rule"), verdict.alias("verdict"), chance.alias("chance"))
