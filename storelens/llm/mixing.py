"""Mixing of sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import saved
from storelens.operators.ranking import global_rank

WORD = r"[^\x20\x09-\x0D]+"
SALTS = 256
BANDS = 7


def with_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target``: the words each source should give to the mix.

    ``sources`` has ``source`` and ``source_size``. Sources by code point, null
    last, take the weights in turn and split ``share`` times all words by them. A
    target stops at ``most`` times its source's size; what is above is shared
    again among the others, until none is above.
    """
    ranked = saved(global_rank(sources, [F.col("source").asc_nulls_last()])
                   .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                      ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))),
                   "mix-sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, capped = most * F.col("source_size"), 0.0, -1
    while True:
        full = F.col("weight") * level > limit
        n, taken, rest = ranked.agg(F.count_if(full), F.sum(F.when(full, limit)),
                                    F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not rest:
            break
        level, capped = (total - (taken or 0)) / rest, n
    return ranked.withColumn("target", F.least(F.col("weight") * level, limit)).drop("weight")


def length_band(size: Column) -> Column:
    """The band of a document's length, from 0; each is four times as wide as the one before."""
    return F.least(F.lit(BANDS - 1), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(size, F.lit(1))) / 2) - 1)).cast("int")


def source_rates(words: np.ndarray, targets: np.ndarray, tilt: np.ndarray, most: float) -> np.ndarray:
    """Rates min(most, exp(level + tilt)) by source and band, with each source's level such that it meets its target.

    ``words`` has a row for each source and a column for each band.
    """
    low, high = np.full(len(words), -60.0), np.full(len(words), np.log(most) - tilt.min())
    for _ in range(64):
        level = (low + high) / 2
        under = (words * np.minimum(most, np.exp(level[:, None] + tilt))).sum(1) < targets
        low, high = np.where(under, level, low), np.where(under, high, level)
    rates = np.minimum(most, np.exp(high[:, None] + tilt))
    return np.where(rates > most - 1e-9, most, rates) * (targets > 0)[:, None]


def band_tilt(sources: DataFrame, most: float, give: float = 0.01, steps: int = 30) -> np.ndarray:
    """How much more or less often documents of each length band are taken, as logarithms.

    Of all rates that give each source its target, entropy balancing picks those nearest to 1 in relative entropy
    that also keep each band's share of all words. They have the form exp(source's level + band's tilt). The
    tilts minimise a convex dual by Newton's method: every step sums its gradient and Hessian over
    the sources in Spark, and each source's level follows from the tilts. Sources may
    hold bands that can't be balanced, so a tilt of 1 may leave ``give`` of all words amiss.
    """
    totals = sources.agg(F.sum("target"), *[F.sum(F.col("words")[b]) for b in range(BANDS)]).first()
    held = np.array([x or 0 for x in totals[1:]], float)
    tilt = np.zeros(BANDS)
    if not held.sum() or not totals[0]:
        return tilt
    wanted = held / held.sum() * totals[0]

    def sums(frames: Iterator[pd.DataFrame], tilt: np.ndarray) -> Iterator[pd.DataFrame]:
        taken, curve = np.zeros(BANDS), np.zeros((BANDS, BANDS))
        for frame in frames:
            words = np.array(frame["words"].tolist(), float).reshape(-1, BANDS)
            rates = source_rates(words, frame["target"].to_numpy(), tilt, most)
            free = words * rates * (rates < most)
            taken += (words * rates).sum(0)
            # A source's level moves against the tilts, which takes its mean out of the curvature.
            curve += np.diag(free.sum(0)) - (free / np.maximum(free.sum(1), 1e-300)[:, None]).T @ free
        yield pd.DataFrame({"place": np.arange(BANDS * (BANDS + 1)), "value": np.append(taken, curve)})

    for _ in range(steps):
        parts = sources.select("words", "target").mapInPandas(lambda frames, at=tilt: sums(frames, at), "place int, value double")
        value = np.array([r[1] for r in parts.groupBy("place").agg(F.sum("value")).orderBy("place").collect()])
        slope = value[:BANDS] - wanted + give * totals[0] * tilt
        step = np.linalg.solve(value[BANDS:].reshape(BANDS, BANDS) + give * totals[0] * np.eye(BANDS), slope)
        tilt = tilt - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    # Sums may differ in their last digits between runs; rounded tilts don't.
    return tilt.round(4)


def with_rates(sources: DataFrame, most: float) -> DataFrame:
    """Add ``rates``: how often a document of each length band is taken on average, by source.

    ``sources`` has ``target`` and ``words``, the source's words by band.
    """
    tilt = band_tilt(sources, most)

    def rates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = np.array(frame["words"].tolist(), float).reshape(-1, BANDS)
            yield frame[["_rank"]].assign(rates=list(source_rates(words, frame["target"].to_numpy(), tilt, most)))

    found = sources.select("_rank", "words", "target").mapInPandas(rates, "_rank long, rates array<double>")
    return sources.join(found, "_rank").drop("words")


def _extra_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size get one more copy than the whole part of the rate.

    From the largest size down, what rounding leaves over goes to the next size; sizes whose rate is
    whole need no rounding and come first. So the
    source ends within about its smallest document of the target, unless one document is
    longer than the others can balance.
    """
    sizes = sizes.assign(full=sizes.rate % 1 == 0).sort_values(["full", "size"], ascending=False)
    over, extra = 0.0, []
    for size, n, part in zip(sizes["size"], sizes.n, sizes.rate % 1, strict=True):
        want = over + part * size * n
        k = min(n, max(0, round(want / size))) if size else 0
        extra.append(k)
        over = want - k * size
    return sizes[["_rank", "size", "n"]].assign(extra=extra)


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (copies x size). Within a source, rates differ by the documents'
    length, so that the mix keeps the corpus's balance of short and long ones. The text is read once. Which
    documents get the further copy is a hash of their ids, so reruns agree. A null
    source is a source of its own, and a null text has no words.
    """
    sized = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("_band", length_band(F.col("size"))).withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), "mix-sizes")
    words = F.array(*[F.sum(F.when(F.col("_band") == b, F.col("size")).otherwise(0)) for b in range(BANDS)])
    sources = saved(with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), words.alias("words")),
                                 weights, share, most), "mix-targets")
    sources = saved(with_rates(sources, most), "mix-rates")
    known = sources.withColumnRenamed("source", "_source")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("rate", F.col("rates")[F.col("_band")]).drop("_source", "rates")

    # A size that many documents share is split by salt, each with its part of the extra copies.
    cells = rows.groupBy("_rank", "size", "_salt").agg(F.count("*").alias("m"), F.first("rate").alias("rate"))
    extra = cells.groupBy("_rank", "size").agg(F.sum("m").alias("n"), F.first("rate").alias("rate")) \
        .groupBy("_rank").applyInPandas(_extra_copies, "_rank long, size long, n long, extra long")
    upto = Window.partitionBy("_rank", "size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, 0)
    quota = cells.drop("rate").join(extra, ["_rank", "size"]).withColumn("_upto", F.sum("m").over(upto)) \
        .select("_rank", "size", "_salt",
                F.expr("_upto * extra div n - (_upto - m) * extra div n").alias("_quota"))
    turn = Window.partitionBy("_rank", "size", "_salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    copies = F.floor("rate") + (F.row_number().over(turn) <= F.col("_quota")).cast("long")
    return rows.join(quota, ["_rank", "size", "_salt"]) \
        .withColumn("copies", F.least(copies, F.lit(int(most)))) \
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"))
