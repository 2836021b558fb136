"""Aggregation building blocks: subtotals, pivots, top-n, gap filling and histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def subtotals(df: DataFrame, keys: list[str], measures: dict[str, Column],
              mode: str = "rollup", level_col: str = "level",
              level_as: str = "depth") -> DataFrame:
    """Rollup or cube of ``measures`` over ``keys`` with a column telling totals from null keys.

    ``level_as="mask"`` gives Spark's grouping id (bit set for each totalled key,
    the first key being the most significant bit); ``"depth"`` gives the
    number of totalled keys (0 for the finest rows). A null in a kept key is
    a real value, never a total. Measures must be re-aggregable per grouping
    set (sums, counts, min, max), not ratios.
    """
    grouped = df.rollup(*keys) if mode == "rollup" else df.cube(*keys)
    aggs = [m.alias(name) for name, m in measures.items()]
    out = grouped.agg(*aggs, F.grouping_id().alias("_gid"))
    level = F.bit_count("_gid") if level_as == "depth" else F.col("_gid")
    return out.select(*keys, level.cast("int").alias(level_col), *measures.keys())


def pivot_counts(df: DataFrame, by: list[str], col: str, values: list[str]) -> DataFrame:
    """Row counts per ``by`` cross-tabulated on a fixed list of ``col`` values (0 when absent).

    Giving the values up front spares Spark a job to find them and keeps the
    output schema stable.
    """
    out = df.groupBy(*by).pivot(col, values).count()
    return out.select(*by, *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v)
                             for v in values])


def top_n(df: DataFrame, by: list[str], order_by: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows per group under a total order, with a 1-based rank.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    if not by:
        return df.orderBy(*order_by).limit(n).withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")) \
             .filter(F.col(rank_col) <= n)


def fill_calendar(df: DataFrame, by: list[str], day: str) -> DataFrame:
    """One row per group and calendar day from the group's first to last day.

    ``df`` has one row per group and day. Each row also stands for the days up to the group's next
    one, so the calendar grows out of one pass over ``df``. Days missing from it get null
    measures and ``_present = false``.
    """
    nxt = F.lead(day).over(Window.partitionBy(*by).orderBy(day))
    days = F.sequence(day, F.coalesce(F.date_sub(nxt, 1), F.col(day)))
    out = df.withColumn("_days", days).withColumn("_day", F.explode("_days")).withColumn("_present", F.col("_day") == F.col(day))
    measures = [F.when(F.col("_present"), F.col(c)).alias(c) for c in df.columns if c not in (*by, day)]
    return out.select(*by, F.col("_day").alias(day), *measures, "_present")


def histogram_bins(df: DataFrame, col: str, lo: int, hi: int, width: int,
                   count_name: str = "count") -> DataFrame:
    """Counts in equal left-closed bins over [lo, hi), plus underflow (-1) and overflow bins.

    Every bin appears, empty ones with 0; lo and hi are null for the open bins.
    """
    nbins = (hi - lo) // width
    v = F.col(col)
    b = (F.when(v < lo, F.lit(-1)).when(v >= hi, F.lit(nbins))
          .otherwise(F.floor((v - F.lit(lo)) / F.lit(width))).cast("int"))
    counts = df.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    bins = df.sparkSession.range(-1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
    out = bins.join(F.broadcast(counts), "bin", "left")
    inner = (F.col("bin") >= 0) & (F.col("bin") < nbins)
    return out.select(
        "bin",
        F.when(inner, F.col("bin") * width + lo).cast("int").alias("lo"),
        F.when(inner, (F.col("bin") + 1) * width + lo).cast("int").alias("hi"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
