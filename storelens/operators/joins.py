"""Joins: star joins and as-of lookups by day or exact time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Chain many-to-one lookups; facts without a match stay, with null attributes.

    Each dimension must be unique on its keys, so the fact keeps its row count.
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, keys, "left")
    return out


def day_intervals_to_days(df: DataFrame, by: list[str], start: str,
                          values: list[str], day: str = "day") -> tuple[DataFrame, DataFrame]:
    """Expand dated versions into one row per day until the next version.

    Returns ``(daily, open)``: ``daily`` has one row per ``by`` key and day from
    a version's ``start`` up to the day before the next version; ``open``
    holds each key's last version, valid from its start onwards without end.
    Together they answer "the latest version on or before a date" with plain
    equi-joins instead of a range join.
    """
    w = Window.partitionBy(*by).orderBy(start)
    nxt = F.lead(F.col(start)).over(w)
    staged = df.select(*by, start, *values, nxt.alias("_next"))
    daily = (staged.filter(F.col("_next").isNotNull())
             .select(*by, F.col(start).alias("_from"), *values,
                     F.explode(F.sequence(F.col(start), F.date_sub("_next", 1))).alias(day)))
    opened = staged.filter(F.col("_next").isNull()).drop("_next")
    return daily, opened


def asof_by_day(left: DataFrame, left_date: str, daily: DataFrame,
                opened: DataFrame, by: list[str], start: str,
                values: list[str], day: str = "day") -> DataFrame:
    """Attach to each left row the latest version with ``start`` on or before ``left_date``.

    ``daily`` and ``opened`` come from :func:`day_intervals_to_days`; their
    size grows with the history of the versioned table, not with ``left``.
    The columns ``values`` and ``start`` (the version's date) are added;
    rows before any version get nulls.
    """
    d = daily.select(*[F.col(b).alias(f"_dk_{b}") for b in by], F.col(day).alias("_d"),
                     *[F.col(v).alias(f"_d_{v}") for v in values],
                     F.col("_from").alias("_d_start"))
    o = opened.select(*[F.col(b).alias(f"_ok_{b}") for b in by], F.col(start).alias("_o_start"),
                      *[F.col(v).alias(f"_o_{v}") for v in values])
    on_d = [F.col(b) == F.col(f"_dk_{b}") for b in by] + [F.col(left_date) == F.col("_d")]
    on_o = [F.col(b) == F.col(f"_ok_{b}") for b in by]
    joined = (left.join(d, on_d, "left")
                  .join(o, on_o, "left"))
    use_open = F.col("_d_start").isNull() & (F.col(left_date) >= F.col("_o_start"))
    out = joined
    for v in values:
        out = out.withColumn(v, F.when(use_open, F.col(f"_o_{v}")).otherwise(F.col(f"_d_{v}")))
    out = out.withColumn(start, F.when(use_open, F.col("_o_start")).otherwise(F.col("_d_start")))
    drop = (["_d", "_d_start", "_o_start"] + [f"_d_{v}" for v in values]
            + [f"_o_{v}" for v in values] + [f"_dk_{b}" for b in by] + [f"_ok_{b}" for b in by])
    return out.drop(*drop)


def asof_by_time(left: DataFrame, versions: DataFrame, by: str, at: str, start: str, end: str,
                 values: list[str]) -> DataFrame:
    """Attach to each left row the ``values`` of the version that is valid at its time ``at``.

    A version holds from ``start`` until just before ``end``, or for good if ``end`` is null. Versions of one
    key must not overlap; empty ones are ignored. Rows and versions of a key share one time line,
    on which each row looks back to the last version before it, so that rows and versions are never paired.
    Rows without a key or version get nulls. Rows without a key are spread over many groups.
    """
    lasting = versions.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
    line = left.select(F.col(by).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*left.columns).alias("_row")) \
        .unionByName(lasting.filter(F.col(by).isNotNull()).select(
            F.col(by).alias("_key"), F.col(start).alias("_at"), F.lit(0).alias("_kind"),
            F.struct(F.col(end).alias("_end"), *values).alias("_version")), allowMissingColumns=True)
    spread = F.when(F.col("_key").isNull(), F.pmod(F.xxhash64("_at"), F.lit(4096)))
    w = Window.partitionBy("_key", spread).orderBy("_at", "_kind")
    found = line.withColumn("_last", F.last("_version", ignorenulls=True).over(w)).filter("_kind = 1")
    valid = F.col("_last._end").isNull() | (F.col("_at") < F.col("_last._end"))
    return found.select("_row.*", *[F.when(valid, F.col(f"_last.{v}")).alias(v) for v in values])
