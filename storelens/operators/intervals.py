"""Overlapping periods of time: cutting them at whole hours and counting them at every moment.

Times are whole microseconds since 1970 by the clock on the wall, so that neither time zones nor
rounding move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts))


def hour_start(hour: str) -> Column:
    """The timestamp at which an hour since 1970 begins."""
    return F.timestamp_add("HOUR", F.col(hour), _epoch())


def split_at_hours(df: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row for each clock hour that a period touches, with ``start`` and ``end`` cut to it.

    Adds ``hour``, the number of hours since 1970. Periods must not be empty.
    """
    def hour(c: Column) -> Column:
        return F.floor(c / HOUR).cast("long")

    cut = df.withColumn("hour", F.explode(F.sequence(hour(F.col(start)), hour(F.col(end) - 1))))
    return cut.withColumn(start, F.greatest(F.col(start), F.col("hour") * HOUR)) \
        .withColumn(end, F.least(F.col(end), (F.col("hour") + 1) * HOUR))


def levels(df: DataFrame, by: list[str], counts: list[str], ever: tuple[str, ...] = (), start: str = "start",
           end: str = "end") -> DataFrame:
    """Stretches of time in which the same periods of a group are under way.

    Every stretch has the sum of each of ``counts`` over the periods that cover it, and of each of ``ever``
    over those that began by then. Each period gives two rows to one window over its group,
    so no two periods are ever paired.
    """
    def edge(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias(start), *[(F.col(c) * sign).alias(c) for c in counts],
                        *[(F.col(c) if sign > 0 else F.lit(0)).cast("long").alias(c) for c in ever])

    edges = df.select(*by, F.inline(F.array(edge(start, 1), edge(end, -1))))
    # Edges at one time share the window's frame, and only the last of them has time behind it.
    w = Window.partitionBy(*by).orderBy(start)
    return edges.select(*by, start, F.lead(start).over(w).alias(end), *[F.sum(c).over(w).alias(c) for c in [*counts, *ever]]) \
        .filter(F.col(start) < F.col(end))
