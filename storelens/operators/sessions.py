"""Sessionization and ordered-event helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` (wall-clock, microsecond precision) as double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / 1e6


def session_numbers(df: DataFrame, user: str, ts: str, tie: str,
                    gap_minutes: int = 30, out: str = "session_no") -> DataFrame:
    """Number each user's sessions from 1: a new session starts when an event
    comes strictly more than ``gap_minutes`` after the previous one.

    Events with equal times stay in one session; ``tie`` orders them.
    """
    w = Window.partitionBy(user).orderBy(ts, tie)
    prev = F.lag(ts).over(w)
    starts = prev.isNull() | (F.col(ts) > prev + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    flagged = df.withColumn("_new", starts.cast("int"))
    return flagged.withColumn(out, F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).drop("_new")


def first_value(c: str, order: Column) -> Column:
    """Value of ``c`` on the first row by ``order`` (null if that row has none)."""
    return F.min_by(F.col(c), order)


def last_non_null(c: str, order: Column) -> Column:
    """Value of ``c`` on the last row by ``order`` among rows where it is set."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))
