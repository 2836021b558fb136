"""Removing repeated deliveries and keeping the latest version of a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column],
                   cluster_by: list[str] | None = None) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (e.g. latest ``loaded_at``).

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated deliveries are dropped map-side. ``cluster_by``
    hash-partitions on a prefix of the keys first; a later join or
    aggregation on that prefix then reuses the partitioning instead of
    shuffling again.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_pick", F.row_number().over(w))
              .filter(F.col("_pick") == 1).drop("_pick"))


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for feeds whose rows with equal keys are identical copies."""
    return df.dropDuplicates(keys)
