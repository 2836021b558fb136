"""Daily incremental load of receipt-line deliveries into the valid line table.

The raw feed is merged in batches of ``loaded_at`` calendar days, in order. The line table holds the latest
version of every (receipt_id, line_no). It is stored in slices of neighbouring receipt numbers, so a day's
deliveries, which are mostly about recent receipts, rewrite few of them however long the history is.

A run writes the slices that it touches to a folder of its own and then adds one small file to the list of
finished runs. That file names the slices and the latest merged ``loaded_at``, the high-water mark. Readers take
each slice from the last finished run that wrote it. A run that stops early is therefore never seen, and its
repetition overwrites what it left. A restarted job merges the mark's own day again and every later one, because further
deliveries may carry the very time of the mark; merging rows again changes nothing.

Replaced slices stay in the folders of their runs, where they show the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.dedupe import latest_per_key
from storelens.sources.loaders import LINE_COLUMNS, valid_lines_with_reasons
from storelens.sources.raw import read_raw
from storelens.sources.schemas import RECEIPT_LINES
from storelens.streaming.common import job_folder, path_exists

KEYS = ["receipt_id", "line_no"]
RUNS = "run long, slice long, loaded_at timestamp_ntz"
SLICE_RECEIPTS = 10_000_000


def finished_runs(spark: SparkSession, state: str) -> DataFrame:
    """One row for each finished run and slice that it wrote."""
    path = f"{state}/runs"
    return spark.read.schema(RUNS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUNS)


def read_high_water_mark(spark: SparkSession, state: str) -> dt.datetime | None:
    """The latest merged ``loaded_at``, or None before the first run."""
    return finished_runs(spark, state).agg(F.max("loaded_at")).first()[0]


def merged_lines(spark: SparkSession, state: str, slices: list[int] | None = None) -> DataFrame:
    """The latest version of every merged line, of all slices or the given ones."""
    current = finished_runs(spark, state).groupBy("slice").agg(F.max("run").alias("run"))
    if slices is not None:
        current = current.filter(F.col("slice").isin(slices))
    paths = [f"{state}/lines/run={row.run}/slice={row.slice}" for row in current.collect()]
    return spark.read.schema(RECEIPT_LINES).parquet(*paths) if paths else spark.createDataFrame([], RECEIPT_LINES)


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def merge_days(spark: SparkSession, feed: DataFrame, state: str, days: list[dt.date],
               slice_receipts: int = SLICE_RECEIPTS) -> dt.datetime | None:
    """Upsert the deliveries loaded from the first to the last of ``days``; return their latest ``loaded_at``.

    All runs on one ``state`` need the same ``slice_receipts``.
    """
    if not days:
        return None
    batch = feed.select(*RECEIPT_LINES.names).filter(
        (F.col("loaded_at") >= _midnight(min(days))) & (F.col("loaded_at") < _midnight(max(days) + dt.timedelta(days=1))))
    slice_ = F.coalesce(F.expr(f"receipt_id div {slice_receipts}"), F.lit(-1)).cast("long")
    touched = batch.groupBy(slice_.alias("slice")).agg(F.max("loaded_at").alias("loaded_at")).collect()
    if not touched:
        return None
    run = (finished_runs(spark, state).agg(F.max("run")).first()[0] or 0) + 1
    versions = merged_lines(spark, state, [row.slice for row in touched]).unionByName(batch)
    # Ranges of receipts serve both the choice of versions and the slices' files.
    latest = latest_per_key(versions.repartitionByRange("receipt_id"), KEYS, [F.col("loaded_at").desc()])
    latest.withColumn("slice", slice_).write.mode("overwrite").partitionBy("slice").parquet(f"{state}/lines/run={run}")
    spark.createDataFrame([(run, row.slice, row.loaded_at) for row in touched], RUNS) \
        .coalesce(1).write.mode("append").parquet(f"{state}/runs")
    return max(row.loaded_at for row in touched)


def run_incremental_merge(spark: SparkSession, feed: DataFrame, state: str,
                          days_per_run: int = 1, max_runs: int | None = None,
                          until: dt.date | None = None, slice_receipts: int = SLICE_RECEIPTS) -> dt.datetime | None:
    """Merge the load days from the high-water mark's on, ``days_per_run`` at a time.

    Merging several days in one run gives the same table as merging them one
    by one, because a later ``loaded_at`` always replaces an earlier one.
    Deliveries without a load time belong to no day and are left out.
    Returns the new high-water mark.
    """
    mark = read_high_water_mark(spark, state)
    pending = feed.filter("loaded_at IS NOT NULL")
    if mark is not None:
        pending = pending.filter(F.col("loaded_at") >= _midnight(mark.date()))
    if until is not None:
        pending = pending.filter(F.col("loaded_at") < _midnight(until + dt.timedelta(days=1)))
    # One row per calendar day: the schedule, not the data.
    days = sorted(row[0] for row in pending.select(F.to_date("loaded_at")).distinct().collect())
    for start in range(0, len(days), days_per_run)[:max_runs]:
        merge_days(spark, feed, state, days[start:start + days_per_run], slice_receipts)
    return read_high_water_mark(spark, state)


def line_table_with_reasons(spark: SparkSession, state: str, receipts: DataFrame,
                            products: DataFrame) -> DataFrame:
    """The merged lines, with quarantine reasons by today's receipts and products."""
    return valid_lines_with_reasons(merged_lines(spark, state), receipts, products)


def incremental_lines_merge(spark: SparkSession, root: str, days_per_run: int = 366) -> DataFrame:
    """Run the daily merge over the whole feed of ``root`` and return the line table."""
    state = job_folder(spark, "lines-merge")
    feed = read_raw(spark, root, "receipt_lines")
    run_incremental_merge(spark, feed, state, days_per_run=days_per_run)
    t = line_table_with_reasons(spark, state, read_raw(spark, root, "receipts"),
                                read_raw(spark, root, "products"))
    return t.filter("reason IS NULL").select(*LINE_COLUMNS)
