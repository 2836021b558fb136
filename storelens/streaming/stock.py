"""Live book stock per store and product, from four feeds that arrive in any order.

Two streaming queries keep what they need in the state of streaming aggregations, so that a small batch costs
little however long the history is:

1. Receipts and their lines meet by ``receipt_id``. Whenever what a receipt sold changes, because it
   became known, a line was added or a corrected line replaced an earlier one, the difference is
   written to a table of sales changes.
2. Sales changes, stock movements and counts meet by store, product and day. Each batch writes the days that it
   touched, and the new position of their stores and products from the days since the latest count.

The first query writes each batch of changes once, also if the batch runs again, because the second one may have
read it. Both resume from their checkpoints, so a stop loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import UNITS_SUM
from storelens.operators.intervals import micros
from storelens.sources.raw import table_path
from storelens.sources.schemas import RECEIPT_LINES, RECEIPTS, STOCK_MOVEMENTS, STOCK_SNAPSHOTS
from storelens.streaming.common import (BATCH, follow_versions, job_folder, latest_batch_rows, path_exists, read_batches,
                                        read_feed_stream, read_written, run_to_end, state_on_disk, version_changes,
                                        write_batch)

SALES_CHANGES = "store_id long, product_id long, day long, amount long"
POSITION = "store_id long, product_id long, count_day long, counted long, moved long, sold long"
PAIR = ["store_id", "product_id"]
SOLD = ["store_id", "day", "completed", "product_id", "amount"]
HEAD = -1  # the line number under which a receipt's header travels
PERIOD = 32  # days that share a folder


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _thousandths(c: str) -> Column:
    return (F.col(c) * 1000).cast("long")


# ------------------------------------------------------------- sales changes
def _sales_changes(batch: DataFrame) -> DataFrame:
    """What the touched receipts sell now, less what they sold as of the batch before."""
    receipt = Window.partitionBy("receipt_id")
    rows = version_changes(batch, "receipt_id", SOLD)
    for version in ("new", "old"):
        rows = rows.withColumn(f"{version}_head", F.max(F.when(F.col("line_no") == HEAD, F.col(version))).over(receipt))

    def sale(version: str, sign: int) -> Column:
        head, line = F.col(f"{version}_head"), F.col(version)
        return F.when(head["completed"], F.struct(head["store_id"].alias("store_id"), line["product_id"].alias("product_id"),
                                                  head["day"].alias("day"), (line["amount"] * sign).alias("amount")))

    return rows.filter(F.col("line_no") != HEAD).select(F.inline(F.array(sale("new", 1), sale("old", -1)))) \
        .filter("product_id is not null").groupBy("store_id", "product_id", "day").agg(F.sum("amount").alias("amount")) \
        .filter("amount <> 0")


def start_sales_changes(spark: SparkSession, receipts: str, lines: str, out: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Write every change of the units that a store sold of a product on a day, in thousandths, to ``out``."""
    none = F.lit(0).cast("long")
    heads = read_feed_stream(spark, receipts, RECEIPTS, max_files_per_trigger).select(
        "receipt_id", F.lit(HEAD).alias("line_no"), none.alias("version"), F.col("store_id").cast("long"),
        F.unix_date(F.to_date("opened_at")).cast("long").alias("day"), (F.col("status") == "completed").alias("completed"),
        none.alias("product_id"), none.alias("amount"))
    sold = read_feed_stream(spark, lines, RECEIPT_LINES, max_files_per_trigger).select(
        "receipt_id", "line_no", micros("loaded_at").alias("version"), none.alias("store_id"), none.alias("day"),
        F.lit(False).alias("completed"), "product_id", _thousandths("quantity").alias("amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if not path_exists(spark, f"{out}/{BATCH}={batch_id}"):
            write_batch(_sales_changes(batch), out, batch_id)

    # No rows, but it makes the folder, which a stream of the changes needs.
    write_batch(spark.createDataFrame([], SALES_CHANGES), out, 0)
    writer = follow_versions(heads.union(sold), "receipt_id", SOLD).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    with state_on_disk(spark):
        return _trigger(writer, available_now).start()


# ----------------------------------------------------------------- positions
def start_stock_position(spark: SparkSession, changes: str, movements: str, counts: str, out: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the stock position of every store and product current under ``out``.

    ``changes`` is the folder that :func:`start_sales_changes` writes.
    """
    def events(df: DataFrame, kind: str, id_: Column, day: Column, amount: Column) -> DataFrame:
        return df.select(F.col("store_id").cast("long"), F.col("product_id").cast("long"), F.lit(kind).alias("kind"),
                         id_.alias("id"), day.cast("long").alias("day"), amount.cast("long").alias("amount"))

    counted = events(read_feed_stream(spark, counts, STOCK_SNAPSHOTS, max_files_per_trigger), "count",
                     micros("reported_at"), F.unix_date("snapshot_date"), F.col("on_hand"))
    moved = events(read_feed_stream(spark, movements, STOCK_MOVEMENTS, max_files_per_trigger), "move",
                   F.col("movement_id"), F.unix_date(F.to_date("moved_at")), F.col("quantity"))
    sold = events(spark.readStream.schema(f"{SALES_CHANGES}, {BATCH} long").parquet(changes), "sale", F.lit(0).cast("long"), F.col("day"), F.col("amount"))

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    days = counted.union(moved).union(sold).groupBy(*PAIR, "day").agg(
        F.max(of("count", F.struct("id", "amount"))).alias("count"),
        F.collect_set(of("move", F.struct("id", "amount"))).alias("moves"),
        F.sum(of("sale", F.col("amount"))).alias("sold"))
    days = days.select(*PAIR, "day", F.col("count.amount").alias("counted"),
                       F.aggregate("moves", F.lit(0).cast("long"), lambda total, m: total + m["amount"]).alias("moved"),
                       F.coalesce("sold", F.lit(0)).alias("sold"), F.floor(F.col("day") / PERIOD).alias("period"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/days", batch_id, ["period"])
        written = read_batches(spark, f"{out}/days", before=batch_id + 1)
        if written is not None:
            _write_positions(spark, written, out, batch_id)

    writer = days.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    with state_on_disk(spark):
        return _trigger(writer, available_now).start()


def _write_positions(spark: SparkSession, days: DataFrame, out: str, batch_id: int) -> None:
    """Write the positions of the stores and products whose ``days`` this batch has touched."""
    touched = days.filter(F.col(BATCH) == batch_id).groupBy(*PAIR).agg(
        F.max(F.when(F.col("counted").isNotNull(), F.col("day"))).alias("count_day"))
    before = read_batches(spark, f"{out}/positions", before=batch_id)
    if before is not None:
        earlier = latest_batch_rows(before, PAIR).select(*PAIR, F.col("count_day").alias("_earlier"))
        touched = touched.join(earlier, PAIR, "left").select(*PAIR, F.greatest("count_day", "_earlier").alias("count_day"))
    touched = touched.filter("count_day is not null").persist()
    try:
        first = touched.agg(F.min("count_day")).first()[0]
        if first is not None:
            since = latest_batch_rows(days.filter(F.col("period") >= first // PERIOD), [*PAIR, "day"]) \
                .join(touched, PAIR).filter("day >= count_day")
            write_batch(since.groupBy(*PAIR, "count_day").agg(
                F.max(F.when(F.col("day") == F.col("count_day"), F.col("counted"))).alias("counted"),
                F.sum("moved").alias("moved"), F.sum("sold").alias("sold")), f"{out}/positions", batch_id)
    finally:
        touched.unpersist()


def read_stock_position(spark: SparkSession, out: str) -> DataFrame:
    """The current position of every store and product that has been counted."""
    rows = latest_batch_rows(read_written(spark, f"{out}/positions", POSITION), PAIR)
    sold = F.expr("sold * 0.001BD").cast(UNITS_SUM)
    return rows.select(
        F.col("store_id").cast("int"), "product_id", F.date_from_unix_date(F.col("count_day").cast("int")).alias("count_date"),
        F.col("counted").cast("int"), "moved", sold.alias("sold"),
        (F.col("counted") + F.col("moved") - sold).cast(UNITS_SUM).alias("book_stock"))


def stream_stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Stream receipts, lines, movements and counts of ``root`` through both queries and return the positions."""
    folder = job_folder(spark, "stock-position")
    run_to_end(start_sales_changes(spark, table_path(root, "receipts"), table_path(root, "receipt_lines"),
                                   f"{folder}/changes", f"{folder}/changes-checkpoint"))
    run_to_end(start_stock_position(spark, f"{folder}/changes", table_path(root, "stock_movements"),
                                    table_path(root, "stock_snapshots"), f"{folder}/stock", f"{folder}/checkpoint"))
    return read_stock_position(spark, f"{folder}/stock")
