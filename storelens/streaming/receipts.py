"""Streaming receipt ingest and live store traffic.

Receipts arrive as Parquet files in ``loaded_at`` order, some of them more than
once. The ingest keeps the ids it has seen in Spark's streaming state, so each
receipt is stored once, however late it is delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import day_of
from storelens.sources.loaders import RECEIPT_COLUMNS, receipts_with_reasons
from storelens.sources.raw import read_raw, table_path
from storelens.sources.schemas import RECEIPTS
from storelens.streaming.common import (job_folder, latest_batch_rows, read_batches,
                                        read_feed_stream, read_written, run_to_end, write_batch)

# ------------------------------------------------------------------ ingest
def start_receipt_ingest(spark: SparkSession, source: str, stores: DataFrame, out: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Ingest receipt headers into ``out/table`` and ``out/quarantine``.

    Each ``receipt_id`` is stored once, in whatever batches it arrives.
    """
    stores = stores.select("store_id").distinct()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = receipts_with_reasons(batch, stores).persist()
        write_batch(rows.filter("reason IS NULL").drop("reason"), f"{out}/table", batch_id)
        write_batch(rows.filter("reason IS NOT NULL"), f"{out}/quarantine", batch_id)
        rows.unpersist()

    new = read_feed_stream(spark, source, RECEIPTS, max_files_per_trigger).dropDuplicates(["receipt_id"])
    writer = new.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_receipt_table(spark: SparkSession, out: str, quarantine: bool = False) -> DataFrame:
    raw = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECEIPTS)
    df = read_written(spark, f"{out}/{'quarantine' if quarantine else 'table'}",
                      f"{raw}, sale_date date, reason string")
    cols = RECEIPT_COLUMNS + (["reason"] if quarantine else [])
    return df.select(*cols)


def stream_receipt_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the receipt feed of ``root`` through the ingest job and return the clean table."""
    folder = job_folder(spark, "receipt-ingest")
    q = start_receipt_ingest(spark, table_path(root, "receipts"), read_raw(spark, root, "stores"),
                             f"{folder}/out", f"{folder}/checkpoint")
    run_to_end(q)
    return read_receipt_table(spark, f"{folder}/out")


# ----------------------------------------------------------------- traffic
def start_store_traffic(spark: SparkSession, source: str, out: str, checkpoint: str,
                        minutes: int = 15, late_hours: int = 48,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Receipts and shoppers per store in event-time windows, accepting data up to 48 hours late.

    A completed receipt counts in the window of its ``opened_at`` if it was
    loaded at most ``late_hours`` after the window's end; later ones go to
    ``out/late``. Counted receipts are kept under ``out/receipts`` by window
    day, and each batch recomputes only the windows it touched, so distinct
    shoppers stay exact however the deliveries are batched.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        b = batch.filter(F.col("status") == "completed").select(
            "receipt_id", "store_id", "member_id", "opened_at", "loaded_at",
            F.window("opened_at", f"{minutes} minutes").alias("w"))
        b = b.select("receipt_id", "store_id", "member_id", "loaded_at",
                     F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     day_of("w.start").alias("window_day"))
        late = F.col("loaded_at") > F.col("window_end") + F.expr(f"INTERVAL {late_hours} HOURS")
        b = b.persist()
        write_batch(b.filter(late), f"{out}/late", batch_id)
        # One file per window day: a batch that spans a long backlog would
        # otherwise write a file per task into every day it touches.
        counted = b.filter(~late).drop("loaded_at").repartition("window_day")
        write_batch(counted, f"{out}/receipts", batch_id, ["window_day"])
        # The touched windows' receipts: this batch's, from memory, plus those
        # of earlier batches, read back from the touched days only. A replayed
        # batch ignores its own files from the failed attempt.
        cols = ["receipt_id", "store_id", "member_id", "window_start", "window_end"]
        stored = counted.select(*cols)
        earlier = read_batches(spark, f"{out}/receipts", before=batch_id)
        if earlier is not None:
            touched = counted.select("store_id", "window_start", "window_day").distinct()
            days = [r[0] for r in touched.select("window_day").distinct().collect()]
            earlier = earlier.filter(F.col("window_day").isin(days)).join(
                touched, ["store_id", "window_start", "window_day"], "left_semi")
            stored = stored.unionByName(earlier.select(*cols))
        stored = stored.dropDuplicates(["receipt_id"])
        agg = stored.groupBy("store_id", "window_start", "window_end").agg(
            F.count(F.lit(1)).alias("receipts"), F.count_distinct("member_id").alias("members"))
        write_batch(agg, f"{out}/windows", batch_id)
        b.unpersist()

    writer = read_feed_stream(spark, source, RECEIPTS, max_files_per_trigger).writeStream \
        .option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_store_traffic(spark: SparkSession, out: str) -> DataFrame:
    df = read_written(spark, f"{out}/windows", "store_id int, window_start timestamp_ntz, "
                      "window_end timestamp_ntz, receipts long, members long")
    return latest_batch_rows(df, ["store_id", "window_start"]).select(
        "store_id", F.col("window_start").cast("timestamp_ntz"),
        F.col("window_end").cast("timestamp_ntz"), "receipts", "members")


def stream_store_traffic_15min(spark: SparkSession, root: str) -> DataFrame:
    """Stream the receipt feed of ``root`` through the traffic job and return the final windows."""
    folder = job_folder(spark, "store-traffic")
    q = start_store_traffic(spark, table_path(root, "receipts"), f"{folder}/out",
                            f"{folder}/checkpoint")
    run_to_end(q)
    return read_store_traffic(spark, f"{folder}/out")

