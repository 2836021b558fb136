"""Streaming daily sales per category and currency with retraction of corrected lines.

Line deliveries stream in ``loaded_at`` order against the receipt and product tables. Only the latest delivery
of a (receipt_id, line_no) counts. The versions of each receipt's lines are kept in the state of a streaming
aggregation, so a correction takes back what the earlier version added without a look at the line history. Each
batch adds these changes to the totals of the keys it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import line_value
from storelens.operators.intervals import micros
from storelens.plans.facts import completed_receipts
from storelens.sources.raw import read_raw, table_path
from storelens.sources.schemas import RECEIPT_LINES
from storelens.streaming.common import (follow_versions, job_folder, latest_batch_rows, read_batches, read_feed_stream,
                                        read_written, run_to_end, state_on_disk, version_changes, write_batch)

KEY = ["sale_date", "category", "currency"]
LINE = ["product_id", "cents"]
NO_PRODUCT = -1


def start_daily_category_sales(spark: SparkSession, source: str, receipts: DataFrame,
                               products: DataFrame, out: str, checkpoint: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None):
    heads = completed_receipts(receipts).select("receipt_id", "sale_date", "currency")
    cats = products.select("product_id", "category")

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = version_changes(batch, "receipt_id", LINE).filter(~F.col("new").eqNullSafe(F.col("old"))) \
            .select("receipt_id", F.explode(F.array(F.struct("new.*", F.lit(1).alias("lines")),
                                                    F.struct("old.*", F.lit(-1).alias("lines")))).alias("c")) \
            .select("receipt_id", "c.product_id", (F.col("c.cents") * F.col("c.lines")).alias("cents"), "c.lines") \
            .filter("cents is not null")
        value = F.expr("cents * 0.01BD").cast("decimal(38,2)")
        delta = changes.join(heads, "receipt_id").join(cats, "product_id", "left") \
            .groupBy(*KEY).agg(F.sum(value).alias("net_value"), F.sum("lines").alias("lines")).persist()
        try:
            totals, prior = delta, read_batches(spark, f"{out}/totals", before=batch_id)
            if prior is not None:
                touched = delta.select(*[F.col(k).alias(f"_{k}") for k in KEY])
                base = latest_batch_rows(prior, KEY).drop("batch_id") \
                    .join(touched, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY], "left_semi")
                totals = delta.unionByName(base).groupBy(*KEY).agg(
                    F.sum("net_value").alias("net_value"), F.sum("lines").alias("lines"))
            # Sums widen a decimal; one fixed type keeps all batches' files readable together.
            write_batch(totals.withColumn("net_value", F.col("net_value").cast("decimal(38,2)")),
                        f"{out}/totals", batch_id)
        finally:
            delta.unpersist()

    lines = read_feed_stream(spark, source, RECEIPT_LINES, max_files_per_trigger).select(
        "receipt_id", "line_no", micros("loaded_at").alias("version"),
        F.coalesce("product_id", F.lit(NO_PRODUCT)).alias("product_id"),
        F.coalesce((line_value() * 100).cast("long"), F.lit(0)).alias("cents"))
    # The changes are summed once: a batch that uses them twice would run the state twice.
    writer = follow_versions(lines, "receipt_id", LINE).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def read_daily_category_sales(spark: SparkSession, out: str) -> DataFrame:
    totals = latest_batch_rows(read_written(
        spark, f"{out}/totals",
        "sale_date date, category string, currency string, net_value decimal(38,2), lines long"), KEY)
    return totals.filter(F.col("lines") > 0).select(
        *KEY, F.col("net_value").cast("decimal(18,2)").alias("net_value"),
        F.col("lines").cast("bigint"))


def stream_daily_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stream the line feed of ``root`` through the running totals and return them."""
    folder = job_folder(spark, "category-sales")
    run_to_end(start_daily_category_sales(
        spark, table_path(root, "receipt_lines"), read_raw(spark, root, "receipts"),
        read_raw(spark, root, "products"), f"{folder}/out", f"{folder}/checkpoint"))
    return read_daily_category_sales(spark, f"{folder}/out")
