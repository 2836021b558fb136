"""The sales fact: valid lines of completed receipts, valued in local currency and EUR.

Physical plan, designed for a fact table far larger than memory:

1. Line deliveries are hash-partitioned by ``receipt_id`` once; the latest
   delivery per (receipt_id, line_no) is picked inside those partitions.
2. Completed receipt headers are deduplicated by ``receipt_id``; the status
   filter is pushed into the Parquet scan. The join with the lines reuses the
   ``receipt_id`` partitioning on both sides, so it adds no shuffle.
3. Products (category, unit cost) are joined by broadcast when the
   dimension is small enough, else by shuffle with adaptive skew splitting
   (one product, the carrier bag, sits on a tenth of all lines).
4. The EUR rate is an equi-join on (currency, day) against a daily rate
   table whose size grows with the rate history, never with the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import day_of, line_value, money
from storelens.functions.text import code
from storelens.operators.dedupe import distinct_by
from storelens.sources.fx import with_rate
from storelens.sources.loaders import latest_lines
from storelens.sources.raw import Tables
from storelens.sources.sinks import write_table

SALES_FACT_COLUMNS = ["receipt_id", "line_no", "sale_date", "opened_at", "store_id", "channel",
                      "member_id", "product_id", "category", "quantity", "is_return",
                      "promo_code", "currency", "local_value", "eur_value"]


def completed_receipts(receipts: DataFrame) -> DataFrame:
    heads = receipts.filter(F.col("status") == "completed").select(
        "receipt_id", "store_id", "channel", "member_id", "currency", "opened_at",
        "payment_method")
    return (distinct_by(heads, ["receipt_id"])
            .withColumn("sale_date", day_of("opened_at"))
            .withColumn("payment_method", code("payment_method")))


def sales_rows_from(lines: DataFrame, receipts: DataFrame, products: DataFrame | None,
                    fx: DataFrame | None) -> DataFrame:
    """Sales rows with the fact's columns plus unit_price, unit_cost, payment_method and rate_date.

    Pass ``products=None`` or ``fx=None`` to skip that lookup when a report
    needs neither category nor EUR values.
    """
    valid = latest_lines(lines.select(
        "receipt_id", "line_no", "product_id", "quantity", "unit_price", "discount_amount",
        "promo_code", "is_return", "loaded_at"))
    rows = valid.join(completed_receipts(receipts), "receipt_id", "inner") \
        .withColumn("local_value", line_value())
    if products is not None:
        dim = products.select("product_id", "category", "unit_cost")
        rows = rows.join(dim, "product_id", "left")
    else:
        rows = rows.withColumn("category", F.lit(None).cast("string")) \
                   .withColumn("unit_cost", F.lit(None).cast("decimal(12,2)"))
    if fx is not None:
        rows = with_rate(rows, fx, "sale_date", "currency")
        rows = rows.withColumn("eur_value", money(F.col("local_value") * F.col("eur_per_unit")))
    else:
        rows = rows.withColumn("eur_value", F.lit(None).cast("decimal(18,2)")) \
                   .withColumn("rate_date", F.lit(None).cast("date"))
    return rows


def sales_rows(spark: SparkSession, root: str, products: bool = True,
               eur: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return sales_rows_from(t.receipt_lines, t.receipts, t.products if products else None,
                           t.fx_rates if eur else None)


def sales_fact_eur(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with values in local currency and EUR at the day's rate."""
    return sales_rows(spark, root).select(*SALES_FACT_COLUMNS)


def write_sales_fact(spark: SparkSession, root: str, out: str,
                     mode: str = "errorifexists") -> str:
    """Write the fact partitioned by sale_date."""
    return write_table(sales_fact_eur(spark, root), out, ["sale_date"], mode=mode)


def receipt_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Sales rows rolled up to one row per receipt (plus ``keys`` that depend on the receipt).

    The input is already partitioned by receipt_id, so this aggregation runs
    without a shuffle and shrinks the data several-fold before any report
    groups it further.
    """
    return rows.groupBy("receipt_id", *keys).agg(
        F.sum("eur_value").alias("eur_value"),
        F.sum("local_value").alias("local_value"),
        F.count(F.lit(1)).alias("lines"))
