"""Cleaned tables built from the raw feeds: one valid row per business key.

Each ``*_with_reasons`` function returns every valid row with a ``reason``
column that is null for good rows and names the broken rule otherwise, so a
load job can write the table and its quarantine from one computation
(:func:`storelens.sources.sinks.write_split`). The plain functions return the
good rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import day_of, line_value
from storelens.functions.text import code, nfc_udf, search_key
from storelens.operators.dedupe import distinct_by, latest_per_key
from storelens.sources.fx import PERIOD_END, PERIOD_START
from storelens.sources.raw import Tables
from storelens.sources.sinks import write_split, write_table

# Surrounding white space in names, including Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

RECEIPT_COLUMNS = ["receipt_id", "store_id", "member_id", "cashier_code", "channel",
                   "payment_method", "currency", "status", "opened_at", "closed_at",
                   "loaded_at", "sale_date"]
LINE_COLUMNS = ["receipt_id", "line_no", "product_id", "quantity", "unit_price",
                "discount_amount", "promo_code", "is_return", "scanned_at", "loaded_at",
                "line_value", "sale_date"]


def strip_edges(c):
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


# ---------------------------------------------------------------- receipts
def clean_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id with normalised payment method and sale date."""
    return (distinct_by(receipts, ["receipt_id"])
            .withColumn("payment_method", code("payment_method"))
            .withColumn("sale_date", day_of("opened_at")))


def receipts_with_reasons(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    known = stores.select(F.col("store_id").alias("_known_store")).distinct()
    clean = clean_receipts(receipts)
    return (clean.join(known, clean["store_id"] == known["_known_store"], "left")
            .withColumn("reason", F.when(F.col("_known_store").isNull(), F.lit("unknown_store")))
            .select(*RECEIPT_COLUMNS, "reason"))


def load_receipts_from(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    return receipts_with_reasons(receipts, stores).filter("reason IS NULL").drop("reason")


def load_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Clean receipt headers; receipts of unknown stores are set aside."""
    t = Tables(spark, root)
    return load_receipts_from(t.receipts, t.stores)


def write_receipts(spark: SparkSession, root: str, out: str, quarantine: str,
                   mode: str = "errorifexists") -> tuple[str, str]:
    t = Tables(spark, root)
    return write_split(receipts_with_reasons(t.receipts, t.stores), "reason", out,
                       quarantine, ["sale_date"], mode)


# ----------------------------------------------------------- receipt lines
def latest_lines(lines: DataFrame) -> DataFrame:
    """Per (receipt_id, line_no) the delivery with the greatest loaded_at.

    Rows are hash-partitioned by receipt_id, which also serves the join with
    receipt headers that every sales report does next.
    """
    return latest_per_key(lines, ["receipt_id", "line_no"],
                          [F.col("loaded_at").desc()], cluster_by=["receipt_id"])


def lines_with_reasons(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    return valid_lines_with_reasons(latest_lines(lines), receipts, products)


def valid_lines_with_reasons(valid: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's value, sale date and, if it belongs in the quarantine, the reason; ``valid`` has one row per line."""
    heads = distinct_by(receipts.select("receipt_id"), ["receipt_id"]) \
        .withColumnRenamed("receipt_id", "_head")
    known = products.select(F.col("product_id").alias("_known_product"))
    joined = (valid.join(heads, valid["receipt_id"] == heads["_head"], "left")
                   .join(known, F.col("product_id") == F.col("_known_product"), "left"))
    reason = (F.when(F.col("_head").isNull(), F.lit("orphan_receipt"))
               .when(F.col("product_id").isNull(), F.lit("null_product"))
               .when(F.col("_known_product").isNull(), F.lit("unknown_product")))
    return (joined.withColumn("line_value", line_value())
                  .withColumn("sale_date", day_of("scanned_at"))
                  .withColumn("reason", reason)
                  .select(*LINE_COLUMNS, "reason"))


def load_receipt_lines_from(lines: DataFrame, receipts: DataFrame,
                            products: DataFrame) -> DataFrame:
    return lines_with_reasons(lines, receipts, products).filter("reason IS NULL").drop("reason")


def load_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid line table: latest delivery per receipt and line; bad lines set aside."""
    t = Tables(spark, root)
    return load_receipt_lines_from(t.receipt_lines, t.receipts, t.products)


def receipt_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lines_with_reasons(t.receipt_lines, t.receipts, t.products) \
        .filter("reason IS NOT NULL")


def write_receipt_lines(spark: SparkSession, root: str, out: str, quarantine: str,
                        mode: str = "errorifexists") -> tuple[str, str]:
    t = Tables(spark, root)
    return write_split(lines_with_reasons(t.receipt_lines, t.receipts, t.products),
                       "reason", out, quarantine, ["sale_date"], mode)


# ---------------------------------------------------------------- products
def load_products_from(products: DataFrame) -> DataFrame:
    """Product dimension with normalised SKU, flat attributes and canonical ids."""
    from pyspark.sql import Window

    sku_norm = F.upper(F.trim(strip_edges("sku")))
    p = products.select(
        "product_id", sku_norm.alias("sku_norm"),
        nfc_udf(strip_edges("product_name")).alias("product_name"),
        "category", "subcategory", "brand", "unit_cost", "list_price", "launched_on",
        F.col("attributes.color").alias("color"), F.col("attributes.size").alias("size"),
        F.col("attributes.weight_g").alias("weight_g"),
        F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("tag_count"))
    # size() of a null array is -1 outside ANSI mode; normalise to 0.
    p = p.withColumn("tag_count", F.greatest(F.col("tag_count"), F.lit(0)))
    w = Window.partitionBy("sku_norm")
    return p.withColumn("canonical_product_id", F.min("product_id").over(w))


def load_products(spark: SparkSession, root: str) -> DataFrame:
    return load_products_from(Tables(spark, root).products)


def write_products(spark: SparkSession, root: str, out: str,
                   mode: str = "errorifexists") -> str:
    return write_table(load_products(spark, root), out, mode=mode)


# ------------------------------------------------------------------ stores
def load_stores_from(stores: DataFrame, start: dt.date = PERIOD_START,
                     end: dt.date = PERIOD_END) -> DataFrame:
    """Store dimension with a tidy name and the number of open days in the period."""
    first = F.greatest(F.col("opened_on"), F.lit(start))
    stop = F.least(F.coalesce(F.col("closed_on"), F.lit(end + dt.timedelta(days=1))),
                   F.lit(end + dt.timedelta(days=1)))
    return stores.select(
        "store_id", "store_code", strip_edges("store_name").alias("store_name"), "format",
        "city", "sales_region", "country_currency", "opened_on", "closed_on", "floor_sqm",
        (F.col("format") == "online").alias("is_online"),
        F.greatest(F.datediff(stop, first), F.lit(0)).cast("int").alias("open_days_in_period"))


def load_stores(spark: SparkSession, root: str) -> DataFrame:
    return load_stores_from(Tables(spark, root).stores)


def write_stores(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    return write_table(load_stores(spark, root), out, mode=mode)


# --------------------------------------------------------------- site hits
def load_site_hits_from(hits: DataFrame) -> DataFrame:
    """One row per hit with folded search terms and sources and a clock-skew flag."""
    return (distinct_by(hits, ["hit_id"])
            .select("hit_id", "visitor_id", "member_id", "occurred_at", "received_at",
                    "page_type", "product_id",
                    search_key("search_query").alias("search_term"),
                    search_key("utm_source").alias("source"),
                    "utm_campaign", "device", "receipt_id",
                    day_of("occurred_at").alias("event_date"),
                    (F.col("received_at") < F.col("occurred_at")).alias("clock_skew")))


def load_site_hits(spark: SparkSession, root: str) -> DataFrame:
    return load_site_hits_from(Tables(spark, root).site_hits)


def write_site_hits(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    return write_table(load_site_hits(spark, root), out, ["event_date"], mode=mode)


# --------------------------------------------------------- stock snapshots
def load_stock_snapshots_from(stock: DataFrame) -> DataFrame:
    """The latest report per store, product and count date."""
    valid = latest_per_key(stock, ["store_id", "product_id", "snapshot_date"],
                           [F.col("reported_at").desc()])
    return valid.select("store_id", "product_id", "snapshot_date", "on_hand", "on_order",
                        "reported_at", (F.col("on_hand") < 0).alias("is_negative"))


def load_stock_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return load_stock_snapshots_from(Tables(spark, root).stock_snapshots)


def write_stock_snapshots(spark: SparkSession, root: str, out: str,
                          mode: str = "errorifexists") -> str:
    return write_table(load_stock_snapshots(spark, root), out, ["snapshot_date"], mode=mode)
