"""The sales star schema that BI tools read: a fact table with keys into four dimensions.

Keys follow from the business keys, so publishing the same input again gives the same keys. What
has no match in a dimension points to its row ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.joins import asof_by_time
from storelens.plans.facts import completed_receipts, sales_rows
from storelens.plans.members import member_history_from
from storelens.sources.loaders import load_products_from, load_stores_from
from storelens.sources.raw import Tables
from storelens.sources.sinks import write_table
from storelens.streaming.common import job_folder

UNKNOWN = -1
DIMENSIONS = ("date", "store", "product", "member")
VERSIONS = 20  # bits of a member key that hold the version


def _with_unknown(df: DataFrame, key: str) -> DataFrame:
    """Add the row to which facts without a match point; all but its key is null."""
    unknown = df.sparkSession.range(1).select(F.lit(UNKNOWN).cast("long").alias(key))
    return df.unionByName(unknown, allowMissingColumns=True)


def _key(c: str) -> Column:
    return F.coalesce(F.col(c).cast("long"), F.lit(UNKNOWN))


def write_star_schema(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write dimensions and fact below ``out`` and return their paths; raise if a key of the fact has no dimension row."""
    t = Tables(spark, root)
    paths = {name: f"{out}/{name}" for name in (*DIMENSIONS, "fact")}
    products = load_products_from(t.products)
    stores = load_stores_from(t.stores).withColumn("store_key", F.col("store_id").cast("long"))
    history = member_history_from(t.members, t.member_updates) \
        .withColumn("member_key", F.shiftleft(F.col("member_id"), VERSIONS) + F.col("version"))
    write_table(_with_unknown(stores, "store_key"), paths["store"])
    write_table(_with_unknown(products.filter("product_id = canonical_product_id").withColumn("product_key", F.col("product_id")),
                              "product_key"), paths["product"])
    write_table(_with_unknown(history, "member_key"), paths["member"])

    # A receipt has one member and time, so versions are looked up for receipts and not for each of their lines.
    versions = spark.read.parquet(paths["member"]).filter("member_id is not null")
    buyers = asof_by_time(completed_receipts(t.receipts).select("receipt_id", "member_id", "opened_at"), versions,
                          "member_id", "opened_at", "valid_from", "valid_to", ["member_key"]).select("receipt_id", "member_key")
    known = stores.select("store_id", "store_key")
    fact = sales_rows(spark, root, products=False).join(buyers, "receipt_id").join(known, "store_id", "left") \
        .join(products.select("product_id", F.col("canonical_product_id").alias("product_key")), "product_id", "left") \
        .select("receipt_id", "line_no", F.unix_date("sale_date").cast("long").alias("date_key"), _key("store_key").alias("store_key"),
                _key("product_key").alias("product_key"), _key("member_key").alias("member_key"), "quantity", "local_value", "eur_value")
    write_table(fact, paths["fact"])

    fact = spark.read.parquet(paths["fact"])
    day = F.explode(F.sequence(F.min("date_key"), F.max("date_key"))).alias("date_key")
    dates = fact.agg(day).filter("date_key is not null").withColumn("sale_date", F.date_from_unix_date(F.col("date_key").cast("int"))) \
        .withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date")).withColumn("weekday", F.weekday("sale_date") + 1)
    write_table(dates, paths["date"])
    for name in DIMENSIONS:
        lost = fact.join(spark.read.parquet(paths[name]), f"{name}_key", "left_anti").first()
        if lost:
            raise ValueError(f"a row of the fact has no {name}: {lost}")
    return paths


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema of ``root`` and return the fact joined to its dimensions."""
    paths = write_star_schema(spark, root, job_folder(spark, "star-schema"))
    read = {name: spark.read.parquet(path) for name, path in paths.items()}
    attributes = {"date": ["sale_date"], "store": ["store_code"], "product": ["sku_norm"], "member": ["member_id", "version"]}
    rows = read["fact"]
    for name, columns in attributes.items():
        rows = rows.join(read[name].select(f"{name}_key", *columns), f"{name}_key")
    return rows.select("receipt_id", "line_no", *[f"{name}_key" for name in DIMENSIONS], "sale_date", "store_code", "sku_norm",
                       "member_id", F.col("version").alias("member_version"), "quantity", "local_value", "eur_value")
