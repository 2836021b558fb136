"""Price changes and what they do to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import UNITS_SUM, ratio
from storelens.plans.facts import sales_rows

ITEM = ["product_id", "currency"]


def price_change_effect(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Every price change of every product, with the units sold in the four weeks before and after it.

    A day's price is the one at which most units were sold, the lowest of equals. Sales are first summed up per
    product, day and price, so that the windows over a product's time line hold one row a day.
    """
    sold = sales_rows(spark, root, products=False, eur=False) \
        .filter(~F.col("is_return") & F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    prices = sold.groupBy(*ITEM, "sale_date", "unit_price").agg(F.sum("quantity").alias("units"))
    daily = prices.groupBy(*ITEM, "sale_date").agg(
        F.max_by("unit_price", F.struct("units", -F.col("unit_price"))).alias("new_price"), F.sum("units").alias("units"))
    w = Window.partitionBy(*ITEM).orderBy(F.unix_date("sale_date"))

    def units(first: int, last: int):
        return F.coalesce(F.sum("units").over(w.rangeBetween(first, last)), F.lit(0)).cast(UNITS_SUM)

    changes = daily.withColumn("old_price", F.lag("new_price").over(w)) \
        .withColumn("units_before", units(-days, -1)).withColumn("units_after", units(0, days - 1)) \
        .filter(F.col("old_price") != F.col("new_price"))
    span = daily.agg(F.struct(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))).scalar()
    full = (F.date_sub("sale_date", days) >= span["first"]) & (F.date_add("sale_date", days - 1) <= span["last"])
    return changes.select(
        *ITEM, F.col("sale_date").alias("change_date"), "old_price", "new_price", "units_before", "units_after",
        (ratio("units_after", "units_before") - 1).alias("units_change"), full.alias("full_windows"))
