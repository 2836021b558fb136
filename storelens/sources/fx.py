"""Exchange rates: valid publications, daily rates and the as-of rate lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.dedupe import latest_per_key
from storelens.operators.joins import asof_by_day, day_intervals_to_days
from storelens.sources.raw import read_raw
from storelens.sources.sinks import write_table

PERIOD_START = dt.date(2023, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)


def valid_rates(fx: DataFrame) -> DataFrame:
    """One row per (rate_date, currency): the latest publication wins."""
    return latest_per_key(fx, ["rate_date", "currency"],
                          [F.col("published_at").desc(), F.col("eur_per_unit").desc()])


def rate_versions(fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily rate rows between publications and each currency's open last rate."""
    v = valid_rates(fx).select("currency", "rate_date", "eur_per_unit")
    return day_intervals_to_days(v, ["currency"], "rate_date", ["eur_per_unit"], day="rate_day")


def with_rate(df: DataFrame, fx: DataFrame, date_col: str = "sale_date",
              currency_col: str = "currency") -> DataFrame:
    """Add ``eur_per_unit`` and ``rate_date``: the valid rate of the latest rate_date on or before the date."""
    daily, opened = rate_versions(fx)
    if currency_col != "currency":
        daily = daily.withColumnRenamed("currency", currency_col)
        opened = opened.withColumnRenamed("currency", currency_col)
    return asof_by_day(df, date_col, daily, opened, [currency_col], "rate_date",
                       ["eur_per_unit"], day="rate_day")


def fx_rates_daily_from(fx: DataFrame, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    """A rate for every calendar day and currency, carrying the last rate forward.

    The result has (days in period) x (currencies) rows, independent of how
    much sales data exists; it is built per currency with a window over a
    few thousand days.
    """
    calendar = fx.select("currency").distinct().select(
        "currency", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("rate_day"))
    v = valid_rates(fx).select(F.col("currency").alias("_c"), F.col("rate_date"),
                               "eur_per_unit")
    w = Window.partitionBy("currency").orderBy("rate_day").rowsBetween(
        Window.unboundedPreceding, 0)
    # Rates published before the period start seed the first days.
    before = (v.filter(F.col("rate_date") < F.lit(start))
                .groupBy("_c").agg(F.max_by(F.struct("rate_date", "eur_per_unit"),
                                            "rate_date").alias("_s")))
    seeded = (calendar.join(v, (F.col("currency") == F.col("_c"))
                            & (F.col("rate_day") == F.col("rate_date")), "left").drop("_c")
              .join(before, F.col("currency") == F.col("_c"), "left"))
    seeded = seeded.withColumn(
        "rate_date", F.when((F.col("rate_day") == F.lit(start)) & F.col("rate_date").isNull(),
                            F.col("_s.rate_date")).otherwise(F.col("rate_date"))
    ).withColumn(
        "eur_per_unit", F.when((F.col("rate_day") == F.lit(start)) & F.col("eur_per_unit").isNull(),
                               F.col("_s.eur_per_unit")).otherwise(F.col("eur_per_unit")))
    return seeded.select(
        "rate_day", "currency",
        F.last("eur_per_unit", ignorenulls=True).over(w).cast("decimal(18,8)").alias("eur_per_unit"),
        F.last("rate_date", ignorenulls=True).over(w).alias("source_date"))


def fx_rates_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate table for 2023-01-01 .. 2025-12-31 from the raw rate feed."""
    return fx_rates_daily_from(read_raw(spark, root, "fx_rates"))


def write_fx_rates_daily(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    """Write the daily rate table; it is small, with one row per currency and day."""
    return write_table(fx_rates_daily(spark, root), out, mode=mode)
