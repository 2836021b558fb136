"""Sales reports over the sales fact: scorecards, subtotals, plans, rankings, series.

Every report starts from :func:`storelens.plans.facts.sales_rows` and
aggregates with built-in expressions. Counting distinct receipts goes through
a receipt-level roll-up first (one row per receipt), which runs inside the
fact's ``receipt_id`` partitioning and turns most distinct counts into plain
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import (MONEY_SUM, UNITS_SUM, iso_weekday, line_value, money,
                                         month_start, quarter_start, ratio, sum_money,
                                         week_start)
from storelens.operators.aggregates import (fill_calendar, histogram_bins, pivot_counts,
                                            subtotals, top_n)
from storelens.operators.dedupe import distinct_by
from storelens.operators.ranking import global_rank
from storelens.plans.facts import completed_receipts, receipt_totals, sales_rows
from storelens.sources.fx import with_rate
from storelens.sources.raw import Tables


# ------------------------------------------------------------- scorecards
def daily_store_kpis_from(rows: DataFrame) -> DataFrame:
    per_receipt = rows.groupBy("receipt_id", "store_id", "sale_date", "member_id").agg(
        F.sum("eur_value").alias("eur"), F.sum("quantity").alias("units"),
        F.count_if(F.col("is_return")).alias("return_lines"))
    out = per_receipt.groupBy("store_id", "sale_date").agg(
        sum_money("eur").alias("revenue_eur"),
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("member_id").alias("members"),
        F.sum("units").cast(UNITS_SUM).alias("units"),
        F.sum("return_lines").cast("bigint").alias("return_lines"))
    return out.withColumn(
        "avg_basket_eur",
        F.round(F.try_divide(F.col("revenue_eur"), F.col("receipts")), 2).cast(MONEY_SUM))


def daily_store_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, receipts, shoppers, units and average basket per store and day."""
    return daily_store_kpis_from(sales_rows(spark, root, products=False))


def write_daily_store_kpis(spark: SparkSession, root: str, out: str,
                           mode: str = "errorifexists") -> str:
    """Write the scorecard mart partitioned by month."""
    from storelens.sources.sinks import write_table
    df = daily_store_kpis(spark, root).withColumn("month", month_start("sale_date"))
    return write_table(df, out, ["month"], mode=mode)


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and receipt reach per category and month, with share of the month."""
    rows = sales_rows(spark, root).withColumn("month", month_start("sale_date"))
    per = rows.groupBy("month", "category").agg(
        sum_money("eur_value").alias("revenue_eur"),
        F.sum("quantity").cast(UNITS_SUM).alias("units"),
        F.count_distinct("receipt_id").alias("receipts"))
    total = F.sum("revenue_eur").over(Window.partitionBy("month"))
    return per.withColumn("share_of_month", ratio(F.col("revenue_eur"), total))


# ---------------------------------------------------------------- subtotals
def revenue_rollup_region_store(spark: SparkSession, root: str) -> DataFrame:
    """Rollup of revenue and receipts over year, sales region and store, with a level column."""
    t = Tables(spark, root)
    rows = sales_rows(spark, root, products=False)
    stores = t.stores.select("store_id", "sales_region")
    # One row per receipt: a receipt has one store, region and year, so
    # distinct receipts at every level are plain row counts.
    per_receipt = receipt_totals(rows.withColumn("year", F.year("sale_date")),
                                 "store_id", "year").join(stores, "store_id", "left")
    return subtotals(per_receipt, ["year", "sales_region", "store_id"],
                     {"revenue_eur": sum_money("eur_value"),
                      "receipts": F.count(F.lit(1))},
                     mode="rollup", level_col="level", level_as="depth")


def channel_category_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every subtotal of revenue over channel, category and payment method."""
    rows = sales_rows(spark, root)
    keys = ["channel", "category", "payment_method"]
    fine = rows.groupBy(*keys).agg(F.sum("eur_value").alias("eur"),
                                   F.count(F.lit(1)).alias("n"))
    return subtotals(fine, keys, {"revenue_eur": sum_money("eur"),
                                  "lines": F.sum("n").cast("bigint")},
                     mode="cube", level_col="grouping_mask", level_as="mask")


def payment_mix_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Completed receipts per store and month cross-tabulated by payment method."""
    heads = completed_receipts(Tables(spark, root).receipts)
    methods = ["card", "cash", "voucher", "mobile"]
    bucket = F.when(F.col("payment_method").isin(methods), F.col("payment_method")) \
              .otherwise(F.lit("unknown"))
    df = heads.select("store_id", month_start("opened_at").alias("month"),
                      bucket.alias("method"))
    out = pivot_counts(df, ["store_id", "month"], "method", methods + ["unknown"])
    return out.withColumn("total", sum((F.col(m) for m in methods + ["unknown"]),
                                       F.lit(0)).cast("bigint"))


# -------------------------------------------------------------------- plans
def plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actual revenue against plan per store and category."""
    t = Tables(spark, root)
    rows = sales_rows(spark, root).filter(F.col("category").isNotNull())
    actual = rows.groupBy("store_id", month_start("sale_date").alias("month"), "category") \
        .agg(sum_money("eur_value").alias("actual_eur"))
    plan = distinct_by(t.store_targets, ["store_id", "month_start", "category"]) \
        .select("store_id", F.col("month_start").alias("month"), "category", "target_eur")
    j = actual.join(plan, ["store_id", "month", "category"], "full")
    actual_eur = F.coalesce(F.col("actual_eur"), F.lit(0).cast(MONEY_SUM))
    return j.select(
        "store_id", "month", "category", "target_eur",
        actual_eur.cast(MONEY_SUM).alias("actual_eur"),
        (actual_eur - F.col("target_eur")).cast(MONEY_SUM).alias("variance_eur"),
        ratio(actual_eur, F.col("target_eur")).alias("attainment"))


def like_for_like_growth(spark: SparkSession, root: str,
                         years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Year-over-year revenue of stores trading through both whole years."""
    t = Tables(spark, root)
    rows = sales_rows(spark, root, products=False)
    by_year = rows.groupBy("store_id", F.year("sale_date").alias("year")) \
        .agg(F.sum("eur_value").alias("eur"))
    yrs = F.array(*[F.lit(y) for y in years])
    comparable = t.stores.select("store_id", "sales_region", "opened_on", "closed_on",
                                 F.explode(yrs).alias("year")).filter(
        (F.col("opened_on") <= F.make_date(F.col("year") - 1, F.lit(1), F.lit(1)))
        & (F.col("closed_on").isNull()
           | (F.col("closed_on") > F.make_date(F.col("year"), F.lit(12), F.lit(31)))))
    cur = by_year.select("store_id", "year", F.col("eur").alias("cur"))
    prev = by_year.select("store_id", (F.col("year") + 1).alias("year"),
                          F.col("eur").alias("prev"))
    j = comparable.join(cur, ["store_id", "year"], "left").join(prev, ["store_id", "year"], "left")
    out = j.groupBy("year", "sales_region").agg(
        F.count(F.lit(1)).alias("comparable_stores"),
        F.coalesce(F.sum("prev"), F.lit(0)).cast(MONEY_SUM).alias("revenue_prev_eur"),
        F.coalesce(F.sum("cur"), F.lit(0)).cast(MONEY_SUM).alias("revenue_eur"))
    return out.withColumn("growth", ratio("revenue_eur", "revenue_prev_eur") - 1) \
              .withColumn("year", F.col("year").cast("int"))


def revenue_per_sqm_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of physical stores within their region by yearly revenue per square metre."""
    t = Tables(spark, root)
    rows = sales_rows(spark, root, products=False)
    per = rows.groupBy(F.year("sale_date").alias("year"), "store_id") \
        .agg(sum_money("eur_value").alias("revenue_eur"))
    stores = t.stores.filter(F.col("floor_sqm").isNotNull()) \
        .select("store_id", "sales_region", "floor_sqm")
    j = per.join(stores, "store_id", "inner") \
        .withColumn("revenue_per_sqm", ratio("revenue_eur", "floor_sqm"))
    w = Window.partitionBy("year", "sales_region").orderBy(F.col("revenue_per_sqm").desc())
    return j.select(F.col("year").cast("int"), "store_id", "sales_region", "revenue_eur",
                    "revenue_per_sqm", F.dense_rank().over(w).cast("int").alias("region_rank"))


def hourly_traffic_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Average completed receipts per weekday and hour for each store."""
    heads = completed_receipts(Tables(spark, root).receipts)
    span = heads.groupBy("store_id").agg(F.min("sale_date").alias("first"),
                                         F.max("sale_date").alias("last"))
    cells = heads.groupBy("store_id", iso_weekday("sale_date").alias("weekday"),
                          F.hour("opened_at").alias("hour")).agg(F.count(F.lit(1)).alias("receipts"))
    j = cells.join(span, "store_id")
    # First date on or after the store's first receipt falling on this weekday.
    first_on = F.date_add(F.col("first"), ((F.col("weekday") - iso_weekday("first") + 7) % 7))
    weeks = F.when(first_on > F.col("last"), F.lit(0)) \
             .otherwise(F.floor(F.datediff(F.col("last"), first_on) / 7) + 1)
    return j.select("store_id", "weekday", F.col("hour").cast("int"), "receipts",
                    weeks.cast("bigint").alias("weeks")) \
            .withColumn("avg_receipts", ratio("receipts", "weeks"))


# ------------------------------------------------------------------ ranking
def top_products_per_store(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The best-selling products of each store by revenue in local currency."""
    rows = sales_rows(spark, root, products=False, eur=False) \
        .filter(F.col("product_id").isNotNull())
    per = rows.groupBy("store_id", "product_id").agg(
        sum_money("local_value").alias("revenue_local"),
        F.sum("quantity").cast(UNITS_SUM).alias("units"))
    return top_n(per, ["store_id"], [F.col("revenue_local").desc(), F.col("product_id").asc()],
                 n, "rank").select("store_id", "rank", "product_id", "revenue_local", "units")


def abc_product_classes(spark: SparkSession, root: str,
                        cuts: tuple[float, float] = (0.8, 0.95)) -> DataFrame:
    """ABC classes of products by cumulative share of total positive EUR revenue."""
    rows = sales_rows(spark, root, products=False).filter(F.col("product_id").isNotNull())
    per = rows.groupBy("product_id").agg(sum_money("eur_value").alias("revenue_eur"))
    positive = F.coalesce(F.col("revenue_eur") > 0, F.lit(False))
    ranked = global_rank(
        per.withColumn("_nonpos", ~positive)
           .withColumn("_v", F.coalesce(F.col("revenue_eur"), F.lit(0)).cast(MONEY_SUM)),
        order_by=[F.col("_nonpos").asc(), F.col("revenue_eur").desc_nulls_last(),
                  F.col("product_id").asc()],
        running_sum="_v")
    total = per.agg(F.sum(F.when(F.col("revenue_eur") > 0, F.col("revenue_eur")))).scalar()
    share = ratio(F.col("_running") - F.col("_v"), total)
    cls = F.when(F.col("_nonpos"), "C").when(share < cuts[0], "A") \
           .when(share < cuts[1], "B").otherwise("C")
    return ranked.select("product_id", "revenue_eur", F.col("_rank").alias("rank"),
                         share.alias("cum_share_before"), cls.alias("abc_class"))


def xyz_demand_variability(spark: SparkSession, root: str) -> DataFrame:
    """XYZ classes of products by the coefficient of variation of weekly units."""
    rows = sales_rows(spark, root, products=False, eur=False) \
        .filter(F.col("product_id").isNotNull())
    weekly = rows.groupBy("product_id", week_start("sale_date").alias("week")) \
        .agg(F.sum("quantity").alias("u"))
    # Weeks without sales add zero to both sums, so only the span is needed.
    per = weekly.groupBy("product_id").agg(
        F.min("week").alias("w0"), F.max("week").alias("w1"),
        F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2"))
    weeks = (F.datediff("w1", "w0") / 7 + 1).cast("bigint")
    mean = F.col("s1").cast("double") / F.col("weeks")
    var = F.greatest(F.col("s2").cast("double") / F.col("weeks") - mean * mean, F.lit(0.0))
    out = per.withColumn("weeks", weeks).withColumn("mean_units", mean) \
        .withColumn("cv", F.when(F.col("mean_units") > 0, F.sqrt(var) / F.col("mean_units")))
    cls = F.when(F.col("cv").isNull(), "Z").when(F.col("cv") <= 0.5, "X") \
           .when(F.col("cv") <= 1.0, "Y").otherwise("Z")
    return out.select("product_id", "weeks", "mean_units", "cv", cls.alias("xyz_class"))


# ------------------------------------------------------------- margins etc.
def gross_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost of goods and margin by month, currency and category in local currency."""
    rows = sales_rows(spark, root, eur=False)
    costed = F.col("unit_cost").isNotNull()
    per = rows.groupBy(month_start("sale_date").alias("month"), "currency", "category").agg(
        sum_money("local_value").alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("local_value"))), F.lit(0)).cast(MONEY_SUM)
         .alias("costed_revenue"),
        F.coalesce(F.round(F.sum(F.when(costed, F.col("quantity") * F.col("unit_cost"))), 2),
                   F.lit(0)).cast(MONEY_SUM).alias("cogs"))
    margin = (F.col("costed_revenue") - F.col("cogs")).cast(MONEY_SUM)
    return per.withColumn("margin", margin) \
              .withColumn("margin_rate", ratio("margin", "costed_revenue"))


def promo_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units on promotion against the same products' weekly units off promotion."""
    rows = sales_rows(spark, root, products=False, eur=False).filter(
        ~F.col("is_return") & F.col("product_id").isNotNull()) \
        .withColumn("promo", F.upper(F.trim(F.col("promo_code")))) \
        .withColumn("promo", F.when(F.col("promo") == "", None).otherwise(F.col("promo"))) \
        .withColumn("week", week_start("sale_date"))
    weekly = rows.groupBy("product_id", "promo", "week").agg(F.sum("quantity").alias("units"))
    # Off promotion: a product's mean units in the weeks in which it sold so. It counts once per promotion.
    product = Window.partitionBy("product_id")
    off = F.col("promo").isNull()
    rate = ratio(F.sum(F.when(off, F.col("units"))).over(product), F.count_if(off).over(product))
    first = F.row_number().over(Window.partitionBy("product_id", "promo").orderBy("week")) == 1
    per = weekly.withColumn("_rate", F.when(first, rate)).filter(~off).groupBy("promo").agg(
        F.count_distinct("week").alias("promo_weeks"), F.count_distinct("product_id").alias("products"),
        F.sum("units").cast(UNITS_SUM).alias("promo_units"),
        F.coalesce(F.sum("_rate"), F.lit(0.0)).alias("base_weekly_units"))
    uplift = ratio(F.col("promo_units") / F.col("promo_weeks"), F.col("base_weekly_units")) - 1
    return per.withColumn("uplift", uplift)


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of units returned per category and quarter."""
    rows = sales_rows(spark, root, eur=False)
    per = rows.groupBy(quarter_start("sale_date").alias("quarter"), "category").agg(
        F.coalesce(F.sum(F.when(~F.col("is_return"), F.col("quantity"))), F.lit(0))
         .cast(UNITS_SUM).alias("sold_units"),
        F.coalesce(-F.sum(F.when(F.col("is_return"), F.col("quantity"))), F.lit(0))
         .cast(UNITS_SUM).alias("returned_units"))
    return per.withColumn("return_rate", ratio("returned_units", "sold_units"))


# ------------------------------------------------------------ time series
def _daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    rows = sales_rows(spark, root, products=False)
    per = rows.groupBy("store_id", F.col("sale_date").alias("day")) \
        .agg(sum_money("eur_value").alias("revenue_eur"))
    filled = fill_calendar(per, ["store_id"], "day")
    return filled.select("store_id", "day",
                         F.when(F.col("_present"), F.col("revenue_eur"))
                          .otherwise(F.lit(0).cast(MONEY_SUM)).alias("revenue_eur"),
                         F.col("_present").alias("has_sales"))


def daily_revenue_filled(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily EUR revenue per store from its first to its last trading day."""
    return _daily_revenue(spark, root)


def revenue_period_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month and year-over-year revenue change per store."""
    rows = sales_rows(spark, root, products=False)
    m = rows.groupBy("store_id", month_start("sale_date").alias("month")) \
        .agg(sum_money("eur_value").alias("revenue_eur"))
    prev = m.select("store_id", F.add_months("month", 1).alias("month"),
                    F.col("revenue_eur").alias("prev_month_eur"))
    yoy = m.select("store_id", F.add_months("month", 12).alias("month"),
                   F.col("revenue_eur").alias("yoy_month_eur"))
    j = m.join(prev, ["store_id", "month"], "left").join(yoy, ["store_id", "month"], "left")
    mom = (F.col("revenue_eur") - F.col("prev_month_eur")).cast(MONEY_SUM)
    yy = (F.col("revenue_eur") - F.col("yoy_month_eur")).cast(MONEY_SUM)
    return j.select("store_id", "month", "revenue_eur", "prev_month_eur",
                    mom.alias("mom_change"), ratio(mom, F.col("prev_month_eur")).alias("mom_pct"),
                    "yoy_month_eur", yy.alias("yoy_change"),
                    ratio(yy, F.col("yoy_month_eur")).alias("yoy_pct"))


def running_revenue_ytd(spark: SparkSession, root: str,
                        start: dt.date = dt.date(2023, 1, 1),
                        end: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Year-to-date revenue and trailing three-month mean per sales region and month."""
    t = Tables(spark, root)
    rows = sales_rows(spark, root, products=False)
    stores = t.stores.select("store_id", "sales_region")
    m = rows.join(stores, "store_id", "left") \
        .groupBy("sales_region", month_start("sale_date").alias("month")) \
        .agg(F.sum("eur_value").alias("eur"))
    m = m.filter((F.col("month") >= F.lit(start)) & (F.col("month") <= F.lit(end)))
    grid = m.select("sales_region").distinct().select(
        "sales_region",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m = m.select(F.col("sales_region").alias("_r"), F.col("month").alias("_m"), "eur")
    j = grid.join(m, F.col("sales_region").eqNullSafe(F.col("_r"))
                  & (F.col("month") == F.col("_m")), "left") \
        .select("sales_region", "month",
                F.coalesce(F.col("eur"), F.lit(0)).cast(MONEY_SUM).alias("revenue_eur"))
    ytd = Window.partitionBy("sales_region", F.year("month")).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    trail = Window.partitionBy("sales_region").orderBy("month").rowsBetween(-2, 0)
    return j.select("sales_region", "month", "revenue_eur",
                    F.sum("revenue_eur").over(ytd).cast(MONEY_SUM).alias("ytd_eur"),
                    F.avg(F.col("revenue_eur").cast("double")).over(trail).alias("avg_3m_eur"))


def weekday_seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Average revenue per weekday relative to the store's average day."""
    d = _daily_revenue(spark, root).withColumn("v", F.col("revenue_eur").cast("double"))
    per = d.groupBy("store_id", iso_weekday("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("v").alias("avg_eur"),
        F.sum("v").alias("_s"), F.count("v").alias("_c"))
    # The store's mean day from the per-weekday partial sums (seven rows per
    # store); like the weekday means it skips days whose EUR value is unknown.
    w = Window.partitionBy("store_id")
    store_mean = F.try_divide(F.sum("_s").over(w), F.sum("_c").over(w))
    return per.select("store_id", "weekday", "days", "avg_eur",
                      F.try_divide(F.col("avg_eur"), store_mean).alias("index"))


def revenue_anomaly_days(spark: SparkSession, root: str, days: int = 28,
                         threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue is more than three standard deviations from the previous 28 days."""
    d = _daily_revenue(spark, root).withColumn("v", F.col("revenue_eur").cast("double"))
    w = Window.partitionBy("store_id").orderBy("day")
    base = w.rowsBetween(-days, -1)
    out = d.select("store_id", "day", "revenue_eur", "v",
                   F.row_number().over(w).alias("_n"),
                   F.avg("v").over(base).alias("base_mean"),
                   F.stddev_samp("v").over(base).alias("base_std"))
    out = out.filter(F.col("_n") > days) \
        .withColumn("z", F.try_divide(F.col("v") - F.col("base_mean"),
                                      F.when(F.col("base_std") != 0, F.col("base_std"))))
    return out.filter(F.abs("z") > threshold).select(
        "store_id", "day", "revenue_eur", "base_mean", "base_std", "z",
        F.when(F.col("z") > 0, "high").otherwise("low").alias("direction"))


def moving_average_forecast(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Next week's units per store and product: the mean of the last four weeks."""
    rows = sales_rows(spark, root, products=False, eur=False)
    last_week = week_start(rows.agg(F.max("sale_date")).scalar())
    recent = rows.filter(F.col("product_id").isNotNull()).filter(week_start("sale_date") >= F.date_sub(last_week, 7 * (weeks - 1)))
    return recent.groupBy("store_id", "product_id").agg(
        (F.sum("quantity").cast("double") / weeks).alias("forecast_units")) \
        .select("store_id", "product_id", F.date_add(last_week, 7).alias("forecast_week"),
                "forecast_units")


# ----------------------------------------------------------------- baskets
def _receipt_values(spark: SparkSession, root: str) -> DataFrame:
    rows = sales_rows(spark, root, products=False)
    return receipt_totals(rows, "store_id").filter(F.col("eur_value").isNotNull())


def basket_value_histogram(spark: SparkSession, root: str, width: int = 10,
                           top: int = 200) -> DataFrame:
    """Receipts per 10 EUR bin of receipt value, with underflow and overflow bins."""
    return histogram_bins(_receipt_values(spark, root), "eur_value", 0, top, width,
                          count_name="receipts")


def basket_value_quantiles_approx(spark: SparkSession, root: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, p90 and p99 of receipt value per store (bounded-memory sketches).

    ``percentile_approx`` keeps a mergeable quantile summary per store whose
    rank error is at most count / accuracy; stores with fewer receipts than
    the accuracy get exact nearest-rank values.
    """
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    per = _receipt_values(spark, root).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx("eur_value", probs, accuracy).alias("_q"))
    return per.select("store_id", "receipts", *[
        F.col("_q")[i].cast(MONEY_SUM).alias(f"p{int(round(p * 100))}")
        for i, p in enumerate(probs)])


def category_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Category share of each store's monthly revenue and its change from the previous month."""
    rows = sales_rows(spark, root, eur=False).filter(F.col("category").isNotNull())
    per = rows.groupBy("store_id", month_start("sale_date").alias("month"), "category") \
        .agg(sum_money("local_value").alias("revenue_local"))
    total = F.sum("revenue_local").over(Window.partitionBy("store_id", "month"))
    share = per.withColumn("share", ratio(F.col("revenue_local"), total))
    prev = share.select("store_id", F.add_months("month", 1).alias("month"), "category",
                        F.col("share").alias("_prev"))
    return share.join(prev, ["store_id", "month", "category"], "left") \
        .withColumn("share_change", F.col("share") - F.col("_prev")).drop("_prev")


# ------------------------------------------------------------ statistics
def price_elasticity(spark: SparkSession, root: str, min_months: int = 6) -> DataFrame:
    """Own-price elasticity per product: slope of log units on log average monthly price."""
    rows = sales_rows(spark, root, products=False, eur=False).filter(
        ~F.col("is_return") & F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    monthly = rows.groupBy("product_id", "currency", month_start("sale_date").alias("month")) \
        .agg(F.sum("quantity").alias("units"),
             F.sum(F.col("quantity") * F.col("unit_price")).alias("_pq"),
             F.count(F.lit(1)).alias("_lines"))
    monthly = monthly.withColumn("avg_price", F.col("_pq").cast("double") / F.col("units"))
    # The currency in which most of a product's lines were sold.
    monthly = monthly.withColumn("_n", F.sum("_lines").over(Window.partitionBy("product_id", "currency")))
    w = Window.partitionBy("product_id").orderBy(F.col("_n").desc(), F.col("currency").asc())
    m = monthly.withColumn("_main", F.first("currency").over(w)).filter(F.col("currency") == F.col("_main"))
    x, y = F.log(F.col("avg_price")), F.log(F.col("units").cast("double"))
    fit = m.groupBy("product_id", "currency").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_distinct("avg_price").alias("_prices"),
        F.try_divide(F.covar_samp(x, y), F.var_samp(x)).alias("elasticity"),
        # Pearson r through try_divide: a product whose monthly units never change has
        # no defined correlation, and ANSI mode would raise inside corr().
        F.pow(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)), 2)
        .alias("r2"))
    return fit.filter((F.col("months") >= min_months) & (F.col("_prices") >= 2)).select(
        "product_id", "currency", "months", "elasticity", "r2")


def price_quantity_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of quantity on unit price per category, with Pearson r."""
    rows = sales_rows(spark, root, eur=False).filter(
        F.col("category").isNotNull() & ~F.col("is_return"))
    from storelens.operators.stats import linear_fit
    return linear_fit(rows, "unit_price", "quantity", ["category"])


def fx_restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each restated rate: first and final rate and the EUR revenue the restatement moved."""
    t = Tables(spark, root)
    fx = t.fx_rates
    first = F.min_by("eur_per_unit", "published_at")
    final = F.max_by("eur_per_unit", "published_at")
    restated = fx.groupBy("rate_date", "currency").agg(
        F.count(F.lit(1)).alias("publications"), first.alias("first_rate"),
        final.alias("final_rate")).filter(F.col("publications") > 1)
    rows = sales_rows(spark, root, products=False).select("currency", "rate_date", "local_value")
    j = rows.join(restated.select("rate_date", "currency", "first_rate",
                                                     "final_rate"),
                  ["rate_date", "currency"], "inner")
    per = j.groupBy("rate_date", "currency").agg(
        F.sum("local_value").alias("lv"),
        F.sum(F.round(F.col("local_value") * F.col("first_rate"), 2)).alias("ef"),
        F.sum(F.round(F.col("local_value") * F.col("final_rate"), 2)).alias("el"))
    out = restated.join(per, ["rate_date", "currency"], "left")
    dec = "decimal(18,2)"
    z = F.lit(0)
    return out.select(
        "rate_date", "currency", "publications", "first_rate", "final_rate",
        F.coalesce(F.col("lv"), z).cast(dec).alias("local_value"),
        F.coalesce(F.col("ef"), z).cast(dec).alias("eur_at_first"),
        F.coalesce(F.col("el"), z).cast(dec).alias("eur_at_final"),
        (F.coalesce(F.col("el"), z) - F.coalesce(F.col("ef"), z)).cast(dec).alias("impact_eur"))


# ------------------------------------------------------- members and survey
def member_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store's monthly revenue from loyalty members versus anonymous shoppers."""
    rows = sales_rows(spark, root, products=False)
    per_receipt = receipt_totals(rows.withColumn("month_start", month_start("sale_date")),
                                 "store_id", "month_start", "member_id")
    is_member = F.col("member_id").isNotNull()
    dec = "decimal(18,2)"
    per = per_receipt.groupBy("store_id", "month_start").agg(
        F.coalesce(F.sum(F.when(is_member, F.col("eur_value"))), F.lit(0)).cast(dec)
         .alias("member_eur"),
        F.coalesce(F.sum(F.when(~is_member, F.col("eur_value"))), F.lit(0)).cast(dec)
         .alias("anonymous_eur"),
        F.count_if(is_member).alias("member_receipts"),
        F.count_if(~is_member).alias("anonymous_receipts"))
    return per.select("store_id", "month_start", "member_eur", "anonymous_eur",
                      ratio("member_eur", F.col("member_eur") + F.col("anonymous_eur"))
                      .alias("member_share"), "member_receipts", "anonymous_receipts")


def score_band(score="score"):
    s = F.col(score)
    return (F.when(s.between(0, 6), "detractor").when(s.between(7, 8), "passive")
             .when(s.between(9, 10), "promoter"))


def feedback_vs_basket(spark: SparkSession, root: str) -> DataFrame:
    """Mean receipt value and size per survey score band."""
    t = Tables(spark, root)
    baskets = receipt_totals(sales_rows(spark, root, products=False))
    fb = t.feedback.filter(F.col("score").isNotNull() & F.col("receipt_id").isNotNull()) \
        .withColumn("score_band", score_band()).filter(F.col("score_band").isNotNull())
    j = fb.join(baskets, "receipt_id", "inner")
    return j.groupBy("score_band").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(F.col("eur_value").cast("double")).alias("avg_basket_eur"),
        F.avg(F.col("lines").cast("double")).alias("avg_lines"))


def nps_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Net promoter score per store and month."""
    fb = Tables(spark, root).feedback.filter(
        F.col("score").isNotNull() & F.col("store_id").isNotNull())
    s = F.col("score")
    per = fb.groupBy("store_id", month_start("submitted_at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(s.between(9, 10)).alias("promoters"),
        F.count_if(s.between(0, 6)).alias("detractors"))
    return per.select("store_id", "month_start", "responses", "promoters",
                      (F.col("responses") - F.col("promoters") - F.col("detractors"))
                      .alias("passives"), "detractors",
                      (F.lit(100.0) * (F.col("promoters") - F.col("detractors"))
                       / F.col("responses")).alias("nps"))


# ------------------------------------------------------------ late data, peers
def revenue_first_vs_final(spark: SparkSession, root: str) -> DataFrame:
    """How far each store's daily revenue, as known at six the next morning, was from its final value.

    One grouping per line keeps both its latest version and the latest one that had arrived by
    then, so the first state of the tables is never rebuilt as a second set of sales rows.
    """
    t = Tables(spark, root)
    heads = completed_receipts(t.receipts).join(
        distinct_by(t.receipts.select("receipt_id", F.col("loaded_at").alias("_head_at")), ["receipt_id"]), "receipt_id")
    cutoff = F.timestamp_add("HOUR", F.lit(30), F.col("sale_date").cast("timestamp_ntz"))
    version = F.struct("quantity", "unit_price", "discount_amount")
    early = F.greatest("loaded_at", "_head_at") <= cutoff
    lines = t.receipt_lines.join(heads.select("receipt_id", "store_id", "sale_date", "currency", "_head_at"), "receipt_id") \
        .groupBy("receipt_id", "line_no", "store_id", "sale_date", "currency").agg(
            F.max_by(version, "loaded_at").alias("final"),
            F.max_by(version, F.when(early, F.col("loaded_at"))).alias("first"))
    rated = with_rate(lines, t.fx_rates, "sale_date", "currency")

    def eur(state: str):
        local = line_value(f"{state}.quantity", f"{state}.unit_price", f"{state}.discount_amount")
        return F.sum(money(local * F.col("eur_per_unit")))

    receipts = rated.groupBy("receipt_id", "store_id", "sale_date").agg(
        eur("first").alias("first"), eur("final").alias("final"), (F.count("first") == 0).alias("late"),
        F.count_if(F.col("first") != F.col("final")).alias("corrected"))

    def total(c: str):
        return F.coalesce(sum_money(c), F.lit(0).cast(MONEY_SUM)).alias(f"{c}_eur")

    change = (F.col("final_eur") - F.col("first_eur")).cast(MONEY_SUM)
    return receipts.groupBy("store_id", "sale_date").agg(
        total("first"), total("final"), F.count_if("late").alias("late_receipts"),
        F.sum("corrected").alias("corrected_lines")) \
        .select("store_id", "sale_date", "first_eur", "final_eur", change.alias("change_eur"),
                ratio(change, "final_eur").alias("change_rate"), "late_receipts", "corrected_lines")


def store_peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each store's monthly KPIs as z-scores against the stores of its format and sales region."""
    monthly = daily_store_kpis_from(sales_rows(spark, root, products=False).withColumn("sale_date", month_start("sale_date")))
    kpis = ["revenue_eur", "receipts", "members", "units", "return_lines", "avg_basket_eur"]
    stores = Tables(spark, root).stores.select("store_id", "format", "sales_region")
    long = monthly.join(stores, "store_id").withColumnRenamed("sale_date", "month_start") \
        .select("month_start", "store_id", "format", "sales_region", *[F.col(k).cast("double") for k in kpis]) \
        .unpivot(["month_start", "store_id", "format", "sales_region"], kpis, "kpi", "value")
    peers = Window.partitionBy("month_start", "format", "sales_region", "kpi")
    differ = F.min("value").over(peers) < F.max("value").over(peers)
    score = (F.col("value") - F.col("peer_mean")) / F.stddev_samp("value").over(peers)
    return long.withColumn("peers", F.count("value").over(peers)).withColumn("peer_mean", F.avg("value").over(peers)) \
        .select("month_start", "store_id", "kpi", "value", "peers", "peer_mean", F.when(differ, score).alias("z_score"))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each category's yearly revenue change, split into volume, mix, price, exchange rates, new and dropped products.

    Products are compared per currency. Those with sales in both years carry the first four effects: more or
    fewer units at the old average value, a shift towards dearer or cheaper products, other prices, and other
    rates. Every product's year is sent both to its own comparison and to the next year's, so one grouping pairs them.
    """
    items = sales_rows(spark, root).filter(F.col("eur_value").isNotNull()) \
        .groupBy(F.year("sale_date").alias("year"), "category", "product_id", "currency").agg(
            F.sum("quantity").alias("q"), F.sum("local_value").alias("v"), F.sum("eur_value").alias("e"))
    both = items.withColumn("old", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("year", F.col("year") + F.col("old"))
    pairs = both.groupBy("year", "category", "product_id", "currency").agg(*[
        F.coalesce(F.sum(F.when(F.col("old") == old, F.col(c).cast("double"))), F.lit(0.0)).alias(f"{c}{1 - old}")
        for c in "qve" for old in (0, 1)])
    matched = F.expr("q0 > 0 and v0 > 0 and e0 > 0 and q1 > 0 and v1 > 0 and e1 > 0")

    def total(value: str, where=matched):
        return F.coalesce(F.sum(F.when(where, F.expr(value))), F.lit(0.0))

    sums = pairs.groupBy("year", "category").agg(
        F.sum("e0").alias("previous_eur"), F.sum("e1").alias("revenue_eur"), total("e0").alias("_e0"), total("q0").alias("_q0"),
        total("q1").alias("_q1"), total("q1 * e0 / q0").alias("_mix"), total("(v1 - q1 * v0 / q0) * e0 / v0").alias("price_eur"),
        total("e1 - v1 * e0 / v0").alias("fx_eur"), total("e1", ~matched).alias("new_eur"), total("-e0", ~matched).alias("lost_eur"))
    scaled = F.coalesce(F.try_divide(F.col("_e0") * F.col("_q1"), F.col("_q0")), F.lit(0.0))
    # Years are compared only if both have sales; there are as many rows here as years.
    years = items.select("year").distinct()
    known = years.join(years.select((F.col("year") + 1).alias("year")), "year", "left_semi")
    effects = sums.withColumn("volume_eur", scaled - F.col("_e0")).withColumn("mix_eur", F.col("_mix") - scaled)
    return effects.join(known, "year", "left_semi").select("year", "category", *[
        F.round(f"{c}_eur", 2).cast(MONEY_SUM).alias(f"{c}_eur")
        for c in ("previous", "revenue", "volume", "mix", "price", "fx", "new", "lost")])
