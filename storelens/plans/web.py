"""Web-shop analytics: sessions, funnels, attribution, search and identities."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import MONEY, UNITS_SUM, month_start, ratio, week_start
from storelens.operators.aggregates import top_n
from storelens.operators.graph import bipartite_components
from storelens.operators.sessions import (first_value, last_non_null, seconds_between,
                                          session_numbers)
from storelens.plans.facts import receipt_totals, sales_rows
from storelens.sources.loaders import load_site_hits_from
from storelens.sources.raw import Tables

SESSION_COLUMNS = ["visitor_id", "session_no", "started_at", "ended_at", "hits", "landing_page",
                   "source", "device", "member_id", "converted"]


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return load_site_hits_from(Tables(spark, root).site_hits)


def sessions_from_hits(hits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of cleaned hits, with extra flags ``has_cart`` and ``has_checkout``."""
    numbered = session_numbers(hits, "visitor_id", "occurred_at", "hit_id", gap_minutes)
    order = F.struct("occurred_at", "hit_id")
    page = F.col("page_type")
    return numbered.groupBy("visitor_id", "session_no").agg(
        F.min("occurred_at").alias("started_at"), F.max("occurred_at").alias("ended_at"),
        F.count(F.lit(1)).alias("hits"),
        first_value("page_type", order).alias("landing_page"),
        first_value("source", order).alias("source"),
        first_value("device", order).alias("device"),
        last_non_null("member_id", order).alias("member_id"),
        F.bool_or(page == "confirmation").alias("converted"),
        F.bool_or(page.isin("cart", "checkout")).alias("has_cart"),
        F.bool_or(page == "checkout").alias("has_checkout"))


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visitor sessions split by more than 30 minutes of inactivity."""
    return sessions_from_hits(_hits(spark, root)).select(*SESSION_COLUMNS)


def bounce_rate_by_landing(spark: SparkSession, root: str) -> DataFrame:
    """Single-page session share and mean duration per landing page type and device."""
    s = sessions_from_hits(_hits(spark, root))
    per = s.groupBy("landing_page", "device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hits") == 1).alias("bounces"),
        F.avg(seconds_between("started_at", "ended_at")).alias("avg_duration_s"))
    return per.select("landing_page", "device", "sessions", "bounces",
                      ratio("bounces", "sessions").alias("bounce_rate"), "avg_duration_s")


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sessions that reached cart or checkout but did not convert."""
    s = sessions_from_hits(_hits(spark, root))
    abandoned = F.col("has_cart") & ~F.col("converted")
    per = s.groupBy(week_start("started_at").alias("week_start"), "device").agg(
        F.count_if("has_cart").alias("cart_sessions"),
        F.count_if(abandoned).alias("abandoned"),
        F.count_if(abandoned & F.col("has_checkout")).alias("abandoned_at_checkout"))
    return per.select("week_start", "device", "cart_sessions", "abandoned",
                      ratio("abandoned", "cart_sessions").alias("abandonment_rate"),
                      "abandoned_at_checkout")


def traffic_by_source_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sessions, visitors and conversion per traffic source."""
    s = sessions_from_hits(_hits(spark, root))
    per = s.groupBy(week_start("started_at").alias("week_start"),
                    F.coalesce(F.col("source"), F.lit("direct")).alias("source")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if("converted").alias("converted_sessions"),
        F.avg(F.col("hits").cast("double")).alias("avg_hits"))
    return per.select("week_start", "source", "sessions", "visitors", "converted_sessions",
                      ratio("converted_sessions", "sessions").alias("conversion_rate"),
                      "avg_hits")


# ------------------------------------------------------------------ funnel
FUNNEL_STEPS = ["product", "cart", "checkout", "confirmation"]


def checkout_funnel(spark: SparkSession, root: str, within_days: int = 7) -> DataFrame:
    """Visitors reaching product, cart, checkout and confirmation in order within seven days.

    One join and one ``min`` per step: each step joins the hits of its page
    type to the visitors who reached the step before and keeps the earliest
    qualifying time.
    """
    hits = _hits(spark, root).filter(F.col("page_type").isin(FUNNEL_STEPS)) \
        .select("visitor_id", "page_type", F.col("occurred_at").alias("t"))
    reached = hits.filter(F.col("page_type") == FUNNEL_STEPS[0]).groupBy("visitor_id") \
        .agg(F.min("t").alias("start")).withColumn("prev", F.col("start"))
    counts = [reached.select(F.lit(1).alias("step"), "visitor_id")]
    for i, page in enumerate(FUNNEL_STEPS[1:], start=2):
        cand = hits.filter(F.col("page_type") == page).join(reached, "visitor_id")
        cand = cand.filter((F.col("t") > F.col("prev"))
                           & (F.col("t") <= F.col("start") + F.expr(f"INTERVAL {within_days} DAYS")))
        reached = cand.groupBy("visitor_id", "start").agg(F.min("t").alias("prev"))
        counts.append(reached.select(F.lit(i).alias("step"), "visitor_id"))
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    per = allc.groupBy("step").agg(F.count(F.lit(1)).alias("visitors"))
    steps = spark.createDataFrame([(i + 1, p) for i, p in enumerate(FUNNEL_STEPS)],
                                  "step int, page_type string")
    j = steps.join(per, "step", "left").withColumn(
        "visitors", F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint"))
    w = Window.orderBy("step")
    first = F.first("visitors").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("visitors").over(w)
    return j.select("step", "page_type", "visitors",
                    ratio(F.col("visitors"), first).alias("share_of_start"),
                    F.when(F.col("step") == 1, F.lit(1.0))
                     .otherwise(ratio(F.col("visitors"), prev)).alias("share_of_previous"))


# ------------------------------------------------------------- attribution
def last_touch_attribution(spark: SparkSession, root: str, lookback_days: int = 30) -> DataFrame:
    """Online revenue per month attributed to the last marketing source before the order.

    Source hits and confirmations of a visitor are merged into one time line;
    for each confirmation the last preceding source is carried forward with
    ``last(..., ignorenulls)``, so no hit-confirmation pairs are formed.
    """
    hits = _hits(spark, root)
    rows = sales_rows(spark, root, products=False).filter(F.col("channel") == "online")
    orders = receipt_totals(rows, "sale_date")
    conf = hits.filter((F.col("page_type") == "confirmation") & F.col("receipt_id").isNotNull()) \
        .groupBy("receipt_id").agg(F.min_by(F.struct("visitor_id", "occurred_at", "hit_id"),
                                            F.struct("occurred_at", "hit_id")).alias("c")) \
        .select("receipt_id", F.col("c.visitor_id").alias("visitor_id"),
                F.col("c.occurred_at").alias("t"), F.col("c.hit_id").alias("hit_id"))
    conf = conf.join(orders.select("receipt_id"), "receipt_id", "left_semi")
    touches = hits.filter(F.col("source").isNotNull()).select(
        "visitor_id", F.col("occurred_at").alias("t"), "hit_id", F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("receipt_id"), "source")
    marks = conf.select("visitor_id", "t", "hit_id", F.lit(1).alias("_kind"), "receipt_id",
                        F.lit(None).cast("string").alias("source"))
    line = touches.unionByName(marks)
    w = Window.partitionBy("visitor_id").orderBy("t", "_kind", "hit_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    last_src = F.last(F.when(F.col("_kind") == 0, F.struct("t", "source")), ignorenulls=True).over(w)
    found = line.withColumn("_last", last_src).filter(F.col("_kind") == 1).select(
        "receipt_id",
        F.when(F.col("_last.t") >= F.col("t") - F.expr(f"INTERVAL {lookback_days} DAYS"),
               F.col("_last.source")).otherwise(F.lit("direct")).alias("src"))
    j = orders.join(found, "receipt_id", "left")
    src = F.coalesce(F.col("src"), F.lit("unattributed"))
    return j.groupBy(month_start("sale_date").alias("month_start"), src.alias("source")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("eur_value").cast(MONEY).alias("revenue_eur"))


# ------------------------------------------------------------------ search
def top_search_terms(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most frequent normalised search terms of each month."""
    s = _hits(spark, root).filter((F.col("page_type") == "search") & F.col("search_term").isNotNull())
    per = s.groupBy(month_start("occurred_at").alias("month_start"), "search_term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("visitor_id").alias("visitors"))
    return top_n(per, ["month_start"], [F.col("searches").desc(), F.col("search_term").asc()],
                 n).select("month_start", "rank", "search_term", "searches", "visitors")


def search_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per search term: sessions that searched it, then viewed a product, then confirmed an order.

    One window per session tells each hit which product hit comes next; an order follows if the session's last
    confirmation comes after that one. So all terms of a session are followed at once.
    """
    hits = session_numbers(_hits(spark, root), "visitor_id", "occurred_at", "hit_id")
    session = Window.partitionBy("visitor_id", "session_no")
    order = session.orderBy("occurred_at", "hit_id")
    page = F.col("page_type")
    seen = hits.withColumn("_no", F.row_number().over(order)) \
        .withColumn("_product", F.min(F.when(page == "product", F.col("_no"))).over(order.rowsBetween(1, Window.unboundedFollowing))) \
        .withColumn("_ordered", F.max(F.when(page == "confirmation", F.col("_no"))).over(session))
    searches = seen.filter((page == "search") & F.col("search_term").isNotNull())
    per_session = searches.groupBy("visitor_id", "session_no", "search_term").agg(
        F.count(F.lit(1)).alias("searches"), F.min_by("_product", "_no").alias("_product"), F.first("_ordered").alias("_ordered"))
    return per_session.groupBy("search_term").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("sessions"), F.count("_product").alias("viewed"),
        F.count_if(F.col("_ordered") > F.col("_product")).alias("ordered")) \
        .withColumn("view_rate", ratio("viewed", "sessions")).withColumn("order_rate", ratio("ordered", "sessions"))


def frequent_search_terms_approx(spark: SparkSession, root: str, support: float = 0.005,
                                 error: float = 0.001, tracked: int = 1 << 16) -> DataFrame:
    """Heavy-hitter search terms from one mergeable summary of bounded size, in one pass.

    The summary follows ``tracked`` terms, which keeps each estimate within 3.5 / ``tracked`` of all searches. Terms whose
    estimate reaches ``support - error`` of all searches are reported: every term above ``support``, and
    none below half of it.
    """
    searches = _hits(spark, root).filter((F.col("page_type") == "search") & F.col("search_term").isNotNull())
    found = searches.agg(F.count(F.lit(1)).alias("n"),
                         F.expr(f"approx_top_k(search_term, {math.ceil(1 / (support - error))}, {tracked})").alias("terms"))
    return found.select("n", F.inline("terms").alias("search_term", "searches_approx")) \
        .filter(F.col("searches_approx") >= F.col("n") * F.lit(support - error)).select("search_term", "searches_approx")


def distinct_visitors_approx(spark: SparkSession, root: str, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct visitors per day and device from theta sketches.

    A theta sketch with 2^14 entries is exact up to that many distinct
    visitors and has a relative standard error below 1% beyond; sketches are
    merged map-side, so memory per group stays bounded and repeated hits do
    not count twice.
    """
    h = Tables(spark, root).site_hits
    per = h.groupBy(F.to_date("occurred_at").alias("event_date"), "device").agg(
        F.count_distinct("hit_id").alias("hits"),
        F.theta_sketch_agg("visitor_id", lg_entries).alias("_sk"))
    return per.select("event_date", "device", "hits",
                      F.round(F.theta_sketch_estimate("_sk")).cast("bigint").alias("visitors_approx"))


# --------------------------------------------------------------- products
def product_view_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per product: web views, viewers, cart adds, online units and their rates."""
    hits = _hits(spark, root).filter(F.col("product_id").isNotNull())
    web = hits.groupBy("product_id").agg(
        F.count_if(F.col("page_type") == "product").alias("views"),
        F.count_distinct(F.when(F.col("page_type") == "product", F.col("visitor_id"))).alias("viewers"),
        F.count_if(F.col("page_type") == "cart").alias("cart_adds"))
    units = sales_rows(spark, root, products=False, eur=False) \
        .filter((F.col("channel") == "online") & F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.sum("quantity").alias("units_online"))
    j = web.join(units, "product_id", "full")
    z = F.lit(0)
    out = j.select("product_id",
                   F.coalesce("views", z).cast("bigint").alias("views"),
                   F.coalesce("viewers", z).cast("bigint").alias("viewers"),
                   F.coalesce("cart_adds", z).cast("bigint").alias("cart_adds"),
                   F.coalesce("units_online", z).cast(UNITS_SUM).alias("units_online"))
    out = out.filter((F.col("views") > 0) | (F.col("cart_adds") > 0) | (F.col("units_online") != 0))
    return out.withColumn("view_to_cart", ratio("cart_adds", "views")) \
              .withColumn("units_per_view", ratio("units_online", "views"))


# --------------------------------------------------------------- identity
def visitor_identity_graph(spark: SparkSession, root: str) -> DataFrame:
    """Connected identities of cookies and loyalty members seen together on hits."""
    h = Tables(spark, root).site_hits
    edges = h.filter(F.col("member_id").isNotNull()).select("visitor_id", "member_id")
    v_lab, m_lab = bipartite_components(edges, "visitor_id", "member_id")
    sizes_v = v_lab.groupBy("label").agg(F.count(F.lit(1)).alias("component_visitors"))
    sizes_m = m_lab.groupBy("label").agg(F.count(F.lit(1)).alias("component_members"))
    known = v_lab.join(sizes_v, "label").join(sizes_m, "label")
    # Visitors who never logged in have no label, so they are joined by their own id.
    j = h.select("visitor_id").distinct().join(known, "visitor_id", "left")
    return j.select("visitor_id", F.col("label").alias("identity_member_id"),
                    F.coalesce("component_visitors", F.lit(1)).cast("bigint")
                     .alias("component_visitors"),
                    F.coalesce("component_members", F.lit(0)).cast("bigint")
                     .alias("component_members"))
