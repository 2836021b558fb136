"""Loyalty members: change feed, history, identities and customer analytics.

The change feed is folded with aggregates rather than row-by-row replays:
the value of a field after all changes is the value of the last change (by
``changed_at``, then ``change_id``) that set it, i.e. ``max_by`` over the
changes that carry it. That is one hash aggregation per member with
map-side combining, whatever the number of changes a member has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import (MONEY, MONEY_SUM, UNITS_SUM, month_start, months_between_starts, ratio,
                                         sum_money)
from storelens.functions.text import name_key
from storelens.operators.dedupe import distinct_by
from storelens.operators.joins import asof_by_time
from storelens.operators.stats import exact_quantiles
from storelens.session import checkpoint_dir
from storelens.plans.facts import receipt_totals, sales_rows
from storelens.sources.loaders import latest_lines, strip_edges
from storelens.sources.raw import Tables

TRACKED = ["tier", "home_store_id", "marketing_opt_in"]
MEMBER_COLUMNS = ["member_id", "card_no", "display_name", "email", "birth_date",
                  "home_store_id", "joined_at", "tier", "marketing_opt_in", "erased",
                  "last_changed_at"]


def _order() -> Column:
    return F.struct("changed_at", "change_id")


def applicable_changes(updates: DataFrame, members: DataFrame) -> DataFrame:
    """Changes of existing members, once per change_id, with the tier normalised."""
    known = members.select("member_id")
    ch = distinct_by(updates, ["change_id"]).join(known, "member_id", "left_semi")
    return ch.withColumn("tier", F.lower(strip_edges("tier"))) \
             .withColumn("is_erase", F.col("op") == "erase") \
             .withColumn("is_update", F.col("op") == "update")


def unknown_member_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes naming members that do not exist; they are ignored by the merge."""
    t = Tables(spark, root)
    return distinct_by(t.member_updates, ["change_id"]).join(
        t.members.select("member_id"), "member_id", "left_anti")


def _last_set(field: str, when: Column | None = None) -> Column:
    cond = F.col(field).isNotNull() & F.col("is_update")
    if when is not None:
        cond = cond & when
    return F.max_by(F.col(field), F.when(cond, _order()))


def fold_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Member table after applying every change; erased members lose personal data."""
    folded = changes.groupBy("member_id").agg(
        *[_last_set(f).alias(f"_u_{f}") for f in ["tier", "email", "home_store_id",
                                                   "marketing_opt_in"]],
        F.bool_or("is_erase").alias("_erased"),
        F.max("changed_at").alias("_last"))
    m = members.join(folded, "member_id", "left")
    erased = F.coalesce(F.col("_erased"), F.lit(False))

    def personal(c: str) -> Column:
        return F.when(erased, F.lit(None)).otherwise(F.col(c))

    return m.select(
        "member_id", personal("card_no").alias("card_no"),
        personal("display_name").alias("display_name"),
        F.when(erased, F.lit(None)).otherwise(F.coalesce("_u_email", "email")).alias("email"),
        personal("birth_date").cast("date").alias("birth_date"),
        F.coalesce("_u_home_store_id", "home_store_id").alias("home_store_id"),
        "joined_at",
        F.coalesce("_u_tier", "tier").alias("tier"),
        F.coalesce("_u_marketing_opt_in", "marketing_opt_in").alias("marketing_opt_in"),
        erased.alias("erased"),
        F.coalesce("_last", "joined_at").alias("last_changed_at"))


def member_current_from(members: DataFrame, updates: DataFrame) -> DataFrame:
    return fold_changes(members, applicable_changes(updates, members))


def member_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every member after the change feed, in event order."""
    t = Tables(spark, root)
    return member_current_from(t.members, t.member_updates)


def write_member_table(spark: SparkSession, root: str, out: str,
                       mode: str = "errorifexists") -> str:
    from storelens.sources.sinks import write_table
    return write_table(member_current_upsert(spark, root), out, mode=mode)


# ------------------------------------------------------------------ history
def member_history_from(members: DataFrame, updates: DataFrame) -> DataFrame:
    ch = applicable_changes(updates, members)
    w = Window.partitionBy("member_id").orderBy("changed_at", "change_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # Changes after the first erase do not create history.
    ch = ch.withColumn("_after_erase", F.coalesce(
        F.max(F.col("is_erase").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)) == 1).filter(~F.col("_after_erase"))
    base = members.select("member_id", "joined_at", *[F.col(f).alias(f"_m_{f}") for f in TRACKED])
    ch = ch.join(base, "member_id")
    for f in TRACKED:
        ch = ch.withColumn(f"_s_{f}", F.coalesce(
            F.last(F.when(F.col("is_update"), F.col(f)), ignorenulls=True).over(upto),
            F.col(f"_m_{f}")))
    for f in TRACKED:
        ch = ch.withColumn(f"_p_{f}", F.coalesce(F.lag(f"_s_{f}").over(w), F.col(f"_m_{f}")))
    same = None
    for f in TRACKED:
        c = F.col(f"_s_{f}").eqNullSafe(F.col(f"_p_{f}"))
        same = c if same is None else same & c
    starts = ch.filter(F.col("is_update") & ~same).select(
        "member_id", F.lit(1).alias("_k"), F.col("changed_at").alias("valid_from"),
        "change_id", *[F.col(f"_s_{f}").alias(f) for f in TRACKED])
    first = members.select("member_id", F.lit(0).alias("_k"), F.col("joined_at").alias("valid_from"),
                           F.lit(None).cast("bigint").alias("change_id"), *TRACKED)
    erase_at = ch.filter("is_erase").groupBy("member_id").agg(F.min("changed_at").alias("_erase"))
    v = first.unionByName(starts).join(erase_at, "member_id", "left")
    vw = Window.partitionBy("member_id").orderBy("_k", "valid_from", "change_id")
    nxt = F.lead("valid_from").over(vw)
    out = v.select("member_id", F.row_number().over(vw).cast("int").alias("version"), *TRACKED,
                   "valid_from", F.coalesce(nxt, F.col("_erase")).alias("valid_to"))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def member_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history: one version per period with unchanged tier, home store and opt-in."""
    t = Tables(spark, root)
    return member_history_from(t.members, t.member_updates)


def write_member_history(spark: SparkSession, root: str, out: str,
                         mode: str = "overwrite") -> str:
    """Rebuild the history table; a rerun over the same feed writes the same versions."""
    from storelens.sources.sinks import write_table
    return write_table(member_history_scd2(spark, root), out, mode=mode)


def member_tier_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per loyalty tier, each sale under the tier that its member held when buying.

    Sales of shoppers without a card, and those before joining or after an erasure, have a null tier, so the
    tiers of a month add up to its revenue. Receipts are summed up before their tier is looked up.
    """
    t = Tables(spark, root)
    receipts = sales_rows(spark, root, products=False).groupBy("receipt_id", "member_id", "opened_at", "sale_date") \
        .agg(F.sum("eur_value").alias("eur"), F.sum("quantity").alias("units"))
    tiers = member_history_from(t.members, t.member_updates) \
        .select("member_id", F.lower(strip_edges("tier")).alias("tier"), "valid_from", "valid_to")
    held = asof_by_time(receipts, tiers, "member_id", "opened_at", "valid_from", "valid_to", ["tier"])
    return held.groupBy(month_start("sale_date").alias("month_start"), "tier").agg(
        F.coalesce(sum_money("eur"), F.lit(0).cast(MONEY_SUM)).alias("revenue_eur"), F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("member_id").alias("members"), F.sum("units").cast(UNITS_SUM).alias("units"))


# ---------------------------------------------------------------- identity
def member_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Map every member to one person: equal e-mail and equal normalised name."""
    m = Tables(spark, root).members.select(
        "member_id", F.lower(strip_edges("email")).alias("_email"),
        name_key("display_name").alias("_name"))
    alone = m.filter(F.col("_email").isNull()).select(
        "member_id", F.col("member_id").alias("person_id"), F.lit(1).alias("registrations"))
    keyed = m.filter(F.col("_email").isNotNull())
    persons = keyed.groupBy("_email", "_name").agg(
        F.min("member_id").alias("person_id"), F.count(F.lit(1)).cast("int").alias("registrations"))
    linked = keyed.join(persons, ["_email", "_name"]).select("member_id", "person_id",
                                                             "registrations")
    return alone.unionByName(linked).withColumn("is_primary",
                                                F.col("member_id") == F.col("person_id"))


# --------------------------------------------------------------- analytics
def _member_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_rows(spark, root, products=False).filter(F.col("member_id").isNotNull())


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """First and last purchase, receipts, net spend and average basket per member."""
    t = Tables(spark, root)
    per_receipt = receipt_totals(_member_sales(spark, root), "member_id", "sale_date")
    per = per_receipt.groupBy("member_id").agg(
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("receipts"), F.sum("eur_value").alias("_net"))
    m = t.members.select("member_id", "joined_at").join(per, "member_id", "left")
    receipts = F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint")
    net = F.coalesce(F.col("_net"), F.lit(0)).cast(MONEY)
    return m.select(
        "member_id", "joined_at", "first_sale_date", "last_sale_date",
        receipts.alias("receipts"), net.alias("net_eur"),
        F.when(receipts > 0, F.round(net / receipts, 2)).cast(MONEY).alias("avg_basket_eur"),
        F.datediff("last_sale_date", F.to_date("joined_at")).cast("int").alias("tenure_days"))


def rfm_scores(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary quintile scores of members as of a date."""
    rows = _member_sales(spark, root).filter(F.col("sale_date") < F.lit(as_of))
    per_receipt = receipt_totals(rows, "member_id", "sale_date")
    per = per_receipt.groupBy("member_id").agg(
        F.max("sale_date").alias("last_sale_date"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("eur_value"), F.lit(0)).cast(MONEY).alias("monetary_eur"))
    per = per.withColumn("recency_days", F.datediff(F.lit(as_of), "last_sale_date").cast("int"))
    # One row per member, read by the three cut-point subqueries and the final
    # scoring: write it once to the shared checkpoint folder instead of
    # recomputing the sales join four times.
    checkpoint_dir(spark)
    per = per.checkpoint()
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = {c: exact_quantiles(per, c, probs) for c in ["recency_days", "frequency", "monetary_eur"]}

    def below(c: str) -> Column:
        v = F.col(c).cast("double")
        return sum((F.when(v > cuts[c][i], 1).otherwise(0) for i in range(len(probs))), F.lit(0))

    r = (F.lit(5) - below("recency_days")).cast("int")
    f = (F.lit(1) + below("frequency")).cast("int")
    m = (F.lit(1) + below("monetary_eur")).cast("int")
    out = per.select("member_id", "last_sale_date", "recency_days", "frequency", "monetary_eur",
                     r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    return out.withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"),
                                               F.col("f_score").cast("string"),
                                               F.col("m_score").cast("string")))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase cohort active in each later month."""
    active = _member_sales(spark, root).select(
        "member_id", month_start("sale_date").alias("month")).distinct()
    cohort = active.groupBy("member_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.join(cohort, "member_id").groupBy(
        "cohort_month", months_between_starts("month", "cohort_month").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_members"))
    last = active.agg(F.max("month")).scalar()
    grid = sizes.select("cohort_month", "cohort_size", F.explode(
        F.sequence(F.lit(0), months_between_starts(last, F.col("cohort_month")))
    ).alias("months_since"))
    out = grid.join(counts, ["cohort_month", "months_since"], "left")
    active_members = F.coalesce(F.col("active_members"), F.lit(0)).cast("bigint")
    return out.select("cohort_month", F.col("months_since").cast("int"), "cohort_size",
                      active_members.alias("active_members"),
                      ratio(active_members, F.col("cohort_size")).alias("retention"))


def purchase_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in days between each member's consecutive shopping days."""
    days = _member_sales(spark, root).select("member_id", "sale_date").distinct()
    w = Window.partitionBy("member_id").orderBy("sale_date")
    gaps = days.withColumn("gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    per = gaps.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("shopping_days"),
        F.count("gap").alias("gaps"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.max_by("gap", "sale_date").cast("int").alias("last_gap_days"))
    return per.filter(F.col("shopping_days") >= 2).select(
        "member_id", "shopping_days", "gaps", F.col("mean_gap_days").cast("double"),
        F.col("median_gap_days").cast("double"), "max_gap_days", "last_gap_days")


def _start_of(year: int) -> Column:
    """January 1 at midnight, as wall-clock time in any time zone."""
    return F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")


def tier_migration_matrix(spark: SparkSession, root: str,
                          years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    """Members moving between tiers from the start to the end of each year."""
    t = Tables(spark, root)
    ch = applicable_changes(t.member_updates, t.members)
    bounds = sorted({*years, *(y + 1 for y in years)})
    at = ch.groupBy("member_id").agg(*[
        _last_set("tier", F.col("changed_at") < _start_of(y)).alias(f"_t{y}") for y in bounds])
    m = t.members.select("member_id", "joined_at", "tier").join(at, "member_id", "left")

    def tier_at(year: int) -> Column:
        return F.coalesce(F.col(f"_t{year}"), F.col("tier"))

    per_year = [
        m.filter(F.col("joined_at") < _start_of(y + 1)).select(
            F.lit(y).alias("year"),
            F.when(F.col("joined_at") >= _start_of(y), F.lit("new"))
             .otherwise(tier_at(y)).alias("from_tier"),
            tier_at(y + 1).alias("to_tier"))
        for y in years]
    allyears = per_year[0]
    for p in per_year[1:]:
        allyears = allyears.unionByName(p)
    return allyears.groupBy("year", "from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("members")).withColumn("year", F.col("year").cast("int"))


def active_members_rolling(spark: SparkSession, root: str,
                           windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct members active in the 1, 7 and 28 days ending on each date.

    Each member's shopping days are merged into coverage runs per window
    length (a day covers the next ``k`` dates); a run adds +1 on its first
    date and -1 after its last, and a running sum over the calendar gives the
    distinct count. No member-date pairs are expanded.
    """
    days = _member_sales(spark, root).select("member_id", "sale_date").distinct()
    w = Window.partitionBy("member_id").orderBy("sale_date")
    prev, nxt = F.lag("sale_date").over(w), F.lead("sale_date").over(w)
    marked = days.select("member_id", "sale_date", prev.alias("_prev"), nxt.alias("_next"))
    deltas = []
    for k in windows:
        start = F.col("_prev").isNull() | (F.datediff("sale_date", "_prev") >= k)
        end = F.col("_next").isNull() | (F.datediff("_next", "sale_date") >= k)
        deltas.append(marked.filter(start).select(F.col("sale_date").alias("d"), F.lit(k).alias("k"),
                                                  F.lit(1).alias("delta")))
        deltas.append(marked.filter(end).select(F.date_add("sale_date", k).alias("d"),
                                                F.lit(k).alias("k"), F.lit(-1).alias("delta")))
    alld = deltas[0]
    for d in deltas[1:]:
        alld = alld.unionByName(d)
    per_day = alld.groupBy("d").pivot("k", list(windows)).agg(F.sum("delta"))
    span = days.agg(F.min("sale_date").alias("a"), F.max("sale_date").alias("b"))
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("activity_date"))
    j = calendar.join(per_day, calendar["activity_date"] == per_day["d"], "left")
    # The calendar has one row per day, so this window is bounded by the period length.
    run = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("activity_date", *[
        F.sum(F.coalesce(F.col(str(k)), F.lit(0))).over(run).cast("bigint").alias(f"active_{k}d")
        for k in windows])


def home_store_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Share of each member's receipts at their current home store, and their top store."""
    t = Tables(spark, root)
    home = member_current_from(t.members, t.member_updates) \
        .filter(F.col("home_store_id").isNotNull()).select("member_id", "home_store_id")
    per_receipt = receipt_totals(_member_sales(spark, root), "member_id", "store_id")
    per_store = per_receipt.groupBy("member_id", "store_id").agg(F.count(F.lit(1)).alias("n"))
    per = per_store.join(home, "member_id").groupBy("member_id", "home_store_id").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.coalesce(F.sum(F.when(F.col("store_id") == F.col("home_store_id"), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("home_receipts"),
        F.max_by("store_id", F.struct(F.col("n"), -F.col("store_id"))).alias("top_store_id"))
    return per.select("member_id", "home_store_id", "receipts", "home_receipts",
                      ratio("home_receipts", "receipts").alias("home_share"), "top_store_id")


def lapsed_members(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 1),
                   active_days: int = 90, lapsing_days: int = 180) -> DataFrame:
    """Active, lapsing or lapsed status of buying members, with contactability."""
    t = Tables(spark, root)
    rows = _member_sales(spark, root).filter(F.col("sale_date") < F.lit(as_of))
    last = rows.groupBy("member_id").agg(F.max("sale_date").alias("last_sale_date"))
    cur = member_current_from(t.members, t.member_updates).select(
        "member_id", (~F.col("erased") & F.col("email").isNotNull()
                      & F.coalesce(F.col("marketing_opt_in"), F.lit(False))).alias("contactable"))
    j = last.join(cur, "member_id", "inner")
    days = F.datediff(F.lit(as_of), "last_sale_date")
    status = F.when(days <= active_days, "active").when(days <= lapsing_days, "lapsing") \
              .otherwise("lapsed")
    return j.select("member_id", "last_sale_date", days.cast("int").alias("days_since"),
                    status.alias("status"), "contactable")


# ----------------------------------------------------------------- erasure
def _erased_members(t: Tables) -> DataFrame:
    ch = applicable_changes(t.member_updates, t.members)
    return ch.filter("is_erase").groupBy("member_id").agg(F.min("changed_at").alias("erased_at"))


def member_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erasure log: per erased member, how many records had their link or text removed."""
    t = Tables(spark, root)
    erased = _erased_members(t)
    ids = erased.select("member_id")

    def distinct_count(df: DataFrame, key: str, name: str, cond: Column | None = None) -> DataFrame:
        d = df.filter(F.col("member_id").isNotNull()).join(ids, "member_id", "left_semi")
        if cond is not None:
            d = d.filter(cond)
        return d.groupBy("member_id").agg(F.count_distinct(key).alias(name))

    out = erased
    for part in [distinct_count(t.receipts, "receipt_id", "receipts_unlinked"),
                 distinct_count(t.site_hits, "hit_id", "hits_unlinked"),
                 distinct_count(t.feedback, "response_id", "feedback_unlinked"),
                 distinct_count(t.feedback, "response_id", "comments_cleared",
                                F.col("comment").isNotNull())]:
        out = out.join(part, "member_id", "left")
    counts = ["receipts_unlinked", "hits_unlinked", "feedback_unlinked", "comments_cleared"]
    return out.select("member_id", "erased_at",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def apply_erasure(spark: SparkSession, root: str, out_root: str,
                  mode: str = "errorifexists") -> dict[str, str]:
    """Write rewritten copies of every table holding personal data, plus the erasure log.

    Member links are nulled in receipts, site hits and feedback; feedback
    comments of erased members are cleared; the member table loses names,
    card numbers, e-mail and birth dates. The change feed keeps its rows, so that the
    erasure itself stays on record, but loses the e-mail addresses.
    """
    from storelens.sources.sinks import write_table

    t = Tables(spark, root)
    ids = _erased_members(t).select(F.col("member_id").alias("_erased_id"))
    out: dict[str, str] = {}

    def cleared(df: DataFrame, clear: list[str]) -> DataFrame:
        j = df.join(ids, df["member_id"] == ids["_erased_id"], "left")
        hit = F.col("_erased_id").isNotNull()
        cols = []
        for c in df.columns:
            if c in clear:
                cols.append(F.when(hit, F.lit(None)).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        return j.select(*cols)

    for name, clear in [("receipts", ["member_id"]), ("site_hits", ["member_id"]),
                        ("feedback", ["member_id", "comment"]), ("member_updates", ["email"])]:
        out[name] = write_table(cleared(getattr(t, name), clear), f"{out_root}/{name}", mode=mode)
    out["members"] = write_table(member_current_upsert(spark, root), f"{out_root}/members", mode=mode)
    out["erasure_log"] = write_table(member_erasure(spark, root), f"{out_root}/erasure_log", mode=mode)
    return out


# ------------------------------------------------------------ data requests
def member_data_export(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per member with everything held about them; erased members have none.

    ``document`` has the fields ``member``, ``changes``, ``receipts`` (each with its ``lines``), ``hits`` and ``feedback``, with the
    columns of the source tables. Repeated deliveries appear once. All feeds meet in one grouping by member.
    """
    t = Tables(spark, root)
    lines = latest_lines(t.receipt_lines)
    lines = lines.groupBy("receipt_id").agg(F.collect_list(F.struct(*lines.columns)).alias("lines"))
    receipts = distinct_by(t.receipts.filter("member_id is not null"), ["receipt_id"]).join(lines, "receipt_id", "left") \
        .withColumn("lines", F.coalesce("lines", F.array()))
    feeds = {"changes": distinct_by(t.member_updates, ["change_id"]), "receipts": receipts,
             "hits": distinct_by(t.site_hits, ["hit_id"]), "feedback": t.feedback}
    rows = None
    for name, feed in feeds.items():
        part = feed.filter("member_id is not null").select("member_id", F.struct(*feed.columns).alias(name))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    held = rows.groupBy("member_id").agg(*[F.collect_list(name).alias(name) for name in feeds])
    erased = t.member_updates.filter("op = 'erase'").select("member_id")
    members = t.members.select("member_id", F.struct(*t.members.columns).alias("member")).join(erased, "member_id", "left_anti")

    def number(items: Column, name: str) -> Column:
        return F.coalesce(F.size(items), F.lit(0)).cast("long").alias(name)

    full = members.join(held, "member_id", "left")
    sold = F.aggregate("receipts", F.lit(0), lambda n, r: n + F.size(r["lines"]))
    lists = [F.coalesce(F.col(name), F.array()).alias(name) for name in feeds]
    return full.select("member_id", "member", *lists).select(
        "member_id", number(F.col("changes"), "changes"), number(F.col("receipts"), "receipts"), sold.cast("long").alias("lines"),
        number(F.col("hits"), "hits"), number(F.col("feedback"), "answers"),
        F.to_json(F.struct("member", *feeds)).alias("document"))


def write_member_documents(documents: DataFrame, out: str, mode: str = "errorifexists") -> str:
    """Write the documents of :func:`member_data_export` as JSON files, one document a line."""
    documents.select("document").write.mode(mode).text(out)
    return out
