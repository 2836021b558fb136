"""Data-quality monitoring: profiles, rule violations, repeats, lags, imputation, outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.sessions import seconds_between
from storelens.operators.stats import exact_median
from storelens.plans.facts import sales_rows
from storelens.sources.loaders import load_receipts_from
from storelens.sources.raw import Tables
from storelens.sources.schemas import RAW_SCHEMAS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_ORDERABLE = _NUMERIC + (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType,
                         T.BooleanType)


# ------------------------------------------------------------------ profile
def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Min/max value as text: plain decimals, ISO dates and times, true/false."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        return F.when(c.isNull(), None).when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _distinct_key(c: Column, dtype: T.DataType) -> Column:
    """A text form of a value that two values share exactly when they are equal."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # -0.0 equals 0.0, and NaN equals NaN, as in Spark's own distinct.
        return F.when(c == 0, F.lit("0")).when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: rows, nulls, distinct values, range, mean and spread.

    Two passes over the table. The first computes every count, range and
    moment in one aggregation. The second unpivots the rows into (column,
    value) pairs and counts distinct pairs per column: map-side partial
    aggregation drops repeats before the shuffle, so its size is bounded by
    the number of distinct values, and a hot value costs nothing extra.
    (Several exact distinct counts in one aggregation would instead copy every
    row once per column.)
    """
    aggs, specs = [F.count(F.lit(1)).alias("_rows")], []
    pairs = []
    for i, field in enumerate(df.schema.fields):
        c, dt = F.col(f"`{field.name}`"), field.dataType
        aggs.append(F.count(c).alias(f"_n{i}"))
        orderable = isinstance(dt, _ORDERABLE)
        numeric = isinstance(dt, _NUMERIC)
        if orderable:
            aggs += [_as_text(F.min(c), dt).alias(f"_lo{i}"), _as_text(F.max(c), dt).alias(f"_hi{i}")]
        if numeric:
            aggs += [F.avg(c.cast("double")).alias(f"_m{i}"),
                     F.stddev_samp(c.cast("double")).alias(f"_s{i}")]
        specs.append(F.struct(
            F.lit(i).alias("_i"),
            F.lit(field.name).alias("column_name"), F.lit(dt.simpleString()).alias("data_type"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
            (F.col(f"_lo{i}") if orderable else F.lit(None).cast("string")).alias("min_value"),
            (F.col(f"_hi{i}") if orderable else F.lit(None).cast("string")).alias("max_value"),
            (F.col(f"_m{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"_s{i}") if numeric else F.lit(None).cast("double")).alias("stddev")))
        pairs.append(F.struct(F.lit(i).alias("_i"), _distinct_key(c, dt).alias("_v")))
    stats = df.agg(*aggs).select(F.col("_rows").alias("rows"), F.inline(F.array(*specs)))
    distinct = (df.select(F.inline(F.array(*pairs))).filter(F.col("_v").isNotNull())
                .distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values")))
    # One row per column on both sides: the join is between two tiny tables.
    out = stats.join(F.broadcast(distinct), "_i", "left")
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value", "mean", "stddev")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every raw table of the retail feeds."""
    t = Tables(spark, root)
    out = None
    for name in RAW_SCHEMAS:
        p = profile_table(getattr(t, name), name)
        out = p if out is None else out.unionByName(p)
    return out


# -------------------------------------------------------------- violations
RULES = ["receipts_unknown_store", "lines_orphan_receipt", "lines_null_product",
         "lines_unknown_product", "lines_zero_quantity", "lines_return_sign",
         "updates_unknown_member", "hits_clock_skew", "stock_negative", "feedback_score_range"]


def flagged_rows(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per raw table: the table with lookup flags joined on, and its rule predicates."""
    t = Tables(spark, root)
    stores = t.stores.select(F.col("store_id").alias("_sid")).distinct()
    receipts = t.receipts.join(stores, F.col("store_id") == F.col("_sid"), "left")
    heads = t.receipts.select(F.col("receipt_id").alias("_rid")).distinct()
    products = t.products.select(F.col("product_id").alias("_pid"))
    lines = t.receipt_lines.join(heads, F.col("receipt_id") == F.col("_rid"), "left") \
        .join(products, F.col("product_id") == F.col("_pid"), "left")
    members = t.members.select(F.col("member_id").alias("_mid"))
    updates = t.member_updates.join(members, F.col("member_id") == F.col("_mid"), "left")
    q, ret = F.col("quantity"), F.col("is_return")
    return {
        "receipts": (receipts, {"receipts_unknown_store": F.col("_sid").isNull()}),
        "receipt_lines": (lines, {
            "lines_orphan_receipt": F.col("_rid").isNull(),
            "lines_null_product": F.col("product_id").isNull(),
            "lines_unknown_product": F.col("product_id").isNotNull() & F.col("_pid").isNull(),
            "lines_zero_quantity": q == 0,
            "lines_return_sign": (ret & (q > 0)) | (~ret & (q < 0))}),
        "member_updates": (updates, {"updates_unknown_member": F.col("_mid").isNull()}),
        "site_hits": (t.site_hits, {"hits_clock_skew": F.col("received_at") < F.col("occurred_at")}),
        "stock_snapshots": (t.stock_snapshots, {"stock_negative": F.col("on_hand") < 0}),
        "feedback": (t.feedback, {"feedback_score_range": F.col("score").isNotNull()
                                  & ~F.col("score").between(0, 10)}),
    }


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking each data-quality rule, one row per rule (0 when clean).

    Each table is scanned once; all of its rules are counted in that pass.
    """
    out = None
    for table, (df, rules) in flagged_rows(spark, root).items():
        one = df.agg(F.count(F.lit(1)).alias("checked_rows"),
                     *[F.count_if(F.coalesce(p, F.lit(False))).alias(r) for r, p in rules.items()])
        part = one.select(F.lit(table).alias("table_name"), "checked_rows", F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).alias("violating_rows")) for r in rules])))
        out = part if out is None else out.unionByName(part)
    return out.select("rule", "table_name", "checked_rows", "violating_rows")


def write_quarantine(spark: SparkSession, root: str, out_root: str,
                     mode: str = "errorifexists") -> dict[str, str]:
    """Write the violating raw rows of each rule to ``out_root/<rule>``."""
    from storelens.sources.sinks import write_table

    paths = {}
    for table, (df, rules) in flagged_rows(spark, root).items():
        raw_cols = list(RAW_SCHEMAS[table].fieldNames())
        for rule, pred in rules.items():
            bad = df.filter(F.coalesce(pred, F.lit(False))).select(*raw_cols)
            paths[rule] = write_table(bad, f"{out_root.rstrip('/')}/{rule}", mode=mode)
    return paths


# ------------------------------------------------------------------ repeats
FEED_LOAD_TIME = {"receipts": "loaded_at", "receipt_lines": "loaded_at",
                  "site_hits": "received_at", "member_updates": "received_at"}


def repeat_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw, distinct and repeated rows per feed and load day (all columns compared, nulls equal)."""
    t = Tables(spark, root)
    out = None
    for table, load in FEED_LOAD_TIME.items():
        df = getattr(t, table)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per = copies.groupBy(F.to_date(load).alias("load_date")).agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        part = per.select(F.lit(table).alias("table_name"), "load_date", "rows", "distinct_rows",
                          (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
        out = part if out is None else out.unionByName(part)
    return out


FEED_EVENT_TIME = {"receipts": ("opened_at", "loaded_at"),
                   "receipt_lines": ("scanned_at", "loaded_at"),
                   "site_hits": ("occurred_at", "received_at"),
                   "member_updates": ("changed_at", "received_at")}


def load_lag_report(spark: SparkSession, root: str, late_seconds: int = 86_400) -> DataFrame:
    """Arrival delay per feed and event day: median, maximum, late and negative rows."""
    t = Tables(spark, root)
    out = None
    for table, (event, arrival) in FEED_EVENT_TIME.items():
        df = getattr(t, table).select(F.lit(table).alias("table_name"),
                                      F.to_date(event).alias("event_date"),
                                      seconds_between(event, arrival).alias("lag"))
        out = df if out is None else out.unionByName(df)
    per = out.groupBy("table_name", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.median("lag").alias("median_lag_s"),
        F.max("lag").cast("bigint").alias("max_lag_s"),
        F.count_if(F.col("lag") > late_seconds).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("negative_rows"))
    return per.withColumn("median_lag_s", F.col("median_lag_s").cast("double"))


# ------------------------------------------------------------ imputation
def impute_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing purchase costs with the exact median cost of the product's category."""
    p = Tables(spark, root).products.select("product_id", "category", "unit_cost")
    med = exact_median(p, ["category"], "unit_cost", "_median")
    med = med.select(F.col("category").alias("_cat"),
                     F.round(F.col("_median"), 2).cast("decimal(12,2)").alias("_median"))
    j = p.join(med, p["category"].eqNullSafe(med["_cat"]), "left")
    return j.select("product_id", "category",
                    F.coalesce("unit_cost", "_median").cast("decimal(12,2)").alias("unit_cost"),
                    (F.col("unit_cost").isNull() & F.col("_median").isNotNull()).alias("imputed"))


def quantity_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Lines whose quantity lies outside the category's interquartile fences.

    Exact percentiles per category keep a count per distinct quantity, which
    stays small because quantities repeat heavily.
    """
    rows = sales_rows(spark, root, eur=False).filter(
        F.col("category").isNotNull() & ~F.col("is_return"))
    fences = rows.groupBy("category").agg(
        F.percentile(F.col("quantity").cast("double"), [0.25, 0.75]).alias("_q")) \
        .select("category", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    fences = fences.withColumn("lower_bound", F.col("q1") - k * (F.col("q3") - F.col("q1"))) \
                   .withColumn("upper_bound", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    j = rows.join(fences, "category")
    q = F.col("quantity").cast("double")
    return j.filter((q < F.col("lower_bound")) | (q > F.col("upper_bound"))).select(
        "receipt_id", "line_no", "category", "quantity", "q1", "q3", "lower_bound",
        "upper_bound")


# --------------------------------------------------------------- sampling
def receipt_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                         seed: int = 42) -> DataFrame:
    """Stratified Bernoulli sample of completed receipts, the same for the same seed.

    Each receipt is drawn independently from a hash of its id and the seed,
    so the sample does not depend on partitioning, task retries or the order
    of the input; drawing per receipt samples every store at the same rate.
    """
    t = Tables(spark, root)
    r = load_receipts_from(t.receipts, t.stores).filter(F.col("status") == "completed")
    u = F.pmod(F.xxhash64(F.col("receipt_id"), F.lit(seed)), F.lit(1 << 53)).cast("double") \
        / float(1 << 53)
    return r.filter(u < fraction).select("receipt_id", "store_id", "opened_at")
