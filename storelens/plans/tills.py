"""Till operations: how busy the tills are, and how each cashier's receipts end.

A cashier who voids or parks (suspends) far more receipts than the rest of
the store in the same month is worth a look. The rates are compared within
a store and month, because void habits differ between store formats and
seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.columns import month_start, ratio
from storelens.operators.dedupe import distinct_by
from storelens.operators.intervals import HOUR, hour_start, levels, micros, split_at_hours
from storelens.sources.loaders import load_receipts_from
from storelens.sources.raw import Tables


def cashier_void_rates(spark: SparkSession, root: str) -> DataFrame:
    """Voided and suspended receipts per store, cashier and month, against the store's rate.

    Uses the clean receipt headers (one row per receipt, known stores only)
    that carry a cashier code, i.e. till receipts. One row per store, month
    of ``opened_at`` and cashier: ``receipts``, ``voided`` and ``suspended``
    counts, ``void_rate`` = voided / receipts, ``store_void_rate`` = the same
    over all cashiers of the store and month, and ``void_rate_vs_store`` =
    void_rate / store_void_rate (null when the store voided nothing).

    The store totals are a window over the per-cashier rows of one store and
    month, so they never see individual receipts.
    """
    t = Tables(spark, root)
    r = load_receipts_from(t.receipts, t.stores).filter(F.col("cashier_code").isNotNull())
    per = r.groupBy("store_id", month_start("opened_at").alias("month"), "cashier_code").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("status") == "voided").alias("voided"),
        F.count_if(F.col("status") == "suspended").alias("suspended"))
    w = Window.partitionBy("store_id", "month")
    store_rate = ratio(F.sum("voided").over(w), F.sum("receipts").over(w))
    out = per.withColumn("void_rate", ratio("voided", "receipts")) \
        .withColumn("store_void_rate", store_rate)
    return out.select(
        "store_id", "month", "cashier_code", "receipts", "voided", "suspended", "void_rate",
        "store_void_rate", ratio("void_rate", "store_void_rate").alias("void_rate_vs_store"))


def till_utilisation_from(shifts: DataFrame, till_receipts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Open and busy seconds per store and clock hour, and the seconds in which no open till was free.

    A till is open during its shifts in a store and serves while one of its receipts is open; time that several
    shifts or receipts cover counts once. Periods without a later end are left out. ``all_busy_s`` are the
    seconds during which tills were open and each of them was serving, so that a further shopper had to queue.

    Periods are cut at whole hours before anything else, so every window holds one till's or one
    store's hour, however long the history is.
    """
    def period(start: str, end: str) -> list:
        return [micros(start).alias("start"), micros(end).alias("end")]

    opened = split_at_hours(distinct_by(shifts, ["shift_id"]).filter("signed_off_at > signed_on_at")
                            .select("store_id", "till_id", *period("signed_on_at", "signed_off_at")))
    serving = distinct_by(receipts.filter("closed_at > opened_at").select("receipt_id", "opened_at", "closed_at"), ["receipt_id"]) \
        .join(distinct_by(till_receipts, ["receipt_id"]), "receipt_id").select("till_id", *period("opened_at", "closed_at"))
    till = ["store_id", "till_id", "hour"]
    serving = split_at_hours(serving).join(opened.select(*till).distinct(), ["till_id", "hour"])
    both = opened.withColumn("open", F.lit(1)).withColumn("busy", F.lit(0)) \
        .unionByName(serving.withColumn("open", F.lit(0)).withColumn("busy", F.lit(1)))
    first = F.row_number().over(Window.partitionBy(*till).orderBy("start")) == 1
    tills = levels(both, till, ["open", "busy"]).filter("open > 0").select(
        "store_id", "hour", "start", "end", F.lit(1).alias("open"), (F.col("busy") > 0).cast("int").alias("busy"),
        first.cast("int").alias("tills"))

    def seconds(tills: str, when: str = "true"):
        return F.coalesce(F.sum(F.when(F.expr(when), F.expr(f"(end - start) * {tills}"))), F.lit(0)).cast("double") / (HOUR / 3600)

    per = levels(tills, ["store_id", "hour"], ["open", "busy"], ever=("tills",)).groupBy("store_id", "hour").agg(
        F.max("tills").alias("tills"), seconds("open").alias("open_s"), seconds("busy").alias("busy_s"),
        seconds("1", "open > 0 and busy = open").alias("all_busy_s"))
    return per.select("store_id", hour_start("hour").alias("hour_start"), "tills", "open_s", "busy_s",
                      ratio("busy_s", "open_s").alias("utilisation"), "all_busy_s")


def till_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """How busy each store's open tills are per hour, and how long all of them were busy."""
    t = Tables(spark, root)
    return till_utilisation_from(t.till_shifts, t.till_receipts, t.receipts)
