"""Streaming web sessions and abandoned-checkout alerts.

Hits arrive in ``received_at`` order, up to days late. Each micro-batch
stores its new hits (by visitor bucket) and re-derives the sessions or
alerts of the visitors it touched from all of their stored hits, so a late
hit that falls between or inside earlier sessions re-shapes them exactly as
a batch run over the whole history would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.plans.web import SESSION_COLUMNS, sessions_from_hits
from storelens.sources.loaders import load_site_hits_from
from storelens.sources.raw import table_path
from storelens.sources.schemas import SITE_HITS
from storelens.streaming.common import (job_folder, latest_batch_rows, read_batches,
                                        read_feed_stream, read_written, run_to_end, write_batch)

BUCKETS = 64


def _bucket(col: str = "visitor_id"):
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def _visitor_job(spark: SparkSession, source: str, out: str, checkpoint: str, derive,
                 available_now: bool, max_files_per_trigger: int | None, after=None):
    """Store new hits and rewrite ``derive(hits_of_touched_visitors)`` for the touched visitors.

    Repeated deliveries are dropped by comparing with the stored hits, however late
    they are. ``after(batch_id, clock)`` runs at the end of each batch; ``clock`` is the time
    up to which hits have been received.
    """
    stream = read_feed_stream(spark, source, SITE_HITS, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        hits = cached = load_site_hits_from(batch).withColumn("bucket", _bucket()).persist()
        buckets = [r[0] for r in hits.select("bucket").distinct().collect()]
        prior = read_batches(spark, f"{out}/hits", before=batch_id)
        if prior is not None:
            seen = prior.filter(F.col("bucket").isin(buckets)).select("hit_id")
            hits = hits.join(seen, "hit_id", "left_anti")
        write_batch(hits, f"{out}/hits", batch_id, ["bucket"])
        touched = hits.select("visitor_id", "bucket").distinct()
        stored = read_batches(spark, f"{out}/hits", before=batch_id + 1) \
            .filter(F.col("bucket").isin(buckets)).join(touched, ["visitor_id", "bucket"], "left_semi") \
            .drop("batch_id", "bucket")
        derived = derive(stored)
        # Visitors touched but left without rows still get a marker row, so the
        # reader knows their earlier rows are replaced.
        marker = touched.select("visitor_id", F.lit(True).alias("_touched"))
        rows = marker.join(derived, "visitor_id", "left")
        write_batch(rows, f"{out}/derived", batch_id)
        if after:
            after(batch_id, cached.agg(F.max("received_at")).first()[0])
        cached.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _read_derived(spark: SparkSession, out: str, key: str, columns: str) -> DataFrame:
    df = latest_batch_rows(read_written(spark, f"{out}/derived", columns), ["visitor_id"])
    return df.filter(F.col(key).isNotNull())


# ---------------------------------------------------------------- sessions
def start_web_sessions(spark: SparkSession, source: str, out: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    return _visitor_job(spark, source, out, checkpoint,
                        lambda hits: sessions_from_hits(hits).select(*SESSION_COLUMNS),
                        available_now, max_files_per_trigger)


def read_web_sessions(spark: SparkSession, out: str) -> DataFrame:
    return _read_derived(
        spark, out, "session_no",
        "visitor_id string, session_no int, started_at timestamp_ntz, ended_at timestamp_ntz, hits long, "
        "landing_page string, source string, device string, member_id long, converted boolean").select(*SESSION_COLUMNS)


def stream_web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the hit feed of ``root`` through the sessionizer and return the final sessions."""
    folder = job_folder(spark, "web-sessions")
    run_to_end(start_web_sessions(spark, table_path(root, "site_hits"), f"{folder}/out",
                                  f"{folder}/checkpoint"))
    return read_web_sessions(spark, f"{folder}/out")


# ------------------------------------------------------------------ alerts
def abandoned_checkouts(hits: DataFrame, minutes: int = 30) -> DataFrame:
    """Checkout hits with neither a confirmation nor another checkout in the next 30 minutes.

    The visitor's distinct checkout and confirmation times form one time
    line; ``lead`` gives the first event time strictly after each one, so no
    pairs of hits are formed.
    """
    ev = hits.filter(F.col("page_type").isin("checkout", "confirmation")).select(
        "visitor_id", "hit_id", "member_id", "occurred_at", "page_type")
    times = ev.select("visitor_id", "occurred_at").distinct()
    w = Window.partitionBy("visitor_id").orderBy("occurred_at")
    times = times.withColumn("_next", F.lead("occurred_at").over(w))
    limit = F.col("occurred_at") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return ev.filter(F.col("page_type") == "checkout").join(times, ["visitor_id", "occurred_at"]) \
        .filter(F.col("_next").isNull() | (F.col("_next") > limit)).select(
            "hit_id", "visitor_id", "member_id", F.col("occurred_at").alias("checkout_at"))


def start_abandoned_checkout_alerts(spark: SparkSession, source: str, out: str, checkpoint: str,
                                    available_now: bool = True,
                                    max_files_per_trigger: int | None = None, minutes: int = 30):
    """Keep the alerts up to date, and send each one once its waiting time is over.

    ``out/sent`` logs the alerts sent, by batch: each appears once, and none before hits have been
    received up to ``minutes`` after the checkout.
    """
    def send(batch_id: int, clock: dt.datetime | None) -> None:
        if clock is None:
            return
        limit = F.lit((clock - dt.timedelta(minutes=minutes)).isoformat()).cast("timestamp_ntz")
        due = read_abandoned_checkout_alerts(spark, out).filter(F.col("checkout_at") <= limit)
        sent = read_batches(spark, f"{out}/sent", before=batch_id)
        if sent is not None:
            due = due.join(sent.select("hit_id"), "hit_id", "left_anti")
        write_batch(due, f"{out}/sent", batch_id)

    return _visitor_job(spark, source, out, checkpoint, lambda hits: abandoned_checkouts(hits, minutes),
                        available_now, max_files_per_trigger, send)


def read_abandoned_checkout_alerts(spark: SparkSession, out: str) -> DataFrame:
    return _read_derived(
        spark, out, "hit_id", "visitor_id string, hit_id long, member_id long, checkout_at timestamp_ntz") \
        .select("hit_id", "visitor_id", "member_id", "checkout_at")


def stream_abandoned_checkout_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the hit feed of ``root`` through the alert job and return the alerts."""
    folder = job_folder(spark, "checkout-alerts")
    run_to_end(start_abandoned_checkout_alerts(spark, table_path(root, "site_hits"),
                                               f"{folder}/out", f"{folder}/checkpoint"))
    return read_abandoned_checkout_alerts(spark, f"{folder}/out")
