"""Streaming jobs end where the batch loads end, however the feed is split and restarted."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.plans.members import member_current_upsert
from storelens.sources import loaders
from storelens.sources.raw import read_raw
from storelens.streaming import members as stream_members
from storelens.streaming import receipts as stream_receipts
from storelens.streaming import sales as stream_sales
from storelens.streaming import stock as stream_stock
from storelens.streaming import web as stream_web
from storelens.streaming.common import read_batches


def _deliver(df, landing, parts):
    """Write ``df`` as delivery files in ``loaded_at`` order, one write per part."""
    bounds = df.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col("_t") > lo)
        if hi is not None:
            part = part.filter(F.col("_t") <= hi)
        part.drop("_t").coalesce(1).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_receipt_streams_survive_batching_and_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    raw = read_raw(spark, root, "receipts").withColumn("_t", F.unix_micros(
        F.col("loaded_at").cast("timestamp")).cast("double"))
    stores = read_raw(spark, root, "stores")
    first = f"{scratch_dir}/landing"
    _deliver(raw.filter(F.col("loaded_at") < "2024-07-01"), first, 2)
    out, ck = f"{scratch_dir}/ingest", f"{scratch_dir}/ingest-ck"
    tout, tck = f"{scratch_dir}/traffic", f"{scratch_dir}/traffic-ck"

    def run():
        q1 = stream_receipts.start_receipt_ingest(spark, first, stores, out, ck,
                                                  max_files_per_trigger=1)
        q1.awaitTermination()
        q2 = stream_receipts.start_store_traffic(spark, first, tout, tck, max_files_per_trigger=1)
        q2.awaitTermination()

    run()
    # The job stops; later deliveries land in the same folder, still in loaded_at
    # order as the feed promises, and the job resumes from its checkpoints.
    _deliver(raw.filter(F.col("loaded_at") >= "2024-07-01"), first, 3)
    run()

    ingested = stream_receipts.read_receipt_table(spark, out)
    stored = read_batches(spark, f"{out}/table").count() + read_batches(spark, f"{out}/quarantine").count()
    assert stored == raw.select("receipt_id").distinct().count() < raw.count()
    assert _rows(ingested) == _rows(loaders.load_receipts(spark, root))
    once = stream_receipts.stream_store_traffic_15min(spark, root)
    assert _rows(stream_receipts.read_store_traffic(spark, tout)) == _rows(once)


def _timed(df, col):
    return df.withColumn("_t", F.unix_micros(F.col(col).cast("timestamp")).cast("double"))


def test_daily_category_sales_over_several_deliveries_and_a_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    raw = _timed(read_raw(spark, root, "receipt_lines"), "loaded_at")
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    for part in (F.col("loaded_at") < "2024-07-01", F.col("loaded_at") >= "2024-07-01"):
        _deliver(raw.filter(part), landing, 2)
        stream_sales.start_daily_category_sales(
            spark, landing, read_raw(spark, root, "receipts"), read_raw(spark, root, "products"), out,
            checkpoint, max_files_per_trigger=1).awaitTermination()
    once = stream_sales.stream_daily_category_sales(spark, root)
    assert sorted(map(str, stream_sales.read_daily_category_sales(spark, out).collect())) \
        == sorted(map(str, once.collect()))


def test_member_merge_over_several_deliveries_and_a_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    members = read_raw(spark, root, "members")
    raw = _timed(read_raw(spark, root, "member_updates"), "received_at")
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    for part in (F.col("received_at") < "2024-07-01", F.col("received_at") >= "2024-07-01"):
        _deliver(raw.filter(part), landing, 2)
        stream_members.start_member_updates_merge(spark, landing, members, out, checkpoint,
                                                  max_files_per_trigger=1).awaitTermination()
    merged = stream_members.read_member_table(spark, members, out)
    assert sorted(map(str, merged.collect())) == sorted(map(str, member_current_upsert(spark, root).collect()))


def test_readers_return_empty_tables_before_the_first_delivery(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    for empty, full in [
            (stream_receipts.read_receipt_table(spark, scratch_dir), stream_receipts.stream_receipt_ingest(spark, root)),
            (stream_receipts.read_store_traffic(spark, scratch_dir), stream_receipts.stream_store_traffic_15min(spark, root)),
            (stream_sales.read_daily_category_sales(spark, scratch_dir), stream_sales.stream_daily_category_sales(spark, root)),
            (stream_web.read_web_sessions(spark, scratch_dir), stream_web.stream_web_sessions(spark, root)),
            (stream_web.read_abandoned_checkout_alerts(spark, scratch_dir),
             stream_web.stream_abandoned_checkout_alerts(spark, root))]:
        assert empty.count() == 0 and empty.dtypes == full.dtypes
    assert stream_receipts.read_receipt_table(spark, scratch_dir, quarantine=True).columns[-1] == "reason"


def test_each_checkout_alert_is_sent_once_and_not_early(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    raw = _timed(read_raw(spark, root, "site_hits"), "received_at")
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    for part in (F.col("received_at") < "2024-07-01", F.col("received_at") >= "2024-07-01"):
        _deliver(raw.filter(part), landing, 2)
        stream_web.start_abandoned_checkout_alerts(spark, landing, out, checkpoint,
                                                   max_files_per_trigger=1).awaitTermination()
    final = {r[0] for r in stream_web.read_abandoned_checkout_alerts(spark, out).collect()}
    assert final == {r[0] for r in stream_web.stream_abandoned_checkout_alerts(spark, root).collect()}
    sent = read_batches(spark, f"{out}/sent").collect()
    assert len(sent) == len({r["hit_id"] for r in sent})
    last = raw.agg(F.max("received_at")).first()[0]
    due = {r["hit_id"] for r in stream_web.read_abandoned_checkout_alerts(spark, out).collect()
           if (last - r["checkout_at"]).total_seconds() >= 1800}
    assert due <= {r["hit_id"] for r in sent}


def test_stock_position_with_feeds_in_any_order_and_a_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    out, sales = f"{scratch_dir}/positions", f"{scratch_dir}/changes"

    def land(table, part, parts=3):
        rows = read_raw(spark, root, table)
        rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part).coalesce(1).write.mode("append") \
            .parquet(f"{scratch_dir}/{table}")

    def run():
        stream_stock.start_sales_changes(spark, f"{scratch_dir}/receipts", f"{scratch_dir}/receipt_lines", sales,
                                         f"{scratch_dir}/sales-checkpoint").awaitTermination()
        stream_stock.start_stock_position(spark, sales, f"{scratch_dir}/stock_movements", f"{scratch_dir}/stock_snapshots",
                                          out, f"{scratch_dir}/checkpoint").awaitTermination()

    # Repeated rows fall into one part, but corrections, recounts, receipts and lines come in any order.
    for parts in [(2, 0, 1, 1), (0, 1, 2, 0), (1, 2, 0, 2)]:
        for table, part in zip(["receipts", "receipt_lines", "stock_movements", "stock_snapshots"], parts, strict=True):
            land(table, part)
        run()
    land("stock_movements", 1)  # a whole delivery comes again
    run()
    assert _rows(stream_stock.read_stock_position(spark, out)) == _rows(stream_stock.stream_stock_position(spark, root))


def _state_operators(query):
    query.awaitTermination()
    return {(o["operatorName"], any("rocksdb" in m for m in o["customMetrics"]))
            for p in query.recentProgress for o in p["stateOperators"]}


def test_category_sales_keep_their_state_in_an_aggregation_on_disk(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    query = stream_sales.start_daily_category_sales(
        spark, f"{root}/receipt_lines.parquet", read_raw(spark, root, "receipts"), read_raw(spark, root, "products"),
        f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert _state_operators(query) == {("stateStoreSave", True)}


def test_stock_streams_keep_their_state_in_an_aggregation_on_disk(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    changes = f"{scratch_dir}/changes"
    assert _state_operators(stream_stock.start_sales_changes(
        spark, f"{root}/receipts.parquet", f"{root}/receipt_lines.parquet", changes, f"{scratch_dir}/sales-checkpoint")) \
        == {("stateStoreSave", True)}
    assert _state_operators(stream_stock.start_stock_position(
        spark, changes, f"{root}/stock_movements.parquet", f"{root}/stock_snapshots.parquet", f"{scratch_dir}/stock",
        f"{scratch_dir}/checkpoint")) == {("stateStoreSave", True)}
