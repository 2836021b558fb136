"""Written tables read back as the rows that their jobs return."""

from __future__ import annotations

import tempfile

import pytest

from storelens.plans import facts, members, sales_reports
from storelens.sources import fx, loaders
from storelens.sources.raw import read_raw


TIMES = {"receipts": "opened_at", "receipt_lines": "scanned_at", "site_hits": "occurred_at", "stock_snapshots": "snapshot_date"}


@pytest.fixture(scope="module")
def root(spark, data_dir):
    """The tables with one month of events, as tables written by day have a folder for each."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [*TIMES, "stores", "products", "fx_rates", "members", "member_updates"]:
        rows = read_raw(spark, f"{data_dir}/sf0.01", name)
        rows = rows.filter(f"date_trunc('month', {TIMES[name]}) = '2024-03-01'") if name in TIMES else rows
        rows = rows.filter("store_id != 1") if name == "stores" else rows  # so that receipts name an unknown store
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(("write", "job"), [
    (loaders.write_products, loaders.load_products), (loaders.write_stores, loaders.load_stores),
    (loaders.write_site_hits, loaders.load_site_hits), (loaders.write_stock_snapshots, loaders.load_stock_snapshots),
    (fx.write_fx_rates_daily, fx.fx_rates_daily), (facts.write_sales_fact, facts.sales_fact_eur),
    (sales_reports.write_daily_store_kpis, sales_reports.daily_store_kpis),
    (members.write_member_table, members.member_current_upsert), (members.write_member_history, members.member_history_scd2),
])
def test_written_table_equals_the_job(spark, root, scratch_dir, write, job):
    expected = job(spark, root)
    found = spark.read.parquet(write(spark, root, f"{scratch_dir}/table")).select(*expected.columns)
    assert _rows(found) == _rows(expected) != []


@pytest.mark.parametrize(("write", "job", "reasons"), [
    (loaders.write_receipts, loaders.load_receipts, {"unknown_store"}),
    (loaders.write_receipt_lines, loaders.load_receipt_lines, {"orphan_receipt", "null_product", "unknown_product"}),
])
def test_bad_rows_are_written_to_the_quarantine(spark, root, scratch_dir, write, job, reasons):
    table, quarantine = write(spark, root, f"{scratch_dir}/table", f"{scratch_dir}/quarantine")
    expected = job(spark, root)
    found = spark.read.parquet(table).select(*expected.columns)
    assert _rows(found) == _rows(expected) != []
    assert {r.reason for r in spark.read.parquet(quarantine).select("reason").distinct().collect()} <= reasons
    assert spark.read.parquet(quarantine).count() > 0
