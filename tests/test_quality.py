"""Data-quality jobs checked against brute-force counts and small hand-built tables."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import Row

from storelens.plans import quality
from storelens.sources.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_table_profile_counts_match_brute_force(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    got = {(r.table_name, r.column_name): r for r in quality.table_profile(spark, root).collect()}
    con = duckdb.connect()
    for table in RAW_SCHEMAS:
        path = f"{root}/{table}.parquet"
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
        for c in cols:
            nulls, distinct = con.execute(
                f'SELECT count(*) - count("{c}"), count(DISTINCT "{c}") FROM \'{path}\'').fetchone()
            row = got[(table, c)]
            assert (row.rows, row.nulls, row.distinct_values) == (n, nulls, distinct), (table, c)


def test_profile_of_hand_built_table(spark):
    df = spark.createDataFrame(
        [Row(k=1, s="b", x=0.0), Row(k=1, s=None, x=-0.0), Row(k=2, s="a", x=None),
         Row(k=None, s="a", x=float("nan"))],
        "k int, s string, x double")
    rows = {r.column_name: r for r in quality.profile_table(df, "t").collect()}
    assert (rows["k"].nulls, rows["k"].distinct_values) == (1, 2)
    assert (rows["s"].min_value, rows["s"].max_value, rows["s"].distinct_values) == ("a", "b", 2)
    # 0.0 and -0.0 are one value; NaN is another.
    assert rows["x"].distinct_values == 2
    assert rows["k"].mean == pytest.approx(4 / 3)


def test_receipt_audit_sample_is_reproducible_and_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fraction = 0.05
    a = quality.receipt_audit_sample(spark, root, fraction=fraction, seed=7).toPandas()
    b = quality.receipt_audit_sample(spark, root, fraction=fraction, seed=7).toPandas()
    other = quality.receipt_audit_sample(spark, root, fraction=fraction, seed=8).toPandas()
    assert a.receipt_id.is_unique
    assert sorted(a.receipt_id) == sorted(b.receipt_id)
    assert sorted(a.receipt_id) != sorted(other.receipt_id)
    completed = duckdb.connect().execute(
        f"SELECT DISTINCT receipt_id, store_id FROM '{root}/receipts.parquet' "
        f"WHERE status = 'completed' AND store_id IN (SELECT store_id FROM '{root}/stores.parquet')"
    ).fetch_df()
    assert set(a.receipt_id) <= set(completed.receipt_id)
    sampled = a.groupby("store_id").size()
    for store, n in completed.groupby("store_id").size().items():
        k = int(sampled.get(store, 0))
        assert abs(k - n * fraction) <= 4 * (n * fraction * (1 - fraction)) ** 0.5 + 1, store
