"""Jobs without a SQL statement, checked by brute force, exact round trips or restarts."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.plans import basket, facts, incremental, members, web
from storelens.sources import loaders
from storelens.sources.raw import read_raw
from storelens.sources.schemas import RECEIPT_LINES


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_incremental_merge_survives_stops_and_reruns(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    feed = read_raw(spark, root, "receipt_lines")
    receipts, products = read_raw(spark, root, "receipts"), read_raw(spark, root, "products")
    state = f"{scratch_dir}/lines-merge"
    # Stop after two small runs, rerun an already merged day, then finish. At the first
    # stop, only a part of the last day has been delivered.
    noon = feed.filter("loaded_at < '2024-03-05 12:00:00'")
    first = incremental.run_incremental_merge(spark, noon, state, days_per_run=500, max_runs=2)
    assert first == incremental.read_high_water_mark(spark, state)
    incremental.merge_days(spark, noon, state, [first.date()])
    incremental.run_incremental_merge(spark, feed, state, days_per_run=400)
    # Nothing is pending any more: a further run changes nothing.
    last = incremental.run_incremental_merge(spark, feed, state, days_per_run=1)
    assert last == incremental.read_high_water_mark(spark, state)
    merged = incremental.line_table_with_reasons(spark, state, receipts, products)
    once = loaders.lines_with_reasons(feed, receipts, products)
    cols = loaders.LINE_COLUMNS + ["reason"]
    assert _rows(merged, cols) == _rows(once, cols)


def test_incremental_merge_keeps_later_deliveries_of_one_load_time(spark, data_dir, scratch_dir):
    lines = read_raw(spark, f"{data_dir}/odd", "receipt_lines").withColumn("loaded_at", F.expr("timestamp_ntz'2024-03-01 02:00:00'"))
    state = f"{scratch_dir}/lines-merge"
    incremental.run_incremental_merge(spark, lines.filter("receipt_id % 3 = 0"), state)
    incremental.run_incremental_merge(spark, lines, state)
    stored = incremental.merged_lines(spark, state)
    keys = ["receipt_id", "line_no"]
    assert stored.count() == stored.select(keys).distinct().count() == lines.select(keys).distinct().count()


def test_incremental_merge_rewrites_only_touched_slices_and_ignores_unfinished_runs(spark, scratch_dir):
    def delivery(*rows):
        return spark.createDataFrame(rows, "receipt_id long, line_no int, quantity int, loaded_at string").select(*[
            (F.col(f.name) if f.name in ("receipt_id", "line_no", "quantity", "loaded_at") else F.lit(None))
            .cast(f.dataType).alias(f.name) for f in RECEIPT_LINES])

    def stored():
        return sorted(tuple(r) for r in incremental.merged_lines(spark, state)
                      .select("receipt_id", "line_no", F.col("quantity").cast("int")).collect())

    state = f"{scratch_dir}/lines-merge"
    first = delivery((1, 1, 5, "2024-03-01 02:00:00"), (1, 1, 5, "2024-03-01 02:00:00"), (25, 1, 7, "2024-03-01 02:00:00"))
    incremental.run_incremental_merge(spark, first, state, slice_receipts=10)
    assert stored() == [(1, 1, 5), (25, 1, 7)]
    # What a run left that stopped before it finished is not read, and the next run replaces it.
    first.limit(1).withColumn("slice", F.lit(0)).write.partitionBy("slice").parquet(f"{state}/lines/run=2")
    assert stored() == [(1, 1, 5), (25, 1, 7)]
    corrected = delivery((25, 1, 6, "2024-03-04 02:00:00"), (26, 1, 1, "2024-03-04 02:00:00"))
    incremental.run_incremental_merge(spark, first.union(corrected).filter("loaded_at > '2024-03-02'"), state, slice_receipts=10)
    assert stored() == [(1, 1, 5), (25, 1, 6), (26, 1, 1)]
    runs = incremental.finished_runs(spark, state).select("run", "slice").collect()
    assert sorted(tuple(r) for r in runs) == [(1, 0), (1, 2), (2, 2)]
    # An older version that arrives again changes nothing.
    incremental.merge_days(spark, first, state, [dt.date(2024, 3, 1)], slice_receipts=10)
    assert stored() == [(1, 1, 5), (25, 1, 6), (26, 1, 1)]


def test_erasure_leaves_no_personal_data_of_erased_members(spark, data_dir, scratch_dir):
    written = members.apply_erasure(spark, f"{data_dir}/odd", f"{scratch_dir}/erased")
    table = {name: spark.read.parquet(path) for name, path in written.items()}
    erased = table["erasure_log"].select("member_id")
    assert erased.count() > 0
    for name in ("receipts", "site_hits", "feedback"):
        assert table[name].join(erased, "member_id").count() == 0
        assert table[name].count() == read_raw(spark, f"{data_dir}/odd", name).count()
    for name in ("members", "member_updates"):
        assert table[name].join(erased, "member_id").filter("email IS NOT NULL").count() == 0


def test_product_pair_affinity_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sales = facts.sales_fact_eur(spark, root).filter("NOT is_return AND product_id IS NOT NULL")
    baskets = {}
    for r in sales.select("receipt_id", "product_id").collect():
        baskets.setdefault(r.receipt_id, set()).add(r.product_id)
    n = len(baskets)
    single, pairs = Counter(), Counter()
    for items in baskets.values():
        single.update(items)
        pairs.update(itertools.combinations(sorted(items), 2))
    threshold = max(5, math.ceil(0.0005 * n))
    want = {p: c for p, c in pairs.items() if c >= threshold}
    got = {(r.product_a, r.product_b): r for r in basket.product_pair_affinity(spark, root).collect()}
    assert set(got) == set(want)
    for (a, b), r in got.items():
        assert r.together == want[(a, b)]
        assert r.support == pytest.approx(want[(a, b)] / n)
        assert r.confidence_ab == pytest.approx(want[(a, b)] / single[a])
        assert r.lift == pytest.approx(want[(a, b)] * n / (single[a] * single[b]))


def test_visitor_identity_graph_matches_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    hits = read_raw(spark, root, "site_hits").select("visitor_id", "member_id").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h in hits:
        find(("v", h.visitor_id))
        if h.member_id is not None:
            a, b = find(("v", h.visitor_id)), find(("m", h.member_id))
            if a != b:
                parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {}
    for nodes in comps.values():
        members = [x for kind, x in nodes if kind == "m"]
        visitors = [x for kind, x in nodes if kind == "v"]
        for v in visitors:
            want[v] = (min(members) if members else None, len(visitors), len(members))
    got = {r.visitor_id: (r.identity_member_id, r.component_visitors, r.component_members)
           for r in web.visitor_identity_graph(spark, root).collect()}
    assert got == want
