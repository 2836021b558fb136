"""Building blocks checked on small hand-built tables against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.operators.aggregates import fill_calendar, histogram_bins, top_n
from storelens.operators.dedupe import latest_per_key
from storelens.operators.graph import bipartite_components
from storelens.operators.intervals import HOUR, levels, split_at_hours
from storelens.operators.joins import asof_by_time
from storelens.operators.ranking import global_rank
from storelens.operators.sessions import session_numbers


def test_latest_per_key_keeps_latest_and_drops_copies(spark):
    t = dt.datetime
    rows = [(1, 1, t(2024, 1, 1), 5), (1, 1, t(2024, 1, 1), 5),  # an identical repeat
            (1, 1, t(2024, 1, 3), 7), (1, 2, t(2024, 1, 2), 1), (2, 1, t(2024, 1, 1), 9)]
    df = spark.createDataFrame(rows, "r long, l int, loaded_at timestamp_ntz, q int")
    got = sorted(tuple(r) for r in latest_per_key(df, ["r", "l"], [F.col("loaded_at").desc()])
                 .select("r", "l", "q").collect())
    assert got == [(1, 1, 7), (1, 2, 1), (2, 1, 9)]


def test_session_numbers_split_strictly_over_the_gap(spark):
    t0 = dt.datetime(2024, 5, 1, 10, 0, 0)
    offsets = [0, 0, 30 * 60, 60 * 60 + 1, 60 * 60 + 1, 3 * 3600]  # seconds; two pairs tie
    rows = [("v", i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)]
    rows.append(("w", 99, t0))
    df = spark.createDataFrame(rows, "u string, id int, ts timestamp_ntz")
    got = {(r.u, r.id): r.session_no for r in session_numbers(df, "u", "ts", "id").collect()}
    # 30 minutes exactly stays in the session; 30 minutes and one second does not.
    assert [got[("v", i)] for i in range(6)] == [1, 1, 1, 2, 2, 3]
    assert got[("w", 99)] == 1


def test_global_rank_matches_a_sort_with_a_hot_value(spark):
    random.seed(3)
    # A third of the rows share one value; the id makes the order total.
    vals = [7 if i % 3 == 0 else random.randint(0, 50) for i in range(600)]
    df = spark.createDataFrame(list(enumerate(vals)), "id int, v int")
    out = global_rank(df, [F.col("v").desc(), F.col("id").asc()],
                      running_sum="v", partitions=5).collect()
    expected = sorted(enumerate(vals), key=lambda p: (-p[1], p[0]))
    running = np.cumsum([v for _, v in expected])
    pos = {i: (k + 1, int(running[k])) for k, (i, _) in enumerate(expected)}
    assert len(out) == len(vals)
    for r in out:
        assert (r["_rank"], r["_running"]) == pos[r.id]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("l", a)), find(("r", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "r")
        for n in members:
            label[n] = smallest
    return label


def test_bipartite_components_match_union_find(spark):
    random.seed(11)
    edges = [(f"v{random.randint(0, 60)}", random.randint(0, 40)) for _ in range(70)]
    # A long chain, so labels need many rounds to travel, and a repeated edge.
    edges += [(f"c{i}", 1000 + i) for i in range(12)] + [(f"c{i + 1}", 1000 + i) for i in range(11)]
    edges += [edges[0]]
    df = spark.createDataFrame(edges, "v string, m long")
    left, right = bipartite_components(df, "v", "m")
    want = _union_find(edges)
    assert {r.v: r.label for r in left.collect()} == \
        {n[1]: lab for n, lab in want.items() if n[0] == "l"}
    assert {r.m: r.label for r in right.collect()} == \
        {n[1]: lab for n, lab in want.items() if n[0] == "r"}


def test_top_n_is_total_and_per_group(spark):
    rows = [("a", 5, 1), ("a", 5, 2), ("a", 3, 3), ("b", 1, 4)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = sorted((r.g, r["rank"], r.id) for r in
                 top_n(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("b", 1, 4)]


def test_fill_calendar_and_histogram(spark):
    d = dt.date
    df = spark.createDataFrame([(1, d(2024, 1, 1), 5), (1, d(2024, 1, 4), 6), (2, d(2024, 2, 1), 1)],
                               "s int, day date, v int")
    filled = fill_calendar(df, ["s"], "day").collect()
    assert len(filled) == 5 and sum(1 for r in filled if not r._present) == 2
    h = spark.createDataFrame([(x,) for x in [-5, 0, 9, 10, 19, 20, 100]], "x int")
    got = {r["bin"]: r["count"] for r in histogram_bins(h, "x", 0, 20, 10).collect()}
    assert got == {-1: 1, 0: 2, 1: 2, 2: 2}


def test_levels_of_overlapping_periods_at_every_moment(spark):
    dice = random.Random(4)
    starts = [(g, a, a + dice.randrange(1, 9), dice.randrange(3)) for g in "xy" for a in (dice.randrange(30) for _ in range(12))]
    found = {}
    for r in levels(spark.createDataFrame(starts, "g string, start long, end long, n int"), ["g"], ["n"]).collect():
        found |= {(r.g, t): r.n for t in range(r.start, r.end)}
    for g in "xy":
        for t in range(40):
            assert found.get((g, t), 0) == sum(n for h, a, b, n in starts if h == g and a <= t < b)


def test_split_at_hours_keeps_the_whole_period(spark):
    rows = split_at_hours(spark.createDataFrame([(HOUR - 5, 2 * HOUR), (7, 8), (-3, 2)], "start long, end long")).collect()
    assert sorted(map(tuple, rows)) == [(-3, 0, -1), (0, 2, 0), (7, 8, 0), (HOUR - 5, HOUR, 0), (HOUR, 2 * HOUR, 1)]


def test_asof_by_time_takes_the_valid_version(spark):
    left = spark.createDataFrame([(k, t, t) for k in (1, 2, None) for t in (0, 5, 9, 10, 20)], "k int, t int, end int")
    versions = spark.createDataFrame([(1, 5, 10, "a"), (1, 10, 10, "empty"), (1, 10, None, "b"), (2, 0, 6, "c"), (None, 0, None, "d")],
                                     "k int, since int, until int, v string")
    found = {(r.k, r.t): r.v for r in asof_by_time(left, versions, "k", "t", "since", "until", ["v"]).collect()}
    assert found == {(1, 0): None, (1, 5): "a", (1, 9): "a", (1, 10): "b", (1, 20): "b",
                     (2, 0): "c", (2, 5): "c", (2, 9): None, (2, 10): None, (2, 20): None,
                     **{(None, t): None for t in (0, 5, 9, 10, 20)}}
