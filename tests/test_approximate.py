"""Approximate reports stay within their stated errors."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storelens.plans import sales_reports, web
from storelens.plans.sales_reports import _receipt_values


def test_frequent_search_terms_within_their_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = dict(web._hits(spark, root).filter("page_type = 'search' and search_term is not null").groupBy("search_term").count().collect())
    n = sum(exact.values())
    found = dict(web.frequent_search_terms_approx(spark, root).collect())
    assert {t for t, c in exact.items() if c > 0.005 * n} <= set(found) <= {t for t, c in exact.items() if c >= 0.0025 * n}
    assert all(abs(found[t] - exact[t]) <= 0.001 * n for t in found)


def test_distinct_visitors_are_exact_for_small_groups(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r.event_date, r.device): r.n for r in web._hits(spark, root).groupBy("event_date", "device")
             .agg(F.count_distinct("visitor_id").alias("n")).collect()}
    assert {(r.event_date, r.device): r.visitors_approx for r in web.distinct_visitors_approx(spark, root).collect()} == exact


def test_basket_quantiles_are_values_at_their_ranks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values: dict = {}
    for r in _receipt_values(spark, root).collect():
        values.setdefault(r.store_id, []).append(r.eur_value)
    rows = sales_reports.basket_value_quantiles_approx(spark, root).collect()
    assert {r.store_id: r.receipts for r in rows} == {store: len(v) for store, v in values.items()}
    for r in rows:
        ranked = sorted(values[r.store_id])
        assert [r[f"p{p}"] for p in (25, 50, 75, 90, 99)] == [ranked[math.ceil(p * len(ranked) / 100) - 1] for p in (25, 50, 75, 90, 99)]
