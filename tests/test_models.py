"""Learned models score their whole population, reproducibly, with well-formed outputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from storelens.plans import facts, models


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_comment_classifier_scores_every_answer_once(spark, root):
    a = models.comment_score_classifier(spark, root).toPandas()
    b = models.comment_score_classifier(spark, root).toPandas()
    assert a.response_id.is_unique and len(a) > 0
    probs = a[["p_detractor", "p_passive", "p_promoter"]].sum(axis=1)
    assert (probs - 1).abs().max() < 1e-9
    assert set(a.predicted_band) <= set(models.BANDS)
    # The hold-out split comes from a hash of the key, so a rerun makes the same split.
    assert dict(zip(a.response_id, a.in_holdout)) == dict(zip(b.response_id, b.in_holdout))


def test_comment_classifier_is_no_worse_than_the_most_frequent_band(spark, data_dir):
    p = models.comment_score_classifier(spark, f"{data_dir}/sf0.01").toPandas().dropna(subset="score_band")
    most = p[~p.in_holdout].score_band.mode()[0]
    held = p[p.in_holdout]
    assert (held.predicted_band == held.score_band).mean() >= (held.score_band == most).mean()


def test_comment_classifier_learns_words_that_tell_the_band(spark):
    # Comments made up for this test: one word of each gives the score away.
    told = {2: "awful", 7: "fair", 10: "great"}
    rows = [(i, "en", score, f"the shop was {told[score]} on visit {i % 13}")
            for i, score in enumerate(list(told) * 100)]
    feedback = spark.createDataFrame(rows, "response_id long, lang string, score int, comment string")
    model, largest = models.holdout_accuracy(models.comment_classifier_from(feedback), "score_band", "predicted_band")
    assert model > 0.95 > largest


def test_segments_cover_every_buying_member(spark, root):
    seg = models.customer_segments_kmeans(spark, root, k=5).toPandas()
    buyers = {r.member_id for r in facts.sales_fact_eur(spark, root)
              .filter("member_id IS NOT NULL").select("member_id").distinct().collect()}
    assert seg.member_id.is_unique
    assert set(seg.member_id) == buyers
    assert seg.segment.between(0, 4).all()


def test_recommendations_are_ranked_and_distinct(spark, root):
    rec = models.product_recommendations(spark, root).toPandas()
    assert len(rec) > 0
    per = rec.groupby("member_id")
    assert per.size().max() <= 10
    assert not rec.duplicated(["member_id", "product_id"]).any()
    assert not rec.duplicated(["member_id", "rank"]).any()


def test_demand_model_equals_least_squares_over_all_weeks(spark):
    # Sales made up for this test.
    last, random = dt.date(2024, 3, 4), np.random.default_rng(3)
    stores = spark.createDataFrame([(1, "city"), (2, None)], "store_id int, format string")
    products = spark.createDataFrame([(p, "toys" if p % 3 else "food") for p in range(20)], "product_id long, category string")
    sales = pd.DataFrame([(s, p, last - dt.timedelta(weeks=int(w)), float(random.integers(1, 9)), float(random.integers(0, 2)))
                          for s in (1, 2) for p in range(20) for w in random.choice(60, 9, replace=False)],
                         columns=["store_id", "product_id", "week", "units", "promo_units"])
    weekly = spark.createDataFrame(sales, "store_id int, product_id long, week date, units double, promo_units double")
    found = models.demand_forecast_from(weekly, stores, products, last).toPandas()

    x, y, asked = [], [], {}
    for (store, product), own in sales.groupby(["store_id", "product_id"]):
        weeks = [own.week.min() + dt.timedelta(weeks=i) for i in range((last - own.week.min()).days // 7 + 1)]
        units = own.set_index("week").units.reindex(weeks, fill_value=0).to_numpy()
        promo = own.set_index("week").promo_units.reindex(weeks, fill_value=0).to_numpy()
        for i, week in enumerate(weeks):
            for h in range(1, 5):
                target = week + dt.timedelta(weeks=h)
                angle = 2 * np.pi * target.isocalendar().week / 52.18
                row = [1, *[units[i - k] if i >= k else 0 for k in (0, 1, 2, 4)], units[max(0, i - 3):i + 1].mean(),
                       units[max(0, i - 12):i + 1].mean(), promo[i] / units[i] if units[i] else 0, i + 1, np.sin(angle),
                       np.cos(angle), target.month == 12, h, product % 3 > 0, store == 1]
                if i + h < len(weeks):
                    x.append(row)
                    y.append(units[i + h])
                elif week == last:
                    asked[store, product, h] = row
    weights = np.linalg.lstsq(np.array(x, float), np.array(y), rcond=None)[0]
    expected = [max(0, np.dot(asked[key], weights)) for key in zip(found.store_id, found.product_id, found.horizon)]
    assert len(found) == len(asked) == 160
    assert np.allclose(found.forecast_units, expected, atol=2e-3)


def test_weeks_without_sales_take_no_room_in_demand_histories(spark):
    # One sale made up for this test, 2,000 weeks before the last week.
    last = dt.date(2024, 3, 4)
    weekly = spark.createDataFrame([(1, 5, last - dt.timedelta(weeks=2000), 3.0, 0.0)],
                                   "store_id int, product_id long, week date, units double, promo_units double")
    stores = spark.createDataFrame([(1, "city")], "store_id int, format string")
    products = spark.createDataFrame([(5, "toys")], "product_id long, category string")
    (row,) = models.selling_histories(weekly, stores, products, last).collect()
    assert [tuple(sale) for sale in row.sales] == [(2000, 3.0, 0.0)]


def test_members_are_scored_only_against_products_that_can_win(spark):
    # Factors made up for this test: many zeros, a few strong products and some equal ones.
    random = np.random.default_rng(5)
    items = random.exponential(size=(3000, 4)) ** 3 * (random.random((3000, 4)) < 0.5)
    items[100:130] = items[100]
    members = random.random((50, 4))
    schema = "id int, features array<float>"
    products, people = (spark.createDataFrame(list(enumerate(x.tolist())), schema) for x in (items, members))

    assert models.contenders(products, 10).count() < 1000
    found = models.best_products(people, products, 10).toPandas().sort_values(["user", "rank"])
    assert not found.duplicated(["user", "item"]).any()
    expected = -np.sort(-(members @ items.T), axis=1)[:, :10]
    assert np.allclose(found.score.to_numpy().reshape(50, 10), expected, rtol=1e-5)


def test_all_products_stay_when_there_are_fewer_than_asked_for(spark):
    # Factors made up for this test.
    factors = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(4)], "id int, features array<float>")
    found = models.best_products(factors, factors, 10).toPandas()
    assert found.groupby("user").item.nunique().tolist() == [4] * 4
