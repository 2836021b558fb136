"""URL filters: how addresses are read, which rule wins, and accuracy on addresses held back. All are made up."""

from __future__ import annotations

import pytest

from storelens.llm.url_filter import judge, learn
from storelens.llm.url_labels import url_labels


@pytest.fixture(scope="module")
def model(spark):
    return learn(spark.createDataFrame(url_labels(), "url string, label int").coalesce(1))


def test_addresses_and_rules(spark, model):
    rules = [("com/", "allow"), ("shop.com/en/", "block"), ("www.shop.com/en/", "allow"), ("net/es/", "block")]
    rows = [(1, "https://SHOP.com/en/1?x=/de/#top"), (2, "http://www.shop.com/en/"), (3, "ftp://a.shop.com/EN/x#y"),
            (4, "http://myshop.com/en/a"), (5, "http://a.net/es/é://b"), (6, "http://com"), (7, "no address"), (8, None),
            (8, None), (9, "http://notnet/es/")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id int, url string, host string")
    found = sorted((tuple(r)[:4] for r in judge(pages, model, rules).collect()), key=str)
    assert found == [
        (1, "shop.com", "/en/1", "shop.com/en/"), (2, "www.shop.com", "/en/", "www.shop.com/en/"),
        (3, "a.shop.com", "/EN/x", "com/"), (4, "myshop.com", "/en/a", "com/"), (5, "a.net", "/es/é://b", "net/es/"),
        (6, "com", "", None), (7, "", "", None), (8, "", "", None), (8, "", "", None), (9, "notnet", "/es/", None)]
    verdicts = {r["page_id"]: r["verdict"] for r in judge(pages, model, rules).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    assert judge(pages.limit(0), model).count() == 0


def test_model_judges_addresses_that_it_has_not_seen(spark):
    labels = url_labels()
    right = 0
    for part in range(4):
        model = learn(spark.createDataFrame([r for i, r in enumerate(labels) if i % 4 != part], "url string, label int").coalesce(1))
        held = spark.createDataFrame([(y, u) for i, (u, y) in enumerate(labels) if i % 4 == part], "page_id int, url string")
        right += judge(held, model).filter("verdict = if(page_id = 1, 'block', 'allow')").count()
    # Always naming the more frequent label would be right for 52%.
    assert right / len(labels) > 0.8


def test_very_long_addresses(spark, model):
    pages = spark.createDataFrame([(1, "http://museum.example/" + "a/" * 100_000)], "page_id int, url string")
    assert judge(pages, model).first()["path"] == "/" + "a/" * 100_000
