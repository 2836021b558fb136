"""Codebooks against plain Lloyd rounds over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm.codebooks import encoder, finite, learn


def _lloyd(x: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``x`` by row, position and component; returns books, codes and errors."""
    books = x[:entries].swapaxes(0, 1).copy()

    def nearest():
        far = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(rounds):
        code = nearest()[0]
        for p, k in np.ndindex(books.shape[:2]):
            if (members := x[code[:, p] == k, p]).size:
                books[p, k] = members.sum(0) // len(members)
    return books, *nearest()


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_equal_to_plain_lloyd(spark, rounds):
    x = np.random.default_rng(5).normal(0, 1, (600, 12)).astype("<f4")
    x[200:400] = x[7]  # a vector that a third of all rows share
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(-1, None, ""), (-2, [float("nan")] * 12, ""), (-3, [None] * 12, ""), (-4, [float("inf")] * 12, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, entry string").repartition(5)
    books = learn(table, parts=4, entries=16, rounds=rounds)
    whole = np.floor(x.astype(float) * 256).astype(np.int64).reshape(600, 4, 3)
    expected, codes, errors = _lloyd(whole, 16, rounds)
    assert (books == expected).all()
    found = table.filter(finite(F.col("embedding"))).select("vec_id", encoder(books)(F.col("embedding")).alias("c")) \
        .orderBy("vec_id").collect()
    assert [(bytes(r.c.code), r.c.error) for r in found] == [(bytes(c.tolist()), e) for c, e in zip(codes, errors)]


def test_odd_lengths_few_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0] * 7), (3, []), (None, [1e30, 0.0, 0.0])],
                                  "vec_id long, embedding array<float>")
    books = learn(table, parts=2, entries=8)
    assert books.shape == (2, 2, 2)
    found = {r[0]: r.c for r in table.select("vec_id", encoder(books)(F.col("embedding")).alias("c")).collect()}
    assert bytes(found[1].code) == b"\0\0" and found[1].error == 0
    assert found[2].code is None and found[3].code is None and found[2].error is None
    none = learn(table.limit(0))
    assert table.select(encoder(none)(F.col("embedding")).alias("c")).filter("c.code is not null").count() == 0
