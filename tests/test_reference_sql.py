"""Each report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duckdb_result
from storelens.catalog import REPORTS, reference_sql

REFERENCE_SQL = reference_sql()


# sf0.01 is a clean sample; "odd" is a small copy with nulls, repeated rows and
# repeated keys, where dedup and null handling are put to the test.
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name, tables):
    root = f"{data_dir}/{tables}"
    got = REPORTS[name](spark, root)
    cols = got.columns
    expected = duckdb_result(REFERENCE_SQL[name], root)
    assert sorted(expected.columns) == sorted(cols)
    assert_same_rows(got.toPandas(), expected, cols)
