"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["stores", "fx_rates", "store_targets", "products", "members", "member_updates",
          "receipts", "receipt_lines", "site_hits", "stock_snapshots", "feedback",
          "stock_movements", "till_receipts", "till_shifts"]


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, cols: list[str],
                     rel: float = 1e-9) -> None:
    a, b = rows_of(left, cols), rows_of(right, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{c}: {ra} vs {rb}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), \
                    f"{c}: {ra} vs {rb}"
            else:
                assert x == y, f"{c}: {ra} vs {rb}"
