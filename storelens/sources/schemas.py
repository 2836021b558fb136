"""Declared schemas of the raw feeds.

Every raw table is read with the schema below instead of the one stored in
the files, so a producer that changes a type fails the read instead of
silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORES = _struct(
    ("store_id", _I), ("store_code", _S), ("store_name", _S), ("format", _S),
    ("city", _S), ("sales_region", _S), ("country_currency", _S),
    ("opened_on", _D), ("closed_on", _D), ("floor_sqm", _I))

FX_RATES = _struct(
    ("rate_date", _D), ("currency", _S), ("eur_per_unit", _dec(18, 8)),
    ("published_at", _TS))

STORE_TARGETS = _struct(
    ("store_id", _I), ("month_start", _D), ("category", _S),
    ("target_eur", _dec(14, 2)))

PRODUCTS = _struct(
    ("product_id", _L), ("sku", _S), ("product_name", _S), ("category", _S),
    ("subcategory", _S), ("brand", _S), ("unit_cost", _dec(12, 2)),
    ("list_price", _dec(12, 2)), ("launched_on", _D),
    ("tags", T.ArrayType(_S, True)),
    ("attributes", _struct(("color", _S), ("size", _S), ("weight_g", _I))))

MEMBERS = _struct(
    ("member_id", _L), ("card_no", _S), ("display_name", _S), ("email", _S),
    ("birth_date", _D), ("home_store_id", _I), ("joined_at", _TS),
    ("tier", _S), ("marketing_opt_in", _B))

MEMBER_UPDATES = _struct(
    ("change_id", _L), ("member_id", _L), ("op", _S), ("changed_at", _TS),
    ("received_at", _TS), ("tier", _S), ("email", _S), ("home_store_id", _I),
    ("marketing_opt_in", _B))

RECEIPTS = _struct(
    ("receipt_id", _L), ("store_id", _I), ("member_id", _L),
    ("cashier_code", _S), ("channel", _S), ("payment_method", _S),
    ("currency", _S), ("status", _S), ("opened_at", _TS), ("closed_at", _TS),
    ("loaded_at", _TS))

RECEIPT_LINES = _struct(
    ("receipt_id", _L), ("line_no", _I), ("product_id", _L),
    ("quantity", _dec(10, 3)), ("unit_price", _dec(12, 2)),
    ("discount_amount", _dec(12, 2)), ("promo_code", _S), ("is_return", _B),
    ("scanned_at", _TS), ("loaded_at", _TS))

SITE_HITS = _struct(
    ("hit_id", _L), ("visitor_id", _S), ("member_id", _L),
    ("occurred_at", _TS), ("received_at", _TS), ("page_type", _S),
    ("product_id", _L), ("search_query", _S), ("utm_source", _S),
    ("utm_campaign", _S), ("device", _S), ("receipt_id", _L))

STOCK_SNAPSHOTS = _struct(
    ("store_id", _I), ("product_id", _L), ("snapshot_date", _D),
    ("on_hand", _I), ("on_order", _I), ("reported_at", _TS))

FEEDBACK = _struct(
    ("response_id", _L), ("receipt_id", _L), ("member_id", _L),
    ("store_id", _I), ("submitted_at", _TS), ("score", _I), ("lang", _S),
    ("comment", _S))

STOCK_MOVEMENTS = _struct(
    ("movement_id", _L), ("store_id", _I), ("product_id", _L), ("movement_type", _S),
    ("quantity", _I), ("reason", _S), ("moved_at", _TS), ("recorded_at", _TS))

TILL_RECEIPTS = _struct(("receipt_id", _L), ("till_id", _L))

TILL_SHIFTS = _struct(
    ("shift_id", _L), ("till_id", _L), ("store_id", _I), ("signed_on_at", _TS),
    ("signed_off_at", _TS))

# The raw tables of the retail feeds, in the order reports list them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "stores": STORES,
    "fx_rates": FX_RATES,
    "store_targets": STORE_TARGETS,
    "products": PRODUCTS,
    "members": MEMBERS,
    "member_updates": MEMBER_UPDATES,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "site_hits": SITE_HITS,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "feedback": FEEDBACK,
}

# Feeds of single reports, which the data-quality reports don't cover.
SPECIAL_SCHEMAS: dict[str, T.StructType] = {
    "stock_movements": STOCK_MOVEMENTS,
    "till_receipts": TILL_RECEIPTS,
    "till_shifts": TILL_SHIFTS,
}
