"""Declared schemas of every table the engine reads or writes.

Inputs are always read with these schemas rather than inferred ones, so a
file with a drifted type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_QUOTES = _struct(
    ("call_at", _TS), ("ticker_symbol", _S), ("stock_name", _S), ("sector", _S),
    ("industry", _S), ("hq_location", _S), ("total_vol", _S), ("price", _D),
    ("change_point", _D), ("change_percentage", _D),
)

MARKET_CAPS = _struct(("ticker_symbol", _S), ("market_cap", _L), ("call_at", _TS))

QUOTE_PAYLOADS = _struct(
    ("request_id", _L), ("ticker_symbol", _S), ("fetched_at", _TS), ("body", _S), ("error", _S),
)

CAP_PAYLOADS = QUOTE_PAYLOADS

MEMBER_PAGES = _struct(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S))

FRESHNESS_RULES = _struct(
    ("rule_id", _L), ("target_table", _S), ("ticker_symbol", _S), ("max_age", _S), ("checked_at", _TS),
)

STAGED_QUOTES = _struct(
    ("call_at", _TS), ("aprx_datetime", _TS), ("call_at_year", _L), ("call_at_quarter", _L),
    ("call_at_month", _S), ("call_at_week", _L), ("call_at_weekday", _S), ("ticker_symbol", _S),
    ("stock_name", _S), ("sector", _S), ("industry", _S), ("hq_city", _S), ("hq_state", _S),
    ("hq_country", _S), ("total_volume", _D), ("price", _D), ("change_point", _D),
    ("change_percentage", _D), ("market_cap", _L), ("stock_index", _D),
)

DECODED_QUOTES = _struct(
    ("request_id", _L), ("ticker_symbol", _S), ("call_at", _TS), ("total_vol", _S),
    ("price", _D), ("change_point", _D), ("change_percentage", _D),
)

CONSTITUENTS = T.StructType(
    [
        T.StructField("page_id", _L, True),
        T.StructField("url", _S, True),
        T.StructField("fetched_at", _TS, True),
        T.StructField("member_position", T.IntegerType(), True),
        T.StructField("ticker_symbol", _S, True),
        T.StructField("stock_name", _S, True),
        T.StructField("sector", _S, True),
        T.StructField("industry", _S, True),
        T.StructField("hq_location", _S, True),
    ]
)

CAP_LOOKUPS = _struct(("request_id", _L), ("ticker_symbol", _S), ("market_cap", _L), ("call_at", _TS))

# Input tables by name.
TABLES: dict[str, T.StructType] = {
    "raw_quotes": RAW_QUOTES,
    "market_caps": MARKET_CAPS,
    "quote_payloads": QUOTE_PAYLOADS,
    "cap_payloads": CAP_PAYLOADS,
    "member_pages": MEMBER_PAGES,
    "freshness_rules": FRESHNESS_RULES,
}

RAW_COLUMNS = RAW_QUOTES.fieldNames()
STAGED_COLUMNS = STAGED_QUOTES.fieldNames()


def same_layout(actual: T.StructType, expected: T.StructType) -> bool:
    """True when names, order and types match (nullability is ignored)."""
    a = [(f.name, f.dataType) for f in actual.fields]
    e = [(f.name, f.dataType) for f in expected.fields]
    return a == e
