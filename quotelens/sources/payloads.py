"""Decoding landed service replies into typed rows.

Replies are JSON text. Each body is parsed once into Spark's variant type on
the executors (``try_parse_json``); fields are then read with their JSON type
known, so a number, a quoted number and other text can be told apart without
any Python in the task. Replies that landed twice share a ``request_id`` and
are reduced to one by a hash aggregate on that id, which combines copies
map-side and is not skewed by a hot ticker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.calendar import wall_clock
from quotelens.functions.text import dotted_symbol

# A quoted number the decoder accepts: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?\z"
DIGITS_ONLY = r"^[0-9]+\z"
JSON_INTEGER = r"^-?[0-9]+\z"

# Quarantine reasons, in the order they are tested.
REASON_ERROR = "error"
REASON_NO_BODY = "no_body"
REASON_NOT_OBJECT = "not_json_object"

# Writes a table under a label and reads it back.
Store = Callable[[DataFrame, str], DataFrame]

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def one_landing_per_request(payloads: DataFrame) -> DataFrame:
    """One row per ``request_id``; rows sharing an id are identical copies."""
    return payloads.dropDuplicates(["request_id"])


def _parsed(body: Column) -> Column:
    return F.try_parse_json(body)


def json_type(value: Column, field: str) -> Column:
    """JSON type name of ``field`` in a variant object (``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``VOID`` for null, ...); null when absent."""
    return F.schema_of_variant(F.variant_get(value, f"$.{field}", "variant"))


def json_number(value: Column, field: str) -> Column:
    """``field`` as a double: a JSON number, or a string holding a plain
    decimal number; null for anything else."""
    kind = json_type(value, field)
    text = F.try_variant_get(value, f"$.{field}", "string")
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    quoted = (kind == "STRING") & text.rlike(PLAIN_DECIMAL)
    return F.when(numeric | quoted, F.try_variant_get(value, f"$.{field}", "double"))


def json_integer(value: Column, body: Column, field: str) -> Column:
    """``field`` as a 64-bit integer: a JSON integer, or a string of digits
    only; null for anything else or when it does not fit. A parsed value no
    longer tells ``3.0`` from ``3``, so the number's text in ``body`` decides."""
    kind = json_type(value, field)
    text = F.try_variant_get(value, f"$.{field}", "string")
    integral = (kind != "STRING") & F.get_json_object(body, f"$.{field}").rlike(JSON_INTEGER)
    quoted = (kind == "STRING") & text.rlike(DIGITS_ONLY)
    return F.when(integral, F.try_variant_get(value, f"$.{field}", "bigint")).when(
        quoted, text.try_cast("bigint")
    )


def json_string(value: Column, field: str) -> Column:
    """``field`` when it is a JSON string, exactly; null otherwise."""
    return F.when(json_type(value, field) == "STRING", F.try_variant_get(value, f"$.{field}", "string"))


def whole_second(ts: Column) -> Column:
    """``ts`` with its fractional seconds dropped (truncated, not rounded)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def _with_reason(payloads: DataFrame) -> DataFrame:
    """Adds ``_json`` (the parsed body) and ``reason`` (null when decodable).

    A body is decodable when it parses as JSON and its first non-blank
    character opens an object.
    """
    parsed = _parsed(F.col("body"))
    reason = (
        F.when(F.col("error").isNotNull(), F.lit(REASON_ERROR))
        .when(F.col("body").isNull(), F.lit(REASON_NO_BODY))
        .when(parsed.isNull() | ~F.col("body").rlike(r"^\s*\{"), F.lit(REASON_NOT_OBJECT))
    )
    return payloads.select("*", parsed.alias("_json")).withColumn("reason", reason)


def _split(payloads: DataFrame, values: dict[str, Column], store: Store | None, label: str) -> tuple[DataFrame, DataFrame]:
    """Decodable replies with ``values`` in place of their text, and the others as they landed plus ``reason``.

    ``store``, such as ``sinks.materialize``, writes both in one go, so that each reply is parsed once.
    """
    tagged = _with_reason(one_landing_per_request(payloads))
    good = F.col("reason").isNull()
    kept = [F.when(~good, F.col("body")).alias("body") if c == "body" else F.col(c) for c in payloads.columns]
    rows = tagged.select(*kept, "reason", *[F.when(good, value).alias(f"_{name}") for name, value in values.items()])
    rows = store(rows, label) if store else rows
    decoded = rows.where(good).select("*", *[F.col(f"_{name}").alias(name) for name in values if name not in payloads.columns])
    return decoded, rows.where(~good).select(*payloads.columns, "reason")


def decode_quote_payloads(payloads: DataFrame, store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """Split quote-service replies into (decoded, quarantined).

    Decoded: one row per decodable request with request_id, ticker_symbol,
    call_at (whole seconds), total_vol (the JSON string as is), price,
    change_point and change_percentage, then the exact reply time
    ``fetched_at``. Quarantined: the landed row plus ``reason``.
    """
    j = F.col("_json")
    values = {"call_at": whole_second(F.col("fetched_at")), "total_vol": json_string(j, "total_vol")}
    values |= {name: json_number(j, name) for name in ("price", "change_point", "change_percentage")}
    decoded, bad = _split(payloads, values, store, "decoded-quotes")
    return decoded.select("request_id", "ticker_symbol", *values, "fetched_at"), bad


def decode_cap_payloads(payloads: DataFrame, store: Store | None = None) -> tuple[DataFrame, DataFrame]:
    """Split company-info replies into (cap lookups, quarantined).

    Lookups: request_id, ticker_symbol (dotted), market_cap (from
    ``marketCap``; null when absent or not an integer) and call_at (the
    reply time). Quarantined: the landed row plus ``reason``.
    """
    values = {"market_cap": json_integer(F.col("_json"), F.col("body"), "marketCap")}
    lookups, bad = _split(payloads, values, store, "cap-lookups")
    return lookups.select("request_id", dotted_symbol(F.col("ticker_symbol")).alias("ticker_symbol"), "market_cap", F.col("fetched_at").alias("call_at")), bad


def cap_snapshot(lookups: DataFrame, as_of=None) -> DataFrame:
    """The market-cap table as of ``as_of``: each ticker's latest lookup.

    Latest is the largest call time, then the largest request id; a null cap
    is kept. ``as_of`` (a timestamp) drops lookups after it. The choice is a
    max over a struct, so it is combined map-side per ticker.
    """
    rows = lookups if as_of is None else lookups.where(F.col("call_at") <= wall_clock(as_of))
    latest = F.max(F.struct("call_at", "request_id", "market_cap")).alias("_latest")
    return rows.groupBy("ticker_symbol").agg(latest).select(
        "ticker_symbol", F.col("_latest.market_cap").alias("market_cap"), F.col("_latest.call_at").alias("call_at")
    )
