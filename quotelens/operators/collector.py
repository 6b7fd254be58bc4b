"""The collector's own steps: per-symbol lookups, a collection cycle and the
cap refresh it triggers.

Lookups run inside Spark tasks: the distinct symbols are spread over
partitions and each task calls the lookup for its symbols, so calls run in
parallel across executors and a failing call lands as an error row instead
of failing the job. Each reply is stored as soon as it is there, so a task or
job that is run again repeats no finished lookup.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens import schemas
from quotelens.functions.calendar import wall_clock
from quotelens.functions.durations import is_fresh, parse_limit
from quotelens.functions.text import dashed_symbol
from quotelens.operators import members
from quotelens.operators.quality import CUTOFF_HOUR, CUTOFF_MINUTE
from quotelens.plans.staging import stage_quotes, write_staged
from quotelens.sources import pages, payloads, published
from quotelens.sources.sinks import materialize, read_if_exists, replace_whole, write_checked, write_parquet
from quotelens.sources.tables import read_table, table_path

REPLIES = T.StructType(
    [
        T.StructField("ticker_symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_per_symbol(
    symbols: DataFrame, lookup: Callable[[str], str], target: str, partitions: int | None = None, call: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Call ``lookup(symbol)`` once per distinct non-null ``ticker_symbol``.

    Each reply lands at ``target`` with request_id, ticker_symbol,
    fetched_at (``at``, or else when the reply came back), body and error (the
    exception text when the call failed; body is then null). Request ids go on
    from the largest at ``target``, so later calls never repeat one; one process
    at a time may land replies there. Returns this call's rows.

    Every reply is first put into a file of its own under ``<target>_calls/<call>``,
    where a repeated task finds it. A job that failed goes on from there when it
    is given the same name ``call`` again.
    """
    spark = symbols.sparkSession
    landed = read_if_exists(spark, target, schemas.QUOTE_PAYLOADS)
    last = landed.agg(F.max("request_id")).first()[0] if landed is not None else None
    first_id = 0 if last is None else last + 1
    folder = f"{target}_calls/{call or uuid.uuid4().hex}"
    distinct = symbols.select("ticker_symbol").where(F.col("ticker_symbol").isNotNull()).distinct()
    # A set number, which adaptive execution leaves alone: lookups wait on the service, not on data.
    distinct = distinct.repartition(partitions or spark.sparkContext.defaultParallelism)

    def ask(symbol: str) -> dict:
        try:
            body, error = lookup(symbol), None
        except Exception as exc:
            body, error = None, f"{type(exc).__name__}: {exc}"
        return {"fetched_at": (at or dt.datetime.now()).isoformat(), "body": body, "error": error}

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        for batch in batches:
            out = []
            for symbol in batch["ticker_symbol"]:
                place = f"{path}/{hashlib.sha256(symbol.encode()).hexdigest()}"
                if files.get_file_info(place).type == FileType.NotFound:
                    written = f"{place}.{uuid.uuid4().hex}"
                    with files.open_output_stream(written) as file:
                        file.write(json.dumps(ask(symbol)).encode())
                    files.move(written, place)
                with files.open_input_stream(place) as file:
                    reply = json.loads(file.read())
                out.append((symbol, pd.Timestamp(reply["fetched_at"]), reply["body"], reply["error"]))
            yield pd.DataFrame(out, columns=REPLIES.fieldNames())

    replies = distinct.mapInPandas(call_all, REPLIES).select(
        (F.monotonically_increasing_id() + F.lit(first_id)).alias("request_id"), *REPLIES.fieldNames()
    )
    replies.write.mode("append").parquet(target)
    return spark.read.schema(schemas.QUOTE_PAYLOADS).parquet(target).where(F.col("request_id") >= first_id)


def caps_are_fresh(market_caps: DataFrame, now: dt.datetime, limit: str = "1d") -> bool:
    """Whether the cap table's latest ``call_at`` is younger than ``limit``
    at ``now``, as freshness checks define it; an empty table is stale and
    an invalid limit raises ``ValueError``."""
    count, unit = parse_limit(limit)
    last = F.max("call_at")
    fresh = is_fresh(last, wall_clock(now), F.lit(count), F.lit(unit))
    return bool(market_caps.agg(fresh.alias("fresh")).first()["fresh"])


def refresh_caps_if_stale(
    market_caps: DataFrame, lookups: DataFrame, now: dt.datetime, target: str, limit: str = "1d", table: str | None = None
) -> DataFrame:
    """The cap table after a refresh check at ``now``.

    Fresh: ``market_caps`` unchanged, nothing written. Stale or empty: the
    snapshot of ``lookups`` as of ``now`` replaces the table at ``target`` (and
    the catalog ``table`` when given). Where ``target`` is the ``market_caps``
    table of a folder, all later jobs over that folder use the new caps.
    """
    if caps_are_fresh(market_caps, now, limit):
        return market_caps
    snapshot = payloads.cap_snapshot(lookups, now)
    return replace_whole(snapshot, target, schemas.MARKET_CAPS, table)


def ingest_cycle(
    quote_payloads: DataFrame,
    constituents: DataFrame,
    market_caps: DataFrame,
    cap_lookups: DataFrame,
    start: dt.datetime,
    now: dt.datetime,
    raw_target: str,
    caps_target: str,
    quarantine_target: str,
    caps_table: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One collection cycle for replies with ``start <= fetched_at < now``.

    At or after the 16:30 cutoff nothing happens. Otherwise the cycle's
    replies are decoded (bad ones appended to ``quarantine_target``), turned
    into raw quote rows with the member list as of each reply, appended to
    the raw table at ``raw_target``, and the caps are refreshed when stale
    at ``now`` (limit one day), in the catalog table ``caps_table`` too. Returns (appended rows, cap table after).
    """
    spark: SparkSession = quote_payloads.sparkSession
    empty = spark.createDataFrame([], schemas.RAW_QUOTES)
    if (now.hour, now.minute) >= (CUTOFF_HOUR, CUTOFF_MINUTE):
        return empty, market_caps
    window = (F.col("fetched_at") >= wall_clock(start)) & (
        F.col("fetched_at") < wall_clock(now)
    )
    decoded, quarantined = payloads.decode_quote_payloads(quote_payloads.where(window))
    rows = members.quote_snapshot(decoded, constituents)
    batch_dir = f"{raw_target.rstrip('/')}_batches/cycle-{now:%Y%m%dT%H%M%S}-{dt.datetime.now():%H%M%S%f}"
    rows.write.parquet(batch_dir)
    batch = spark.read.schema(schemas.RAW_QUOTES).parquet(batch_dir)
    write_checked(batch, raw_target, schemas.RAW_QUOTES, "append")
    quarantined.write.mode("append").parquet(quarantine_target)
    caps = refresh_caps_if_stale(market_caps, cap_lookups, now, caps_target, table=caps_table)
    return batch, caps


@dataclass(frozen=True)
class Services:
    """What a live cycle asks for: the page at an address, and the replies for a symbol. Each function runs on executors and may raise."""

    page: Callable[[str], str]
    quote: Callable[[str], str]
    company: Callable[[str], str]


def listed_members(spark: SparkSession, folder: str, urls: Sequence[str], services: Services, now: dt.datetime) -> DataFrame:
    """Fetch the member-list pages and return each ticker once, with its details on the last page (of ``urls``) that lists it."""
    addresses = spark.createDataFrame([(url,) for url in urls], "ticker_symbol string")
    replies = fetch_per_symbol(addresses, services.page, f"{folder}/landed_pages", call=f"{now:%Y%m%dT%H%M%S}", at=now)
    number = F.array_position(F.array(*[F.lit(url) for url in urls]), F.col("ticker_symbol")).cast("long")
    fetched = replies.where(F.col("body").isNotNull()).select(number.alias("page_id"), F.col("ticker_symbol").alias("url"), "fetched_at", F.col("body").alias("html"))
    rows = pages.html_constituents(fetched).where(F.col("ticker_symbol").isNotNull())
    best = F.max(F.struct("page_id", -F.col("member_position"), *members.DETAIL_CELLS)).alias("_row")
    return rows.groupBy("ticker_symbol").agg(best).select("ticker_symbol", *[F.col(f"_row.{c}").alias(c) for c in members.DETAIL_CELLS])


def live_cycle(spark: SparkSession, folder: str, urls: Sequence[str], services: Services, now: dt.datetime, limit: str = "1d") -> DataFrame:
    """One collection cycle from the services to the staged table, over the tables in ``folder``.

    Lists the members, looks up a quote for each, appends the decodable ones to
    ``raw_quotes``, looks up all caps anew and replaces ``market_caps`` if these
    are older than ``limit``, and stages the new quotes with the caps then in
    the table. All three tables are published ones. Replies land in the same
    folder, undecodable ones with their reason. At or after the 16:30 cutoff
    nothing happens. A cycle that failed can be run again with the same ``now``:
    it repeats no finished lookup and adds no row twice. Returns the staged rows.
    """
    if (now.hour, now.minute) >= (CUTOFF_HOUR, CUTOFF_MINUTE):
        return spark.createDataFrame([], schemas.STAGED_QUOTES)
    call, batch = f"{now:%Y%m%dT%H%M%S}", ("live_cycle", int(now.replace(tzinfo=dt.timezone.utc).timestamp()))
    listed = materialize(listed_members(spark, folder, urls, services, now), "listed")

    replies = fetch_per_symbol(listed, services.quote, f"{folder}/landed_quotes", call=call, at=now)
    decoded, undecodable = payloads.decode_quote_payloads(replies, materialize)
    write_parquet(undecodable, f"{folder}/quote_quarantine")
    quotes = materialize(decoded.join(listed, "ticker_symbol").select(*schemas.RAW_COLUMNS), "cycle")
    published.append(quotes, table_path(folder, "raw_quotes"), batch=batch)

    if not caps_are_fresh(read_table(spark, folder, "market_caps"), now, limit):
        symbols = listed.select(dashed_symbol(F.col("ticker_symbol")).alias("ticker_symbol"))
        lookups, undecodable = payloads.decode_cap_payloads(fetch_per_symbol(symbols, services.company, f"{folder}/landed_caps", call=call, at=now), materialize)
        write_parquet(undecodable, f"{folder}/cap_quarantine")
        replace_whole(payloads.cap_snapshot(lookups), table_path(folder, "market_caps"), schemas.MARKET_CAPS)

    staged = materialize(stage_quotes(quotes, read_table(spark, folder, "market_caps")), "staged-cycle")
    write_staged(staged, f"{folder}/stg_quotes", "append", batch)
    return staged
