"""Structured Streaming versions of the collection and staging jobs.

Every job reads its input with ``readStream`` and keeps its progress in a
checkpoint folder. Outputs are written exactly once:

* The staged table and running tables are published a batch at a time
  (``quotelens.sources.published``). A batch that is run again after a failure
  is recognised by its number. Every few batches their files are merged, so
  reading cost follows the data, not the number of batches.
* Other outputs get one ``batch_id=<n>`` folder per batch, which a repeated
  batch overwrites.
* Running aggregates are emitted in update mode; the current table is the
  latest update of each key (``latest_updates``), and event-time watermarks
  drop state for keys that can no longer change, so state stays bounded at any
  input size.

``run_available`` processes everything that has landed and stops, which is
how a scheduled job or a test drives a stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelens import schemas
from quotelens.functions.calendar import snap_half_hour, wall_clock
from quotelens.operators import members
from quotelens.operators.insights import poll_coverage
from quotelens.operators.series import price_alerts, usable
from quotelens.plans.staging import PARTITION, compact_staged, stage_quotes, write_staged
from quotelens.sources import pages, payloads, published
from quotelens.sources.sinks import materialize

BATCH_COLUMN = "batch_id"

# Rows more than four days behind the latest event time already read may be
# dropped; a watermark also drops those exactly as late as its delay.
LATENESS = "4 days 1 second"
# Slots sit up to a quarter hour either side of a quote's time, so watermarks
# on a slot column allow that much more.
SLOT_LATENESS = "4 days 30 minutes"


EVENT_COLUMN = "_event_at"

# Batches whose small files may pile up before they are merged.
MERGE_EVERY = 24


def _micros_since_epoch(ts: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01, independent of time zones."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def with_event_time(df: DataFrame, column: str, delay: str) -> DataFrame:
    """Adds ``EVENT_COLUMN``, the wall-clock time ``column`` as the timestamp
    type watermarks need (the same instant whatever the session time zone),
    with a watermark of ``delay`` on it."""
    event = F.timestamp_micros(_micros_since_epoch(F.col(column)))
    return df.withColumn(EVENT_COLUMN, event).withWatermark(EVENT_COLUMN, delay)


def read_landed(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` on everything landed so far and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` as one table (with ``batch_id``)."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType(), True)])
    return spark.read.schema(full).parquet(root)


def latest_updates(spark: SparkSession, root: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The current running table: each key's last update."""
    return _last_of_each(published.read(spark, root, _numbered(schema)), schema, key).drop(BATCH_COLUMN)


def _numbered(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def _last_of_each(updates: DataFrame, schema: T.StructType, key: list[str]) -> DataFrame:
    rest = [BATCH_COLUMN, *[c for c in schema.fieldNames() if c not in key]]
    last = F.max(F.struct(*rest)).alias("_last")
    return updates.groupBy(*key).agg(last).select(*[c if c in key else F.col(f"_last.{c}").alias(c) for c in _numbered(schema).fieldNames()])


def _overwrite_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def update_writer(spark: SparkSession, root: str, schema: T.StructType, key: list[str], checkpoint: str, merge_every: int = MERGE_EVERY) -> Callable[[DataFrame, int], None]:
    """A batch writer for update-mode aggregates. Whenever ``merge_every`` batches have piled up, only each key's last update is kept."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
        contents = published.append(rows, root, batch=(checkpoint, batch_id))
        if len(contents.loads) > merge_every:
            published.overwrite(_last_of_each(published.read(spark, root, _numbered(schema)), schema, key), root)

    return write


# Staging.


def stage_stream(
    spark: SparkSession, raw_stream: DataFrame, read_caps: Callable[[], DataFrame], target: str, checkpoint: str, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Stage each landed batch of raw quotes with the caps current at that
    batch, into the staged table ``target``, in which files of the same day are
    merged after every ``merge_every`` batches.

    ``read_caps`` is called once per batch, so a replaced cap table is
    picked up by the next batch and rows keep the cap they were staged with.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_staged(stage_quotes(batch, read_caps()), target, "append", (checkpoint, batch_id))
        if batch_id % merge_every == merge_every - 1:
            compact_staged(spark, target)

    return run_available(raw_stream.writeStream.foreachBatch(write), checkpoint)


# Repeats.


def dedupe_stream(raw_stream: DataFrame) -> DataFrame:
    """One row per (ticker_symbol, call_at); state is kept while the call
    time is within ``LATENESS`` of the latest time seen."""
    timed = with_event_time(raw_stream, "call_at", LATENESS)
    return timed.dropDuplicates(["ticker_symbol", "call_at", EVENT_COLUMN]).drop(EVENT_COLUMN)


def dedupe_quotes_stream(raw_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write the de-duplicated quote stream to Parquet files at ``target``
    (the file sink commits each batch exactly once)."""
    writer = dedupe_stream(raw_stream).writeStream.format("parquet").option("path", target).outputMode("append")
    return run_available(writer, checkpoint)


# Poll slots.


def _with_slot(raw_stream: DataFrame) -> DataFrame:
    slotted = raw_stream.withColumn("aprx_datetime", snap_half_hour(F.col("call_at")))
    return with_event_time(slotted, "aprx_datetime", SLOT_LATENESS)


POLL_COUNTS = T.StructType(
    [
        T.StructField("aprx_datetime", T.TimestampNTZType()),
        T.StructField("quotes", T.LongType()),
        T.StructField("tickers", T.LongType()),
        T.StructField("first_call_at", T.TimestampNTZType()),
        T.StructField("last_call_at", T.TimestampNTZType()),
        T.StructField("null_prices", T.LongType()),
    ]
)


def poll_counts(raw_stream: DataFrame) -> DataFrame:
    """Per half-hour slot: quotes, distinct tickers, first and last call time
    and quotes without a price.

    Distinct tickers are kept as a set per slot (at most one entry per listed
    ticker); a slot's state is dropped once the watermark passes it.
    """
    agg = _with_slot(raw_stream).groupBy(EVENT_COLUMN, "aprx_datetime").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.size(F.collect_set("ticker_symbol")).cast("bigint").alias("tickers"),
        F.min("call_at").alias("first_call_at"),
        F.max("call_at").alias("last_call_at"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("null_prices"),
    )
    return agg.drop(EVENT_COLUMN)


def poll_counts_stream(raw_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """``poll_counts`` as a running table that every batch updates."""
    write = update_writer(raw_stream.sparkSession, target, POLL_COUNTS, ["aprx_datetime"], checkpoint)
    return run_available(poll_counts(raw_stream).writeStream.outputMode("update").foreachBatch(write), checkpoint)


def all_slots(spark: SparkSession, landed: DataFrame, closed: str) -> DataFrame:
    """The slots that ``closed_slots_stream`` has emitted to ``closed``, and the later ones as they stand in ``landed``."""
    emitted = spark.read.schema(POLL_COUNTS).parquet(closed)
    last = emitted.agg(F.max("aprx_datetime")).first()[0]
    still_open = landed if last is None else landed.where(snap_half_hour(F.col("call_at")) > wall_clock(last))
    return emitted.unionByName(poll_coverage(still_open))


def closed_slots_stream(raw_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Emit each slot's ``poll_counts`` to Parquet files at ``target`` once, when it can no longer change."""
    return run_available(poll_counts(raw_stream).writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


HALF_HOUR_PRICES = T.StructType(
    [
        T.StructField("aprx_datetime", T.TimestampNTZType()),
        T.StructField("ticker_symbol", T.StringType()),
        T.StructField("last_call_at", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quotes", T.LongType()),
    ]
)


def half_hour_stream(raw_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """The last price of each ticker in each poll slot, with the time of that
    quote and the number of priced quotes, updated as batches land."""
    priced = _with_slot(raw_stream).where(F.col("price").isNotNull())
    latest = F.max(F.struct(F.col("call_at").alias("t"), (-F.col("price")).alias("np")))
    agg = priced.groupBy(EVENT_COLUMN, "aprx_datetime", "ticker_symbol").agg(latest.alias("_l"), F.count(F.lit(1)).alias("quotes"))
    out = agg.select(
        "aprx_datetime", "ticker_symbol", F.col("_l.t").alias("last_call_at"), (-F.col("_l.np")).alias("price"), "quotes"
    )
    write = update_writer(raw_stream.sparkSession, target, HALF_HOUR_PRICES, ["aprx_datetime", "ticker_symbol"], checkpoint)
    writer = out.writeStream.outputMode("update").foreachBatch(write)
    return run_available(writer, checkpoint)


LATEST_QUOTES = T.StructType(
    [
        T.StructField("ticker_symbol", T.StringType()),
        T.StructField("last_call_at", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock_name", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)


def latest_quote_stream(raw_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Each ticker's most recent priced quote, updated as batches land.

    The winner is the smallest (minus call time, price, stock name), i.e.
    the latest quote, ties the lowest price, then the smallest name; a late
    row older than the current latest cannot win. State is one row per
    ticker.
    """
    priced = raw_stream.where(F.col("price").isNotNull())
    best = F.min(
        F.struct(
            (-_micros_since_epoch(F.col("call_at"))).alias("nt"),
            F.col("price").alias("price"),
            F.col("stock_name").alias("stock_name"),
            F.col("industry").alias("industry"),
            F.col("call_at").alias("call_at"),
        )
    )
    agg = priced.groupBy("ticker_symbol").agg(best.alias("_b"))
    out = agg.select(
        "ticker_symbol",
        F.col("_b.call_at").alias("last_call_at"),
        F.col("_b.price").alias("price"),
        F.col("_b.stock_name").alias("stock_name"),
        F.col("_b.industry").alias("industry"),
    )
    write = update_writer(raw_stream.sparkSession, target, LATEST_QUOTES, ["ticker_symbol"], checkpoint)
    writer = out.writeStream.outputMode("update").foreachBatch(write)
    return run_available(writer, checkpoint)


# Price alerts.

PRICE_ALERTS = T.StructType(
    [
        T.StructField("ticker_symbol", T.StringType()),
        T.StructField("call_at", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("starting_at", T.TimestampNTZType()),
        T.StructField("starting_price", T.DoubleType()),
        T.StructField("pcnt_change", T.DoubleType()),
    ]
)
TIMED_PRICES = T.StructType(PRICE_ALERTS.fields[:3])
LATE_DAYS = 5


def price_alerts_stream(
    spark: SparkSession, raw_stream: DataFrame, target: str, checkpoint: str, threshold: float = 2.0, span: dt.timedelta = dt.timedelta(minutes=75)
) -> StreamingQuery:
    """Alerts for sharp price moves (``series.price_alerts``), in the table ``target`` as soon as a batch brings the quote.

    A late quote can start, change or withdraw alerts after it, so each batch replaces the alerts
    of the days it touches. For that the last days' quotes are kept in ``<target>_quotes``; what is
    over five days older than the latest quote is forgotten there and no longer accepted.
    """
    recent = f"{target}_quotes"
    day_of = lambda part: dt.date.fromisoformat(part.split("=")[1])
    folders = lambda days: {f"{PARTITION.name}={day}" for day in days}

    def write(batch: DataFrame, batch_id: int) -> None:
        known = published.current(spark, recent)
        first = max(map(day_of, known.partitions())) - dt.timedelta(LATE_DAYS) if known and known.loads else dt.date(1970, 1, 1)
        priced = batch.where(usable(F.col("price"))).groupBy("ticker_symbol", "call_at").agg(F.min("price").alias("price"))
        rows = priced.withColumn(PARTITION.name, F.to_date("call_at")).where(F.col(PARTITION.name) >= F.lit(first)).persist()
        new = [row[0] for row in rows.select(PARTITION.name).distinct().collect()]
        published.append(rows.hint("rebalance", PARTITION.name), recent, PARTITION.name, (checkpoint, batch_id))
        rows.unpersist()
        reach = range(span.days + 2)
        touched = {day + dt.timedelta(n) for day in new for n in reach}
        needed = folders(day - dt.timedelta(n) for day in touched for n in reach)
        quotes = published.read(spark, recent, TIMED_PRICES, PARTITION, needed.__contains__).groupBy("ticker_symbol", "call_at").agg(F.min("price").alias("price"))
        alerts = price_alerts(quotes, threshold, span).withColumn(PARTITION.name, F.to_date("call_at")).where(F.col(PARTITION.name).isin(touched))
        published.replace_partitions(alerts.hint("rebalance", PARTITION.name), target, PARTITION.name, folders(touched))
        days = [day_of(part) for part in published.current(spark, recent).partitions()]
        forgotten = {day for day in days if day < max(days) - dt.timedelta(LATE_DAYS + span.days + 1)}
        if forgotten:
            published.replace_partitions(None, recent, PARTITION.name, folders(forgotten), spark)

    return run_available(raw_stream.writeStream.foreachBatch(write), checkpoint)


def read_price_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts as they stand."""
    return published.read(spark, target, PRICE_ALERTS, PARTITION).select(*PRICE_ALERTS.fieldNames())


# Quote replies.


def _one_landing(payload_stream: DataFrame) -> DataFrame:
    """Repeated landings of a request dropped across batches; copies are
    identical, so the reply time is part of the key and bounds the state."""
    timed = with_event_time(payload_stream, "fetched_at", LATENESS)
    return timed.dropDuplicates(["request_id", "fetched_at", EVENT_COLUMN]).drop(EVENT_COLUMN)


def decode_stream(payload_stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Decode landed quote replies once per request into ``<target>/decoded``;
    undecodable ones go to ``<target>/quarantine`` with their reason."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded, quarantined = payloads.decode_quote_payloads(batch, materialize)
        _overwrite_batch(decoded.select(*schemas.DECODED_QUOTES.fieldNames()), f"{target}/decoded", batch_id)
        _overwrite_batch(quarantined, f"{target}/quarantine", batch_id)

    return run_available(_one_landing(payload_stream).writeStream.foreachBatch(write), checkpoint)


def ingest_stream(
    spark: SparkSession,
    payload_stream: DataFrame,
    read_pages: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
) -> StreamingQuery:
    """Turn landed quote replies into raw quote rows appended under ``target``.

    Each batch decodes its replies (bad ones to ``<target>_quarantine``),
    rereads the stored member pages with ``read_pages`` and takes each
    quote's member row as of its reply time.

    Replies may land any time late. A repeated landing is found by its
    request id among those taken in by earlier batches, which are kept by
    reply date in ``<target>_requests``; copies share their reply time, so
    only the batch's own dates are read.
    """
    requests = f"{target}_requests"
    taken = T.StructType([T.StructField("request_id", T.LongType()), T.StructField(BATCH_COLUMN, T.LongType())])
    fetched_on = T.StructField("fetched_on", T.DateType())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("fetched_on", F.to_date("fetched_at")).persist()
        days = {f"fetched_on={row[0]}" for row in batch.select("fetched_on").distinct().collect()}
        # A batch that is run again must not meet its own ids.
        known = published.read(spark, requests, taken, fetched_on, days.__contains__).where(F.col(BATCH_COLUMN) < batch_id)
        new = batch.join(known.select("request_id", "fetched_on"), ["request_id", "fetched_on"], "left_anti")
        ids = new.select("request_id", F.lit(batch_id).cast("long").alias(BATCH_COLUMN), "fetched_on").hint("rebalance", "fetched_on")
        published.append(ids, requests, "fetched_on", (checkpoint, batch_id))
        decoded, quarantined = payloads.decode_quote_payloads(new.drop("fetched_on"), materialize)
        rows = members.quote_snapshot(decoded, pages.html_constituents(read_pages()))
        _overwrite_batch(rows, target, batch_id)
        _overwrite_batch(quarantined, f"{target}_quarantine", batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            published.merge_loads(spark, requests, taken, fetched_on)
        batch.unpersist()

    return run_available(payload_stream.writeStream.foreachBatch(write), checkpoint)
