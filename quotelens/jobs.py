"""Job entry points: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input (``raw_quotes.parquet``,
``market_caps.parquet``, ...). Jobs that report on a period take ``as_of``;
when it is omitted they report as of the date of the latest raw quote, which
is what a dashboard refreshed after each collection shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import caps as caps_ops
from quotelens.operators import freshness, insights, members, quality, ranking, series
from quotelens.operators import leaderboards as lb
from quotelens.operators.periods import to_date, to_datetime
from quotelens.session import new_run_dir
from quotelens import schemas
from quotelens.plans import staging
from quotelens.plans.publish import publish_over_raw, staged_table
from quotelens.plans.staging import stage_quotes as build_staged
from quotelens.sources import pages, payloads, published, sinks
from quotelens.sources.tables import read_table, table_path


def staged_view(spark: SparkSession, base: str) -> DataFrame:
    """Staged quotes over the folder's raw quotes and caps, computed lazily."""
    return build_staged(read_table(spark, base, "raw_quotes"), read_table(spark, base, "market_caps"))


def latest_quote_date(spark: SparkSession, base: str) -> dt.date:
    """Date of the latest raw quote (today's date when there are none)."""
    latest = read_table(spark, base, "raw_quotes").agg(F.max("call_at")).first()[0]
    return latest.date() if latest is not None else dt.date.today()


def _as_of(spark: SparkSession, base: str, as_of) -> dt.date:
    return to_date(as_of) if as_of is not None else latest_quote_date(spark, base)


def _board(spark, base, measure, period, as_of, iso_year=False) -> DataFrame:
    return lb.leaderboard(staged_view(spark, base), measure, period, _as_of(spark, base, as_of), iso_year)


def val_today(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean cap-weighted index value on ``as_of``."""
    return _board(spark, base, "val", "today", as_of)


def val_this_week(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean index value in the Monday-to-Sunday week of ``as_of``."""
    return _board(spark, base, "val", "this_week", as_of)


def val_this_month(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean index value in the calendar month of ``as_of``."""
    return _board(spark, base, "val", "this_month", as_of)


def val_this_quarter(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean index value in the calendar quarter of ``as_of``."""
    return _board(spark, base, "val", "this_quarter", as_of)


def val_this_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean index value in the calendar year of ``as_of``."""
    return _board(spark, base, "val", "this_year", as_of)


def val_this_month_iso_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Value board for the month of ``as_of`` keyed by ISO week-numbering year."""
    return _board(spark, base, "val", "this_month", as_of, iso_year=True)


def val_this_quarter_iso_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Value board for the quarter of ``as_of`` keyed by ISO week-numbering year."""
    return _board(spark, base, "val", "this_quarter", as_of, iso_year=True)


def vol_today(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean traded volume on ``as_of``."""
    return _board(spark, base, "vol", "today", as_of)


def vol_this_week(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean traded volume in the week of ``as_of``."""
    return _board(spark, base, "vol", "this_week", as_of)


def vol_this_month(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean traded volume in the month of ``as_of``."""
    return _board(spark, base, "vol", "this_month", as_of)


def vol_this_quarter(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean traded volume in the quarter of ``as_of``."""
    return _board(spark, base, "vol", "this_quarter", as_of)


def vol_this_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by mean traded volume in the year of ``as_of``."""
    return _board(spark, base, "vol", "this_year", as_of)


def vol_this_month_iso_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Volume board for the month of ``as_of`` keyed by ISO week-numbering year."""
    return _board(spark, base, "vol", "this_month", as_of, iso_year=True)


def vol_this_quarter_iso_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Volume board for the quarter of ``as_of`` keyed by ISO week-numbering year."""
    return _board(spark, base, "vol", "this_quarter", as_of, iso_year=True)


def chg_today(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by percent price change over ``as_of``."""
    return _board(spark, base, "chg", "today", as_of)


def chg_this_week(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by percent price change over the week of ``as_of``."""
    return _board(spark, base, "chg", "this_week", as_of)


def chg_this_month(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by percent price change over the month of ``as_of``."""
    return _board(spark, base, "chg", "this_month", as_of)


def chg_this_quarter(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by percent price change over the quarter of ``as_of``."""
    return _board(spark, base, "chg", "this_quarter", as_of)


def chg_this_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stocks ranked by percent price change over the year of ``as_of``."""
    return _board(spark, base, "chg", "this_year", as_of)


def chg_this_month_iso_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Change board for the month of ``as_of`` keyed by ISO week-numbering year."""
    return _board(spark, base, "chg", "this_month", as_of, iso_year=True)


def chg_this_quarter_iso_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Change board for the quarter of ``as_of`` keyed by ISO week-numbering year."""
    return _board(spark, base, "chg", "this_quarter", as_of, iso_year=True)


def all_leaderboards(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """All fifteen boards for ``as_of`` as one long table, from one scan."""
    return lb.all_leaderboards(staged_view(spark, base), _as_of(spark, base, as_of))


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_quotes")


def _caps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_caps")


def latest_quote_time(spark: SparkSession, base: str) -> dt.datetime:
    """Time of the latest raw quote (now when there are none)."""
    latest = _raw(spark, base).agg(F.max("call_at")).first()[0]
    return latest if latest is not None else dt.datetime.now()


def top_gainers(spark: SparkSession, base: str, as_of=None, period: str = "this_week", n: int = 25) -> DataFrame:
    """The top ``n`` ranks of a change board (ties at the cut included)."""
    return ranking.top_n(_board(spark, base, "chg", period, as_of), lb.RANK_COLUMNS["chg"], n)


def top_value_stocks(spark: SparkSession, base: str, as_of=None, period: str = "this_week", n: int = 25) -> DataFrame:
    """The top ``n`` ranks of a value board (ties at the cut included)."""
    return ranking.top_n(_board(spark, base, "val", period, as_of), lb.RANK_COLUMNS["val"], n)


def top_volume_stocks(spark: SparkSession, base: str, as_of=None, period: str = "this_week", n: int = 25) -> DataFrame:
    """The top ``n`` ranks of a volume board (ties at the cut included)."""
    return ranking.top_n(_board(spark, base, "vol", period, as_of), lb.RANK_COLUMNS["vol"], n)


def sector_value(spark: SparkSession, base: str, as_of=None, period: str = "this_year") -> DataFrame:
    """Sectors ranked by summed per-stock mean index value over ``period``."""
    return insights.sector_value(staged_view(spark, base), _as_of(spark, base, as_of), period)


def sector_volume(spark: SparkSession, base: str, as_of=None, period: str = "this_year") -> DataFrame:
    """Sectors ranked by summed per-stock mean traded volume over ``period``."""
    return insights.sector_volume(staged_view(spark, base), _as_of(spark, base, as_of), period)


def busiest_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Weekdays ranked by mean traded volume per quote."""
    return insights.busiest_period(staged_view(spark, base), "weekday")


def busiest_week(spark: SparkSession, base: str) -> DataFrame:
    """Sunday-based weeks of each year ranked by mean traded volume per quote."""
    return insights.busiest_period(staged_view(spark, base), "week")


def busiest_month(spark: SparkSession, base: str) -> DataFrame:
    """Months of each year ranked by mean traded volume per quote."""
    return insights.busiest_period(staged_view(spark, base), "month")


def busiest_year(spark: SparkSession, base: str) -> DataFrame:
    """Years ranked by mean traded volume per quote."""
    return insights.busiest_period(staged_view(spark, base), "year")


def trailing_movers(
    spark: SparkSession, base: str, as_of=None, span: str = "7 days", direction: str = "gainers", n: int = 25
) -> DataFrame:
    """Largest gainers (or losers) over a trailing span ending at ``as_of``.

    ``as_of`` is a timestamp and defaults to the latest raw quote's time.
    """
    end = to_datetime(as_of) if as_of is not None else latest_quote_time(spark, base)
    return insights.trailing_movers(staged_view(spark, base), end, span, direction, n)


def index_level(spark: SparkSession, base: str) -> DataFrame:
    """Cap-weighted index level per half-hour poll slot."""
    return insights.index_level(staged_view(spark, base))


def poll_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Collector monitoring: quotes, tickers and time span per poll slot."""
    return insights.poll_coverage(_raw(spark, base))


def approx_active_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct tickers quoted per calendar day."""
    return insights.approx_active_tickers(_raw(spark, base))


def approx_volume_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile volume per sector and month."""
    return insights.approx_volume_quantiles(staged_view(spark, base))


def before_close_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Raw quotes taken before the 16:30 collection cutoff."""
    return quality.before_close(_raw(spark, base))


def dedupe_raw_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Raw quotes reduced to one row per ticker and call time."""
    return quality.dedupe_quotes(_raw(spark, base))


def quarantine_raw_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Raw quotes set aside for leaderboards, with their reasons.

    Every row is tagged in one pass and written once to a fresh folder under
    the work folder, split by ``status`` into ``clean`` (the rows staging
    should read, reasons empty) and ``quarantined``; the quarantined rows
    are returned.
    """
    tagged = quality.tag_quotes(_raw(spark, base))
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    run = new_run_dir(spark, "quarantine")
    tagged.withColumn("status", status).write.partitionBy("status").parquet(f"{run}/rows")
    schema = tagged.schema.add("status", "string")
    rows = spark.read.schema(schema).parquet(f"{run}/rows")
    return rows.where(F.col("status") == "quarantined").drop("status")


def cap_weights(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's share of total market capitalisation."""
    return caps_ops.cap_weights(_caps(spark, base))


def missing_caps(spark: SparkSession, base: str) -> DataFrame:
    """Quoted tickers that staging drops for want of a usable cap."""
    return caps_ops.missing_caps(_raw(spark, base), _caps(spark, base))


def last_updated(spark: SparkSession, base: str) -> DataFrame:
    """When each table, and each ticker in it, was last written."""
    return freshness.last_updated({"raw_quotes": _raw(spark, base), "market_caps": _caps(spark, base)})


def freshness_check(spark: SparkSession, base: str) -> DataFrame:
    """Answers to the requested freshness checks."""
    rules = read_table(spark, base, "freshness_rules")
    return freshness.freshness_check(rules, {"raw_quotes": _raw(spark, base), "market_caps": _caps(spark, base)})


def stage_quotes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build the staged quote table, replacing any earlier contents of ``target``.

    ``target`` defaults to a fresh folder under the work folder. The table is
    partitioned by call date; the returned DataFrame reads it back with the
    staged columns.
    """
    target = target or f"{new_run_dir(spark, 'staged')}/stg_quotes"
    staging.write_staged(staged_view(spark, base), target, "overwrite")
    return staging.read_staged(spark, target).select(*schemas.STAGED_COLUMNS)


def html_constituents(spark: SparkSession, base: str) -> DataFrame:
    """Member rows of every stored member-list page."""
    return pages.html_constituents(read_table(spark, base, "member_pages"))


def decode_quotes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Decoded quote replies, one per request; undecodable ones are set aside.

    The decoded rows go to ``<target>/decoded`` and the quarantined replies,
    with their reason, to ``<target>/quarantine`` (``target`` defaults to a
    fresh folder under the work folder). Returns the decoded rows.
    """
    target = target or new_run_dir(spark, "decode_quotes")
    decoded, quarantined = payloads.decode_quote_payloads(read_table(spark, base, "quote_payloads"), sinks.materialize)
    decoded = decoded.select(*schemas.DECODED_QUOTES.fieldNames())
    sinks.write_parquet(quarantined, f"{target}/quarantine", "overwrite")
    sinks.write_parquet(decoded, f"{target}/decoded", "overwrite")
    return spark.read.schema(schemas.DECODED_QUOTES).parquet(f"{target}/decoded")


def decoded_cap_lookups(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Decoded company-info replies as (cap lookups, quarantined replies), parsed and written once."""
    return payloads.decode_cap_payloads(read_table(spark, base, "cap_payloads"), sinks.materialize)


def cap_snapshot(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The market-cap table as of ``as_of`` (default: every lookup counts).

    Replies that can't be decoded are set aside, with their reason, in a fresh
    folder under the work folder.
    """
    lookups, quarantined = decoded_cap_lookups(spark, base)
    sinks.write_parquet(quarantined, f"{new_run_dir(spark, 'cap_snapshot')}/quarantine", "overwrite")
    return payloads.cap_snapshot(lookups, to_datetime(as_of) if as_of is not None else None)


def cap_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every decoded cap lookup appended to the history table at ``target``.

    Lookups already in the table (by request id) are not appended again, so
    a rerun adds nothing. Quarantined replies go to ``<target>_quarantine``.
    Returns the history table.
    """
    target = target or f"{new_run_dir(spark, 'cap_history')}/cap_history"
    lookups, quarantined = decoded_cap_lookups(spark, base)
    sinks.append_new(lookups.select(*schemas.CAP_LOOKUPS.fieldNames()), target, schemas.CAP_LOOKUPS, ["request_id"])
    sinks.append_new(quarantined, f"{target}_quarantine", quarantined.schema, ["request_id"])
    return spark.read.schema(schemas.CAP_LOOKUPS).parquet(target)


def quote_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Raw-quote rows built from decoded quote replies and the member list."""
    decoded, _ = payloads.decode_quote_payloads(read_table(spark, base, "quote_payloads"))
    return members.quote_snapshot(decoded, html_constituents(spark, base))


def member_changes(spark: SparkSession, base: str) -> DataFrame:
    """Members added, removed or changed between consecutive page fetches."""
    return members.member_changes(sinks.materialize(html_constituents(spark, base), "constituents"))


def upsert_market_caps(
    spark: SparkSession, base: str, target: str | None = None, table: str | None = "market_caps"
) -> DataFrame:
    """Merge the latest cap lookups into the market-cap table by ticker.

    The merged table becomes the current version under ``target`` (default:
    a fresh folder under the work folder) and of the catalog table
    ``table``; it is returned as read back.
    """
    target = target or f"{new_run_dir(spark, 'market_caps')}/market_caps"
    merged = caps_ops.upsert_caps(_caps(spark, base), cap_snapshot(spark, base))
    return sinks.replace_whole(merged, target, schemas.MARKET_CAPS, table)


def overwrite_market_caps(
    spark: SparkSession, base: str, target: str | None = None, table: str | None = "market_caps"
) -> DataFrame:
    """Replace the market-cap table whole with the current snapshot.

    The snapshot becomes the current version under ``target`` and of the
    catalog table ``table``; no earlier row is part of it.
    """
    target = target or f"{new_run_dir(spark, 'market_caps')}/market_caps"
    return sinks.replace_whole(cap_snapshot(spark, base), target, schemas.MARKET_CAPS, table)


def publish_leaderboards(spark: SparkSession, base: str) -> DataFrame:
    """Publish the fifteen board views over the folder's quotes and caps, which
    are read when a view is. Returns the published (namespace, view_name) pairs."""
    return publish_over_raw(spark, table_path(base, "raw_quotes"), table_path(base, "market_caps"))


def refresh_caps_if_stale(
    spark: SparkSession, base: str, now=None, limit: str = "1d", target: str | None = None, table: str | None = "market_caps"
) -> DataFrame:
    """The cap table after a staleness check at ``now`` (default: the current
    time): unchanged when fresh, else replaced by the snapshot as of ``now``
    under ``target`` (default: a fresh folder under the work folder) and in
    the catalog table ``table``."""
    from quotelens.operators import collector

    now = to_datetime(now) if now is not None else dt.datetime.now()
    target = target or f"{new_run_dir(spark, 'market_caps')}/market_caps"
    lookups, _ = decoded_cap_lookups(spark, base)
    return collector.refresh_caps_if_stale(_caps(spark, base), lookups, now, target, limit, table)


def sector_change(spark: SparkSession, base: str, as_of=None, period: str = "this_year") -> DataFrame:
    """Sectors ranked by the cap-weighted mean percent change of their stocks over ``period``. ``as_of`` defaults to the date of the latest quote that has a market cap."""
    staged = staged_view(spark, base)
    as_of = as_of or staged.agg(F.max("call_at")).first()[0] or dt.date.today()
    return insights.sector_change(staged, period, to_date(as_of))


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Open, high, low, close and volume per ticker and day."""
    return insights.daily_bars(_raw(spark, base))


def stale_tickers(spark: SparkSession, base: str, n: int = 14, as_of=None) -> DataFrame:
    """Index members for which no quote arrived in the last ``n`` poll slots."""
    return members.stale_tickers(_raw(spark, base), html_constituents(spark, base), n, to_datetime(as_of) if as_of is not None else None)


def cap_weight_drift(spark: SparkSession, base: str) -> DataFrame:
    """How each ticker's share of total market capitalisation changed from refresh to refresh."""
    lookups, _ = decoded_cap_lookups(spark, base)
    return caps_ops.cap_weight_drift(lookups)


def member_history(spark: SparkSession, base: str) -> DataFrame:
    """The index member list as a history table of each member's details."""
    return members.member_history(sinks.materialize(html_constituents(spark, base), "constituents"))


def collector_outages(spark: SparkSession, base: str, until=None) -> DataFrame:
    """Runs of scheduled polls in which no quote arrived, up to ``until`` (default: the latest quote)."""
    return insights.collector_outages(_raw(spark, base), to_datetime(until) if until is not None else None)


def localize_quotes(spark: SparkSession, base: str, zone: str = "America/New_York") -> DataFrame:
    """Raw quotes collected on a UTC clock, brought to the local time of ``zone``."""
    return quality.localize_quotes(_raw(spark, base), zone)


def restate_past_caps(spark: SparkSession, base: str) -> DataFrame:
    """The staged table rebuilt with the market caps known when each quote was taken.

    It is written to a fresh folder and then replaces the earlier contents
    of the view ``staging.restated_quotes``.
    """
    lookups, _ = decoded_cap_lookups(spark, base)
    staged = staging.stage_with_past_caps(_raw(spark, base), lookups)
    target = f"{new_run_dir(spark, 'restated')}/stg_quotes"
    staging.write_staged(staged, target, "append")
    sinks.point_view(spark, "staging.restated_quotes", staged_table(spark, target))
    return staging.read_staged(spark, target).select(*schemas.STAGED_COLUMNS)


def rebuild_from_landing(spark: SparkSession, base: str, as_of=None, namespace: str = "rebuilt") -> DataFrame:
    """Rebuild every table from landed replies and pages alone, and return all leaderboards over them.

    Raw quotes, market caps and staged quotes are written to a fresh folder,
    with undecodable replies beside them. Once all three are complete, the
    views ``raw_quotes``, ``market_caps`` and ``stg_quotes`` of ``namespace``
    change over to them. ``as_of`` defaults to the date of the latest quote.
    """
    run = new_run_dir(spark, "rebuilt")
    decoded, bad_quotes = payloads.decode_quote_payloads(read_table(spark, base, "quote_payloads"), sinks.materialize)
    lookups, bad_caps = decoded_cap_lookups(spark, base)
    sinks.write_parquet(bad_quotes, f"{run}/quote_quarantine")
    sinks.write_parquet(bad_caps, f"{run}/cap_quarantine")
    raw = sinks.write_checked(members.quote_snapshot(decoded, html_constituents(spark, base)), f"{run}/raw_quotes", schemas.RAW_QUOTES)
    caps = sinks.write_checked(payloads.cap_snapshot(lookups), f"{run}/market_caps", schemas.MARKET_CAPS)
    staging.write_staged(build_staged(raw, caps), f"{run}/stg_quotes", "append")
    for table in ("raw_quotes", "market_caps"):
        sinks.point_view(spark, f"{namespace}.{table}", f"parquet.`{run}/{table}`")
    sinks.point_view(spark, f"{namespace}.stg_quotes", staged_table(spark, f"{run}/stg_quotes"))
    latest = raw.agg(F.max("call_at")).first()[0] or dt.datetime.now()
    return lb.all_leaderboards(staging.read_staged(spark, f"{run}/stg_quotes"), to_date(as_of or latest))


def fill_missed_polls(spark: SparkSession, base: str) -> DataFrame:
    """A price for every stock in every poll, carried over missed quotes for up to a week."""
    return series.fill_missed_polls(_raw(spark, base))


def stock_risk(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Volatility, beta and worst fall of each stock over the twelve months up to ``as_of``."""
    bars = sinks.materialize(daily_bars(spark, base), "daily-bars")
    return series.stock_risk(bars, cap_weights(spark, base), as_of)


def adjusted_quotes(spark: SparkSession, raw_quotes: DataFrame, target: str | None = None) -> DataFrame:
    """Raw quotes on the present share basis. The splits found are written to ``target`` (default: a fresh folder under the work folder)."""
    target = target or f"{new_run_dir(spark, 'splits')}/splits"
    series.find_splits(raw_quotes).write.parquet(target)
    return series.adjust_splits(raw_quotes, spark.read.parquet(target))


def board_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The daily boards of every past day, kept as a table at ``target`` (default: a fresh folder under the work folder)."""
    target = target or f"{new_run_dir(spark, 'board_history')}/board_history"
    history = lb.board_history(staged_view(spark, base))
    published.overwrite(history, target)
    return published.read(spark, target, history.schema).select(*history.columns)
