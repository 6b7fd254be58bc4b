"""Index membership over time: changes between fetches and as-of lookups.

Member rows come from stored pages (see ``quotelens.sources.pages``). The
set of pages is small and grows slowly, so per-page windows are cheap; the
quote side of an as-of lookup is large and is never windowed or sorted by
ticker. It is joined on ticker with a time-range condition against one
validity interval per change of a ticker's details, which the planner broadcasts when the
interval table is small and otherwise sort-merge joins with adaptive skew
splitting of the hot ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.calendar import snap_half_hour, wall_clock

from quotelens.sources.pages import MEMBER_CELLS

DETAIL_CELLS = [c for c in MEMBER_CELLS if c != "ticker_symbol"]


def first_listing_per_page(constituents: DataFrame) -> DataFrame:
    """One row per (page, ticker): the ticker's first row in the page."""
    first = F.min(F.struct("member_position", *DETAIL_CELLS)).alias("_first")
    return constituents.groupBy("url", "page_id", "fetched_at", "ticker_symbol").agg(first).select(
        "url", "page_id", "fetched_at", "ticker_symbol", *[F.col(f"_first.{c}").alias(c) for c in DETAIL_CELLS]
    )


def consecutive_pages(constituents: DataFrame) -> DataFrame:
    """Each page after the first of its url, with the page fetched before it.

    Columns: url, page_id, fetched_at, previous_page_id. Pages are ordered by
    fetch time, then page id.
    """
    pages = constituents.select("url", "page_id", "fetched_at").distinct()
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    return pages.withColumn("previous_page_id", F.lag("page_id").over(order)).where(
        F.col("previous_page_id").isNotNull()
    )


def member_changes(constituents: DataFrame) -> DataFrame:
    """Members added, removed or changed between consecutive fetches.

    Columns: url, page_id, fetched_at (of the later page), previous_page_id,
    ticker_symbol, change_kind (``added``, ``removed`` or ``changed``). A
    change is any exact difference in name, sector, industry or location.
    """
    listings = first_listing_per_page(constituents)
    pairs = consecutive_pages(constituents)
    cells = [F.col(c) for c in DETAIL_CELLS]
    later = pairs.join(listings.select("page_id", "ticker_symbol", *cells), "page_id").select(
        "url", "page_id", "fetched_at", "previous_page_id", "ticker_symbol",
        F.struct(*cells).alias("_new"),
    )
    earlier = (
        pairs.join(
            listings.select(F.col("page_id").alias("previous_page_id"), "ticker_symbol", *cells), "previous_page_id"
        )
        .select("url", "page_id", "fetched_at", "previous_page_id", "ticker_symbol", F.struct(*cells).alias("_old"))
    )
    both = later.join(earlier, ["url", "page_id", "fetched_at", "previous_page_id", "ticker_symbol"], "full_outer")
    kind = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("_new").eqNullSafe(F.col("_old")), F.lit("changed"))
    )
    return both.select("url", "page_id", "fetched_at", "previous_page_id", "ticker_symbol", kind.alias("change_kind")).where(
        F.col("change_kind").isNotNull()
    )


def listing_intervals(constituents: DataFrame) -> DataFrame:
    """Per ticker and change of its details: the time range in which they are
    those of the latest fetched page listing the ticker.

    Columns: ticker_symbol, valid_from (fetch time of the first page with these
    details), valid_to (that of the first page with other ones, null for the
    last) and the detail cells. Pages are ordered by fetch time, then page id.
    Repeated fetches of an unchanged list add no row, so an as-of join meets
    each ticker's changes, not its pages.
    """
    order = Window.partitionBy("ticker_symbol").orderBy("fetched_at", "page_id")
    details = F.struct(*DETAIL_CELLS)
    listings = first_listing_per_page(constituents).withColumn("_before", F.lag(details).over(order))
    changes = listings.where(F.col("_before").isNull() | ~details.eqNullSafe(F.col("_before")))
    return changes.select(
        "ticker_symbol",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        *DETAIL_CELLS,
    )


def member_history(constituents: DataFrame) -> DataFrame:
    """Which details each member had on each list address, and from when until when.

    One row per longest run of consecutive pages of a url that list the ticker
    with equal details. valid_from is the fetch time of the run's first page,
    valid_to that of the url's next page after the run (null if there is none).
    A ticker that leaves and returns has two rows.
    """
    by_url = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pages = constituents.select("url", "page_id", "fetched_at").distinct()
    pages = pages.select("page_id", F.row_number().over(by_url).alias("_number"), F.lead("fetched_at").over(by_url).alias("_next"))
    by_ticker = Window.partitionBy("url", "ticker_symbol").orderBy("_number")
    details = F.struct(*DETAIL_CELLS)
    goes_on = (F.lag("_number").over(by_ticker) == F.col("_number") - 1) & details.eqNullSafe(F.lag(details).over(by_ticker))
    listings = first_listing_per_page(constituents).join(pages, "page_id").withColumn("_new", F.when(goes_on, 0).otherwise(1))
    runs = listings.withColumn("_run", F.sum("_new").over(by_ticker)).groupBy("url", "ticker_symbol", "_run").agg(
        F.min(F.struct("_number", "page_id", "fetched_at", *DETAIL_CELLS)).alias("_first"), F.max(F.struct("_number", "_next")).alias("_last")
    )
    return runs.select(
        "url", "ticker_symbol", F.col("_first.page_id").alias("first_page_id"), *[F.col(f"_first.{c}").alias(c) for c in DETAIL_CELLS],
        F.col("_first.fetched_at").alias("valid_from"), F.col("_last._next").alias("valid_to"),
    )


def with_listing_as_of(events: DataFrame, constituents: DataFrame, time_column: str) -> DataFrame:
    """``events`` joined with the listing of its ticker in force at
    ``time_column``: from the latest page fetched at or before that time that
    lists the ticker. Events with no such listing are dropped."""
    intervals = listing_intervals(constituents).withColumnRenamed("ticker_symbol", "_ticker")
    t = F.col(time_column)
    cond = (
        (F.col("ticker_symbol") == F.col("_ticker"))
        & (t >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    return events.join(intervals, cond, "inner").drop("_ticker", "valid_from", "valid_to")


def quote_snapshot(decoded: DataFrame, constituents: DataFrame) -> DataFrame:
    """Raw-quote rows from decoded replies (which carry ``fetched_at``) and
    the member list: the ten columns of the raw quote table, in order."""
    joined = with_listing_as_of(decoded, constituents, "fetched_at")
    return joined.select(
        "call_at", "ticker_symbol", *DETAIL_CELLS, "total_vol", "price", "change_point", "change_percentage"
    )


def stale_tickers(raw_quotes: DataFrame, constituents: DataFrame, n: int = 14, as_of=None) -> DataFrame:
    """Listed tickers without a quote in the ``n`` latest poll slots.

    A ticker is listed if it is on the latest page of any address. Columns:
    ticker_symbol, last_call_at (null if never quoted) and missed_slots, the
    poll slots since that quote. Quotes and pages after ``as_of`` don't count.
    """
    if as_of is not None:
        raw_quotes = raw_quotes.where(F.col("call_at") <= wall_clock(as_of))
        constituents = constituents.where(F.col("fetched_at") <= wall_clock(as_of))
    latest = constituents.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
    listed = constituents.join(latest, "url").where((F.col("page_id") == F.col("_latest.page_id")) & F.col("ticker_symbol").isNotNull()).select("ticker_symbol").distinct()
    last = raw_quotes.groupBy("ticker_symbol").agg(F.max("call_at").alias("last_call_at"))
    slots = raw_quotes.select(snap_half_hour(F.col("call_at")).alias("_slot")).distinct()
    # One row per half hour of the calendar, however many quotes there are.
    later = slots.withColumn("_later", F.row_number().over(Window.orderBy(F.col("_slot").desc())) - 1)
    total = slots.agg(F.count(F.lit(1)).alias("_total"))
    rows = listed.join(last, "ticker_symbol", "left").withColumn("_slot", snap_half_hour(F.col("last_call_at"))).join(later, "_slot", "left").join(F.broadcast(total))
    missed = F.coalesce(F.col("_later"), F.col("_total")).cast("bigint")
    return rows.where(F.col("last_call_at").isNull() | (missed >= n)).select("ticker_symbol", "last_call_at", missed.alias("missed_slots"))
