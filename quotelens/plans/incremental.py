"""Loading the staged table incrementally, by high-water mark.

The staged table is partitioned by call date. Each load reads the mark (the
largest staged call time) before it writes, stages only the new raw rows after
it and publishes them all at once, so a load that was cut off leaves the mark
where it was and can simply be run again. Late rows are picked up by a second
kind of load that looks back a bounded span behind the mark and skips (ticker,
call time) pairs already staged; it reads only the dates of that span.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.functions.calendar import wall_clock
from quotelens.operators.quality import dedupe_quotes
from quotelens.plans.staging import PARTITION_COLUMN, by_date, cap_dimension, read_staged, stage_quotes, stage_with_caps, write_staged
from quotelens.sources import published
from quotelens.sources.sinks import materialize


def latest_day(spark: SparkSession, target: str) -> dt.date | None:
    """The latest call date in the staged table, by its record of loads."""
    contents = published.current(spark, target)
    days = [part.split("=")[1] for part in (contents.partitions() if contents else []) if part[-1].isdigit()]
    return dt.date.fromisoformat(max(days)) if days else None


def high_water_mark(spark: SparkSession, target: str) -> dt.datetime | None:
    """Largest staged call time, or None for a missing or empty table. Only the latest day is read."""
    day = latest_day(spark, target)
    return read_staged(spark, target, day).agg(F.max("call_at")).first()[0] if day else None


def incremental_stage(
    spark: SparkSession,
    new_raw: DataFrame,
    market_caps: DataFrame,
    target: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Stage the raw rows later than the target's mark and append them.

    A missing or empty target is a first load of every row; ``full_refresh``
    rebuilds the target from ``new_raw`` instead. Rows at or before the mark
    are never loaded, so a second run with the same input appends nothing.
    Returns the whole target after the load.
    """
    if full_refresh:
        write_staged(stage_quotes(new_raw, market_caps), target, "overwrite")
        return read_staged(spark, target)
    mark = high_water_mark(spark, target)
    rows = new_raw if mark is None else new_raw.where(F.col("call_at") > wall_clock(mark))
    write_staged(stage_quotes(rows, market_caps), target, "append")
    return read_staged(spark, target)


def load_late_rows(
    spark: SparkSession,
    new_raw: DataFrame,
    market_caps: DataFrame,
    target: str,
    lookback: dt.timedelta = dt.timedelta(days=3),
) -> DataFrame:
    """Stage each (ticker, call time) not yet staged from ``lookback`` behind
    the mark onward, once, and append it.

    Among new rows sharing a pair the one with the largest price wins (nulls
    lowest), then the largest remaining columns in raw order. Staged pairs
    are read only from the dates that the look-back span touches.
    Returns the appended staged rows; a rerun appends nothing.
    """
    mark = high_water_mark(spark, target)
    if mark is None:
        candidates = new_raw
        staged_pairs = None
    else:
        start = mark - lookback
        candidates = new_raw.where(F.col("call_at") >= wall_clock(start))
        staged_pairs = (
            read_staged(spark, target, start.date())
            .where(F.col("call_at") >= wall_clock(start))
            .select("ticker_symbol", "call_at")
        )
    unseen = candidates if staged_pairs is None else candidates.join(staged_pairs, ["ticker_symbol", "call_at"], "left_anti")
    batch_dir = f"{target.rstrip('/')}_batches/late-{dt.datetime.now():%Y%m%dT%H%M%S%f}"
    staged = stage_quotes(dedupe_quotes(unseen), market_caps)
    # The batch is written once and appended from its files, so the rows
    # returned are exactly the rows appended.
    write_staged(staged, batch_dir, "overwrite")
    batch = read_staged(spark, batch_dir)
    write_staged(batch.select(*schemas.STAGED_COLUMNS), target, "append")
    return batch.select(*schemas.STAGED_COLUMNS)


def backfill_daily(spark: SparkSession, raw: DataFrame, market_caps: DataFrame, target: str) -> DataFrame:
    """Rebuild the staged table one calendar day at a time, in date order.

    Each day becomes visible as a load of its own. All days are staged in one
    pass, so raw rows are read once. A rerun after a failure
    goes on at the first unfinished day, whose rows are all still missing, and
    stages no row twice. Returns the target after the last day.
    """
    mark = high_water_mark(spark, target)
    raw = raw if mark is None else raw.where(F.col("call_at") > wall_clock(mark))
    caps = materialize(cap_dimension(market_caps), "caps")
    load, days = published.write_load(by_date(stage_with_caps(raw.where(F.col("call_at").isNotNull()), caps)), target, PARTITION_COLUMN)
    contents = published.current(spark, target) or published.Contents()
    for n in range(1, len(days) + 1):
        cut = [*contents.cut, load] if n < len(days) else [c for c in contents.cut if c != load]
        contents = published.publish(spark, target, replace(contents, loads={**contents.loads, load: days[:n]}, cut=list(dict.fromkeys(cut))))
    return read_staged(spark, target)


def transform_run(
    spark: SparkSession, new_raw: DataFrame, market_caps: DataFrame, target: str, full_refresh: bool = False
) -> DataFrame:
    """The transform step: stage new raw quotes, then publish the boards.

    Staging runs first (incrementally, or as a rebuild with
    ``full_refresh``); the fifteen views are published over the target only
    after it succeeded, so a failed load publishes nothing. Returns the
    staged table after the run.
    """
    from quotelens.plans.publish import publish_leaderboards, staged_table

    staged = incremental_stage(spark, new_raw, market_caps, target, full_refresh)
    publish_leaderboards(spark, staged_table(spark, target))
    return staged
