"""Loads that are visible whole or not at all, and merging of their files. Rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.plans import incremental, staging
from quotelens.plans.publish import staged_table
from quotelens.sources import published
from quotelens.streaming import streams
from tests.compare import spark_rows
from tests.conftest import data_dir
from quotelens.sources.tables import read_table


@pytest.fixture
def tables(spark):
    """Two weeks of quotes, and the caps."""
    raw = read_table(spark, data_dir("sf0.001"), "raw_quotes")
    return raw.where("call_at >= '2024-01-08' AND call_at < '2024-01-20'").cache(), read_table(spark, data_dir("sf0.001"), "market_caps")


def rows(staged):
    return Counter(spark_rows(staged.select(*schemas.STAGED_COLUMNS)))


def test_a_load_that_was_cut_off_is_done_again(spark, tables, tmp_path, monkeypatch):
    raw, caps = tables
    target, whole = str(tmp_path / "staged"), rows(staging.stage_quotes(raw, caps))
    incremental.incremental_stage(spark, raw.where("call_at < '2024-01-10'"), caps, target)
    before = rows(staging.read_staged(spark, target))

    def fail(*args):
        raise OSError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(published, "publish", fail)  # its files are written, but not yet counted
        with pytest.raises(OSError):
            incremental.incremental_stage(spark, raw, caps, target)
    assert rows(staging.read_staged(spark, target)) == before
    assert rows(incremental.incremental_stage(spark, raw, caps, target)) == whole
    assert rows(incremental.incremental_stage(spark, raw, caps, target)) == whole


def test_a_backfill_goes_on_at_the_first_unfinished_day(spark, tables, tmp_path, monkeypatch):
    raw, caps = tables
    target, publish, days = str(tmp_path / "staged"), published.publish, []

    def four_days(spark, root, contents):
        if len(days) == 4:
            raise OSError("stopped")
        days.append(publish(spark, root, contents))
        return days[-1]

    with monkeypatch.context() as stopped:
        stopped.setattr(published, "publish", four_days)
        with pytest.raises(OSError):
            incremental.backfill_daily(spark, raw, caps, target)
    dates = [r[0] for r in raw.selectExpr("date(call_at) AS day").distinct().orderBy("day").collect()]
    assert incremental.latest_day(spark, target) == dates[3]
    assert rows(incremental.backfill_daily(spark, raw, caps, target)) == rows(staging.stage_quotes(raw, caps))


def test_a_backfill_over_months_reads_raw_quotes_once(spark, tables, tmp_path, monkeypatch):
    raw, caps = tables
    raw = raw.union(raw.withColumn("call_at", F.expr("call_at + INTERVAL 70 DAYS")))
    write, loads = published.write_load, []
    monkeypatch.setattr(published, "write_load", lambda *args: loads.append(args) or write(*args))
    assert rows(incremental.backfill_daily(spark, raw, caps, str(tmp_path / "staged"))) == rows(staging.stage_quotes(raw, caps))
    assert len(loads) == 1


def test_merging_keeps_rows_readers_and_later_loads(spark, tables, tmp_path):
    raw, caps = tables
    target = str(tmp_path / "staged")
    for hour in (11, 13, 15, 24):
        start = {11: 0, 13: 11, 15: 13, 24: 15}[hour]
        staging.write_staged(staging.stage_quotes(raw.where(f"call_at < '2024-01-18' AND hour(call_at) >= {start} AND hour(call_at) < {hour}"), caps), target, "append")
    earlier = staging.read_staged(spark, target)
    whole, view = rows(earlier), staged_table(spark, target)
    few = staging.compact_staged(spark, target)
    assert rows(few) == whole == rows(earlier) == rows(spark.table(view))
    assert len(few.inputFiles()) == few.select("call_date").distinct().count() < len(earlier.inputFiles())
    assert staging.compact_staged(spark, target).inputFiles() == few.inputFiles()
    whole = rows(staging.stage_quotes(raw, caps))
    assert rows(incremental.incremental_stage(spark, raw, caps, target)) == whole
    assert staged_table(spark, target) == view and rows(spark.table(view)) == whole
    assert incremental.high_water_mark(spark, target) == max(r[0] for r in whole)


def test_batches_count_once_and_are_merged(spark, tmp_path):
    root, schema = str(tmp_path / "running"), streams.LATEST_QUOTES
    write = streams.update_writer(spark, root, schema, ["ticker_symbol"], "stream", merge_every=5)
    for batch in range(100):
        update = spark.createDataFrame([(f"T{batch % 7}", dt.datetime(2024, 1, 1), float(batch), "n", "i")], schema)
        write(update, batch)
    write(update, 99)
    assert {(r.ticker_symbol, r.price) for r in streams.latest_updates(spark, root, schema, ["ticker_symbol"]).collect()} == {(f"T{b % 7}", float(b)) for b in range(93, 100)}
    assert len(published.current(spark, root).loads) <= 6
