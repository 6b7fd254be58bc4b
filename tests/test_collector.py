"""The collector's steps: per-symbol lookups, cap refresh and one cycle."""

import datetime as dt
from collections import Counter

import pytest

from quotelens import jobs, schemas
from quotelens.operators import collector
from quotelens.plans.staging import read_staged
from quotelens.sources import pages, published
from quotelens.sources.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_fetch_calls_each_symbol_once_and_lands_errors(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def lookup(symbol):
        calls.add(1)
        if symbol.startswith("B"):
            raise RuntimeError("lookup refused")
        return '{"symbol": "%s"}' % symbol

    # Made-up symbols, with repeats and a null.
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("AAA",), (None,), ("CCC",)], "ticker_symbol string")
    landed = collector.fetch_per_symbol(symbols, lookup, str(tmp_path / "replies"), partitions=3)
    rows = {r["ticker_symbol"]: r for r in landed.collect()}
    assert sorted(rows) == ["AAA", "BBB", "CCC"]
    assert calls.value == 3
    assert rows["BBB"]["body"] is None and "lookup refused" in rows["BBB"]["error"]
    assert rows["AAA"]["body"] == '{"symbol": "AAA"}' and rows["AAA"]["error"] is None
    assert landed.select("request_id").distinct().count() == 3


def test_refresh_only_when_stale(spark, tmp_path):
    base = data_dir("sf0.01")
    caps = read_table(spark, base, "market_caps")
    last = caps.agg({"call_at": "max"}).first()[0]
    fresh = jobs.refresh_caps_if_stale(spark, base, now=last + dt.timedelta(hours=1), target=str(tmp_path / "a"))
    assert Counter(spark_rows(fresh)) == Counter(spark_rows(caps))
    now = last + dt.timedelta(days=2)
    stale = jobs.refresh_caps_if_stale(spark, base, now=now, target=str(tmp_path / "b"))
    assert sorted(spark_rows(stale)) == sorted(spark_rows(jobs.cap_snapshot(spark, base, as_of=now)))
    with pytest.raises(ValueError):
        jobs.refresh_caps_if_stale(spark, base, now=now, limit="1h30m", target=str(tmp_path / "c"))


def _cycle(spark, base, start, now, tmp_path):
    lookups, _ = jobs.decoded_cap_lookups(spark, base)
    return collector.ingest_cycle(
        read_table(spark, base, "quote_payloads"),
        pages.html_constituents(read_table(spark, base, "member_pages")),
        read_table(spark, base, "market_caps"),
        lookups,
        start,
        now,
        str(tmp_path / "raw"),
        str(tmp_path / "caps"),
        str(tmp_path / "quarantine"),
    )


def test_cycle_after_close_does_nothing(spark, tmp_path):
    base = data_dir("odd")
    appended, caps = _cycle(spark, base, dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 16, 30), tmp_path)
    assert appended.count() == 0
    assert not (tmp_path / "raw").exists()


def test_cycle_appends_window_rows_twice_when_run_twice(spark, tmp_path):
    base = data_dir("sf0.01")
    start, now = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 16, 29, 59)
    first, _ = _cycle(spark, base, start, now, tmp_path)
    expected = [r for r in spark_rows(jobs.quote_snapshot(spark, base)) if start <= r[0] < now]
    assert Counter(spark_rows(first)) == Counter(expected)
    _cycle(spark, base, start, now, tmp_path)
    table = spark.read.schema(schemas.RAW_QUOTES).parquet(str(tmp_path / "raw"))
    assert table.count() == 2 * len(expected)


def test_repeated_fetch_skips_finished_lookups(spark, tmp_path):
    def lookup(symbol):
        if symbol == "T7" and not (tmp_path / "up").exists():
            raise KeyboardInterrupt  # ends the task, unlike an error of the lookup
        (tmp_path / f"asked-{symbol}").open("a").write("x")
        return symbol

    symbols = spark.createDataFrame([(f"T{i}",) for i in range(12)], "ticker_symbol string")
    target = str(tmp_path / "replies")
    with pytest.raises(Exception):
        collector.fetch_per_symbol(symbols, lookup, target, partitions=1, call="noon")
    done = len(list(tmp_path.glob("asked-*")))
    (tmp_path / "up").touch()
    landed = collector.fetch_per_symbol(symbols, lookup, target, partitions=1, call="noon")
    assert 0 < done < 12 and sorted(r.body for r in landed.collect()) == sorted(f"T{i}" for i in range(12))
    assert all(path.read_text() == "x" for path in tmp_path.glob("asked-*"))


def test_refreshed_caps_reach_later_staging(spark, tmp_path):
    """Two cycles with made-up services: caps are looked up when stale, and jobs over the folder then use them."""
    folder, first = str(tmp_path), dt.datetime(2024, 5, 6, 10)
    published.overwrite(spark.createDataFrame([("AB.C", 5, first)], schemas.MARKET_CAPS), f"{folder}/market_caps.parquet")
    cells = "".join(f"<td>{c}\n</td>" for c in ("AB.C", "Abc", "Energy", "Oil", "Austin, Texas"))
    page = f"<table class='wikitable sortable'><tr><th>Symbol</th></tr><tr>{cells}</tr></table>"
    services = collector.Services(lambda url: page, lambda symbol: '{"price": 10, "total_vol": "2K"}', lambda symbol: '{"marketCap": 70}' if symbol == "AB-C" else "")
    run = lambda now: [(r.ticker_symbol, r.call_at, r.hq_state, r.market_cap) for r in collector.live_cycle(spark, folder, ["list"], services, now).collect()]
    next_day = first + dt.timedelta(days=1)
    assert run(first) == [("AB.C", first, "Texas", 5)]
    assert run(next_day) == run(next_day) == [("AB.C", next_day, "Texas", 70)]
    assert run(next_day.replace(hour=16, minute=30)) == []
    assert sorted(r.market_cap for r in jobs.staged_view(spark, folder).collect()) == [70, 70]
    assert sorted(r.market_cap for r in read_staged(spark, f"{folder}/stg_quotes").collect()) == [5, 70]
