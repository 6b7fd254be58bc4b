"""Splits, gaps, risk, alerts and daily boards on small made-up quotes with known answers."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.operators import leaderboards, series
from quotelens.plans.staging import stage_quotes
from quotelens.streaming import streams

INF = float("inf")


def day(n: int, hour: int = 10, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1 + n, hour, minute)


def quotes(spark, rows):
    """Raw quotes from (call_at, ticker, price, change_point)."""
    return spark.createDataFrame([(t, k, f"{k} Corp.", "S", "I", "Here", "1K", p, c, None) for t, k, p, c in rows], schemas.RAW_QUOTES)


def test_splits_are_found_and_undone(spark):
    # A splits 2-for-1 on day 2, then 1-for-4 on day 4; B only falls by half, against its reported close.
    raw = quotes(spark, [(day(0), "A", 80.0, 0.0), (day(1), "A", 80.0, 0.0), (day(2), "A", 41.0, 1.0), (day(3), "A", None, 1.0), (day(4), "A", 168.0, 8.0), (day(1), "B", 10.0, 0.0), (day(2), "B", 5.0, -5.0), (day(3), "B", INF, None)])
    splits = series.find_splits(raw)
    assert {tuple(r) for r in splits.collect()} == {("A", day(2).date(), 2.0), ("A", day(4).date(), 0.25)}
    found = {(r.ticker_symbol, r.call_at.day - 1): (r.price, r.change_point) for r in series.adjust_splits(raw, splits).collect()}
    assert found["A", 0] == (160.0, 0.0) and found["A", 2] == (164.0, 4.0) and found["A", 3] == (None, 4.0) and found["A", 4] == (168.0, 8.0)
    assert found["B", 1] == (10.0, 0.0) and found["B", 3] == (INF, None)


def test_missed_polls_carry_the_last_price(spark):
    raw = quotes(spark, [(day(0), "A", 1.0, None), (day(0), "A", 2.0, None), (day(0, 10, 31), "B", 5.0, None), (day(0, 11), "A", 0.0, None), (day(1), "B", 6.0, None), (day(9), "B", None, None)])
    found = {(r.ticker_symbol, r.aprx_datetime): (r.price, r.quoted_at, r.carried) for r in series.fill_missed_polls(raw, dt.timedelta(days=1)).collect()}
    a, b = day(0), day(0, 10, 31)
    assert found == {
        ("A", day(0)): (1.0, a, False), ("A", day(0, 10, 30)): (1.0, a, True), ("A", day(0, 11)): (1.0, a, True), ("A", day(1)): (1.0, a, True),
        ("B", day(0, 10, 30)): (5.0, b, False), ("B", day(0, 11)): (5.0, b, True), ("B", day(1)): (6.0, day(1), False),
    }


def test_risk_of_two_stocks(spark):
    closes = {"A": [100.0, 110.0, 99.0, 108.9], "B": [50.0, 50.0, None, 50.0]}
    bars = spark.createDataFrame([(k, day(i).date(), c) for k, values in closes.items() for i, c in enumerate(values) if c], "ticker_symbol string, quote_date date, close double")
    weights = spark.createDataFrame([("A", 1.0), ("B", 0.0)], "ticker_symbol string, weight double")
    found = {r.ticker_symbol: r for r in series.stock_risk(bars, weights).collect()}
    a, b = found["A"], found["B"]
    assert (a.return_days, b.return_days) == (3, 1) and b.volatility is None and b.beta is None
    assert a.beta == pytest.approx(1) and a.volatility == pytest.approx(0.11547, abs=1e-5) and a.max_drawdown == pytest.approx(0.1) and b.max_drawdown == 0


def test_alerts_of_a_densely_quoted_stock(spark):
    at = F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 40_000).cast("timestamp_ntz")
    dense = spark.range(100_000).select(F.lit("ABC").alias("ticker_symbol"), at.alias("call_at"), F.when(F.col("id") == 0, 100.0).otherwise(103.0).alias("price"))
    began = time.monotonic()
    found = series.price_alerts(dense, 2.0, dt.timedelta(minutes=75)).groupBy("starting_at", "starting_price", "pcnt_change").count().collect()
    assert [tuple(row) for row in found] == [(dt.datetime(2023, 11, 14, 22, 13, 20), 100.0, 3.0, 99_999)]
    assert time.monotonic() - began < 60  # Comparing each quote with all of its span takes minutes.


def test_late_quotes_correct_alerts(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))

    def land(*rows):
        quotes(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        streams.price_alerts_stream(spark, streams.read_landed(spark, landing, schemas.RAW_QUOTES, 1), target, checkpoint)
        return {(r.call_at, r.starting_at, round(r.pcnt_change, 6)) for r in streams.read_price_alerts(spark, target).collect()}

    assert land((day(0, 10), "A", 100.0, None), (day(0, 11), "A", 103.0, None)) == {(day(0, 11), day(0, 10), 3.0)}
    # A late quote an hour and a quarter before 11:00 becomes its start, and takes the alert back.
    assert land((day(0, 9, 45), "A", 102.0, None), (day(3), "A", 50.0, None)) == set()
    assert land((day(3, 10, 30), "A", 40.0, None)) == {(day(3, 10, 30), day(3), -20.0)}


def test_daily_boards_remember_the_day_before(spark):
    raw = quotes(spark, [(day(0), "A", 10.0, None), (day(0, 11), "A", 11.0, None), (day(0), "B", 10.0, None), (day(2), "A", 10.0, None), (day(2), "B", 10.0, None), (day(2, 11), "B", 12.0, None), (day(2), "C", INF, None)])
    caps = spark.createDataFrame([(k, 100, day(0)) for k in "ABC"], schemas.MARKET_CAPS)
    history = leaderboards.board_history(stage_quotes(raw, caps)).where("board = 'chg_today'").collect()
    found = {(r.board_date.day - 1, r.ticker_symbol): (r.board_rank, r.measure, r.previous_rank, r.rank_change) for r in history}
    assert found[0, "A"] == (1, 10.0, None, None) and found[2, "A"] == (2, 0.0, 1, -1) and found[2, "B"] == (1, 20.0, 2, 1)
    assert found[2, "C"] == (3, None, None, None)
