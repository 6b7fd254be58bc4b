"""Hand-worked cases of bars, sector changes, stale tickers, cap drift and wall-clock filters. All quotes are made up for the tests."""

import datetime as dt

from quotelens import schemas
from quotelens.functions.calendar import wall_clock
from quotelens.functions.durations import limit_count
from quotelens.functions.volume import parse_volume
from quotelens.operators import caps, freshness, insights, members, quality
from quotelens.operators.collector import fetch_per_symbol
from quotelens.plans.staging import stage_quotes
from quotelens.sources import payloads
from pyspark.sql import functions as F


def at(text):
    return dt.datetime.fromisoformat(text)


def quotes(spark, *rows):
    """(time, ticker, sector, volume, price) as raw quotes."""
    return spark.createDataFrame([(at(t), k, "Name", s, "Industry", "City, Texas", v, p, 0.0, 0.0) for t, k, s, v, p in rows], "call_at timestamp_ntz, ticker_symbol string, stock_name string, sector string, industry string, hq_location string, total_vol string, price double, change_point double, change_percentage double").select(*schemas.RAW_COLUMNS)


def test_daily_bar_ignores_repeats_and_unusable_prices(spark):
    raw = quotes(spark, ("2024-01-02 09:30", "A", "S", "1K", 5.0), ("2024-01-02 09:30", "A", "S", "2K", 4.0), ("2024-01-02 12:00", "A", "S", "x", 9.0), ("2024-01-02 12:00", "A", "S", "x", 9.0),
                 ("2024-01-02 16:00", "A", "S", None, 7.0), ("2024-01-02 17:00", "A", "S", None, float("nan")), ("2024-01-02 18:00", "A", "S", None, 0.0))
    assert [tuple(r) for r in insights.daily_bars(raw).collect()] == [("A", dt.date(2024, 1, 2), 4.0, 9.0, 4.0, 7.0, 2000.0, 3)]


def test_sector_change_weighs_by_cap(spark):
    raw = quotes(spark, ("2024-01-02 09:30", "A", "S", None, 10.0), ("2024-01-03 09:30", "A", "S", None, 11.0), ("2024-01-02 09:30", "B", "S", None, 10.0), ("2024-01-03 09:30", "B", "S", None, 9.0), ("2024-01-02 09:30", "C", "T", None, 10.0))
    market = spark.createDataFrame([("A", 3, at("2024-01-01")), ("B", 1, at("2024-01-01")), ("C", 1, at("2024-01-01"))], schemas.MARKET_CAPS)
    rows = insights.sector_change(stage_quotes(raw, market), "this_year", "2024-02-01").orderBy("sector_change_rank").collect()
    assert [tuple(r) for r in rows] == [(1, "S", 5.0, 2), (2, "T", 0.0, 1)]


def test_stale_tickers_counts_missed_slots(spark):
    raw = quotes(spark, ("2024-01-02 09:30", "A", "S", None, 1.0), ("2024-01-02 10:00", "B", "S", None, 1.0), ("2024-01-02 10:30", "B", "S", None, None))
    page = lambda i, t, k: (i, "u", at(t), 0, k, "", "", "", "")
    listed = spark.createDataFrame([page(1, "2024-01-01", "OLD"), page(2, "2024-01-02", "A"), page(2, "2024-01-02", "B"), page(2, "2024-01-02", "NEW")], schemas.CONSTITUENTS)
    rows = members.stale_tickers(raw, listed, n=2).orderBy("ticker_symbol").collect()
    assert [tuple(r) for r in rows] == [("A", at("2024-01-02 09:30"), 2), ("NEW", None, 3)]


def test_cap_drift_skips_failed_refreshes(spark):
    looked = [(1, "A", 1, "2024-01-01"), (2, "B", 3, "2024-01-01"), (3, "A", None, "2024-02-01"), (4, "B", 3, "2024-02-01"), (5, "A", 1, "2024-03-01"), (6, "B", 1, "2024-03-01")]
    rows = caps.cap_weight_drift(spark.createDataFrame([(i, k, c, at(t)) for i, k, c, t in looked], schemas.CAP_LOOKUPS)).orderBy("refresh_date", "ticker_symbol").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 2, 1), "B", dt.date(2024, 1, 1), 0.75, 1.0, 0.25), (dt.date(2024, 3, 1), "A", dt.date(2024, 1, 1), 0.25, 0.5, 0.25), (dt.date(2024, 3, 1), "B", dt.date(2024, 2, 1), 1.0, 0.5, -0.5)]


def test_wall_clock_literal_does_not_depend_on_the_machine(spark, monkeypatch):
    import time

    for zone in ("America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert spark.range(1).select(wall_clock(at("2024-07-01")).cast("string")).first()[0] == "2024-07-01 00:00:00"
    monkeypatch.undo()
    time.tzset()


def test_final_newlines_and_fractions_are_not_numbers(spark):
    row = spark.createDataFrame([("12\nK", "8.2M ", "1d\n")], "a string, b string, c string").select(parse_volume(F.col("a")), parse_volume(F.col("b")), limit_count(F.col("c"))).first()
    assert tuple(row) == (None, None, None)
    bodies = ['{"marketCap": 3.0}', '{"marketCap": 3}', '{"marketCap": "3"}', '{"marketCap": "3\\n"}', '{"marketCap": 1500.0}']
    replies = spark.createDataFrame([(i, "A", at("2024-01-01"), b, None) for i, b in enumerate(bodies)], "request_id long, ticker_symbol string, fetched_at timestamp_ntz, body string, error string")
    lookups, _ = payloads.decode_cap_payloads(replies)
    assert [r.market_cap for r in lookups.orderBy("request_id").collect()] == [None, 3, 3, None, None]


def test_two_polls_keep_all_their_replies(spark, tmp_path):
    symbols = spark.createDataFrame([("A",), ("B",)], "ticker_symbol string")
    polls = [fetch_per_symbol(symbols, lambda symbol: "{}", str(tmp_path / "landed")) for _ in range(2)]
    assert [p.count() for p in polls][1] == 2
    decoded, _ = payloads.decode_quote_payloads(spark.read.parquet(str(tmp_path / "landed")))
    assert decoded.count() == 4


def member(page, time, ticker, name="Name", url="u", position=1):
    return (page, url, at(time), position, ticker, name, "Sector", "Industry", "City, Texas")


def test_unchanged_pages_add_no_listing_interval(spark):
    minutes = [dt.timedelta(minutes=i) for i in range(1000)]
    pages = [(i, "u", at("2024-01-01") + m, 1, "A", "Old" if i < 500 else "New", "", "", "") for i, m in enumerate(minutes)]
    rows = members.listing_intervals(spark.createDataFrame(pages, schemas.CONSTITUENTS)).orderBy("valid_from").collect()
    change = at("2024-01-01") + minutes[500]
    assert [(r.valid_from, r.valid_to, r.stock_name) for r in rows] == [(at("2024-01-01"), change, "Old"), (change, None, "New")]


def test_member_history_splits_at_changes_and_absences(spark):
    listed = spark.createDataFrame(
        [
            member(1, "2024-01-01", "A"), member(1, "2024-01-01", "B"), member(1, "2024-01-01", "A", "Second row", position=2),
            member(2, "2024-01-02", "A"),
            member(3, "2024-01-03", "A", "New name"), member(3, "2024-01-03", "B"),
            member(9, "2024-01-02", "A", url="other"),
        ],
        schemas.CONSTITUENTS,
    )
    rows = members.member_history(listed).select("url", "ticker_symbol", "first_page_id", "stock_name", "valid_from", "valid_to")
    assert sorted((tuple(r) for r in rows.collect()), key=repr) == sorted(
        [
            ("u", "A", 1, "Name", at("2024-01-01"), at("2024-01-03")), ("u", "A", 3, "New name", at("2024-01-03"), None),
            ("u", "B", 1, "Name", at("2024-01-01"), at("2024-01-02")), ("u", "B", 3, "Name", at("2024-01-03"), None),
            ("other", "A", 9, "Name", at("2024-01-02"), None),
        ],
        key=repr,
    )


def test_outages_span_weekends_and_stop_before_the_end(spark):
    # 2024-01-05 is a Friday. A Saturday quote doesn't end the outage.
    raw = quotes(spark, ("2024-01-05 15:00:05", "A", "S", None, 1.0), ("2024-01-06 12:00", "A", "S", None, 1.0), ("2024-01-08 10:00", "A", "S", None, None), ("2024-01-08 11:10", "B", "S", None, 1.0))
    missed = lambda until=None: sorted(tuple(r) for r in insights.collector_outages(raw, until).collect())
    first = (at("2024-01-05 15:30"), at("2024-01-08 09:30"), 3)
    assert missed() == [first, (at("2024-01-08 10:30"), at("2024-01-08 10:30"), 1)]
    assert missed(at("2024-01-08 10:44")) == [first]
    assert missed(at("2024-01-01")) == []
    assert insights.collector_outages(raw.limit(0)).collect() == []


def test_local_time_follows_summer_time(spark):
    cases = {
        "2024-01-15 14:30:00": "2024-01-15 09:30:00", "2024-07-15 14:30:00.25": "2024-07-15 10:30:00.25", "2024-03-10 06:59:59": "2024-03-10 01:59:59",
        "2024-03-10 07:00:00": "2024-03-10 03:00:00", "2024-11-03 05:30:00": "2024-11-03 01:30:00", "2024-11-03 06:30:00": "2024-11-03 01:30:00",
    }
    raw = quotes(spark, *[(t, t, "S", None, 1.0) for t in cases])
    local = quality.localize_quotes(raw)
    assert local.schema == raw.schema
    assert {r.ticker_symbol: r.call_at for r in local.collect()} == {k: at(v) for k, v in cases.items()}


def test_freshness_by_hand(spark):
    raw = quotes(spark, ("2024-01-02 23:59", "A", "S", None, 1.0), ("2024-01-03 10:00", "B", "S", None, 1.0), ("2024-01-03 12:00", "A", "S", None, 1.0))
    asked = [(1, "A", "1d", "2024-01-03 00:01"), (2, "A", "1h", "2024-01-03 12:59:59"), (3, "A", "1h", "2024-01-03 13:00"), (4, None, "2h", "2024-01-03 11:00"), (5, "C", "1d", "2024-01-03"), (6, "B", "1 d", "2024-02-01")]
    rules = spark.createDataFrame([(i, "raw_quotes", k, age, at(t)) for i, k, age, t in asked], schemas.TABLES["freshness_rules"])
    answers = freshness.freshness_check(rules, {"raw_quotes": raw})
    assert {r.rule_id: (r.last_updated, r.is_fresh) for r in answers.collect()} == {
        1: (at("2024-01-02 23:59"), False), 2: (at("2024-01-03 12:00"), True), 3: (at("2024-01-03 12:00"), False),
        4: (at("2024-01-03 10:00"), True), 5: (None, None), 6: (at("2024-01-03 10:00"), None),
    }
