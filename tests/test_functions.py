"""Hand-worked cases for the column functions and one day end to end, plus
properties that must hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelens import schemas
from quotelens.functions import calendar as cal
from quotelens.functions import location as loc
from quotelens.functions.text import dashed_symbol, dotted_symbol, strip_trailing_newlines
from quotelens.functions.volume import parse_volume
from quotelens.operators import leaderboards as lb
from quotelens.operators.caps import cap_weights
from quotelens.operators.ranking import dense_rank
from quotelens.plans.staging import stage_quotes

D = dt.datetime


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_text_and_symbols(spark):
    assert _one(spark, strip_trailing_newlines, "A\n\n", "string") == "A"
    assert _one(spark, strip_trailing_newlines, "A \n", "string") == "A "
    assert _one(spark, strip_trailing_newlines, "A\nB\n", "string") == "A\nB\n"
    assert _one(spark, strip_trailing_newlines, "\n", "string") == "\n"
    assert _one(spark, lambda c: dotted_symbol(dashed_symbol(c)), "BBB.B", "string") == "BBB.B"
    assert _one(spark, dashed_symbol, "BBB.B", "string") == "BBB-B"


def test_locations(spark):
    # Made-up headquarters values covering each shape.
    cases = {
        "Austin, Texas": ("Austin", "Texas", "United States of America"),
        "Dublin, Ireland": ("Dublin", None, "Ireland"),
        "Washington, D.C.": ("Washington", None, "D.C."),
        "Toronto, Ontario, Canada": ("Toronto", None, "Ontario"),
        "Remote": ("Remote", None, None),
        "Tbilisi, Georgia": ("Tbilisi", "Georgia", "United States of America"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {
        r["v"]: (r["c"], r["s"], r["n"])
        for r in df.select("v", loc.hq_city(F.col("v")).alias("c"), loc.hq_state(F.col("v")).alias("s"),
                           loc.hq_country(F.col("v")).alias("n")).collect()
    }
    assert got == cases


def test_volume_text(spark):
    cases = {"12.5K": 12500.0, "8.2M": 8200000.0, "950": None, "1.2B": None, "3k": None, "xM": None, "1dK": None,
             " 4.1M": 4100000.0, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["p"] for r in df.select("v", parse_volume(F.col("v")).alias("p")).collect()}
    assert got == cases


def test_slots_weeks_and_cutoff(spark):
    rows = [D(2024, 1, 1, 10, 14, 59), D(2024, 1, 1, 10, 15), D(2024, 1, 1, 10, 44, 59), D(2024, 1, 1, 10, 45),
            D(2023, 12, 31, 23, 45), D(2023, 1, 1, 12), D(2024, 1, 7, 12), D(2024, 1, 1, 16, 29, 59),
            D(2024, 1, 1, 3), D(2024, 1, 1, 16, 30)]
    df = spark.createDataFrame([(r,) for r in rows], "t timestamp_ntz")
    t = F.col("t")
    got = {r["t"]: r for r in df.select("t", cal.snap_half_hour(t).alias("s"), cal.sunday_week(t).alias("w"),
                                         cal.year_of(t).alias("y"), cal.clock_before(t, 16, 30).alias("b")).collect()}
    assert got[D(2024, 1, 1, 10, 14, 59)]["s"] == D(2024, 1, 1, 10)
    assert got[D(2024, 1, 1, 10, 15)]["s"] == D(2024, 1, 1, 10, 30)
    assert got[D(2024, 1, 1, 10, 44, 59)]["s"] == D(2024, 1, 1, 10, 30)
    assert got[D(2024, 1, 1, 10, 45)]["s"] == D(2024, 1, 1, 11)
    assert got[D(2023, 12, 31, 23, 45)]["s"] == D(2024, 1, 1) and got[D(2023, 12, 31, 23, 45)]["y"] == 2023
    assert (got[D(2023, 1, 1, 12)]["w"], got[D(2024, 1, 1, 10, 15)]["w"], got[D(2024, 1, 7, 12)]["w"]) == (1, 0, 1)
    assert got[D(2024, 1, 1, 16, 29, 59)]["b"] and got[D(2024, 1, 1, 3)]["b"] and not got[D(2024, 1, 1, 16, 30)]["b"]


def _day(spark):
    # Made-up quotes and caps for one day, worked out by hand.
    caps = spark.createDataFrame(
        [("AAA", 600, D(2024, 1, 1)), ("BBB.B", 300, D(2024, 1, 1)), ("NOQ", 100, D(2024, 1, 1))], schemas.MARKET_CAPS
    )
    q = [("AAA", D(2024, 1, 24, 9, 31, 5), "1.5M", 100.0), ("AAA", D(2024, 1, 24, 15, 46), "2.5M", 110.0),
         ("BBB.B", D(2024, 1, 24, 9, 14, 59), "800K", 50.0), ("BBB.B", D(2024, 1, 24, 15, 44, 59), "950", 45.0),
         ("NOCAP", D(2024, 1, 24, 10), "1K", 5.0)]
    raw = spark.createDataFrame(
        [(t, s, f"{s} Inc", "Tech", "Soft", "Austin, Texas", v, p, 0.0, 0.0) for s, t, v, p in q], schemas.RAW_QUOTES
    )
    return stage_quotes(raw, caps)


def test_one_day_end_to_end(spark):
    staged = _day(spark)
    rows = {(r["ticker_symbol"], r["call_at"]): r for r in staged.collect()}
    assert len(rows) == 4
    a = rows[("AAA", D(2024, 1, 24, 15, 46))]
    assert (a["aprx_datetime"], a["total_volume"], a["stock_index"]) == (D(2024, 1, 24, 16), 2500000.0, 66.0)
    b = rows[("BBB.B", D(2024, 1, 24, 15, 44, 59))]
    assert (b["aprx_datetime"], b["total_volume"], b["stock_index"]) == (D(2024, 1, 24, 15, 30), None, 13.5)

    def board(measure, period):
        df = lb.leaderboard(staged, measure, period, dt.date(2024, 1, 24))
        return sorted(tuple(r) for r in df.collect())

    assert [(r[0], r[2], r[5]) for r in board("val", "today")] == [(1, "AAA", 63.0), (2, "BBB.B", 14.0)]
    week = board("val", "this_week")
    assert [r[1:5] for r in week] == [(2024, 1, "January", 3)] * 2
    assert [(r[0], r[5], r[8]) for r in week] == [(1, "AAA", 63.0), (2, "BBB.B", 14.25)]
    assert [(r[0], r[2], r[5]) for r in board("vol", "today")] == [(1, "AAA", 2000000.0), (2, "BBB.B", 800000.0)]
    chg = board("chg", "today")
    assert [(r[0], r[2], r[7], r[8]) for r in chg] == [(1, "AAA", 10.0, 10.0), (2, "BBB.B", -5.0, -10.0)]


def test_dense_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 2.0), ("c", 1.0), ("d", None)], "k string, m double")
    got = {r["k"]: r["r"] for r in dense_rank(df, "m", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=D(2000, 1, 1), max_value=D(2040, 12, 31)), min_size=1, max_size=40))
def test_slot_moves_at_most_a_quarter_hour_and_is_idempotent(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    s = cal.snap_half_hour(F.col("t"))
    for r in df.select("t", s.alias("s")).select("t", "s", cal.snap_half_hour(F.col("s")).alias("ss")).collect():
        minute_start = r["t"].replace(second=0, microsecond=0)
        assert abs((r["s"] - minute_start).total_seconds()) <= 15 * 60
        assert r["s"].minute in (0, 30) and r["s"].second == 0
        assert r["ss"] == r["s"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=30, unique=True))
def test_cap_weights_sum_to_one(spark, caps):
    df = spark.createDataFrame([(f"T{i}", c, D(2024, 1, 1)) for i, c in enumerate(caps)], schemas.MARKET_CAPS)
    weights = [r["weight"] for r in cap_weights(df).collect()]
    if sum(caps) == 0:
        assert weights == []
    else:
        assert abs(sum(weights) - 1.0) < 1e-9


def test_results_do_not_depend_on_partitioning(spark):
    staged = _day(spark)
    one = sorted(tuple(r) for r in lb.all_leaderboards(staged.coalesce(1), dt.date(2024, 1, 24)).collect())
    many = sorted(tuple(r) for r in lb.all_leaderboards(staged.repartition(7), dt.date(2024, 1, 24)).collect())
    assert one == many
