"""Rebuilt tables, ranks over many ranges and closed poll slots. All quotes and caps are made up for the tests."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelens import jobs, schemas
from quotelens.operators.ranking import dense_rank, sort_by_rank
from quotelens.plans.staging import stage_with_past_caps
from quotelens.streaming import streams
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir
from tests.test_monitoring import at, quotes


def test_quotes_are_staged_with_the_caps_of_their_time(spark):
    looked = [(1, "A", 10, "2024-01-01"), (2, "B", 30, "2024-01-01"), (3, "A", 15, "2024-01-03 12:00"), (4, "A", 20, "2024-01-03 12:00"), (5, "B", None, "2024-01-05")]
    lookups = spark.createDataFrame([(i, k, c, at(t)) for i, k, c, t in looked], schemas.CAP_LOOKUPS)
    raw = quotes(spark, *[(t, k, "S", None, 100.0) for t, k in [("2023-12-31", "A"), ("2024-01-01", "A"), ("2024-01-03 11:59", "A"), ("2024-01-03 12:00", "A"), ("2024-01-04", "B"), ("2024-01-05", "A"), ("2024-01-05", "B"), ("2024-01-05", "C")]])
    rows = stage_with_past_caps(raw, lookups).select("call_at", "ticker_symbol", "market_cap", "stock_index").collect()
    assert sorted(map(tuple, rows)) == [
        (at("2024-01-01"), "A", 10, 25.0),
        (at("2024-01-03 11:59"), "A", 10, 25.0),
        (at("2024-01-03 12:00"), "A", 20, 40.0),
        (at("2024-01-04"), "B", 30, 60.0),
        (at("2024-01-05"), "A", 20, 100.0),
    ]


def test_restated_caps_equal_a_snapshot_for_each_quote(spark):
    base = data_dir("sf0.001")
    lookups, _ = jobs.decoded_cap_lookups(spark, base)
    lookups.createOrReplaceTempView("lookups")
    jobs.restate_past_caps(spark, base).createOrReplaceTempView("restated")
    wrong = spark.sql("""
        WITH times AS (SELECT DISTINCT call_at FROM restated),
        ranked AS (SELECT t.call_at, ticker_symbol, market_cap, row_number() OVER (PARTITION BY t.call_at, ticker_symbol ORDER BY l.call_at DESC, request_id DESC) AS n
                   FROM times t JOIN lookups l ON l.call_at <= t.call_at),
        snapshots AS (SELECT *, sum(market_cap) OVER (PARTITION BY call_at) AS total FROM ranked WHERE n = 1)
        SELECT * FROM restated r LEFT JOIN snapshots s USING (call_at, ticker_symbol)
        WHERE s.market_cap IS DISTINCT FROM r.market_cap OR abs(r.stock_index - s.market_cap / s.total * r.price) > 0.00501""")
    assert wrong.count() == 0 and spark.table("restated").count() > 0


def test_rebuilt_tables_replace_earlier_ones(spark):
    base = data_dir("sf0.001")
    first = spark_rows(jobs.rebuild_from_landing(spark, base))
    assert first and len({r[0] for r in first}) == 15
    assert_same_bag(spark_rows(jobs.rebuild_from_landing(spark, base)), first, "rebuilt boards")
    assert_same_bag(spark_rows(spark.table("rebuilt.raw_quotes")), spark_rows(jobs.quote_snapshot(spark, base)), "raw quotes")


def test_ranks_go_on_over_ranges(spark):
    rng = random.Random(4)
    rows = spark.createDataFrame([(i, rng.choice("ab"), rng.choice([None, *map(float, range(90))])) for i in range(400)], "i long, g string, m double")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else few values make a single range
    try:
        ranked = dense_rank(rows, "m", "r", by=["g"])
        expected = F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("m").desc_nulls_last()))
        assert ranked.where(F.col("r") > 1).count() > 0
        assert ranked.withColumn("e", expected).where("r <> e").count() == 0 and ranked.count() == 400
        shown = [(r.r, r.i) for r in sort_by_rank(ranked.where("g = 'a'"), "r", "i").collect()]
        assert shown == sorted(shown)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_slots_are_emitted_once_closed(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i, day in enumerate(["2024-01-01", "2024-01-02", "2024-01-20"]):
        quotes(spark, (f"{day} 09:30", "A", "S", None, 1.0), (f"{day} 09:31", "B", "S", None, None)).coalesce(1).write.mode("append").parquet(landing)
        streams.closed_slots_stream(streams.read_landed(spark, landing, schemas.RAW_QUOTES, 1), out, str(tmp_path / "checkpoint"))
        closed = spark.read.schema(streams.POLL_COUNTS).parquet(out).orderBy("aprx_datetime").collect()
        assert [tuple(r)[:3] for r in closed] == ([(at("2024-01-01 09:30"), 2, 2), (at("2024-01-02 09:30"), 2, 2)] if i == 2 else [])
