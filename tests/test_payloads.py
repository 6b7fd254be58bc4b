"""Decoding of landed replies and the cap tables built from them, against
reference SQL in DuckDB over the same tables."""

import pytest

from quotelens import jobs
from quotelens import reference_sql as ref
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir, duck_for

CASES = {
    "decode_quotes": ref.DECODE_QUOTES_SQL,
    "cap_history": ref.CAP_HISTORY_SQL,
    "cap_snapshot": ref.CAP_SNAPSHOT_SQL,
    "upsert_market_caps": ref.UPSERT_MARKET_CAPS_SQL,
    "overwrite_market_caps": ref.OVERWRITE_MARKET_CAPS_SQL,
    "refresh_caps_if_stale": ref.REFRESH_CAPS_IF_STALE_SQL,
    "publish_leaderboards": ref.PUBLISH_LEADERBOARDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    expected, names = duck_rows(duck_for(data_dir(folder)), CASES[name])
    assert df.columns == names
    assert_same_bag(spark_rows(df), expected, f"{name} {folder}")


def test_decoder_field_types(spark):
    from quotelens.sources.payloads import decode_quote_payloads
    from quotelens import schemas
    import datetime as dt

    t = dt.datetime(2024, 1, 2, 10, 0, 5, 999999)
    # Made-up replies covering each way a field can be written.
    rows = [
        (1, "AAA", t, '{"price": 12.5, "change_point": "-0.25", "change_percentage": "x", "total_vol": "1.2M"}', None),
        (1, "AAA", t, '{"price": 12.5, "change_point": "-0.25", "change_percentage": "x", "total_vol": "1.2M"}', None),
        (2, "BBB", t, '{"total_vol": 1200, "price": null, "change_point": {"v": 1}, "extra": [1, 2]}', None),
        (3, "CCC", t, '{"price": 1e2, "total_vol": " 4.1M", "change_percentage": true}', None),
        (4, "DDD", t, '{"price": 12.3, "chan', None),
        (5, "EEE", t, "<html>502 Bad Gateway</html>", None),
        (6, "FFF", t, None, "HTTP 429"),
        (7, "GGG", t, "[1, 2]", None),
        (8, "HHH", t, '{"total_vol": "caf\\u00e9", "price": "1.5e3"}', None),
    ]
    df = spark.createDataFrame(rows, schemas.QUOTE_PAYLOADS)
    decoded, quarantined = decode_quote_payloads(df)
    got = {r["request_id"]: r for r in decoded.collect()}
    assert sorted(got) == [1, 2, 3, 8]
    assert got[1]["call_at"] == dt.datetime(2024, 1, 2, 10, 0, 5)
    assert (got[1]["price"], got[1]["change_point"], got[1]["change_percentage"], got[1]["total_vol"]) == (12.5, -0.25, None, "1.2M")
    assert (got[2]["price"], got[2]["change_point"], got[2]["total_vol"]) == (None, None, None)
    assert (got[3]["price"], got[3]["change_percentage"], got[3]["total_vol"]) == (100.0, None, " 4.1M")
    assert (got[8]["price"], got[8]["total_vol"]) == (None, "café")
    reasons = {r["request_id"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {4: "not_json_object", 5: "not_json_object", 6: "error", 7: "not_json_object"}


def test_upsert_is_idempotent(spark, tmp_path):
    from quotelens.operators.caps import upsert_caps
    from quotelens.sources.tables import read_table

    base = data_dir("odd")
    update = jobs.cap_snapshot(spark, base)
    once = upsert_caps(read_table(spark, base, "market_caps"), update)
    twice = upsert_caps(once, update)
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))


def test_overwrite_switches_catalog_table(spark, tmp_path):
    from quotelens.sources.sinks import replace_whole
    from quotelens import schemas

    root = str(tmp_path / "caps")
    old = spark.createDataFrame([("OLD", 1, None)], schemas.MARKET_CAPS)
    replace_whole(old, root, schemas.MARKET_CAPS, "caps_under_test")
    new = jobs.overwrite_market_caps(spark, data_dir("odd"), root, "caps_under_test")
    seen = spark.table("caps_under_test")
    assert sorted(spark_rows(seen)) == sorted(spark_rows(new))
    assert "OLD" not in {r["ticker_symbol"] for r in seen.collect()}
