"""Each query over the sf0.01 tables against its reference SQL in DuckDB."""

import pytest

from quotelens import jobs
from quotelens import reference_sql as ref
from tests.compare import assert_same_bag, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "stage_quotes": ref.STAGE_QUOTES_SQL,
    "top_gainers": ref.TOP_GAINERS_SQL,
    "top_value_stocks": ref.TOP_VALUE_STOCKS_SQL,
    "top_volume_stocks": ref.TOP_VOLUME_STOCKS_SQL,
    "sector_value": ref.SECTOR_VALUE_SQL,
    "sector_volume": ref.SECTOR_VOLUME_SQL,
    "busiest_weekday": ref.BUSIEST_WEEKDAY_SQL,
    "busiest_week": ref.BUSIEST_WEEK_SQL,
    "busiest_month": ref.BUSIEST_MONTH_SQL,
    "busiest_year": ref.BUSIEST_YEAR_SQL,
    "trailing_movers": ref.TRAILING_MOVERS_SQL,
    "index_level": ref.INDEX_LEVEL_SQL,
    "poll_coverage": ref.POLL_COVERAGE_SQL,
    "before_close_quotes": ref.BEFORE_CLOSE_QUOTES_SQL,
    "dedupe_raw_quotes": ref.DEDUPE_RAW_QUOTES_SQL,
    "quarantine_raw_quotes": ref.QUARANTINE_RAW_QUOTES_SQL,
    "cap_weights": ref.CAP_WEIGHTS_SQL,
    "missing_caps": ref.MISSING_CAPS_SQL,
    "last_updated": ref.LAST_UPDATED_SQL,
    "freshness_check": ref.FRESHNESS_CHECK_SQL,
    "all_leaderboards": ref.ALL_LEADERBOARDS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, name, folder):
    from tests.conftest import duck_for

    con = duck_for(data_dir(folder))
    df = getattr(jobs, name)(spark, data_dir(folder))
    expected, names = duck_rows(con, CASES[name])
    assert df.columns == names
    assert_same_bag(spark_rows(df), expected, f"{name} {folder}")
