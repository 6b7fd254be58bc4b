"""Published board views and their as-of table functions return the same rows
as the board jobs, over a staged table and over raw quotes."""

import pytest

from quotelens import jobs
from quotelens.operators.periods import PERIODS
from quotelens.plans import publish, staging
from tests.compare import assert_same_bag, spark_rows
from tests.conftest import data_dir


def check_board(spark, base, name, as_of="2024-01-24"):
    spark.sql(f"USE {publish.NAMESPACES[name[:3]]}")
    try:
        got = spark.sql(f"SELECT * FROM {name}{publish.AS_OF_SUFFIX}(DATE'{as_of}')")
        expected = getattr(jobs, name)(spark, base, as_of=as_of)
        assert got.columns == expected.columns
        rows = spark_rows(expected)
        assert rows
        assert_same_bag(spark_rows(got), rows, name)
    finally:
        spark.sql("USE default")


def test_boards_over_a_staged_table(spark, tmp_path):
    base, target = data_dir("sf0.001"), str(tmp_path / "stg_quotes")
    staging.write_staged(jobs.staged_view(spark, base), target, "overwrite")
    assert publish.publish_leaderboards(spark, f"parquet.`{target}`").count() == 15
    for name in ("val_this_week", "vol_this_month", "chg_this_year"):
        check_board(spark, base, name)


@pytest.fixture(scope="module")
def published(spark):
    base = data_dir("sf0.01")
    jobs.publish_leaderboards(spark, base)
    return base, jobs.publish_leaderboards(spark, base)  # a second time replaces the first


def test_fifteen_views_listed(published):
    rows = sorted(tuple(r) for r in published[1].collect())
    assert len(rows) == 15
    assert {ns for ns, _ in rows} == {"byValue", "byVolume", "byChange"}


@pytest.mark.parametrize("name", [f"{measure}_{period}" for measure in publish.NAMESPACES for period in PERIODS])
def test_as_of_function_equals_board(spark, published, name):
    check_board(spark, published[0], name)


def test_view_reports_for_the_current_date(spark, published):
    view = spark.table("byValue.val_this_year")
    spark.sql("USE byValue")
    try:
        assert_same_bag(spark_rows(view), spark_rows(spark.sql("SELECT * FROM val_this_year_as_of(current_date())")), "val_this_year")
    finally:
        spark.sql("USE default")
