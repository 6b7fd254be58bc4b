"""Plan checks: period filters reach the scan, staged reads prune date
partitions, and the boards and staging run without Python."""

import datetime as dt

from quotelens import jobs
from quotelens.operators.periods import filter_period
from quotelens.operators.quality import dedupe_quotes
from quotelens.plans import staging
from quotelens.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_filter_reaches_the_raw_scan(spark):
    rows = filter_period(jobs.staged_view(spark, data_dir("sf0.01")), "this_week", dt.date(2024, 1, 24))
    plan = _formatted(rows)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "call_at" in line]
    assert pushed and "GreaterThanOrEqual(call_at" in pushed[0] and "LessThan(call_at" in pushed[0]


def test_staged_reads_prune_date_partitions(spark, tmp_path):
    target = str(tmp_path / "stg")
    staging.write_staged(jobs.staged_view(spark, data_dir("odd")), target, "overwrite")
    rows = filter_period(staging.read_staged(spark, target), "today", dt.date(2024, 1, 24))
    plan = _formatted(rows)
    assert "PartitionFilters: [isnotnull(call_date" in plan and "call_date#" in plan


def test_staging_broadcasts_caps_and_stays_in_the_jvm(spark):
    plan = _plan(jobs.staged_view(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_board_aggregation_has_no_python(spark):
    rows = filter_period(jobs.staged_view(spark, data_dir("sf0.01")), "this_month", dt.date(2024, 1, 24))
    from quotelens.operators.leaderboards import KEY, partial_aggregates

    for measure in ("val", "vol", "chg"):
        agg = rows.groupBy(*KEY).agg(*[c.alias(n) for n, c in partial_aggregates(measure).items()])
        plan = _plan(agg)
        assert "EvalPython" not in plan
        assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan


def test_repeats_are_sought_in_small_parts(spark):
    plan = dedupe_quotes(read_table(spark, data_dir("sf0.001"), "raw_quotes"))._jdf.queryExecution().executedPlan().toString()
    scan, *steps = [line for line in reversed(plan.splitlines()) if "Scan" in line or "Exchange" in line or "Aggregate" in line]
    assert "Scan" in scan and "REBALANCE" in steps[0] and "Aggregate" in steps[1]
