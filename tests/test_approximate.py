"""Approximate reports against exact brute-force answers within their
stated error."""

import bisect
from collections import defaultdict

import pytest

from quotelens import jobs
from quotelens.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_active_tickers_within_five_percent(spark, folder):
    base = data_dir(folder)
    exact_tickers, exact_quotes = defaultdict(set), defaultdict(int)
    for r in read_table(spark, base, "raw_quotes").select("call_at", "ticker_symbol").collect():
        d = r["call_at"].date()
        exact_quotes[d] += 1
        if r["ticker_symbol"] is not None:
            exact_tickers[d].add(r["ticker_symbol"])
    got = {r["quote_date"]: r for r in jobs.approx_active_tickers(spark, base).collect()}
    assert set(got) == set(exact_quotes)
    for d, r in got.items():
        assert r["quotes"] == exact_quotes[d]
        assert abs(r["approx_tickers"] - len(exact_tickers[d])) <= 0.05 * len(exact_tickers[d])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_volume_quantiles_within_one_percent_of_rank(spark, folder):
    base = data_dir(folder)
    groups = defaultdict(list)
    staged = jobs.staged_view(spark, base).select("sector", "call_at_year", "call_at_month", "total_volume")
    for r in staged.collect():
        if r["total_volume"] is not None:
            groups[(r["sector"], r["call_at_year"], r["call_at_month"])].append(r["total_volume"])
    got = {(r["sector"], r["call_at_year"], r["call_at_month"]): r for r in jobs.approx_volume_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, "the estimate is a value of the group"
            target = q * n
            # Some rank the value holds lies within 1% of n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
