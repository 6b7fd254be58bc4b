"""Membership changes and as-of member lookups against brute-force Python
over the same extracted member rows and decoded replies."""

import pytest

from quotelens import jobs
from quotelens.sources import payloads
from quotelens.sources.tables import read_table
from tests.conftest import data_dir

CELLS = ["stock_name", "sector", "industry", "hq_location"]


def _listings(rows):
    """(page_id) -> {ticker: cells of its first row}, and page metadata."""
    by_page, meta = {}, {}
    for r in sorted(rows, key=lambda r: r["member_position"]):
        meta[r["page_id"]] = (r["url"], r["fetched_at"])
        by_page.setdefault(r["page_id"], {}).setdefault(r["ticker_symbol"], tuple(r[c] for c in CELLS))
    return by_page, meta


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_member_changes_brute_force(spark, folder):
    base = data_dir(folder)
    by_page, meta = _listings(jobs.html_constituents(spark, base).collect())
    expected = set()
    for url in {u for u, _ in meta.values()}:
        pages = sorted((p for p in meta if meta[p][0] == url), key=lambda p: (meta[p][1], p))
        for prev, cur in zip(pages, pages[1:]):
            old, new = by_page[prev], by_page[cur]
            for t in set(old) | set(new):
                kind = "added" if t not in old else "removed" if t not in new else "changed" if old[t] != new[t] else None
                if kind:
                    expected.add((url, cur, meta[cur][1], prev, t, kind))
    got = [tuple(r) for r in jobs.member_changes(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quote_snapshot_brute_force(spark, folder):
    base = data_dir(folder)
    by_page, meta = _listings(jobs.html_constituents(spark, base).collect())
    versions = {}
    for p, tickers in by_page.items():
        for t, cells in tickers.items():
            versions.setdefault(t, []).append((meta[p][1], p, cells))
    decoded, _ = payloads.decode_quote_payloads(read_table(spark, base, "quote_payloads"))
    expected = []
    for r in decoded.collect():
        found = [v for v in versions.get(r["ticker_symbol"], []) if v[0] <= r["fetched_at"]]
        if not found:
            continue
        cells = max(found, key=lambda v: (v[0], v[1]))[2]
        expected.append((r["call_at"], r["ticker_symbol"], *cells, r["total_vol"], r["price"], r["change_point"], r["change_percentage"]))
    got = [tuple(r) for r in jobs.quote_snapshot(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
