"""The member list read from stored pages, against a regex-based extractor
written independently of the parser, and on made-up pages with edge cases."""

import html as html_lib
import os
import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import quotelens
from quotelens import jobs
from quotelens.sources.pages import member_rows
from tests.conftest import data_dir


def regex_members(page: str):
    for m in re.finditer(r"<table\b[^>]*\bclass=\"([^\"]*)\"[^>]*>(.*?)</table>", page, re.S | re.I):
        if {"wikitable", "sortable"} <= set(m.group(1).split()):
            body = m.group(2)
            break
    else:
        return []
    out = []
    for row in re.split(r"<tr\b[^>]*>", body)[2:]:
        cells = re.findall(r"<td\b[^>]*>(.*?)(?=<td\b|</tr>|$)", row, re.S)
        if len(cells) < 5:
            continue
        values = []
        for c in cells[:5]:
            v = html_lib.unescape(re.sub(r"<[^>]*>", "", re.sub(r"</td>\s*$", "", c)))
            v = re.sub(r"\A([^\n]+)\n+\Z", r"\1", v)
            values.append(v)
        out.append(tuple(values))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_matches_regex_extractor(spark, folder):
    base = data_dir(folder)
    pages = pq.read_table(f"{base}/member_pages.parquet").to_pylist()
    expected = {(p["page_id"], i + 1) + row for p in pages for i, row in enumerate(regex_members(p["html"]))}
    df = jobs.html_constituents(spark, base)
    cols = ["page_id", "member_position", "ticker_symbol", "stock_name", "sector", "industry", "hq_location"]
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_edge_cases():
    # Made-up page: a decoy table, class names in another order, a short row,
    # entities, nested markup, a multi-line cell and trailing newlines.
    page = (
        '<table class="wikitable"><tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td></tr></table>'
        '<table id="x" class="sortable  wikitable"><thead><tr><th>S</th><th>N</th></tr></thead><tbody>'
        "<tr><td><a href='#'>AB.C</a>\n\n<td>A &amp; B <b>Co</b><td>Tech<td>Soft&#39;ware<td>Paris, France<td>x"
        "<tr><td>ONLY<td>four<td>cells<td>here</tr>"
        "<tr><td>XYZ</td><td>line one\nline two\n</td><td> spaced </td><td>&eacute;t&eacute;</td><td>\n</td></tr>"
        "</tbody></table><table class='wikitable sortable'><tr><th>h</th></tr><tr><td>1<td>2<td>3<td>4<td>5</table>"
    )
    assert member_rows(page) == [
        ("AB.C\n\n", "A & B Co", "Tech", "Soft'ware", "Paris, France"),
        ("XYZ", "line one\nline two\n", " spaced ", "été", "\n"),
    ]
    assert member_rows("<html><table class='wikitable'></table></html>") == []
    assert member_rows(None) == []


def test_executors_need_no_installed_package(tmp_path):
    code = f"""import sys
sys.path.insert(0, {str(Path(quotelens.__file__).parents[1])!r})
from quotelens import jobs
from quotelens.session import build_session
spark = build_session("local[2]", **{{"spark.ui.enabled": "false"}})
assert jobs.html_constituents(spark, {data_dir("sf0.001")!r}).count() > 0
build_session()  # again in the same process
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=120)
