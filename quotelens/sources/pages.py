"""The index member list, read from stored copies of its web page.

Each stored page is parsed on the executor that holds it; only the member
table's rows leave the task, as an array that Spark explodes into one row
per member. Parsing HTML (tag soup, optional end tags, named and numeric
character references) is the one step here that Spark's built-in functions
cannot express exactly, so it is a small Python helper using the standard
library's tolerant parser. Each page is one row, so the work spreads over
as many tasks as there are pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.functions.text import strip_trailing_newlines

# The member table is the first table whose class attribute lists both names.
MEMBER_TABLE_CLASSES = ("wikitable", "sortable")

# The member table's first five data cells, in page order.
MEMBER_CELLS = ("ticker_symbol", "stock_name", "sector", "industry", "hq_location")

MEMBER_ROWS = T.ArrayType(T.StructType([T.StructField(c, T.StringType(), True) for c in MEMBER_CELLS]))

_HTML_SPACE = re.compile(r"[ \t\n\f\r]+")


class _Done(Exception):
    pass


class _MemberTableParser(HTMLParser):
    """Collects the data-cell texts of each row of the first member table."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.depth = 0  # table nesting inside the member table; 0 = outside
        self.rows: list[list[str]] = []
        self.row: list[tuple[str, list[str]]] | None = None
        self.cell: tuple[str, list[str]] | None = None

    def _close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            self.row.append(self.cell)
        self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None:
            self.rows.append(["".join(parts) for kind, parts in self.row if kind == "td"])
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.depth:
                self.depth += 1
                return
            classes = next((v for k, v in attrs if k == "class" and v), "")
            tokens = set(_HTML_SPACE.split(classes.strip()))
            if all(c in tokens for c in MEMBER_TABLE_CLASSES):
                self.depth = 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = (tag, [])

    def handle_endtag(self, tag):
        if not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self._close_row()
                raise _Done
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell[1].append(data)


def member_rows(html: str | None) -> list[tuple[str, ...]]:
    """Member rows of one page: the first five data cells of every row after
    the header that has at least five, as decoded text. No table, no rows."""
    if html is None:
        return []
    parser = _MemberTableParser()
    try:
        parser.feed(html)
        parser.close()
    except _Done:
        pass
    if parser.depth:
        parser._close_row()
    return [tuple(cells[:5]) for cells in parser.rows[1:] if len(cells) >= 5]


_member_rows_udf = F.udf(lambda html: member_rows(html), MEMBER_ROWS)


def html_constituents(pages: DataFrame) -> DataFrame:
    """Member rows of every stored page: page_id, url, fetched_at,
    member_position (1-based within the page) and the five text cells.

    A cell that is one non-empty line followed by newlines loses the
    newlines; everything else is kept as the page has it.
    """
    exploded = pages.select(
        "page_id", "url", "fetched_at", F.posexplode(_member_rows_udf(F.col("html"))).alias("_pos", "_m")
    )
    return exploded.select(
        "page_id",
        "url",
        "fetched_at",
        (F.col("_pos") + F.lit(1)).cast("int").alias("member_position"),
        *[strip_trailing_newlines(F.col(f"_m.{c}")).alias(c) for c in MEMBER_CELLS],
    )
