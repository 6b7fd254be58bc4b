"""Small text helpers for member-list cells and ticker symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_newlines(cell: Column) -> Column:
    """Drop trailing newlines from a value that is one non-empty line.

    ``"A\\n\\n"`` becomes ``"A"``; ``"A \\n"`` keeps its space; multi-line
    values and a lone newline are unchanged.
    """
    return F.regexp_replace(cell, r"\A([^\n]+)\n+\z", "$1")


def dotted_symbol(symbol: Column) -> Column:
    """Restore the dotted class-share form: ``ABC-B`` becomes ``ABC.B``."""
    return F.translate(symbol, "-", ".")


def dashed_symbol(symbol: Column) -> Column:
    """The form the company-info service expects: ``ABC.B`` becomes ``ABC-B``."""
    return F.translate(symbol, ".", "-")
