"""Text column expressions: line and word splitting, tokens, label clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAKS = r"\r\n|\r|\n"
# Python 3's \w+ on text: maximal runs of Unicode letters, digits and underscore.
WORD_TOKEN = r"[\p{L}\p{N}_]+"
ASCII_WORD_TOKEN = r"[A-Za-z0-9_]+"
# Characters trimmed from both ends of a text line before it is parsed.
EDGE_WHITESPACE = r"^[ \t\r]+|[ \t\r]+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(text) -> Column:
    """Words of a text split on single spaces after cutting it into lines at
    \\n, \\r\\n or \\r; empty words are dropped, case and punctuation stay."""
    joined = F.regexp_replace(_c(text), LINE_BREAKS, " ")
    return F.filter(F.split(joined, " "), lambda w: w != F.lit(""))


def regex_tokens(text, pattern: str = WORD_TOKEN) -> Column:
    """All matches of ``pattern`` in order, case kept; null text gives []."""
    return F.coalesce(F.regexp_extract_all(_c(text), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def normalize_label(name) -> Column:
    """Lower-case, then each run of characters outside a-z0-9 becomes one
    space; the result is not trimmed."""
    return F.regexp_replace(F.lower(_c(name)), "[^a-z0-9]+", " ")


def trim_line(line) -> Column:
    """Strip surrounding spaces, tabs and carriage returns."""
    return F.regexp_replace(_c(line), EDGE_WHITESPACE, "")
