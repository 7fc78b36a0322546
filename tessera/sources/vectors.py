"""Readers for vectors saved as text lines.

The input is a table of lines (``path``, ``line_no``, ``line``), as
``spark.read.text`` plus a file name and line number would give.  Each
reader returns ``(rows, quarantine)``: parsed rows, and the non-blank lines
that failed with their text and a reason.  Lines are trimmed of surrounding
spaces, tabs and carriage returns first, so saved vectors that end in a space
parse; blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import arrays as A
from tessera.functions.text import trim_line


def _with_prefixes(lines: DataFrame, prefixes: str | Sequence[str]) -> DataFrame:
    ps = [prefixes] if isinstance(prefixes, str) else list(prefixes)
    cond = None
    for p in ps:
        c = F.col("path").startswith(p)
        cond = c if cond is None else cond | c
    return lines.filter(cond)


def _nonblank(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_t", trim_line("line")).filter(F.col("_t") != "")


def _quarantine(df: DataFrame, ok: str, reason: str) -> DataFrame:
    return df.filter(~F.col(ok)).select("path", "line_no", "line", F.lit(reason).alias("reason"))


def parse_labeled_vectors(lines: DataFrame, prefixes) -> tuple[DataFrame, DataFrame]:
    """'label,f1 f2 ...' lines: the label before the first comma, features
    split on runs of spaces; every token must be a number literal."""
    df = _nonblank(_with_prefixes(lines, prefixes))
    comma = F.instr("_t", ",")
    label_txt = F.substring_index("_t", ",", 1)
    tokens = F.split(F.expr("substr(_t, instr(_t, ',') + 1)"), " +")
    parsed = (df.withColumn("_tokens", tokens)
              .withColumn("_ok", (comma > 0) & A.is_number(label_txt) & A.all_numbers("_tokens")))
    rows = parsed.filter("_ok").select(
        "path", "line_no", label_txt.try_cast("double").alias("label"),
        A.to_doubles("_tokens").alias("features"))
    return rows, _quarantine(parsed, "_ok", "not a labelled vector")


def parse_dense_vectors(lines: DataFrame, prefixes, sep: str = " ") -> tuple[DataFrame, DataFrame]:
    """Unlabelled vectors: split on runs of spaces (``sep=' '``) or on each
    comma (``sep=','``); every token must be a number literal."""
    if sep not in (" ", ","):
        raise ValueError("sep must be a space or a comma")
    df = _nonblank(_with_prefixes(lines, prefixes))
    tokens = F.split("_t", " +") if sep == " " else F.split("_t", ",")
    parsed = df.withColumn("_tokens", tokens).withColumn("_ok", A.all_numbers("_tokens"))
    rows = parsed.filter("_ok").select("path", "line_no", A.to_doubles("_tokens").alias("features"))
    return rows, _quarantine(parsed, "_ok", "not a numeric vector")


def parse_numeric_table(lines: DataFrame, prefixes, target: str = "medv",
                        bias: bool = False) -> tuple[DataFrame, DataFrame]:
    """Headed CSV files: line 1 of each file names the columns; ``target``
    becomes the label and the other columns, in header order, the features
    (after a leading 1.0 when ``bias``).  A data line is valid when it has
    exactly as many fields as the header and each trimmed field is a number."""
    df = _nonblank(_with_prefixes(lines, prefixes))
    headers = (df.filter(F.col("line_no") == 1)
               .select(F.col("path").alias("_hpath"),
                       F.transform(F.split("_t", ","), lambda h: F.trim(h)).alias("_header")))
    data = df.filter(F.col("line_no") > 1).join(
        F.broadcast(headers), F.col("path") == F.col("_hpath"), "left")
    fields = F.transform(F.split("_t", ","), lambda x: trim_line(x))
    tpos = F.array_position("_header", target)
    parsed = (data.withColumn("_fields", fields)
              .withColumn("_ok", F.coalesce(
                  (F.size("_fields") == F.size("_header")) & (tpos > 0) & A.all_numbers("_fields"),
                  F.lit(False))))
    values = A.to_doubles("_fields")
    feats = F.filter(values, lambda x, i: i != (tpos - 1))
    if bias:
        feats = F.concat(F.array(F.lit(1.0)), feats)
    rows = parsed.filter("_ok").select(
        "path", "line_no", feats.alias("features"),
        F.when(tpos > 0, F.try_element_at(values, F.greatest(tpos, F.lit(1)).cast("int")))
        .alias("target"))
    return rows, _quarantine(parsed, "_ok", "not a complete numeric row")
