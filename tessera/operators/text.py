"""Word and value counting over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordinals import row_numbers


def word_length_totals(df: DataFrame, text: str = "text") -> DataFrame:
    """Per case-sensitive word, the sum of its length over all occurrences.

    Occurrences are counted first (a map-side partial count per word), and
    the length is applied once per distinct word, so a very common word costs
    no more than a rare one after the partial aggregation.
    """
    # Cutting lines at \n, \r\n or \r and then splitting on single spaces,
    # dropping empty words, leaves the maximal runs of characters other than
    # space, CR and LF; one split on those characters gives the same words.
    words = (df.select(F.explode(F.split(F.col(text), "[ \r\n]")).alias("word"))
             .filter(F.col("word") != ""))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .select("word", (F.col("n") * F.length("word")).cast("long").alias("total_length")))


def rank_by_total(df: DataFrame, value: str, key: str, name: str = "rank") -> DataFrame:
    """1-based rank by ``value`` descending, then ``key`` ascending, numbered
    across range partitions rather than in one task."""
    ranked = row_numbers(df, [F.desc(value), F.asc(key)], name=name, start=1)
    return ranked.withColumn(name, F.col(name).cast("int"))


def unpaired_values(df: DataFrame, col: str) -> DataFrame:
    """Values that occur in exactly one row; partial counts absorb hot values."""
    return (df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .filter("n = 1").select("value"))
