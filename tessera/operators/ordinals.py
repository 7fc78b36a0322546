"""Global ordinals without a single-task window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task.  ``row_numbers`` numbers rows the way ``zipWithIndex`` does,
but on DataFrames:

1. range-partition on (group, order) keys and sort inside each partition, so
   partitions are ordered slices of the whole table;
2. tag rows with ``monotonically_increasing_id`` (partition index in the high
   bits, position in the low bits) and checkpoint, so every later use reads
   the same ids even after a lost executor;
3. count rows per (partition, group): a table no larger than
   partitions + groups;
4. a running sum over that small table gives each slice its offset, and a
   join on (partition, group) adds it back.

The order keys must be unique inside a group for the numbering to be
repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

_LOW_BITS = (1 << 33) - 1


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_numbers(df: DataFrame, order: Sequence, groups: Sequence[str] = (),
                name: str = "row_no", start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based (or ``start``-based) position of each row
    within its group when rows are sorted by ``order`` (columns or sort
    expressions such as ``F.desc('n')``)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + [_as_col(o) for o in order]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
    )
    tagged = checkpointed(tagged)
    group_cols = list(groups)
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        "_offset", "_first")
    cond = [tagged["_pid"] == offsets["_o_pid"]] + [
        tagged[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols]
    joined = tagged.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    out = joined.withColumn(
        name, (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast("long"))
    return out.drop("_pid", "_local", "_o_pid", "_offset", "_first",
                    *[f"_o_{g}" for g in group_cols])
