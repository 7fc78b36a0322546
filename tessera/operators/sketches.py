"""Histograms of values that can be stored, merged and asked for quantiles.

A sketch is a table of counts per bucket.  Bucket borders grow by a fixed
factor and don't depend on the data, so one pass fills them without knowing
the range, and sketches of parts (days, runs, sites) add up to exactly that of
the whole.  A value is known to within ``accuracy`` of itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 0.01
#: Added to every bucket number, so that values below 1 also get a positive one.
_SHIFT = 1 << 40


def _factor(accuracy: float) -> float:
    return (1 + accuracy) / (1 - accuracy)


def bucket_of(value: Column, accuracy: float = ACCURACY) -> Column:
    """The bucket number of a finite value; numbers are in the order of the values."""
    size = F.ceil(F.ln(F.abs(value)) / math.log(_factor(accuracy))) + F.lit(_SHIFT)
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("long")


def bucket_value(bucket: Column, accuracy: float = ACCURACY) -> Column:
    """The value that stands for a bucket."""
    factor = _factor(accuracy)
    size = F.pow(F.lit(factor), F.abs(bucket) - F.lit(_SHIFT)) * (2 / (factor + 1))
    return F.when(bucket > 0, size).when(bucket < 0, -size).otherwise(F.lit(0.0))


def sketch(df: DataFrame, value: str, by: list[str], accuracy: float = ACCURACY) -> DataFrame:
    """Counts per group and bucket: by..., bucket, n.  Null, NaN and infinite values are left out."""
    x = F.col(value).cast("double")
    return (df.filter(F.abs(x) < float("inf"))
            .groupBy(*by, bucket_of(x, accuracy).alias("bucket")).agg(F.count(F.lit(1)).alias("n")))


def merge(sketches: DataFrame, by: list[str]) -> DataFrame:
    """The sketch of larger groups from that of their parts, made with the same accuracy."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def quantiles(sketches: DataFrame, by: list[str], shares: dict[str, float], accuracy: float = ACCURACY) -> DataFrame:
    """Per group the number of values and, per named share, the least value that
    at least this share of the values doesn't exceed.  A group has at most some
    thousands of buckets, however many values it holds."""
    group = Window.partitionBy(*by)
    below = F.sum("n").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    counted = sketches.withColumns({"_below": below, "_all": F.sum("n").over(group)})
    return counted.groupBy(*by).agg(
        F.sum("n").alias("n_values"),
        *[bucket_value(F.min(F.when(F.col("_below") >= F.greatest(F.ceil(F.col("_all") * share), F.lit(1)), F.col("bucket"))),
                       accuracy).alias(name) for name, share in shares.items()])
