"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; the scan prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the session's cores when it arrives in fewer
    partitions than that (a few large files read as few splits), before
    CPU-heavy per-row work.  A scan that is already wide is left alone, so
    no shuffle is added when the input spans many files."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
