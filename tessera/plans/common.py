"""Shared pieces of the jobs: output folders and written-table helpers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes its artefacts: the caller's folder, or a fresh
    folder under the session's shared work root."""
    return out_dir or new_work_dir(spark, job)


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def sub(path: str, *parts: str) -> str:
    return os.path.join(path, *parts)
