"""Plain text and JSON record sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, with the file it
    came from.  Spark splits large files across tasks."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def read_qa_json(spark: SparkSession, path: str, field: str, split: str,
                 schema: str | None = None) -> DataFrame:
    """Records of the ``field`` array (``questions`` or ``annotations``) of
    whole-file JSON documents, with their 0-based position in the array.  A
    whole-file document is read by one task, so large inputs should be
    converted once to Parquet or given as JSON Lines (``read_qa_json_lines``)."""
    reader = spark.read.option("multiLine", "true")
    if schema:
        reader = reader.schema(schema)
    docs = reader.json(path)
    return (docs.select(F.posexplode(field).alias("pos", "r"))
            .select(F.lit(split).alias("split"), F.col("pos").cast("long").alias("pos"), "r.*"))


def read_qa_json_lines(spark: SparkSession, path: str, split: str, schema: str | None = None) -> DataFrame:
    """JSON Lines records that carry their own ``pos``; splits across tasks."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path).withColumn("split", F.lit(split))
