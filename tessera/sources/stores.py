"""Model store, feature store and reuse of finished stages.

* A saved model is a ``PipelineModel`` folder plus a Parquet table of its
  ordered label list, so a reloaded model names its predictions itself.
* The feature store keeps one embedding row per (image_id, model_id).
* ``materialize_stage`` reuses a stage's written table only when the writer
  finished (``_SUCCESS``) and recorded the same parameters.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def table_size(spark: SparkSession, path: str) -> int:
    """Bytes in a table's files."""
    fs, p = _hadoop_fs(spark, path)
    return fs.getContentSummary(p).getLength()


def table_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files, which changes
    when rows are added or rewritten at the same path."""
    fs, p = _hadoop_fs(spark, path)
    files = sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p))
    return hashlib.sha1(json.dumps(files).encode()).hexdigest()


def save_model(model: Transformer, labels: list[str], path: str) -> str:
    """Save a fitted model (wrapped as a pipeline) and its label list."""
    spark = SparkSession.getActiveSession()
    pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])
    pipeline.write().overwrite().save(os.path.join(path, "model"))
    (spark.createDataFrame([(i, name) for i, name in enumerate(labels)],
                           "label_id int, label string")
     .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "labels")))
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Load a model and its ordered label list saved by ``save_model``."""
    model = PipelineModel.load(os.path.join(path, "model"))
    rows = spark.read.parquet(os.path.join(path, "labels")).orderBy("label_id").collect()
    return model, [r["label"] for r in rows]


def write_features(df: DataFrame, path: str, partition_by: str | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Save embeddings or encoded examples as Parquet and read them back."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def _params_path(path: str) -> str:
    return os.path.join(path, "_tessera_params.json")


def _read_params(spark: SparkSession, path: str):
    p = _params_path(path)
    if not path_exists(spark, p):
        return None
    text = spark.read.text(p, wholetext=True).first()
    return json.loads(text["value"]) if text else None


def materialize_stage(spark: SparkSession, path: str, params: dict,
                      build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
    """Return the stage's table at ``path``; build and write it unless a
    finished write with the same ``params`` is already there."""
    done = path_exists(spark, os.path.join(path, "_SUCCESS"))
    if done and _read_params(spark, path) == params:
        return spark.read.parquet(path)
    df = build()
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    (spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "value string")
     .coalesce(1).write.mode("overwrite").text(_params_path(path)))
    return spark.read.parquet(path)
