"""Session settings and the shared work folder.

Jobs that write intermediate tables, models or exports put them under one
work root.  On a cluster that root must be shared storage, so it is taken from
the session: ``tessera.work.dir`` when set, else ``spark.checkpoint.dir``.
Only a local-mode session with neither setting gets a private temporary
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "tessera.work.dir"


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    Arrow for pandas batches.  ``master`` and ``shuffle_partitions`` are left
    to the cluster when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on (UTC dates) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate and output tables."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir or tessera.work.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set(WORK_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), "tessera", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
