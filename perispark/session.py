"""Session settings and the shared folder for lineage cuts, state and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC session time, adaptive execution with skew
# handling, and Arrow batches bounded in rows and in bytes, since one row can
# carry a whole export or scan file.
RECOMMENDED_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.speculation": "false",
}


def build_session(master: str = "local[*]", app: str = "perispark", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings.

    A local run gets 8 shuffle partitions and a new local folder for checkpoints
    unless told otherwise.  A cluster keeps its own number of partitions and must
    name its shared folder in ``spark.checkpoint.dir``.
    """
    local = master.startswith("local")
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    if shuffle_partitions or local:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if local and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="perispark-local-"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, state and run tables, from ``spark.checkpoint.dir``."""
    found = spark.conf.get(CHECKPOINT_CONF, None)
    if not found:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's tables or state."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
