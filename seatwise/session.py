"""Session helpers: recommended settings and lineage cuts.

Long iterative jobs (the term loop of the add/drop load, graph closures)
cut their lineage with reliable checkpoints.  The checkpoint folder is the
one the cluster names in ``spark.checkpoint.dir``; it must be a shared
file system path so that a lost executor never loses a checkpoint.  Only a
session that runs on this machine alone may leave it unset.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs are tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, taking it from the config."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.fullmatch(r"local(\[.*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as a Parquet table in the checkpoint
    folder and read it back, which cuts its lineage.

    A Parquet table is columnar and compressed, so writing and re-reading it
    is much cheaper than an RDD checkpoint of serialized rows; a new folder
    is used every time, so a retried job never reads a half-written one.
    Shuffle files of the computation are deleted once the table is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
