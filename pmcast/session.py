"""Session settings and the shared work folder.

Jobs that persist tables, models or checkpoints write below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; it is read from the session and never invented there.  Only
a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pmcast", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can cut lineage and keep their tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pmcast-checkpoints-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder.

    Where ``spark.checkpoint.dir`` is set, every application finds the same folder, so stores and
    streams go on where the last one stopped.  Spark's own checkpoints get a new folder each time.
    """
    own = checkpoint_root(spark)
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return posixpath.join(shared or own, "pmcast", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the work folder, for one run of a job."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`run_path` that the caller wrote in this run and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet file or folder in ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")
