"""Spark session settings and the shared folders a job writes to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution to coalesce small
# shuffles, split skewed join partitions and pick broadcast joins from measured
# sizes; zoneless timestamps so no result depends on the session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Staged feeds carry many derived columns; inferring filters from every
    # column constraint makes planning of later joins slow, and it adds nothing
    # to these plans.
    "spark.sql.constraintPropagation.enabled": "false",
}

OUTPUT_ROOT_CONF = "spark.ledgermatch.outputRoot"


def build_session(master: str | None = None, app_name: str = "ledgermatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    Falls back to the folder set with SparkContext.setCheckpointDir. Raises when
    neither is set: a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def _warehouse_is_shared(spark: SparkSession) -> bool:
    """Whether executors see the warehouse folder. On a cluster the default one does not count:
    it is a folder on the Spark driver's own disk."""
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return True
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") != f"file:{os.getcwd()}/spark-warehouse"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables and exports.

    Taken from spark.ledgermatch.outputRoot, else a folder inside the session's
    warehouse directory (spark.sql.warehouse.dir), which is where a cluster keeps
    its managed tables. Without a warehouse that is shared and can be written to, it is a
    folder inside the shared checkpoint folder, which a cluster keeps writable for jobs.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    if _warehouse_is_shared(spark):
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ledgermatch"
        if _can_create(spark, root):
            return root
    return f"{checkpoint_root(spark)}/ledgermatch-output"


def _can_create(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    try:
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath) or fs.mkdirs(jpath))
    except Exception:
        return False


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for streaming progress and the like."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
