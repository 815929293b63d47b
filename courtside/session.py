"""Session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from measured sizes
# (broadcast only when a side is measured small) and splits skewed shuffle
# partitions; timestamps are handled in UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

WAREHOUSE_CONF = "courtside.warehouse.dir"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    On a cluster it must be configured: job state has to live on storage
    every executor can reach, never on one machine's local disk. A session
    with a local master (one machine, executors in the driver's process) gets
    a fresh temporary folder when none is set.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and spark.sparkContext.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="courtside-checkpoints-")
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and job output"
        )
    return found.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Uses the courtside.warehouse.dir setting when present, otherwise a
    warehouse folder beside the session's shared checkpoint folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/courtside-warehouse"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the warehouse for one run of a job."""
    return f"{warehouse_dir(spark)}/runs/{name}-{uuid.uuid4().hex}"
