"""Session helpers: recommended settings and the shared folder for job outputs.

Every job that writes (canonical tables, snapshots, exports, stream progress,
lineage cuts) writes below the folder the session names in
``spark.checkpoint.dir``. On a cluster that must be a shared file system path;
only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for pesaflow jobs: adaptive execution re-plans shuffles at run time,
# splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "pesaflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with pesaflow's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder the session names for checkpoints, creating a local one if needed.

    A session on a cluster without ``spark.checkpoint.dir`` is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds one generated folder level below the given path.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on the cluster's shared file system")
    root = tempfile.mkdtemp(prefix="pesaflow-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{shared_root(spark)}/pesaflow/{job}/{uuid.uuid4().hex}"
