"""Session set-up and the shared storage folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on; a cluster's own defaults win for everything else.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "roadlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    cluster an unset value is an error, because a machine-local folder would not be
    visible to other executors and would not survive losing one. In local mode a
    fresh folder is created and set, which is what tests rely on.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if root and not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    root = root or context_dir
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running roadlens jobs")
    root = tempfile.mkdtemp(prefix="roadlens-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/roadlens/{name}-{uuid.uuid4().hex[:12]}"
