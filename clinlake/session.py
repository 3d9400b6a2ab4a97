"""Session set-up and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock arithmetic, adaptive execution so that
# joins and aggregates re-plan on runtime sizes and split skewed partitions.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clinlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_session(spark)
    return spark


def ensure_session(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs need; safe to call repeatedly."""
    for k, v in SESSION_CONF.items():
        if k == "spark.sql.execution.arrow.pyspark.enabled":
            continue
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh folder of its own; a cluster session
    without one is a configuration error, since machine-local folders are not
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    path = tempfile.mkdtemp(prefix="clinlake-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
