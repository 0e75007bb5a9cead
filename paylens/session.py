"""Session helpers: building a session for jobs and resolving shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every paylens job relies on: adaptive execution for runtime
# re-planning (broadcast conversion, partition coalescing, skew splitting) and
# a disk-backed state store for the streaming jobs, whose state grows with
# the data.
JOB_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state would look up every row once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "paylens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for paylens jobs.

    On a cluster leave ``master`` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job state.

    It is the session's checkpoint directory, which a cluster names with
    ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder would be lost with the machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="paylens-checkpoints-")
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
