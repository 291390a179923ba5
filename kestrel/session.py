"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage, store snapshots or write reports need a folder that
every executor can reach.  The library uses the folder the cluster names in
``spark.checkpoint.dir``; it never falls back to a machine-local temporary
folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "kestrel", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: writing job state to a folder only one
    machine sees would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable target and return it."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/kestrel/{job}/{uuid.uuid4().hex}"


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands texts to Python in batches of a few
    megabytes, as ten thousand long texts would not fit a worker's memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return docs
