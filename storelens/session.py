"""Session helpers and the shared work folder for tables the jobs write."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

APP_FOLDER = "storelens"


def local_session(app_name: str = "storelens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the library on one machine.

    On a cluster, build the session with the cluster's own settings instead; the jobs
    only rely on ``spark.checkpoint.dir`` naming a folder every executor can reach.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # The streaming jobs keep every invoice id they have seen; RocksDB keeps that
        # state on local disk instead of executor memory.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, under which jobs write.

    Written tables and streaming checkpoints must live on storage that survives the
    loss of any executor, so the library never falls back to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/") + "/" + APP_FOLDER


def job_location(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable location for a job's output, so a rerun replaces what it wrote before."""
    return "/".join([shared_root(spark), job, *parts])


def store_job_location(spark: SparkSession, job: str, store_location: str) -> str:
    """A stable location for a job's output that stores at other locations don't share."""
    return job_location(spark, job, hashlib.sha256(store_location.rstrip("/").encode()).hexdigest()[:16])


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, unused location for one run of a job (for outputs that must never be overwritten)."""
    return job_location(spark, job, uuid.uuid4().hex)
