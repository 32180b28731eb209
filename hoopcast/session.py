"""Session helpers: building a session for command-line use and locating the
shared folder where jobs write their tables.

Jobs never pick a machine-local folder on a cluster. They write under the
folder the cluster names in ``spark.checkpoint.dir`` (or the checkpoint folder
already set on the SparkContext). Only a local-mode session without either gets
a fresh temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(app_name: str = "hoopcast", master: str | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on (coalescing and skew-join
    splitting), dynamic partition overwrite, UTC session time zone, RocksDB
    for streaming state (the season-means stream keeps a hash of each row),
    no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, then the SparkContext's
    checkpoint folder. A local-mode session without either gets one fresh
    temporary folder per application; a cluster session without either fails,
    since a machine-local folder would not be visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="hoopcast-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Where a named table lives: under ``root`` when given, else under this
    application's folder in the shared folder."""
    if root is None:
        root = f"{shared_dir(spark)}/hoopcast-tables/{spark.sparkContext.applicationId}"
    return f"{root.rstrip('/')}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name for one run's output (e.g. a streaming
    checkpoint), under the shared folder."""
    return table_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
