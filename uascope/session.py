"""Session settings and the shared work folder.

Jobs that stage data, keep streaming checkpoints or write scratch tables do so under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
path, so a lost executor or a restarted driver finds everything again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution coalesces small shuffles,
# converts a join to a broadcast only when the measured build side is small, and splits
# skewed join partitions (one agent can carry a large share of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "uascope",
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staging, checkpoints and scratch tables.

    This is ``spark.checkpoint.dir``, which a cluster must name.  A session in local mode may
    leave it unset and then uses a folder inside its warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_uascope_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the shared folder named by spark.checkpoint.dir."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the shared folder, unique to this call."""
    return f"{checkpoint_root(spark)}/uascope/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for scratch namespaces and tables."""
    safe = "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in prefix)
    return f"{safe}_{uuid.uuid4().hex[:12]}"
