"""Session helpers: a local session for development and the shared work folder for writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "riskspark") -> SparkSession:
    """A local session configured like the cluster profile (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Every job that writes intermediate or curated tables without an explicit output path writes
    below this folder, because on a cluster it is a location all executors can reach. When no
    checkpoint folder is configured the session's warehouse folder is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse folder is the other location a cluster shares between all executors.
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when it is unset, set ``fallback`` (tests, local runs)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Output folder for one job: ``out_dir`` when given, else a fresh folder below the shared folder."""
    if out_dir:
        return out_dir
    return os.path.join(shared_dir(spark), "riskspark", name, uuid.uuid4().hex[:12])
