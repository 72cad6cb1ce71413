"""Spark session defaults and the shared storage folders the jobs write to.

Jobs never invent a machine-local folder on a cluster: intermediate and
report tables live under the folder named by ``spark.checkpoint.dir`` (or an
explicit ``spark.trialworks.store``). Only a local-mode session without that
setting gets a fresh temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.trialworks.store"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "trialworks", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings every job assumes (UTC, AQE, skew joins, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only in local mode."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running trialworks jobs")
    folder = tempfile.mkdtemp(prefix="trialworks-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write (assessments, change table, reports)."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = f"{checkpoint_dir(spark)}/trialworks-store"
        spark.conf.set(STORE_CONF, root)
    return root.rstrip("/")


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
