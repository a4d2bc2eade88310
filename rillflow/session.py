"""Spark session set-up shared by jobs, tests and the benchmark.

Every job in the library assumes a UTC session clock (all event times are
epoch instants) and adaptive query execution, which re-plans joins and
shuffle partitioning from runtime statistics and splits skewed join keys.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove materialised intermediates once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rillflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every time rule in the library is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage cuts.

    On a cluster this is whatever ``spark.checkpoint.dir`` names (a shared
    file system).  Where the setting is absent, a folder in the warehouse is
    used, which executors share too, and recorded in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared checkpoint root for one job's state."""
    return os.path.join(checkpoint_root(spark), *parts)


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder and read it back.

    Used where one expensive input feeds several branches of a plan, so it
    is computed once, and to bound the work a lost executor has to redo.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
