"""Spark session settings and shared working folders.

Jobs that write tables (bronze, silver, gold, ledgers, checkpoints) need a
folder every executor can reach.  They read it from the session: the
``spark.hospflow.work.dir`` setting when present, else the cluster's
``spark.checkpoint.dir``.  Nothing here ever falls back to a machine-local
temporary folder; callers that run locally (tests) set one of the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.hospflow.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime, and splits skewed join
# partitions (one hospital holds a large share of all admissions).
SCALE_CONFS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (deduplication keys, running totals) is kept in RocksDB
    # on local disk with changelog checkpoints, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hospflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**SCALE_CONFS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; also registers it with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if not configured:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or spark.hospflow.work.dir) "
            "to a folder that every executor can reach")
    sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared work root."""
    root = _conf(spark, WORK_DIR_CONF)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/hospflow"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, root: str) -> str:
    """A catalog database for the named tables of one run, so that runs never replace each other's."""
    name = f"hospflow_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{root}/catalog'")
    return name
