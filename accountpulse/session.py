"""Spark session settings the jobs are written for."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that every run of the jobs relies on or benefits from. Instants are
# stored as UTC; adaptive execution re-plans joins and partition counts from
# runtime sizes and splits skewed join partitions (one account may hold a large
# share of all activity). Streaming state (deduplication keys) is kept in RocksDB on
# the executors' disks with changelog checkpoints, so it is not bounded by heap size
# and a restarted query recovers it from the checkpoint.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "accountpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, leave ``master`` unset and let the launcher decide. A checkpoint
    folder is only set when the cluster did not name one (as in local tests).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting always
    wins. Only a local-mode session without one (tests, a laptop) gets a fresh
    folder of its own; elsewhere a missing setting is an error, because a
    machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="accountpulse-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local
