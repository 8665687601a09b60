"""Session helpers: building a session for local runs and locating the
shared work folder that jobs write their tables and checkpoints into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings a job of this library expects on any cluster: adaptive execution
# (coalescing small shuffles, splitting skewed partitions), UTC timestamps
# and a disk-backed streaming state store.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state in RocksDB: off-heap, spills to local disk, scales to
    # state far larger than executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "lodestat", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.  Settings
    that the job was submitted with stay, unless an argument overrides them;
    without a submitted master the session is local."""
    submitted = SparkConf()
    builder = SparkSession.builder.master(master or submitted.get("spark.master", "local[*]")).appName(app_name)
    conf = {k: v for k, v in RECOMMENDED_CONF.items() if not submitted.contains(k)}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as is.  Only when it is unset (a local run or a test) a private temporary
    folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("on a cluster, spark.checkpoint.dir must name a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="lodestat-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint
    folder, so that tables written by a job survive executor loss and are
    visible to every executor."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/lodestat-work/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with Python's os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
