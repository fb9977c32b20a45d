"""Session settings the jobs rely on.

All order times are wall-clock times read in UTC, so the session time zone
must be UTC. Adaptive execution decides at run time, from measured shuffle
sizes, whether a join side is small enough to broadcast and whether a hot
key's partition must be split.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Runtime settings applied to every session the jobs run in.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A broadcast is chosen only from the measured size of a finished shuffle stage.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # A task sorts several times the size of what it reads, so the partitions that it is given together stay small.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # Tables dealt by tile are joined on tile and product where they are, without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session and return it."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "shoplens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for key, value in {**RUNTIME_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut their lineage there. A session without one is given a
    folder under the warehouse, which is shared storage on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table storage location."""
    return spark.conf.get("spark.sql.warehouse.dir")


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full path of a file or folder with its file system, wherever this process stands."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(found).isDirectory()


def store_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder under the warehouse where one job stores its tables for one input folder."""
    tag = hashlib.sha1(qualified_path(spark, data_dir).encode()).hexdigest()[:12]
    return f"{warehouse_dir(spark).rstrip('/')}/shoplens/{tag}/{job}"
