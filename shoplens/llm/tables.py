"""Reading the corpus tables and keeping intermediate ones where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_dir


# Text that a Python worker gets at once; what it makes of it takes several times as much memory.
BATCH_BYTES = "8m"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder; jobs that read it hand texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, kind: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """df written to the shared folder and read back.

    What follows starts from files, so a lost executor costs no recomputation
    of df, and Spark knows the real size of the table when it plans joins.
    """
    path = shared_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
