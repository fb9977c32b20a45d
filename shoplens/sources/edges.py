"""Edge files exchanged with the graph store: headed CSV, no index column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import EDGES


def write_edges(edges: DataFrame, path: str) -> None:
    """Write (customer_id, product_id) as CSV files with a header, replacing any previous export."""
    edges.select("customer_id", "product_id").write.mode("overwrite").option("header", True).csv(path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge export by header name, whatever the column order."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in EDGES.fields])
