"""The order-document collection: nested records stored as files.

Parquet keeps the nested schema and null fields natively. JSON Lines is
offered for exchange; null fields are written explicitly so every record
carries every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import ORDER_DOCUMENT


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole collection at path with docs."""
    writer = docs.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.format(fmt).save(path)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored collection with the declared nested schema."""
    return spark.read.schema(ORDER_DOCUMENT).format(fmt).load(path)
