"""Reading the raw exports with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.schemas import RAW_TABLES


def table_path(data_dir: str, table: str) -> str:
    """Location of one exported table inside an export folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names and strip surrounding spaces; inner spaces stay."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    A value that cannot take the declared type becomes null instead of
    failing the whole read.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, table: str, match_headers: bool = False) -> DataFrame:
    """Read one exported table with its declared schema.

    With match_headers the file's column names are trimmed and lower-cased
    before they are matched to the declared names.
    """
    if not match_headers:
        return spark.read.schema(RAW_TABLES[table]).parquet(table_path(data_dir, table))
    df = normalize_headers(spark.read.parquet(table_path(data_dir, table)))
    return conform(df, RAW_TABLES[table])


def read_raw_csv(spark: SparkSession, path: str, table: str, match_headers: bool = False) -> DataFrame:
    """Read a headed CSV export with the declared schema, without type inference."""
    df = spark.read.csv(path, header=True, inferSchema=False, ignoreLeadingWhiteSpace=False,
                        ignoreTrailingWhiteSpace=False, multiLine=True, escape='"')
    if match_headers:
        df = normalize_headers(df)
    return conform(df, RAW_TABLES[table])
