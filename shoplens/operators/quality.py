"""Data-quality audits of the raw exports and of the cleaning and joining steps.

Audits report; they never remove rows. Each one is a single aggregation
pass (or one per table) with map-side combining.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, DecimalType

from shoplens.functions import (
    DATE_FORMATS,
    TIMESTAMP_FORMATS,
    first_matching_format,
    parse_date,
    parse_timestamp,
    to_order_time_text,
    trim_spaces,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, nulls) for every column of one table, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long_form = counts.unpivot([], df.columns, "column_name", "nulls")
    return long_form.select(F.lit(table_name).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table."""
    return _union([null_counts(df, name) for name, df in tables.items()])


def csv_text_type(dtype) -> str:
    """Name of an inferred CSV column type, as int, bigint, double or string.

    Date, time and boolean guesses are reported as string: only numbers are
    told apart from text.
    """
    if isinstance(dtype, IntegerType):
        return "int"
    if isinstance(dtype, LongType):
        return "bigint"
    if isinstance(dtype, (DoubleType, DecimalType)):
        return "double"
    return "string"


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV text: nulls empty, text quoted only when needed, spaces kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def inferred_csv_schema(spark: SparkSession, path: str):
    """Schema that header-based type inference gives for a CSV folder (one scan)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("preferDate", False)
        .csv(path)
        .schema
    )


def schema_report(spark: SparkSession, tables: dict[str, DataFrame], scratch_dir: str) -> DataFrame:
    """Types that CSV type inference gives each column once a table arrives as CSV text."""
    rows = []
    for name, df in tables.items():
        path = f"{scratch_dir.rstrip('/')}/{name}.csv"
        write_csv_text(df, path)
        schema = inferred_csv_schema(spark, path)
        for i, field in enumerate(schema.fields, start=1):
            rows.append((name, i, field.name, csv_text_type(field.dataType)))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def unparsed_registration_dates(raw_customers: DataFrame) -> DataFrame:
    """Registration-date texts of keyed customers that no accepted format reads, with counts."""
    texts = raw_customers.where(F.col("customer_id").isNotNull() & F.col("registration_date").isNotNull()).select(
        trim_spaces(F.col("registration_date")).alias("raw_value")
    )
    return (
        texts.where(parse_date(F.col("raw_value")).isNull())
        .groupBy("raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def unparsed_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Order-time texts of orders with a customer that no accepted format reads, with counts."""
    texts = raw_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        trim_spaces(F.col("order_date")).alias("raw_value")
    )
    return (
        texts.where(parse_timestamp(to_order_time_text(F.col("raw_value"))).isNull())
        .groupBy("raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def date_format_profile(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """How many dates each accepted format reads first, per table; 'unparsed' and 'null' for the rest."""
    customers = raw_customers.where(F.col("customer_id").isNotNull()).select(
        F.lit("raw_customers").alias("table_name"),
        first_matching_format(trim_spaces(F.col("registration_date")), DATE_FORMATS).alias("date_format"),
    )
    orders = raw_orders.where(F.col("customer_id").isNotNull()).select(
        F.lit("raw_orders").alias("table_name"),
        first_matching_format(to_order_time_text(trim_spaces(F.col("order_date"))), TIMESTAMP_FORMATS).alias("date_format"),
    )
    return customers.unionByName(orders).groupBy("table_name", "date_format").agg(F.count("*").alias("row_count"))


def status_values(raw_orders: DataFrame) -> DataFrame:
    """Cleaned status with the number of raw spellings and raw rows behind it; a null is no spelling."""
    spellings = raw_orders.groupBy(F.col("status").alias("raw")).agg(F.count("*").alias("n"))
    cleaned = spellings.select(F.lower(trim_spaces(F.col("raw"))).alias("status"), "raw", "n")
    return cleaned.groupBy("status").agg(F.count("raw").alias("raw_spellings"), F.sum("n").alias("row_count"))


def duplicate_keys_of(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys on two or more rows, with their copies and distinct versions (nulls equal)."""
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count("*").alias("n"))
    per_key = versions.groupBy(key).agg(F.sum("n").alias("copies"), F.count("*").alias("versions"))
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "copies", "versions"
    )


def duplicate_keys(raw_customers: DataFrame, raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    return _union(
        [
            duplicate_keys_of(raw_customers, "customer_id", "raw_customers"),
            duplicate_keys_of(raw_orders, "order_id", "raw_orders"),
            duplicate_keys_of(raw_products, "product_id", "raw_products"),
        ]
    )


def orphan_order_lines(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines the sales joins drop, with the reason: 'no_order' before 'no_product'."""
    sold_orders = (
        orders.join(customers.select("customer_id"), "customer_id", "left_semi")
        .select("order_id").distinct().withColumn("_has_order", F.lit(True))
    )
    known_products = products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    flagged = items.join(sold_orders, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("no_order"))
        .when(F.col("_has_product").isNull(), F.lit("no_product"))
    )
    return flagged.select("order_id", "product_id", "quantity", "unit_price", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


AUDIT_COLUMNS = {
    "clean_order_items": ["order_id", "product_id", "quantity", "unit_price", "subtotal"],
    "clean_products": ["product_id", "product_name", "price"],
}


def data_quality_audit(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                       fact: DataFrame) -> DataFrame:
    """All eleven violation counts of the cleaning and joining steps, zero counts included."""

    def checks(df, dataset, exprs):
        row = df.agg(*[e.alias(n) for n, e in exprs])
        long_form = row.unpivot([], [n for n, _ in exprs], "check_name", "violations")
        return long_form.select(F.lit(dataset).alias("dataset"), "check_name", F.col("violations").cast("bigint"))

    frames = [
        checks(customers, "clean_customers", [("null_registration_date", F.count_if(F.col("registration_date").isNull()))]),
        checks(orders, "clean_orders", [("negative_total_amount", F.count_if(F.col("total_amount") < 0))]),
        checks(items, "clean_order_items", [(f"null_{c}", F.count_if(F.col(c).isNull())) for c in AUDIT_COLUMNS["clean_order_items"]]),
        checks(products, "clean_products", [(f"null_{c}", F.count_if(F.col(c).isNull())) for c in AUDIT_COLUMNS["clean_products"]]),
        checks(fact, "sales_fact", [("row_count", F.count(F.lit(1)))]),
    ]
    return _union(frames)
