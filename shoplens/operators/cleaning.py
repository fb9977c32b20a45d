"""Cleaning of the four raw exports.

Each function takes a raw DataFrame read with the declared schema and
returns the clean table. Row-wise steps stay inside one code-generated
stage; only keeping one row per key shuffles, and it combines on the map
side first, so a key repeated on many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.functions import (
    line_amount,
    lower_text,
    parse_date,
    parse_timestamp,
    title_words,
    to_order_time_text,
    trim_spaces,
)
from shoplens.sources.raw import normalize_headers


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces around every string column; other types are left alone."""
    return df.withColumns(
        {f.name: trim_spaces(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    )


def require_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows where any listed column is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def require_positive(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every listed column is greater than zero; null and zero fail."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return df.where(cond)


def keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per value of key (null being one key), all columns from that same row.

    The survivor is the smallest row by the other columns in schema order,
    nulls first, so reruns keep the same copy. The minimum is taken per map
    task before the shuffle, so a key with many copies sends one row per task.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_row"))
        .select(key, *[F.col("_row")[c].alias(c) for c in others])
    )


def normalize_customers(raw: DataFrame, *carried: str) -> DataFrame:
    """Row-wise part of customer cleaning: trim text, capitalise country words,
    lower-case email, parse the date and drop keyless rows. Columns named in carried stay as they are."""
    df = trim_strings(raw).withColumns(
        {
            "country": title_words(F.col("country")),
            "email": lower_text(F.col("email")),
            "registration_date": parse_date(F.col("registration_date")),
        }
    )
    df = require_keys(df, "customer_id")
    return df.select("customer_id", "first_name", "last_name", "email", "country", "registration_date", *carried)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalised customers, one row per customer_id."""
    return keep_one_per_key(normalize_customers(raw), "customer_id")


def normalize_orders(raw: DataFrame, *carried: str) -> DataFrame:
    """Row-wise part of order cleaning: trim text, lower-case status, drop orders
    without a customer and parse the order time. Columns named in carried stay as they are."""
    df = trim_strings(raw).withColumn("status", lower_text(F.col("status")))
    df = require_keys(df, "customer_id")
    df = df.withColumn("order_date", parse_timestamp(to_order_time_text(F.col("order_date"))))
    return df.select("order_id", "customer_id", "status", "total_amount", "order_date", *carried)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Normalised orders with a customer, one row per order_id (null ids are one key)."""
    return keep_one_per_key(normalize_orders(raw), "order_id")


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Keep lines with positive quantity and price and add their subtotal.

    Nothing else is dropped: repeated lines and unknown keys stay.
    """
    df = require_positive(normalize_headers(raw), "quantity", "unit_price")
    return df.select("order_id", "product_id", "quantity", "unit_price",
                     line_amount("quantity", "unit_price").alias("subtotal"))


def clean_products(raw: DataFrame) -> DataFrame:
    """Keep catalog rows with a positive list price and trim product names.

    Repeated product ids are not merged.
    """
    df = require_positive(normalize_headers(raw), "price")
    return df.select("product_id", trim_spaces(F.col("product_name")).alias("product_name"), "price")
