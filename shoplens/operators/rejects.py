"""The raw rows that cleaning drops, each with the first reason for it.

Rows that fail a check are read off row by row. Of a repeated key, the clean
table keeps the smallest normalised row, so all other rows are rejected here.
Equal rows are counted before they are shuffled and written out again
afterwards, so a key on very many rows doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import cleaning

# Copies of a row that are written out by one step.
COPIES = 10_000


def not_positive(column: str) -> Column:
    """True where require_positive drops the row for this column."""
    return F.coalesce(F.col(column) <= 0, F.lit(True))


def failing(raw: DataFrame, **reasons: Column) -> DataFrame:
    """Raw rows for which one of the conditions holds, and the name of the first such condition."""
    return raw.withColumn("reason", F.coalesce(*[F.when(holds, F.lit(reason)) for reason, holds in reasons.items()])).where(
        F.col("reason").isNotNull())


def surplus_rows(raw: DataFrame, normalize: Callable[..., DataFrame], key: str) -> DataFrame:
    """Raw rows beyond the one that cleaning keeps of each key; null is one key."""
    rows = normalize(raw.withColumn("_raw", F.struct("*")), "_raw")
    others = [c for c in rows.columns if c not in (key, "_raw")]
    counted = rows.groupBy(F.col(key).alias("_key"), F.struct(F.struct(*others), "_raw").alias("_row")).agg(F.count("*").alias("_n"))
    kept = counted.groupBy(F.col("_key").alias("_same")).agg(F.min("_row").alias("_kept"))
    surplus = counted.join(kept, F.col("_key").eqNullSafe(F.col("_same"))).select(
        "_row._raw", (F.col("_n") - F.col("_row").eqNullSafe(F.col("_kept")).cast("int")).alias("_n")).where("_n > 0")
    parts = surplus.select("_raw", "_n", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES))).alias("_part"))
    size = F.least(F.lit(COPIES), F.col("_n") - F.col("_part") * COPIES).cast("int")
    return parts.select("_raw", F.explode(F.array_repeat(F.lit(0), size))).select("_raw.*")


def rejected_customers(raw: DataFrame) -> DataFrame:
    """Customer rows without a key, and repeated ones."""
    surplus = surplus_rows(raw, cleaning.normalize_customers, "customer_id").withColumn("reason", F.lit("repeated_key"))
    return failing(raw, no_key=F.col("customer_id").isNull()).unionByName(surplus)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Order rows without a customer, and repeated ones."""
    surplus = surplus_rows(raw, cleaning.normalize_orders, "order_id").withColumn("reason", F.lit("repeated_key"))
    return failing(raw, no_customer=F.col("customer_id").isNull()).unionByName(surplus)


def rejected_order_items(raw: DataFrame) -> DataFrame:
    """Order lines without a positive quantity or price."""
    return failing(raw, bad_quantity=not_positive("quantity"), bad_price=not_positive("unit_price"))


def rejected_products(raw: DataFrame) -> DataFrame:
    """Catalog rows without a positive price."""
    return failing(raw, bad_price=not_positive("price"))


# For each raw export how its rejected rows are found, and the reasons there are.
REJECTS = {
    "raw_customers": (rejected_customers, ("no_key", "repeated_key")),
    "raw_orders": (rejected_orders, ("no_customer", "repeated_key")),
    "raw_order_items": (rejected_order_items, ("bad_quantity", "bad_price")),
    "raw_products": (rejected_products, ("bad_price",)),
}


def outcomes(raw: DataFrame, rejected: DataFrame, dataset: str) -> DataFrame:
    """(dataset, outcome, row_count): the rows that were kept and those of each reason, 0 where there are none."""
    reasons = REJECTS[dataset][1]
    counts = rejected.agg(F.count("*").alias("_all"), *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    counts = counts.crossJoin(raw.agg(F.count("*").alias("_raw"))).withColumn("kept", F.col("_raw") - F.col("_all"))
    each = [F.struct(F.lit(o).alias("outcome"), F.col(o).alias("row_count")) for o in ("kept", *reasons)]
    return counts.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*each)))
