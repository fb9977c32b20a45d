"""Sales fact and order documents.

Join order matters for shuffles, not for the result (all joins are inner):
order lines meet products on product_id, orders meet customers on
customer_id, and the two halves meet on order_id last. The fact therefore
leaves the final join hash-partitioned by order_id, and nesting it into
one document per order needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import line_amount
from shoplens.operators.analytics import revenue_by_product
from shoplens.operators.graph import product_buyer_counts, product_pair_buyers
from shoplens.operators.ranking import top_k_per_group

FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "status", "total_amount", "order_date",
    "first_name", "last_name", "email", "country", "registration_date",
    "quantity", "unit_price", "subtotal", "product_name", "price", "revenue",
]

ORDER_COLUMNS = ["order_id", "order_date", "status"]
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country"]
ITEM_COLUMNS = ["product_id", "product_name", "quantity", "unit_price", "revenue"]


def sales_fact(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per combination of order, customer, line and product that matches.

    A line whose product id sits on two catalog rows yields two rows, and
    repeated lines count twice. revenue is the line's quantity x unit_price.
    """
    lines = items.join(products, "product_id", "inner")
    buyers = orders.join(customers, "customer_id", "inner")
    fact = buyers.join(lines, "order_id", "inner")
    return fact.withColumn("revenue", line_amount("quantity", "unit_price")).select(*FACT_COLUMNS)


def order_documents(fact: DataFrame) -> DataFrame:
    """One document per order: its time and status, its lines as an array of
    items, the sum of their revenue and the embedded customer.

    Grouping is on order_id alone (the order and customer fields are the
    same on every row of an order), so the documents stay hash-partitioned
    by order_id and later per-order steps need no new shuffle.
    """
    same_per_order = [F.any_value(c).alias(c) for c in ORDER_COLUMNS[1:] + CUSTOMER_COLUMNS]
    docs = fact.groupBy("order_id").agg(
        *same_per_order,
        F.sort_array(F.collect_list(F.struct(*ITEM_COLUMNS))).alias("items"),
        F.sum("revenue").alias("total_revenue"),
    )
    return docs.select(
        *ORDER_COLUMNS,
        "items",
        "total_revenue",
        F.struct(*CUSTOMER_COLUMNS).alias("customer"),
    )


def document_lines(docs: DataFrame) -> DataFrame:
    """Flatten documents to one row per embedded item; empty or null item lists give none."""
    return docs.select(
        *ORDER_COLUMNS,
        F.col("customer.customer_id").alias("customer_id"),
        F.inline("items"),
    ).select(*ORDER_COLUMNS, "customer_id", *ITEM_COLUMNS)


def customer_documents(customers: DataFrame, docs: DataFrame) -> DataFrame:
    """One document per clean customer with their orders and the sum of these; no orders give an empty list and 0."""
    spent = docs.groupBy(F.col("customer.customer_id").alias("customer_id")).agg(
        F.collect_list(F.struct("order_id", "order_date", "status", "total_revenue")).alias("orders"),
        F.sum("total_revenue").alias("total_spent"))
    return customers.join(spent, "customer_id", "left").select(
        *customers.columns, F.coalesce("orders", F.array()).alias("orders"),
        F.coalesce("total_spent", F.lit(0)).cast("decimal(38,2)").alias("total_spent"))


def product_documents(products: DataFrame, fact: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """One document per catalog product: its entries, sales, buyers and the k products that most of its buyers also bought.

    Products that never sold have zeros and no related products. Catalog rows without product_id are left out.
    """
    catalog = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.collect_set(F.struct("product_name", "price")).alias("catalog"))
    buyers = product_buyer_counts(edges).select(F.col("product").alias("product_id"), F.col("purchases").alias("buyers"))
    nearest = top_k_per_group(product_pair_buyers(edges), "product1", "frequency", k, "product2")
    # Negative counts sort the largest first, and equal ones by product.
    related = nearest.groupBy(F.col("product1").alias("product_id")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("frequency")).alias("less"), F.col("product2").alias("other")))).alias("related"))
    found = catalog.join(revenue_by_product(fact), "product_id", "left").join(buyers, "product_id", "left").join(
        related, "product_id", "left")
    none = F.array().cast("array<struct<product_id:bigint,common_buyers:bigint>>")
    return found.select(
        "product_id", "catalog",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "units")],
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.coalesce("buyers", F.lit(0)).alias("buyers"),
        F.coalesce(F.transform("related", lambda r: F.struct(
            r["other"].alias("product_id"), (-r["less"]).alias("common_buyers"))), none).alias("related"))
