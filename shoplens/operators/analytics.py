"""Business queries over order documents and the sales fact.

Document queries read only the fields they need; on a stored collection
Parquet prunes nested fields, and on documents built in the same plan the
optimiser drops the unused aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import year_month
from shoplens.operators.ranking import mirror_pairs, top_k



def _customer_id():
    return F.col("customer.customer_id").alias("customer_id")


def _item_rows(docs: DataFrame, *fields: str) -> DataFrame:
    """One row per item with the order id, the customer id and the chosen item fields."""
    zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
    return docs.select("order_id", _customer_id(), F.inline(zipped))


def revenue_by_status(docs: DataFrame) -> DataFrame:
    """Revenue and number of orders per cleaned status (null is one group)."""
    return docs.groupBy("status").agg(
        F.sum("total_revenue").alias("total_revenue"), F.count("*").alias("orders")
    )


def monthly_revenue(docs: DataFrame) -> DataFrame:
    """Revenue per calendar month of the order time, oldest first, undated orders first."""
    return (
        docs.groupBy(*year_month("order_date"))
        .agg(F.sum("total_revenue").alias("revenue"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def monthly_revenue_by_status(docs: DataFrame) -> DataFrame:
    """Revenue and orders per month and status."""
    return docs.groupBy(*year_month("order_date"), "status").agg(
        F.sum("total_revenue").alias("revenue"), F.count("*").alias("orders")
    )


def monthly_order_value(docs: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per month."""
    return (
        docs.groupBy(*year_month("order_date"))
        .agg(F.count("*").alias("orders"), F.sum("total_revenue").alias("revenue"))
        .withColumn("average_order_value", F.col("revenue").cast("double") / F.col("orders"))
    )


def monthly_active_customers(docs: DataFrame) -> DataFrame:
    """Distinct customers with at least one document per month."""
    return (
        docs.select(*year_month("order_date"), _customer_id())
        .distinct()
        .groupBy("year", "month")
        .agg(F.count("*").alias("customers"))
    )


def customer_spend(docs: DataFrame) -> DataFrame:
    """Summed document revenue and first name per customer."""
    return docs.groupBy(_customer_id()).agg(
        F.sum("total_revenue").alias("total_spent"),
        F.min("customer.first_name").alias("name"),
    )


def top_customers(docs: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the largest summed revenue, with their first names."""
    return top_k(customer_spend(docs), "total_spent", k, "customer_id")


def returning_customers(docs: DataFrame) -> DataFrame:
    """Number of customers owning at least two documents; no row when there are none."""
    per_customer = docs.groupBy(_customer_id()).agg(F.count("*").alias("orders"))
    return (
        per_customer.where(F.col("orders") > 1)
        .agg(F.count("*").alias("returning_customers"))
        .where(F.col("returning_customers") > 0)
    )


def customer_product_totals(docs: DataFrame) -> DataFrame:
    """Units bought per (customer, product) over all document items."""
    return (
        _item_rows(docs, "product_id", "quantity")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )


def customer_product_quantity(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k customer-product pairs with the most units."""
    return top_k(customer_product_totals(docs), "total_quantity", k, "customer_id", "product_id")


def repeat_purchases(docs: DataFrame) -> DataFrame:
    """Customer-product pairs found in two or more of the customer's documents."""
    per_order = (
        _item_rows(docs, "product_id", "quantity")
        .groupBy("customer_id", "product_id", "order_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        per_order.groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("orders"), F.sum("units").alias("units"))
        .where(F.col("orders") >= 2)
    )


def customer_summary(docs: DataFrame) -> DataFrame:
    """Orders, spend, first and last order time and distinct products per customer."""
    per_customer = docs.groupBy(_customer_id()).agg(
        F.count("*").alias("orders"),
        F.sum("total_revenue").alias("total_spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    products = (
        docs.select(_customer_id(), F.explode("items.product_id").alias("product_id"))
        .distinct()
        .groupBy("customer_id")
        .agg(F.count("*").alias("distinct_products"))
    )
    return per_customer.join(products, "customer_id", "inner").select(
        "customer_id", "orders", "total_spent", "first_order", "last_order", "distinct_products"
    )


def revenue_by_country(docs: DataFrame) -> DataFrame:
    """Revenue, orders and distinct buying customers per cleaned country (null is one group)."""
    per_customer = docs.groupBy(F.col("customer.country").alias("country"), _customer_id()).agg(
        F.sum("total_revenue").alias("revenue"), F.count("*").alias("orders")
    )
    return per_customer.groupBy("country").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
    )


def basket_pair_counts(docs: DataFrame) -> DataFrame:
    """Per ordered pair of different products, the number of ordered pairs of
    item positions in one document that hold them, summed over documents.

    A product on m_a lines and another on m_b lines of one order add m_a x m_b.
    Pairs are formed once per order as a < b and mirrored at the end.
    """
    lines = docs.select("order_id", F.explode("items.product_id").alias("product_id"))
    per_order = lines.groupBy("order_id", "product_id").agg(F.count("*").alias("m"))
    a, b = per_order.alias("a"), per_order.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    counts = pairs.groupBy(F.col("a.product_id").alias("product1"), F.col("b.product_id").alias("product2")).agg(
        F.sum(F.col("a.m") * F.col("b.m")).alias("frequency")
    )
    return mirror_pairs(counts, "product1", "product2")


def basket_pairs(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent ordered product pairs within one order."""
    return top_k(basket_pair_counts(docs), "frequency", k, "product1", "product2")


def order_total_mismatch(docs: DataFrame, orders: DataFrame) -> DataFrame:
    """Documents whose billed total is null or differs from the revenue of their lines."""
    billed = orders.where(F.col("order_id").isNotNull()).select("order_id", "total_amount")
    joined = docs.select("order_id", "total_revenue").join(billed, "order_id", "inner")
    diff = (F.col("total_amount") - F.col("total_revenue")).cast("decimal(38,2)")
    return joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("total_revenue"))).select(
        "order_id", "total_amount", "total_revenue", diff.alias("difference")
    )


def revenue_by_product(fact: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per product over the sales rows."""
    per_order = fact.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count("*").alias("orders")
    )


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue over all sales rows."""
    per_product = fact.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    return top_k(per_product, "revenue", k, "product_id")


def customer_lifetime_cohorts(docs: DataFrame) -> DataFrame:
    """Customers, revenue and retention by month of the first order and months since then.

    Undated documents count under their customer's cohort with null
    months_since; customers without any dated document form the null cohort.
    """
    month = F.trunc("order_date", "month")
    monthly = docs.groupBy(_customer_id(), month.alias("month")).agg(F.sum("total_revenue").alias("revenue"))
    cohort = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = cohort.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    # Every customer of a cohort has a document in the cohort's own month.
    size = F.max(F.when(F.col("month").eqNullSafe(F.col("cohort")), F.col("customers"))).over(Window.partitionBy("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return counts.select(
        F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"), since.alias("months_since"),
        "customers", F.col("revenue").cast("decimal(38,2)").alias("revenue"), (F.col("customers") / size).alias("retention"))
