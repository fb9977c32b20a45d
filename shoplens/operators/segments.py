"""Groupings that compare customers or baskets with all others."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir

SCORES = 5


def score_limits(df: DataFrame, measure: str) -> list[int | float | None]:
    """The smallest value of a measure that earns each score from 2 up; None where no row earns it.

    A row earns score s if at least (s - 1) / SCORES of all rows have a strictly
    smaller value. Values are sorted over many tasks, and only the number of
    rows in each part is added up in one place. Nulls are the smallest value.
    """
    checkpoint_dir(df.sparkSession)
    values = df.groupBy(measure).agg(F.count("*").alias("n")).repartitionByRange(F.col(measure).asc_nulls_first())
    values = values.withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy(F.col(measure).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))
    total = values.agg(F.sum("n")).first()[0] or 0
    ranked = values.join(parts, "part").select(measure, smaller.alias("smaller"))
    return list(ranked.agg(*[
        F.min(F.when(F.col("smaller") * SCORES >= (s - 1) * total, F.col(measure))) for s in range(2, SCORES + 1)]).first())


def customer_rfm_scores(docs: DataFrame) -> DataFrame:
    """Every buying customer's scores from 1 to 5 for latest order, number of orders and money spent; 5 is best."""
    checkpoint_dir(docs.sparkSession)
    customers = docs.groupBy(F.col("customer.customer_id").alias("customer_id")).agg(
        F.max(F.unix_micros(F.col("order_date").cast("timestamp"))).alias("recency"), F.count("*").alias("frequency"),
        F.sum("total_revenue").alias("monetary")).checkpoint()

    def score(measure: str):
        earned = [F.coalesce(F.col(measure) >= F.lit(least), F.lit(False)).cast("int") for least in score_limits(customers, measure)]
        return sum(earned, F.lit(1)).alias(measure)

    return customers.select("customer_id", *[score(m) for m in ("recency", "frequency", "monetary")])


def frequent_baskets(docs: DataFrame, least: int = 10, one_in: int = 10_000) -> DataFrame:
    """Sets of two or more products that at least `least` orders, and one in `one_in` of all orders, contain."""
    checkpoint_dir(docs.sparkSession)
    baskets = docs.select(F.array_distinct("items.product_id").alias("items")).checkpoint()
    total = baskets.count()
    # Half an order less than the count asked for, so that rounding can't turn it into the next one.
    support = (max(least, -(-total // one_in)) - 0.5) / max(1, total)
    if support > 1:
        baskets, support = baskets.where("false"), 1.0
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("orders"))
