"""Do recommendations come true? Rankings from earlier purchases, judged by later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.graph import best_reached, purchase_edges, top_products
from shoplens.session import checkpoint_dir


def popular_unbought(edges: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """(customer_id, position, product_id): per customer, the k products with the most buyers that they have not bought.

    A customer with n products finds k others among the first n + k of the
    ranking, so each needs only the places of their own products in it.
    """
    most = asking.groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
    place = F.row_number().over(Window.orderBy(F.col("purchases").desc(), "product"))
    places = top_products(edges, most + k).select(F.col("product").alias("product_id"), place.alias("place")).checkpoint()
    owned = asking.join(places, "product_id", "left").groupBy("customer_id").agg(F.collect_set("place").alias("owned"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("owned") + k), "owned"), 1, k)
    return owned.select("customer_id", F.posexplode(free).alias("position", "place")).join(places, "place").select(
        "customer_id", (F.col("position") + 1).alias("position"), "product_id")


def recommendation_backtest(fact: DataFrame, since: str, k: int = 10) -> DataFrame:
    """Hit rate by method and position of two rankings for every customer who later buys something new to them.

    Sales before `since` make the purchase graph, those from then on are the
    test, undated ones are left out. 'paths' ranks by paths through other
    customers, 'popular' by number of buyers; products that the customer has are
    left out of both. A hit is a customer who bought the product in the test.
    """
    checkpoint_dir(fact.sparkSession)
    edges = purchase_edges(fact.where(F.col("order_date") < F.lit(since).cast("timestamp"))).checkpoint()
    later = purchase_edges(fact.where(F.col("order_date") >= F.lit(since).cast("timestamp")))
    new = later.join(edges, ["customer_id", "product_id"], "left_anti").join(edges, "customer_id", "left_semi").checkpoint()
    asking = edges.join(new, "customer_id", "left_semi").checkpoint()
    best_first = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    paths = best_reached(edges, k, asking=asking, owned=False).select(
        F.lit("paths").alias("method"), "customer_id", F.row_number().over(best_first).alias("position"), "product_id")
    popular = popular_unbought(edges, asking, k).select(F.lit("popular").alias("method"), "customer_id", "position", "product_id")
    judged = paths.unionByName(popular).join(new.withColumn("hit", F.lit(1)), ["customer_id", "product_id"], "left")
    return judged.groupBy("method", "position").agg(F.count("*").alias("recommendations"), F.count("hit").alias("hits")).withColumn(
        "hit_rate", F.col("hits") / F.col("recommendations"))
