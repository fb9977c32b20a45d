"""Communities of products that the same customers tend to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.graph import product_buyer_counts, product_pair_buyers
from shoplens.session import checkpoint_dir

# How far above chance the common buyers of a pair must lie: standard deviations, and buyers on top of these, as
# among very many pairs of rarely bought products a few have two or three common buyers by chance.
DEVIATIONS, COMMON = 3.0, 5


def attractions(edges: DataFrame) -> DataFrame:
    """(a, b, pull): pairs of products with clearly more common buyers than their popularity explains, and how many more.

    A product that everybody buys goes with all others just as often as chance
    has it, so it ties nothing together.
    """
    customers = edges.select("customer_id").distinct().count()
    pairs = product_pair_buyers(edges).where(F.col("frequency") >= COMMON)
    for side in ("1", "2"):
        pairs = pairs.join(product_buyer_counts(edges).select(
            F.col("product").alias(f"product{side}"), F.col("purchases").alias(f"n{side}")), f"product{side}")
    expected = F.col("n1") * F.col("n2") / F.lit(float(max(1, customers)))
    pull = F.col("frequency") - expected
    return pairs.where(pull >= DEVIATIONS * F.sqrt(expected) + COMMON).select(
        F.col("product1").alias("a"), F.col("product2").alias("b"), pull.alias("pull"))


def product_communities(edges: DataFrame, rounds: int = 20) -> DataFrame:
    """(product_id, community, buyers, members) of every product; a community is named by its smallest product_id.

    Each product starts on its own and joins, round by round, the community that
    pulls it most; equal pulls go to the smaller name. Only half of the products
    move in a round, or neighbours would swap places for ever. It ends when two
    rounds change nothing, or after so many rounds. Products that nothing pulls
    stay alone.
    """
    checkpoint_dir(edges.sparkSession)
    links = attractions(edges).checkpoint()
    buyers = product_buyer_counts(edges).withColumnRenamed("product", "product_id")
    groups, still = buyers.select("product_id", F.col("product_id").alias("community")).checkpoint(), 0
    for step in range(rounds):
        pulls = links.join(groups.withColumnRenamed("product_id", "b"), "b").groupBy("a", "community").agg(
            F.round(F.sum("pull"), 6).alias("pull"))
        chosen = pulls.groupBy(F.col("a").alias("product_id")).agg(
            F.max(F.struct("pull", (-F.col("community")).alias("name"))).alias("best"))
        moves = F.pmod(F.xxhash64("product_id") + step, F.lit(2)) == 0
        moved = groups.join(chosen, "product_id", "left").select(
            "product_id", F.when(moves & F.col("best").isNotNull(), -F.col("best.name")).otherwise(F.col("community")).alias("community"),
            F.col("community").alias("before")).checkpoint()
        still = still + 1 if moved.where("community != before").isEmpty() else 0
        groups = moved.drop("before")
        if still == 2:
            break
    names = groups.groupBy("community").agg(F.min("product_id").alias("name"), F.count("*").alias("members"))
    return groups.join(names, "community").join(buyers, "product_id").select(
        "product_id", F.col("name").alias("community"), F.col("purchases").alias("buyers"), "members")
