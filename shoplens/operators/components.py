"""Connected components of a graph given as a table of undirected edges.

The edges are rewritten in alternating passes until every component is a star
around its smallest vertex. A large-star pass links each vertex's larger
neighbours to the smallest vertex it sees; a small-star pass does the same
with its smaller neighbours. Every rewrite keeps the components as they are and
shortens paths by about half, so a chain of n vertices needs about log n
passes, and no pass creates more edges than there were.

All joins are merge joins: both sides grow with the graph, and a broadcast would
gather one of them in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("v"), F.col("low").alias("n")).unionByName(
        edges.select(F.col("low").alias("v"), F.col("high").alias("n")))
    smallest = both.groupBy("v").agg(F.min("n").alias("m")).select("v", F.least("v", "m").alias("m"))
    return both.where(F.col("n") > F.col("v")).join(smallest.hint("merge"), "v").select(F.col("n").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(smallest.hint("merge"), "high").where(F.col("low") != F.col("m")).select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("m").alias("low"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(vertex, component) for every vertex that has an edge to another vertex.

    The component is its smallest vertex. Vertices may be of any type that has
    an order, structs included. Edges with a null end and edges from a vertex
    to itself say nothing and are skipped. Each pass is checkpointed in the
    shared checkpoint folder, so a lost executor costs one pass at most.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = None
    while True:
        # Both passes leave a finished star forest as it is.
        new_mark = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new_mark == mark:
            return current.select(F.col("high").alias("vertex"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct())
        mark = new_mark
        current = _small_star(_large_star(current)).checkpoint()
