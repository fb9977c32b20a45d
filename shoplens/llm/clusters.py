"""Clusters of embeddings around centroids, worked out in whole numbers.

Each component becomes an integer, so distances and means are exact: every run
gives the same clusters, however the rows are dealt out. All work on vectors is
done by Spark's own expressions over arrays; only the centroids, a few short
rows, come back to the driver between rounds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, stored

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
# Largest size of a component as an integer: squared distances of 64 of them still fit a 64-bit integer.
LARGEST = 1 << 27
MOST = (1 << 63) - 1


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, v): vectors of the right length with finite components only, as integers floor(SCALE * x)."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * SCALE)))

    doubles = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    return doubles.where((F.size("v") == dimensions) & F.forall("v", usable)).select("vec_id", F.transform("v", whole).alias("v"))


def nearest(centroids: list[list[int]]) -> Column:
    """The nearest centroid of the vector v as (distance, cluster); of equally near ones the first."""
    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with("v", F.array(*map(F.lit, centroid)).cast("array<long>"), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, clusters: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; vectors without an id aren't chosen."""
    hashed = vectors.where(F.col("vec_id").isNotNull()).select(
        F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256).alias("hash"), "v")
    return [row.v for row in hashed.orderBy("hash", "v").limit(clusters).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of each centroid's vectors, rounded down; centroids without vectors stay."""
    # Decimals, as the components of very many vectors may add up to more than a 64-bit integer holds.
    sums = [F.sum(F.col("v")[i].cast("decimal(12,0)")) for i in range(len(centroids[0]))]
    found = vectors.select(nearest(centroids)["cluster"].alias("cluster"), "v").groupBy("cluster").agg(F.count("*"), *sums)
    moved = [*centroids]
    for cluster, n, *totals in found.collect():
        moved[cluster] = [int(total) // n for total in totals]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    distance is the squared one to the vector's centroid; the inertias add it
    up over the cluster and over all vectors. The digest names the centroid by
    its components. Null vectors and those of another length or with components
    that are null or not finite are left out. Components beyond LARGEST / SCALE
    count as that, and sums beyond 64 bits as the largest such number. Fewer vectors than clusters give fewer clusters, and none an
    empty result. Rows without vec_id and repeated rows are assigned like
    others; other columns are ignored.
    """
    vectors = stored(whole_vectors(embeddings, dimensions), "vectors")
    centroids = first_centroids(vectors, clusters)
    if not centroids:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULT.items()]).limit(0)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    assigned = stored(vectors.select("vec_id", nearest(centroids).alias("near")).select(
        "vec_id", "near.cluster", "near.distance"), "assigned")
    sums = {row.cluster: int(row.total) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = [F.struct(F.lit(min(MOST, sums.get(i, 0))).cast("long").alias("inertia"), F.lit(digest).alias("digest")) for i, digest in enumerate(digests)]
    return assigned.withColumn("about", F.array(*about)[F.col("cluster")]).select(
        "vec_id", "cluster", "distance", F.col("about.inertia").alias("cluster_inertia"),
        F.lit(min(MOST, sum(sums.values()))).cast("long").alias("inertia"), F.col("about.digest").alias("centroid_sha256"))


RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every vector of the embeddings table."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
