"""A stored purchase graph that only grows.

The store holds an edge table and a vertex table. Merging adds the edges
that are not stored yet and a vertex for every endpoint not stored yet;
nothing is removed, and merging the same edges again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.graph import vertices
from shoplens.schemas import EDGES

VERTEX_SCHEMA = "label string, id bigint"


class GraphStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.edges_path = f"{self.root}/edges"
        self.vertices_path = f"{self.root}/vertices"

    def initialize(self, edges: DataFrame) -> None:
        """Replace the store's contents with a graph made of these edges."""
        clean = edges.select("customer_id", "product_id").where(
            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
        ).distinct()
        clean.write.mode("overwrite").parquet(self.edges_path)
        vertices(clean).write.mode("overwrite").parquet(self.vertices_path)

    def exists(self, spark: SparkSession) -> bool:
        """Whether a graph was stored to its end: the vertices come last, and Spark marks them when they are complete."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.vertices_path}/_SUCCESS")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def initialize_if_absent(self, spark: SparkSession, edges: DataFrame) -> None:
        """Seed the store on first use only, so a resumed stream keeps what it merged."""
        if not self.exists(spark):
            self.initialize(edges)

    def edges(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(EDGES).parquet(self.edges_path)

    def vertices(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(VERTEX_SCHEMA).parquet(self.vertices_path)

    def merge(self, spark: SparkSession, new_edges: DataFrame) -> None:
        """Append absent edges, then absent vertices.

        Rows with a null endpoint are skipped: a relationship needs both ends.
        """
        incoming = new_edges.select("customer_id", "product_id").where(
            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
        ).distinct()
        absent_edges = incoming.join(self.edges(spark), ["customer_id", "product_id"], "left_anti")
        absent_vertices = vertices(incoming).join(self.vertices(spark), ["label", "id"], "left_anti")
        # The anti-joins are planned against the stored files before anything is appended.
        absent_edges.write.mode("append").parquet(self.edges_path)
        absent_vertices.write.mode("append").parquet(self.vertices_path)
