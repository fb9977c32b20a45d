"""Bringing the document store and the purchase graph up to date with the clean tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.graph import purchase_edges
from shoplens.plans import modeling
from shoplens.plans.graph_store import GraphStore
from shoplens.plans.incremental import refresh_documents
from shoplens.sources.keyed import KeyedTable
from shoplens.sources.tables import Warehouse

log = logging.getLogger("shoplens")


def changes(store: str, now: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """(store, row_count, added, removed): rows now, keys that weren't there before, and keys that are gone."""
    both = now.select(*keys, F.lit(1).alias("now")).join(before.select(*keys, F.lit(1).alias("before")), keys, "full")
    return both.agg(F.count("now").alias("row_count"), F.count_if(F.col("before").isNull()).alias("added"),
                    F.count_if(F.col("now").isNull()).alias("removed")).select(F.lit(store).alias("store"), "*")


def publish_stores(spark: SparkSession, clean: list[DataFrame], documents: KeyedTable, graph: GraphStore, scratch: Warehouse,
                   loaded_documents: DataFrame, loaded_edges: DataFrame) -> DataFrame:
    """Update both stores from the clean tables; one row for each store tells how it differs from what was loaded earlier.

    Stores that don't exist yet start with what was loaded earlier. Documents
    follow the clean tables, with deletions; the graph only grows. Logs the
    number of joined sales rows. When nothing has changed since the last run,
    nothing is written.
    """
    if not documents.next_version(spark):
        documents.write_version(spark, 0, upserts=loaded_documents)
    graph.initialize_if_absent(spark, loaded_edges)
    joined = Observation("sales")
    # Both stores are made from the sales rows, so these are joined once, with the columns that the stores hold.
    sales = modeling.sales_fact(*clean).select(*modeling.ORDER_COLUMNS, *modeling.CUSTOMER_COLUMNS, *modeling.ITEM_COLUMNS)
    scratch.save(sales.observe(joined, F.count("*").alias("rows")), "sales_fact")
    log.info("publish_stores: %d joined sales rows", joined.get["rows"])
    fact = scratch.load(spark, "sales_fact")
    refresh_documents(spark, documents, fact)
    graph.merge(spark, purchase_edges(fact))
    return changes("order_documents", documents.current(spark, columns=["order_id"]), loaded_documents, ["order_id"]).unionByName(
        changes("purchase_graph", graph.edges(spark), loaded_edges, ["customer_id", "product_id"]))
