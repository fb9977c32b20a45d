"""The batch flow: raw exports -> clean tables -> order documents and edge export.

Each stored dataset is written once and later steps read the stored copy,
so the lineage of every step is cut at a stored table and the sales fact
is computed once for both the documents and the edges.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, graph, quality
from shoplens.plans import modeling
from shoplens.sources.documents import read_documents, write_documents
from shoplens.sources.edges import write_edges
from shoplens.sources.raw import read_raw
from shoplens.sources.tables import NamedTable, Warehouse

log = logging.getLogger("shoplens")

DATASETS = ["clean_customers", "clean_orders", "clean_order_items", "clean_products", "order_documents", "purchase_edges"]


@dataclass
class RefreshResult:
    row_counts: DataFrame
    audit: DataFrame


# By table: its export, whether the export's headers need matching, and the function that cleans it.
CLEAN_TABLES = {
    "clean_customers": ("raw_customers", False, cleaning.clean_customers),
    "clean_orders": ("raw_orders", False, cleaning.clean_orders),
    "clean_order_items": ("raw_order_items", True, cleaning.clean_order_items),
    "clean_products": ("raw_products", True, cleaning.clean_products),
}


def store_clean_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Clean one raw export and store it as the table of that name, replacing any previous version."""
    export, match_headers, clean = CLEAN_TABLES[name]
    table = NamedTable(spark, name, data_dir)
    table.replace(clean(read_raw(spark, data_dir, export, match_headers=match_headers)))
    return table.read()


def stored_clean_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four clean tables by name; those that aren't stored yet are stored first."""
    return {name: NamedTable(spark, name, data_dir).read() if NamedTable(spark, name, data_dir).exists()
            else store_clean_table(spark, data_dir, name) for name in CLEAN_TABLES}


def full_refresh(spark: SparkSession, data_dir: str, root: str, documents_format: str = "parquet") -> RefreshResult:
    """Run the whole batch flow and report stored row counts and audit counts.

    Every output is replaced whole, so a rerun on the same input stores the
    same contents, and a run stopped part-way is repaired by running again.
    """
    wh = Warehouse(root)
    clean = {name: store_clean_table(spark, data_dir, name) for name in CLEAN_TABLES}
    customers, orders, items, products = clean.values()
    fact = modeling.sales_fact(customers, orders, items, products)
    # The fact feeds two outputs; store it once instead of joining twice.
    wh.save(fact, "sales_fact")
    fact = wh.load(spark, "sales_fact")
    write_documents(modeling.order_documents(fact), wh.path("order_documents"), documents_format)
    write_edges(graph.purchase_edges(fact), wh.path("purchase_edges"))

    stored = {
        **clean,
        "order_documents": read_documents(spark, wh.path("order_documents"), documents_format),
        "purchase_edges": spark.read.option("header", True).csv(wh.path("purchase_edges")),
    }
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
         for name, df in stored.items()],
    )
    audit = quality.data_quality_audit(customers, orders, items, products, fact)
    for row in audit.collect():
        log.info("audit %s.%s = %d", row.dataset, row.check_name, row.violations)
    return RefreshResult(row_counts=counts, audit=audit)
