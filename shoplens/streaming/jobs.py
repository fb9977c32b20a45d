"""Streaming jobs over raw exports that arrive as files.

Every job keeps its progress in a checkpoint folder: the file source logs
which files each micro-batch read, and a restart resumes after the last
committed batch. Outputs are exactly-once: file sinks commit through their
own log, and foreachBatch writers are idempotent for a replayed batch id.
Nothing is dropped for lateness, so keyed state (seen keys, running sums)
lives as long as the query; on a cluster use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import year_month
from shoplens.operators import cleaning
from shoplens.plans import modeling
from shoplens.plans.graph_store import GraphStore
from shoplens.schemas import ORDER_DOCUMENT, RAW_TABLES
from shoplens.session import is_folder
from shoplens.sources.keyed import KeyedTable
from shoplens.sources.raw import conform, normalize_headers, table_path
from shoplens.sources.tables import NamedTable


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw export arriving as Parquet files in a folder, read with its declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def export_stream(spark: SparkSession, data_dir: str, table: str, match_headers: bool = False) -> DataFrame:
    """One table of an export folder as a stream of its files.

    A table may be one file or a folder of part files. With match_headers the
    files' column names are trimmed and lower-cased before they are matched to
    the declared ones, as the batch reader does.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema if match_headers else RAW_TABLES[table])
    if not is_folder(spark, path):
        # The file source watches folders only.
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    found = reader.parquet(path)
    return conform(normalize_headers(found), RAW_TABLES[table]) if match_headers else found


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_table_stream(raw: DataFrame, clean: Callable[[DataFrame], DataFrame], key: str, table: NamedTable, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Clean each batch and append the rows whose keys the table doesn't hold yet.

    The first arriving copy of a key is kept; a later copy never adds a row,
    nor does a batch that is replayed after a failure.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        table.add_absent(clean(batch), key)

    return _run(raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), available_now)


def sales_stream(raw_items: DataFrame, customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows of arriving order lines, joined to the clean batch tables.

    The static sides are joined first (orders with customers), and each
    micro-batch of lines meets them exactly as the batch sales join does.
    """
    items = cleaning.clean_order_items(raw_items)
    return modeling.sales_fact(customers, orders, items, products)


def sales_fact_stream(sales: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append sales rows to a table."""
    writer = sales.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table_path)
    return _run(writer, available_now)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def monthly_revenue_stream(sales: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running revenue per (year, month); the stored table is replaced after each batch.

    The result has one row per calendar month, so it stays small whatever
    the data size; late lines simply update their month's running sum.
    """
    sums = sales.groupBy(*year_month("order_date")).agg(F.sum("revenue").alias("revenue"))
    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    return _run(writer, available_now)


def revenue_by_status_stream(sales: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running revenue and distinct order count per status.

    An order has one status, so counting distinct orders per status is
    counting each order's first sales row: one branch keeps the first row per
    order_id, the other carries every row's revenue, and both add into the
    same per-status sums.
    """
    first_rows = sales.dropDuplicates(["order_id"]).select(
        "status", F.lit(0).cast("decimal(38,2)").alias("revenue"), F.lit(1).alias("new_order")
    )
    amounts = sales.select("status", "revenue", F.lit(0).alias("new_order"))
    sums = first_rows.unionByName(amounts).groupBy("status").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("new_order").cast("bigint").alias("orders")
    )
    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(table_path))
    )
    return _run(writer, available_now)


def graph_merge_stream(sales: DataFrame, store: GraphStore, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge each batch's purchase edges into the graph store.

    A merge appends only absent edges and vertices, so replaying a batch
    after a failure adds nothing twice.
    """
    spark = sales.sparkSession
    edges = sales.select("customer_id", "product_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(spark, batch)

    writer = edges.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def order_documents_stream(sales: DataFrame, collection: KeyedTable, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Add each batch's sales rows to their orders' documents.

    Batch n reads the collection as of versions below n, appends the new
    items to the affected documents (creating those that do not exist yet)
    and stores them as version n.
    """
    spark = sales.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fresh = modeling.order_documents(batch)
        if not any(version < batch_id for version in collection.stored_versions(spark)):
            collection.write_version(spark, batch_id, upserts=fresh)
            return
        stored = collection.current(spark, before=batch_id).join(fresh.select("order_id"), "order_id", "left_semi")
        merged = fresh.alias("n").join(stored.alias("o"), "order_id", "left").select(
            "order_id",
            "n.order_date",
            "n.status",
            F.when(F.col("o.items").isNull(), F.col("n.items"))
            .otherwise(F.sort_array(F.concat(F.col("o.items"), F.col("n.items")))).alias("items"),
            (F.coalesce(F.col("o.total_revenue"), F.lit(0)) + F.col("n.total_revenue")).cast("decimal(38,2)").alias("total_revenue"),
            "n.customer",
        )
        collection.write_version(spark, batch_id, upserts=merged)

    writer = sales.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)


def document_collection(path: str) -> KeyedTable:
    """The order-document collection kept as a keyed, versioned table."""
    return KeyedTable(path, "order_id", ORDER_DOCUMENT)
