"""Streaming jobs over exports that arrive as several files, with restarts."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import analytics, cleaning, graph
from shoplens.plans import modeling
from shoplens.plans.graph_store import GraphStore
from shoplens.schemas import CLEAN_ORDERS
from shoplens.sources.raw import read_raw
from shoplens.sources.tables import NamedTable
from shoplens.streaming import jobs as streaming
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return {
        "customers": cleaning.clean_customers(read_raw(spark, small_dir, "raw_customers")),
        "orders": cleaning.clean_orders(read_raw(spark, small_dir, "raw_orders")),
        "products": cleaning.clean_products(read_raw(spark, small_dir, "raw_products", match_headers=True)),
        "raw_items": read_raw(spark, small_dir, "raw_order_items", match_headers=True),
        "raw_orders": read_raw(spark, small_dir, "raw_orders"),
    }


def arrive(spark, df, folder, parts):
    """Write df as `parts` Parquet files; the stream reads one file per micro-batch."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return folder


def stream_of(spark, staging, table):
    return streaming.read_stream(spark, staging, table, file_glob="part-*.parquet", max_files_per_trigger=1)


def test_clean_orders_stream_keeps_one_row_per_key_across_batches_and_restarts(spark, inputs, scratch):
    raw = inputs["raw_orders"]
    # Every row twice, so copies of a key certainly arrive in different batches.
    doubled = raw.unionByName(raw)
    staging = arrive(spark, doubled, scratch + "/orders", 6)
    table, ck = NamedTable(spark, "streamed_orders", scratch), scratch + "/ck"
    table.create_if_missing(CLEAN_ORDERS)

    def run(checkpoint):
        q = streaming.clean_table_stream(stream_of(spark, staging, "raw_orders"), cleaning.clean_orders, "order_id", table, checkpoint)
        q.awaitTermination()
        return q

    assert run(ck).lastProgress is not None
    first = table.read().count()
    # A restart with nothing new adds nothing, and neither do replayed batches.
    run(ck)
    run(ck + "2")
    stored = table.read()
    assert stored.count() == first
    keys = stored.groupBy("order_id").count()
    assert keys.where("count > 1").count() == 0
    expected_keys = cleaning.clean_orders(raw).select("order_id")
    assert sorted(rows_of_spark(keys.select("order_id")), key=str) == sorted(rows_of_spark(expected_keys), key=str)
    # Each stored row is the cleaned form of one raw row of its key.
    candidates = cleaning.normalize_orders(raw)
    cols = stored.columns
    matched = stored.alias("s").join(
        candidates.alias("c"), [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in cols], "left_semi"
    )
    assert matched.count() == stored.count()


def test_sales_and_aggregate_streams_equal_batch_results(spark, inputs, scratch):
    raw_items = inputs["raw_items"]
    staging = arrive(spark, raw_items, scratch + "/items", 5)

    def sales():
        return streaming.sales_stream(stream_of(spark, staging, "raw_order_items"),
                                      inputs["customers"], inputs["orders"], inputs["products"])

    batch_fact = modeling.sales_fact(inputs["customers"], inputs["orders"],
                                     cleaning.clean_order_items(raw_items), inputs["products"])
    batch_docs = modeling.order_documents(batch_fact)

    streaming.sales_fact_stream(sales(), scratch + "/fact", scratch + "/ck_fact").awaitTermination()
    assert_same_rows(rows_of_spark(spark.read.parquet(scratch + "/fact")), rows_of_spark(batch_fact))

    streaming.monthly_revenue_stream(sales(), scratch + "/monthly", scratch + "/ck_m").awaitTermination()
    assert_same_rows(rows_of_spark(spark.read.parquet(scratch + "/monthly")),
                     rows_of_spark(analytics.monthly_revenue(batch_docs)))

    streaming.revenue_by_status_stream(sales(), scratch + "/status", scratch + "/ck_s").awaitTermination()
    assert_same_rows(rows_of_spark(spark.read.parquet(scratch + "/status")),
                     rows_of_spark(analytics.revenue_by_status(batch_docs)))

    collection = streaming.document_collection(scratch + "/docs")
    streaming.order_documents_stream(sales(), collection, scratch + "/ck_d").awaitTermination()
    got = collection.current(spark).withColumn("items", F.sort_array("items"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch_docs.withColumn("items", F.sort_array("items"))))

    loaded = read_raw(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "loaded_edges")
    store = GraphStore(scratch + "/graph")
    store.initialize(loaded)
    streaming.graph_merge_stream(sales(), store, scratch + "/ck_g").awaitTermination()
    expected = graph.purchase_edges(batch_fact).unionByName(loaded).distinct()
    assert_same_rows(rows_of_spark(store.edges(spark)), rows_of_spark(expected))
    assert_same_rows(rows_of_spark(store.vertices(spark)), rows_of_spark(graph.vertices(expected)))


def test_first_batch_of_documents_is_stored_without_reading_any(spark, inputs, scratch, monkeypatch):
    staging = arrive(spark, inputs["raw_items"], scratch + "/one", 1)
    sales = streaming.sales_stream(stream_of(spark, staging, "raw_order_items"), inputs["customers"], inputs["orders"], inputs["products"])
    collection, read = streaming.document_collection(scratch + "/first"), []
    current = collection.current
    monkeypatch.setattr(collection, "current", lambda *args, **kwargs: read.append(args) or current(*args, **kwargs))
    streaming.order_documents_stream(sales, collection, scratch + "/ck_first").awaitTermination()
    assert not read
    batch = modeling.sales_fact(inputs["customers"], inputs["orders"], cleaning.clean_order_items(inputs["raw_items"]), inputs["products"])
    assert current(spark).count() == batch.select("order_id").distinct().count() > 0
