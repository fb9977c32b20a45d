"""Stored and streamed jobs over exports in other forms than one file per table."""

import logging
import os

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.components import connected_components
from shoplens.operators.quality import status_values
from shoplens.plans.graph_store import GraphStore
from shoplens.session import store_root
from tests.compare import assert_same_rows, rows_of_spark

TABLES = ["raw_customers", "raw_orders", "raw_order_items", "raw_products", "loaded_edges"]


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir, tmp_path_factory):
    """The small export as folders of part files, with padded capital headers in the order lines, and an old table beside."""
    out = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "raw_order_items":
            df = df.toDF(*[f" {c.upper()} " for c in df.columns])
        df.repartition(3).write.parquet(f"{out}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/raw_orders.parquet").limit(5).write.parquet(f"{out}/raw_orders_old.parquet")
    return out


@pytest.mark.parametrize("streamed,batch", [
    (jobs.streaming_sales_fact, jobs.fact_from_raw), (jobs.streaming_monthly_revenue, jobs.monthly_revenue),
    (jobs.streaming_revenue_by_status, jobs.revenue_by_status)])
@pytest.mark.parametrize("form", ["files", "folders"])
def test_streams_read_whole_exports(spark, small_dir, parts_dir, streamed, batch, form):
    got = streamed(spark, small_dir if form == "files" else parts_dir)
    # Which copy of a repeated order or customer stays doesn't change these columns.
    expected = batch(spark, small_dir)
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


@pytest.mark.parametrize("streamed,clean,key", [
    (jobs.streaming_clean_orders, "orders", "order_id"), (jobs.streaming_clean_customers, "customers", "customer_id")])
def test_streamed_clean_tables_have_every_key(spark, parts_dir, streamed, clean, key):
    expected = jobs.clean_inputs(spark, parts_dir)[clean]
    got = streamed(spark, parts_dir)
    assert sorted(rows_of_spark(got.select(F.coalesce(key, F.lit(-1))))) == sorted(rows_of_spark(expected.select(F.coalesce(key, F.lit(-1)))))


def test_streamed_graph_and_documents(spark, parts_dir):
    edges = jobs.edges_from_raw(spark, parts_dir).unionByName(
        spark.read.parquet(f"{parts_dir}/loaded_edges.parquet").select("customer_id", "product_id")).distinct()
    assert sorted(rows_of_spark(jobs.streaming_graph_merge(spark, parts_dir))) == sorted(rows_of_spark(edges))
    assert jobs.streaming_order_documents(spark, parts_dir).count() == jobs.docs_from_raw(spark, parts_dir).count()


def test_sales_fact_reports_its_rows(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, logger="shoplens"):
        rows = jobs.sales_fact(spark, small_dir).count()
    assert f"sales_fact: {rows} joined rows" in caplog.text


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).select((F.col("id") * 7919 % 3001).alias("a"), ((F.col("id") + 1) * 7919 % 3001).alias("b"))
    got = connected_components(chain, "a", "b").collect()
    assert len(got) == 3001 and {r.component for r in got} == {0}


def test_storage_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = store_root(spark, "exports", "job")
    monkeypatch.chdir(tmp_path)
    assert store_root(spark, "exports", "job") == before


def test_half_seeded_graph_is_seeded_again(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (3, 4)], "customer_id long, product_id long")
    store = GraphStore(os.path.join(scratch, "graph"))
    edges.limit(1).write.parquet(store.edges_path)
    store.initialize_if_absent(spark, edges)
    assert store.edges(spark).count() == 2 and store.vertices(spark).count() == 4


def test_a_null_status_has_no_spelling(spark):
    rows = spark.createDataFrame([(None,), (None,), ("Paid ",), ("paid",), ("paid",)], "status string")
    assert sorted(map(str, rows_of_spark(status_values(rows)))) == sorted(map(str, [(None, 0, 2), ("paid", 2, 3)]))


def test_product_documents_store_only_what_they_are_made_from(spark, small_dir):
    assert jobs.product_documents(spark, small_dir).count() > 0
    stored = spark.read.parquet(store_root(spark, small_dir, "product_documents") + "/sales_fact")
    assert stored.columns == ["order_id", "customer_id", "product_id", "quantity", "revenue"]
