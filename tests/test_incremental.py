"""Key-based upserts, document refresh, the graph store and the keyed table."""

from pyspark.sql import functions as F

from shoplens.operators import graph
from shoplens.plans.graph_store import GraphStore
from shoplens.sources.raw import read_raw
from shoplens.session import store_root
from shoplens.sources.tables import Warehouse
from shoplens.streaming.jobs import document_collection
from tests.compare import assert_same_rows, rows_of_spark


def test_graph_store_merge_is_idempotent(spark, scratch):
    store = GraphStore(scratch + "/g")
    store.initialize(spark.createDataFrame([(1, 10), (2, 20)], "customer_id bigint, product_id bigint"))
    new = spark.createDataFrame([(1, 10), (3, 10), (3, 10), (None, 5)], "customer_id bigint, product_id bigint")
    store.merge(spark, new)
    store.merge(spark, new)
    assert sorted(rows_of_spark(store.edges(spark))) == [(1, 10), (2, 20), (3, 10)]
    assert sorted(rows_of_spark(store.vertices(spark))) == sorted(
        [("Customer", 1), ("Customer", 2), ("Customer", 3), ("Product", 10), ("Product", 20)])


def test_components_match_union_find(spark, small_dir):
    from shoplens import jobs

    edges = jobs.edges_from_raw(spark, small_dir)
    got = {(r.label, r.id): r.component for r in graph.purchase_components(edges).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pairs = [(r.customer_id, r.product_id) for r in edges.collect()]
    for cst, prd in pairs:
        a, b = find(("Customer", cst)), find(("Product", prd))
        if a != b:
            parent[a] = b
    smallest = {}
    for cst, _ in pairs:
        root = find(("Customer", cst))
        smallest[root] = min(smallest.get(root, cst), cst)
    expected = {v: smallest[find(v)] for v in parent}
    assert got == expected


def test_streaming_graph_merge_job_rerun_keeps_merged_edges(spark, small_dir):
    from shoplens import jobs

    first = rows_of_spark(jobs.streaming_graph_merge(spark, small_dir))
    second = rows_of_spark(jobs.streaming_graph_merge(spark, small_dir))
    assert_same_rows(second, first)
    assert_same_rows(first, rows_of_spark(jobs.graph_merge(spark, small_dir)))


def test_published_stores_follow_the_clean_tables(spark, small_dir):
    from shoplens import jobs

    first = sorted(rows_of_spark(jobs.publish_stores(spark, small_dir)))
    root = Warehouse(store_root(spark, small_dir, "publish_stores"))
    documents, edges = document_collection(root.path("documents")), GraphStore(root.path("graph"))
    version = documents.next_version(spark)
    expected = jobs.docs_from_raw(spark, small_dir), jobs.graph_merge(spark, small_dir)
    assert_same_rows(rows_of_spark(documents.current(spark).withColumn("items", F.sort_array("items"))), rows_of_spark(expected[0]))
    assert_same_rows(rows_of_spark(edges.edges(spark)), rows_of_spark(expected[1]))
    assert_same_rows(rows_of_spark(edges.vertices(spark)), rows_of_spark(graph.vertices(expected[1])))
    stored = {r.order_id for r in spark.read.parquet(f"{small_dir}/stored_documents.parquet").select("order_id").collect()}
    now = {r.order_id for r in expected[0].select("order_id").collect()}
    loaded, merged = read_raw(spark, small_dir, "loaded_edges").count(), expected[1].count()
    assert first == [("order_documents", len(now), len(now - stored), len(stored - now)), ("purchase_graph", merged, merged - loaded, 0)]
    # A second run changes neither store.
    assert sorted(rows_of_spark(jobs.publish_stores(spark, small_dir))) == first
    assert documents.next_version(spark) == version
