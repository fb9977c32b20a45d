"""Job entry points: each takes a session and an export folder and returns a DataFrame.

The export folder holds one Parquet table per raw export (raw_customers,
raw_orders, raw_order_items, raw_products, loaded_edges). Jobs that store
results write them under the session's warehouse folder and return what
they stored, read back. The four clean tables are kept in the session's catalog
under their names, and every job that cleans, streams or merges such rows
changes the same table.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from pyspark.sql import functions as F

from shoplens.operators import analytics, approximate, arrivals, backtest, cleaning, communities, graph, learned, quality, rejects, segments
from shoplens.streaming import jobs as streaming
from shoplens.plans import incremental, modeling, publish, refresh
from shoplens.plans.graph_store import GraphStore
from shoplens.schemas import CLEAN_CUSTOMERS, CLEAN_ORDERS
from shoplens.session import checkpoint_dir, prepare, store_root
from shoplens.sources.documents import read_documents, write_documents
from shoplens.sources.edges import read_edges, write_edges
from shoplens.sources.raw import read_raw, table_path
from shoplens.sources.tables import NamedTable, Warehouse

log = logging.getLogger("shoplens")


# ---- inputs -------------------------------------------------------------

def job(fn):
    """Mark a job entry point: the session gets the runtime settings first."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare(spark)
        return fn(spark, data_dir)

    return run


def clean_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four clean tables, computed from the raw exports (not stored)."""
    prepare(spark)
    return {
        "customers": cleaning.clean_customers(read_raw(spark, data_dir, "raw_customers")),
        "orders": cleaning.clean_orders(read_raw(spark, data_dir, "raw_orders")),
        "items": cleaning.clean_order_items(read_raw(spark, data_dir, "raw_order_items", match_headers=True)),
        "products": cleaning.clean_products(read_raw(spark, data_dir, "raw_products", match_headers=True)),
    }


def fact_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows joined from the clean tables."""
    t = clean_inputs(spark, data_dir)
    return modeling.sales_fact(t["customers"], t["orders"], t["items"], t["products"])


def docs_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order documents nested from the sales rows."""
    return modeling.order_documents(fact_from_raw(spark, data_dir))


# ---- document and fact analytics ---------------------------------------

@job
def revenue_by_status(spark, data_dir):
    """Revenue and number of orders per order status."""
    return analytics.revenue_by_status(docs_from_raw(spark, data_dir))


@job
def monthly_revenue(spark, data_dir):
    """Revenue per calendar month, oldest first."""
    return analytics.monthly_revenue(docs_from_raw(spark, data_dir))


@job
def monthly_revenue_by_status(spark, data_dir):
    """Revenue and orders per month and status."""
    return analytics.monthly_revenue_by_status(docs_from_raw(spark, data_dir))


@job
def monthly_order_value(spark, data_dir):
    """Average order value per month."""
    return analytics.monthly_order_value(docs_from_raw(spark, data_dir))


@job
def monthly_active_customers(spark, data_dir):
    """Distinct ordering customers per month."""
    return analytics.monthly_active_customers(docs_from_raw(spark, data_dir))


@job
def top_customers(spark, data_dir):
    """The five biggest spenders."""
    return analytics.top_customers(docs_from_raw(spark, data_dir), 5)


@job
def returning_customers(spark, data_dir):
    """Customers with more than one order."""
    return analytics.returning_customers(docs_from_raw(spark, data_dir))


@job
def customer_product_quantity(spark, data_dir):
    """The ten customer-product pairs with the most units."""
    return analytics.customer_product_quantity(docs_from_raw(spark, data_dir), 10)


@job
def customer_product_totals(spark, data_dir):
    """Units per customer-product pair."""
    return analytics.customer_product_totals(docs_from_raw(spark, data_dir))


@job
def repeat_purchases(spark, data_dir):
    """Products a customer bought in two or more orders."""
    return analytics.repeat_purchases(docs_from_raw(spark, data_dir))


@job
def customer_summary(spark, data_dir):
    """One summary row per buying customer."""
    return analytics.customer_summary(docs_from_raw(spark, data_dir))


@job
def revenue_by_country(spark, data_dir):
    """Revenue, orders and customers per country."""
    return analytics.revenue_by_country(docs_from_raw(spark, data_dir))


@job
def basket_pairs(spark, data_dir):
    """The ten most frequent product pairs within one order."""
    return analytics.basket_pairs(docs_from_raw(spark, data_dir), 10)


@job
def basket_pair_counts(spark, data_dir):
    """Frequency of every product pair within one order."""
    return analytics.basket_pair_counts(docs_from_raw(spark, data_dir))


@job
def order_total_mismatch(spark, data_dir):
    """Orders whose billed total differs from the revenue of their surviving lines."""
    t = clean_inputs(spark, data_dir)
    fact = modeling.sales_fact(t["customers"], t["orders"], t["items"], t["products"])
    return analytics.order_total_mismatch(modeling.order_documents(fact), t["orders"])


@job
def customer_lifetime_cohorts(spark, data_dir):
    """Revenue and retention by month of the first order and months since then."""
    return analytics.customer_lifetime_cohorts(docs_from_raw(spark, data_dir))


@job
def customer_rfm_scores(spark, data_dir):
    """Scores of every buying customer for how recently, how often and for how much they bought."""
    return segments.customer_rfm_scores(docs_from_raw(spark, data_dir))


@job
def frequent_baskets(spark, data_dir):
    """Sets of products that are often bought together in one order."""
    return segments.frequent_baskets(docs_from_raw(spark, data_dir))


@job
def late_order_arrivals(spark, data_dir):
    """Orders that arrive after later-dated ones, by hours of delay."""
    orders = cleaning.clean_orders(read_raw(spark, data_dir, "raw_orders"))
    return arrivals.late_order_arrivals(orders, spark.read.parquet(table_path(data_dir, "order_arrivals")))


@job
def revenue_by_product(spark, data_dir):
    """Units, revenue and orders per product."""
    return analytics.revenue_by_product(fact_from_raw(spark, data_dir))


@job
def top_products_by_revenue(spark, data_dir):
    """The ten products with the highest revenue."""
    return analytics.top_products_by_revenue(fact_from_raw(spark, data_dir), 10)


@job
def sales_fact(spark, data_dir):
    """Store the joined sales rows, one per surviving order line; logs their number, counted as they are written."""
    wh, joined = _wh(spark, data_dir, "sales_fact"), Observation("sales_fact")
    wh.save(fact_from_raw(spark, data_dir).observe(joined, F.count("*").alias("rows")), "sales_fact")
    log.info("sales_fact: %d joined rows", joined.get["rows"])
    return wh.load(spark, "sales_fact")



# ---- purchase graph -----------------------------------------------------

def edges_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase graph derived from the sales rows."""
    return graph.purchase_edges(fact_from_raw(spark, data_dir))


def stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase edges with their lineage cut at the checkpoint folder, for jobs that read them several times."""
    checkpoint_dir(spark)
    return edges_from_raw(spark, data_dir).checkpoint()


@job
def top_products(spark, data_dir):
    """The ten products with the most distinct buyers."""
    return graph.top_products(edges_from_raw(spark, data_dir), 10)


@job
def product_buyer_counts(spark, data_dir):
    """Distinct buyers of every product."""
    return graph.product_buyer_counts(edges_from_raw(spark, data_dir))


@job
def graph_sample(spark, data_dir):
    """Fifty BOUGHT relationships as rows."""
    return graph.graph_sample(edges_from_raw(spark, data_dir), 50)


@job
def bought_together(spark, data_dir):
    """The ten product pairs with the most common buyers."""
    return graph.bought_together(stored_edges(spark, data_dir), 10)


@job
def product_pair_buyers(spark, data_dir):
    """Common buyers of every ordered product pair."""
    return graph.product_pair_buyers(stored_edges(spark, data_dir))


@job
def product_affinity_lift(spark, data_dir):
    """Lift of every ordered product pair over the purchase graph."""
    return graph.product_affinity_lift(stored_edges(spark, data_dir))


@job
def similar_customers(spark, data_dir):
    """Shared products of every ordered customer pair, most similar first."""
    return graph.similar_customers(stored_edges(spark, data_dir))


@job
def top_similar_customers(spark, data_dir):
    """The ten customer pairs with the most shared products."""
    return graph.top_similar_customers(stored_edges(spark, data_dir), 10)


@job
def recommendations(spark, data_dir):
    """The ten strongest product-to-product path-count recommendations."""
    return graph.recommendations(stored_edges(spark, data_dir), 10)


@job
def recommendation_scores(spark, data_dir):
    """Path-count score of every ordered product pair."""
    return graph.recommendation_scores(stored_edges(spark, data_dir))


@job
def customer_recommendations(spark, data_dir):
    """Per customer, the ten products reached by the most paths."""
    edges = stored_edges(spark, data_dir)
    return graph.customer_recommendations(edges, 10, graph.product_pair_buyers(edges))


@job
def recommendation_backtest(spark, data_dir):
    """How often path recommendations and plain popularity foresee what customers newly bought from 2025 on."""
    return backtest.recommendation_backtest(fact_from_raw(spark, data_dir), "2025-01-01")


@job
def product_communities(spark, data_dir):
    """Groups of products that the same customers tend to buy."""
    return communities.product_communities(stored_edges(spark, data_dir))


@job
def purchase_graph_components(spark, data_dir):
    """Connected component of every vertex of the purchase graph."""
    return graph.purchase_components(edges_from_raw(spark, data_dir))


# ---- stored datasets ----------------------------------------------------

def _wh(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    prepare(spark)
    return Warehouse(store_root(spark, data_dir, job))


def _clean_and_store(spark, data_dir, name, report):
    table = refresh.store_clean_table(spark, data_dir, name)
    for row in report(table).collect():
        log.info("%s audit: %s", name, row.asDict())
    return table


@job
def clean_customers(spark, data_dir):
    """Clean the customer export and store it as table clean_customers; reports rows with no readable registration date."""
    return _clean_and_store(
        spark, data_dir, "clean_customers",
        lambda df: df.agg(F.count_if(F.col("registration_date").isNull()).alias("null_registration_date")))


@job
def clean_orders(spark, data_dir):
    """Clean the order export and store it as table clean_orders; reports rows with a negative total."""
    return _clean_and_store(
        spark, data_dir, "clean_orders", lambda df: df.agg(F.count_if(F.col("total_amount") < 0).alias("negative_total_amount")))


@job
def clean_order_items(spark, data_dir):
    """Clean the order lines and store them as table clean_order_items; reports the null count of every column."""
    return _clean_and_store(spark, data_dir, "clean_order_items", lambda df: quality.null_counts(df, "clean_order_items"))


@job
def clean_products(spark, data_dir):
    """Clean the product catalog and store it as table clean_products; reports the null count of every column."""
    return _clean_and_store(spark, data_dir, "clean_products", lambda df: quality.null_counts(df, "clean_products"))


@job
def order_documents(spark, data_dir):
    """Build and store the order-document collection, returned as stored."""
    wh = _wh(spark, data_dir, "order_documents")
    write_documents(docs_from_raw(spark, data_dir), wh.path("order_documents"))
    return read_documents(spark, wh.path("order_documents"))


@job
def customer_documents(spark, data_dir):
    """Store one document per clean customer with their orders, returned as stored."""
    wh, t = _wh(spark, data_dir, "customer_documents"), clean_inputs(spark, data_dir)
    fact = modeling.sales_fact(t["customers"], t["orders"], t["items"], t["products"])
    wh.save(modeling.customer_documents(t["customers"], modeling.order_documents(fact)), "customer_documents")
    return wh.load(spark, "customer_documents")


@job
def product_documents(spark, data_dir):
    """Store one document per catalog product with its sales and related products, returned as stored."""
    wh, t = _wh(spark, data_dir, "product_documents"), clean_inputs(spark, data_dir)
    # Sales and purchase graph both start from the stored rows, so the joins run once.
    sales = modeling.sales_fact(t["customers"], t["orders"], t["items"], t["products"])
    wh.save(sales.select("order_id", "customer_id", "product_id", "quantity", "revenue"), "sales_fact")
    fact = wh.load(spark, "sales_fact")
    wh.save(graph.purchase_edges(fact), "purchase_edges")
    documents = modeling.product_documents(t["products"], fact, wh.load(spark, "purchase_edges"))
    write_documents(documents, wh.path("product_documents"))
    return spark.read.schema(documents.schema).parquet(wh.path("product_documents"))


@job
def rejected_rows(spark, data_dir):
    """Store the raw rows that cleaning drops, with the reason, as tables rejected_customers, rejected_orders,
    rejected_order_items and rejected_products; returns how many rows of each export were kept and rejected."""
    found = []
    for dataset, (rejected, _) in rejects.REJECTS.items():
        raw = read_raw(spark, data_dir, dataset, match_headers=dataset in ("raw_order_items", "raw_products"))
        table = NamedTable(spark, dataset.replace("raw", "rejected", 1), data_dir)
        table.replace(rejected(raw))
        found.append(rejects.outcomes(raw, table.read(), dataset))
    return functools.reduce(DataFrame.unionByName, found)


@job
def document_lines(spark, data_dir):
    """Store the documents, read them back and flatten them to one row per item."""
    return modeling.document_lines(order_documents(spark, data_dir))


@job
def purchase_edges(spark, data_dir):
    """Export the purchase edges as headed CSV and return the export read back."""
    wh = _wh(spark, data_dir, "purchase_edges")
    write_edges(edges_from_raw(spark, data_dir), wh.path("purchase_edges"))
    return read_edges(spark, wh.path("purchase_edges"))


def _merged_graph(spark, data_dir, job) -> GraphStore:
    wh = _wh(spark, data_dir, job)
    store = GraphStore(wh.path("graph"))
    store.initialize(read_raw(spark, data_dir, "loaded_edges"))
    write_edges(edges_from_raw(spark, data_dir), wh.path("purchase_edges"))
    store.merge(spark, read_edges(spark, wh.path("purchase_edges")))
    return store


@job
def graph_merge(spark, data_dir):
    """Merge the exported purchase edges into a graph store seeded with the loaded edges."""
    return _merged_graph(spark, data_dir, "graph_merge").edges(spark)


@job
def graph_vertices(spark, data_dir):
    """Vertices of the merged graph store."""
    return _merged_graph(spark, data_dir, "graph_vertices").vertices(spark)


@job
def publish_stores(spark, data_dir):
    """Bring the stored documents and purchase graph up to date with the clean tables; one row of changes for each."""
    wh = _wh(spark, data_dir, "publish_stores")
    loaded = spark.read.parquet(table_path(data_dir, "stored_documents"))
    return publish.publish_stores(
        spark, [*refresh.stored_clean_tables(spark, data_dir).values()], streaming.document_collection(wh.path("documents")),
        GraphStore(wh.path("graph")), wh, loaded, read_raw(spark, data_dir, "loaded_edges"))


@job
def full_refresh(spark, data_dir):
    """Run the whole batch flow; one row per stored dataset with its row count."""
    return refresh.full_refresh(spark, data_dir, store_root(spark, data_dir, "full_refresh")).row_counts


@job
def orphan_order_lines(spark, data_dir):
    """Store and return the clean lines that the sales joins drop, with the reason."""
    t = clean_inputs(spark, data_dir)
    wh = _wh(spark, data_dir, "orphan_order_lines")
    wh.save(quality.orphan_order_lines(t["items"], t["orders"], t["customers"], t["products"]), "orphan_order_lines")
    return wh.load(spark, "orphan_order_lines")


# ---- audits -------------------------------------------------------------

def _raw_tables(spark, data_dir, names=("raw_customers", "raw_orders", "raw_order_items", "raw_products", "loaded_edges")):
    return {n: read_raw(spark, data_dir, n, match_headers=n in ("raw_order_items", "raw_products")) for n in names}


@job
def null_profile(spark, data_dir):
    """Null count of every column of every raw table."""
    return quality.null_profile(_raw_tables(spark, data_dir))


@job
def schema_report(spark, data_dir):
    """Types that CSV inference gives each raw table's columns."""
    wh = _wh(spark, data_dir, "schema_report")
    return quality.schema_report(spark, _raw_tables(spark, data_dir), wh.path("csv_text"))


@job
def data_quality_audit(spark, data_dir):
    """All violation counts of the cleaning and joining steps."""
    t = clean_inputs(spark, data_dir)
    return quality.data_quality_audit(t["customers"], t["orders"], t["items"], t["products"], fact_from_raw(spark, data_dir))


@job
def unparsed_registration_dates(spark, data_dir):
    """Registration-date texts the cleaning cannot read."""
    return quality.unparsed_registration_dates(read_raw(spark, data_dir, "raw_customers"))


@job
def unparsed_order_dates(spark, data_dir):
    """Order-time texts the cleaning cannot read."""
    return quality.unparsed_order_dates(read_raw(spark, data_dir, "raw_orders"))


@job
def date_format_profile(spark, data_dir):
    """Rows read by each accepted date format."""
    return quality.date_format_profile(read_raw(spark, data_dir, "raw_customers"), read_raw(spark, data_dir, "raw_orders"))


@job
def status_values(spark, data_dir):
    """Raw status spellings behind each cleaned status."""
    return quality.status_values(read_raw(spark, data_dir, "raw_orders"))


@job
def duplicate_keys(spark, data_dir):
    """Keys repeated in the customer, order and product exports."""
    return quality.duplicate_keys(
        read_raw(spark, data_dir, "raw_customers"),
        read_raw(spark, data_dir, "raw_orders"),
        read_raw(spark, data_dir, "raw_products", match_headers=True),
    )


# ---- streaming and incremental jobs -------------------------------------

def _stream_paths(spark, data_dir, job):
    wh = _wh(spark, data_dir, job)
    return wh, wh.path("output"), wh.path("checkpoint")


def _static_clean(spark, data_dir):
    t = clean_inputs(spark, data_dir)
    return t["customers"], t["orders"], t["products"]


def _sales_stream(spark, data_dir):
    customers, orders, products = _static_clean(spark, data_dir)
    lines = streaming.export_stream(spark, data_dir, "raw_order_items", match_headers=True)
    return streaming.sales_stream(lines, customers, orders, products)


def _stream_to_table(spark, data_dir, name, raw_table, schema, clean, key):
    """Progress belongs to one load of the table: when another job loads it anew, the stream starts over and adds what is missing."""
    table = NamedTable(spark, name, data_dir)
    table.create_if_missing(schema)
    checkpoint = _wh(spark, data_dir, f"streaming_{name}").path(f"checkpoint-{table.load_id()}")
    streaming.clean_table_stream(streaming.export_stream(spark, data_dir, raw_table), clean, key, table, checkpoint).awaitTermination()
    return table.read()


@job
def streaming_clean_orders(spark, data_dir):
    """Clean the order export as a stream into table clean_orders, one row per order_id."""
    return _stream_to_table(spark, data_dir, "clean_orders", "raw_orders", CLEAN_ORDERS, cleaning.clean_orders, "order_id")


@job
def streaming_clean_customers(spark, data_dir):
    """Clean the customer export as a stream into table clean_customers, one row per customer_id."""
    return _stream_to_table(
        spark, data_dir, "clean_customers", "raw_customers", CLEAN_CUSTOMERS, cleaning.clean_customers, "customer_id")


@job
def streaming_sales_fact(spark, data_dir):
    """Turn the order-line export, read as a stream, into appended sales rows."""
    wh, out, ck = _stream_paths(spark, data_dir, "streaming_sales_fact")
    streaming.sales_fact_stream(_sales_stream(spark, data_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


@job
def streaming_monthly_revenue(spark, data_dir):
    """Running revenue per month over streamed order lines."""
    wh, out, ck = _stream_paths(spark, data_dir, "streaming_monthly_revenue")
    streaming.monthly_revenue_stream(_sales_stream(spark, data_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


@job
def streaming_revenue_by_status(spark, data_dir):
    """Running revenue and orders per status over streamed order lines."""
    wh, out, ck = _stream_paths(spark, data_dir, "streaming_revenue_by_status")
    streaming.revenue_by_status_stream(_sales_stream(spark, data_dir), out, ck).awaitTermination()
    return spark.read.parquet(out)


@job
def streaming_graph_merge(spark, data_dir):
    """Merge streamed purchase edges into a graph store seeded with the loaded edges."""
    wh, out, ck = _stream_paths(spark, data_dir, "streaming_graph_merge")
    store = GraphStore(wh.path("graph"))
    store.initialize_if_absent(spark, read_raw(spark, data_dir, "loaded_edges"))
    streaming.graph_merge_stream(_sales_stream(spark, data_dir), store, ck).awaitTermination()
    return store.edges(spark)


@job
def streaming_order_documents(spark, data_dir):
    """Keep order documents current while order lines stream in."""
    wh, out, ck = _stream_paths(spark, data_dir, "streaming_order_documents")
    collection = streaming.document_collection(out)
    streaming.order_documents_stream(_sales_stream(spark, data_dir), collection, ck).awaitTermination()
    return collection.current(spark)


@job
def upsert_clean_customers(spark, data_dir):
    """Merge the customer export, as one batch, into table clean_customers."""
    table = NamedTable(spark, "clean_customers", data_dir)
    incremental.upsert_customers(table, read_raw(spark, data_dir, "raw_customers"))
    return table.read()


@job
def upsert_clean_orders(spark, data_dir):
    """Merge the order export, as one batch, into table clean_orders."""
    table = NamedTable(spark, "clean_orders", data_dir)
    incremental.upsert_orders(table, read_raw(spark, data_dir, "raw_orders"))
    return table.read()


# ---- approximate and learned --------------------------------------------

@job
def approx_product_buyers(spark, data_dir):
    """Estimated distinct buyers per product from the sales rows."""
    return approximate.approx_product_buyers(fact_from_raw(spark, data_dir))


@job
def approx_monthly_active_customers(spark, data_dir):
    """Estimated distinct customers per month from the order documents."""
    return approximate.approx_monthly_active_customers(docs_from_raw(spark, data_dir))


@job
def approx_similar_customers(spark, data_dir):
    """Customer pairs with highly similar product sets."""
    return approximate.approx_similar_customers(edges_from_raw(spark, data_dir))


@job
def learned_recommendations(spark, data_dir):
    """Top ten unbought products per customer from implicit-feedback ALS on units bought."""
    totals = analytics.customer_product_totals(docs_from_raw(spark, data_dir))
    return learned.recommend(totals, 10)
