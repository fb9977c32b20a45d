"""The whole flow on a small dirty export read from CSV, against hand-worked results."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import analytics, arrivals, cleaning, graph, quality
from shoplens.plans import modeling
from shoplens.sources.raw import read_raw_csv
from tests.golden import write_golden


@pytest.fixture(scope="module")
def flow(spark, tmp_path_factory):
    paths = write_golden(str(tmp_path_factory.mktemp("golden")))
    raw = {
        "customers": read_raw_csv(spark, paths["raw_customers"], "raw_customers"),
        "orders": read_raw_csv(spark, paths["raw_orders"], "raw_orders"),
        "items": read_raw_csv(spark, paths["raw_order_items"], "raw_order_items", match_headers=True),
        "products": read_raw_csv(spark, paths["raw_products"], "raw_products", match_headers=True),
    }
    t = {
        "customers": cleaning.clean_customers(raw["customers"]),
        "orders": cleaning.clean_orders(raw["orders"]),
        "items": cleaning.clean_order_items(raw["items"]),
        "products": cleaning.clean_products(raw["products"]),
    }
    fact = modeling.sales_fact(t["customers"], t["orders"], t["items"], t["products"])
    docs = modeling.order_documents(fact)
    edges = graph.purchase_edges(fact)
    return {"raw": raw, "clean": t, "fact": fact, "docs": docs, "edges": edges}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_customers(flow):
    got = {r.customer_id: r for r in flow["clean"]["customers"].collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert [got[i].country for i in range(1, 7)] == ["Sweden", "Usa", "United Kingdom", "Norway", "Denmark", "Finland"]
    assert [got[i].registration_date for i in range(1, 7)] == [
        dt.date(2024, 1, 5), dt.date(2024, 4, 3), dt.date(2024, 3, 4), dt.date(2024, 2, 29), dt.date(2023, 12, 31), None,
    ]
    assert got[1].first_name == "Ada" and got[1].email == "ada@example.com"


def test_clean_orders(flow):
    got = flow["clean"]["orders"].collect()
    ids = sorted((r.order_id is None, r.order_id or 0) for r in got)
    assert ids == [(False, i) for i in (101, 102, 103, 104, 105, 106, 108)] + [(True, 0)]
    by_id = {r.order_id: r for r in got}
    assert by_id[None].customer_id == 5
    assert by_id[105].order_date is None
    assert by_id[101].order_date == dt.datetime(2024, 1, 10, 9, 30) and by_id[101].status == "completed"
    assert by_id[103].order_date == dt.datetime(2024, 1, 20, 8, 15)


def test_clean_items_and_products(flow):
    assert flow["clean"]["items"].count() == 15
    assert rows(flow["clean"]["products"].select("product_id", "product_name")) == [
        (10, "Mug"), (20, "Lamp"), (30, "Pen"), (40, None)
    ]


def test_audits(flow):
    t = flow["clean"]
    audit = {(r.dataset, r.check_name): r.violations
             for r in quality.data_quality_audit(t["customers"], t["orders"], t["items"], t["products"], flow["fact"]).collect()}
    assert len(audit) == 11
    assert audit[("clean_customers", "null_registration_date")] == 1
    assert audit[("clean_orders", "negative_total_amount")] == 1
    assert audit[("sales_fact", "row_count")] == 11
    assert audit[("clean_order_items", "null_product_id")] == 1
    assert audit[("clean_products", "null_product_name")] == 1
    assert sum(audit.values()) == 1 + 1 + 11 + 1 + 1


def test_documents(flow):
    docs = {r.order_id: r for r in flow["docs"].collect()}
    assert sorted(docs) == [101, 102, 103, 104, 105]
    assert [len(docs[i].items) for i in sorted(docs)] == [2, 3, 3, 2, 1]
    assert [docs[i].total_revenue for i in sorted(docs)] == [Decimal(v) for v in ("40.00", "50.00", "35.00", "25.00", "15.00")]
    assert docs[101].customer.first_name == "Ada"


def test_order_analytics(flow):
    d = flow["docs"]
    assert rows(analytics.revenue_by_status(d)) == [
        ("cancelled", Decimal("25.00"), 1), ("completed", Decimal("75.00"), 2),
        ("pending", Decimal("15.00"), 1), ("shipped", Decimal("50.00"), 1),
    ]
    assert [tuple(r) for r in analytics.monthly_revenue(d).collect()] == [
        (None, None, Decimal("15.00")), (2024, 1, Decimal("75.00")), (2024, 2, Decimal("75.00")),
    ]
    assert [tuple(r) for r in analytics.top_customers(d).collect()] == [
        (1, Decimal("90.00"), "Ada"), (2, Decimal("35.00"), "Bo"), (3, Decimal("25.00"), "Cy"), (4, Decimal("15.00"), "Di"),
    ]
    assert rows(analytics.returning_customers(d)) == [(1,)]
    assert [tuple(r) for r in analytics.customer_product_quantity(d).collect()] == [
        (1, 10, 5), (4, 30, 3), (1, 20, 2), (3, 40, 2), (2, 10, 1), (2, 20, 1), (2, 30, 1), (3, 10, 1),
    ]
    assert rows(analytics.basket_pair_counts(d)) == sorted(
        [(10, 20, 4), (20, 10, 4), (10, 30, 1), (10, 40, 1), (20, 30, 1), (30, 10, 1), (30, 20, 1), (40, 10, 1)]
    )


def test_graph(flow):
    e = flow["edges"]
    assert rows(e) == [(1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (3, 40), (4, 30)]
    assert rows(graph.product_buyer_counts(e)) == [(10, 3), (20, 2), (30, 2), (40, 1)]
    assert rows(graph.product_pair_buyers(e)) == sorted(
        [(10, 20, 2), (20, 10, 2), (10, 30, 1), (10, 40, 1), (20, 30, 1), (30, 10, 1), (30, 20, 1), (40, 10, 1)]
    )
    assert rows(graph.similar_customers(e)) == sorted(
        [(1, 2, 2), (2, 1, 2), (1, 3, 1), (2, 3, 1), (2, 4, 1), (3, 1, 1), (3, 2, 1), (4, 2, 1)]
    )
    assert rows(graph.recommendation_scores(e)) == sorted(
        [(10, 20, 4), (10, 30, 2), (10, 40, 2), (20, 10, 2), (20, 30, 1), (30, 10, 1), (30, 20, 1)]
    )


def test_no_returning_customer_gives_no_row(flow):
    d = flow["docs"].where("order_id <> 102")
    assert analytics.returning_customers(d).collect() == []


def test_repeated_product_row_doubles_lines(spark, flow):
    t = flow["clean"]
    products = t["products"].unionByName(t["products"].where("product_id = 10"))
    fact = modeling.sales_fact(t["customers"], t["orders"], t["items"], products)
    assert fact.count() == 16


def test_empty_inputs(spark, flow):
    t = {k: v.limit(0) for k, v in flow["clean"].items()}
    fact = modeling.sales_fact(t["customers"], t["orders"], t["items"], t["products"])
    docs = modeling.order_documents(fact)
    assert analytics.revenue_by_status(docs).collect() == []
    assert analytics.returning_customers(docs).collect() == []
    assert analytics.basket_pairs(docs).collect() == []
    audit = quality.data_quality_audit(t["customers"], t["orders"], t["items"], t["products"], fact).collect()
    assert len(audit) == 11 and all(r.violations == 0 for r in audit)
    assert graph.recommendations(graph.purchase_edges(fact)).collect() == []


def test_top_k_ties_keep_lowest_ids(spark):
    df = spark.createDataFrame([(i, 5) for i in range(20, 0, -1)], "product bigint, purchases bigint")
    from shoplens.operators.ranking import top_k

    assert [r.product for r in top_k(df, "purchases", 10, "product").collect()] == list(range(1, 11))


def test_customer_and_product_with_same_number(spark):
    e = spark.createDataFrame([(7, 7)], "customer_id bigint, product_id bigint")
    assert rows(graph.vertices(e)) == [("Customer", 7), ("Product", 7)]


def test_customer_lifetime_cohorts(flow):
    got = {tuple(r) for r in analytics.customer_lifetime_cohorts(flow["docs"]).collect()}
    assert got == {
        (2024, 1, 0, 2, Decimal("75.00"), 1.0), (2024, 1, 1, 1, Decimal("50.00"), 0.5),
        (2024, 2, 0, 1, Decimal("25.00"), 1.0), (None, None, None, 1, Decimal("15.00"), 1.0)}


def test_product_affinity_lift(flow):
    got = {(r.product1, r.product2): (r.common_buyers, round(r.lift, 3)) for r in graph.product_affinity_lift(flow["edges"]).collect()}
    one_way = {(10, 20): (2, 1.333), (10, 30): (1, 0.667), (10, 40): (1, 1.333), (20, 30): (1, 1.0)}
    assert got == one_way | {(b, a): v for (a, b), v in one_way.items()}


def test_customer_documents(flow):
    found = modeling.customer_documents(flow["clean"]["customers"], flow["docs"]).collect()
    got = {r.customer_id: (sorted(o.order_id for o in r.orders), r.total_spent) for r in found}
    assert got == {1: ([101, 102], 90), 2: ([103], 35), 3: ([104], 25), 4: ([105], 15), 5: ([], 0), 6: ([], 0)}


def test_late_order_arrivals(spark):
    def at(hour, minute=0, day=1):
        return dt.datetime(2024, 5, day, hour, minute, tzinfo=dt.timezone.utc)

    orders = spark.createDataFrame(
        [(1, at(10)), (2, at(12)), (3, at(9, 30)), (4, None), (5, at(6)), (6, at(1)), (7, at(2))],
        "order_id long, order_date timestamp")
    delivered = spark.createDataFrame(
        [(2, at(12, 1)), (5, at(12, 1)), (1, at(12, 5)), (1, at(13)), (4, at(12, 6)), (3, at(8, day=2)), (6, at(9, day=2))],
        "order_id long, received_at timestamp")
    got = rows(arrivals.late_order_arrivals(orders, delivered))
    assert got == [(2, 2, 1), (11, 1, 0)]
