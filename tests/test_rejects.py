"""Rows that cleaning drops, and documents per product."""

from collections import Counter
from decimal import Decimal

import pytest

from shoplens import jobs
from shoplens.operators import cleaning, graph, rejects
from shoplens.plans import modeling
from shoplens.sources.raw import read_raw_csv
from tests.golden import write_golden


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    paths = write_golden(str(tmp_path_factory.mktemp("rejects")))
    return {name: read_raw_csv(spark, path, name, match_headers=name in ("raw_order_items", "raw_products"))
            for name, path in paths.items()}


def test_rejected_rows_keep_their_raw_values(raw):
    customers = {(r.reason, r.customer_id, r.country, r.registration_date) for r in rejects.rejected_customers(raw["raw_customers"]).collect()}
    # Both rows of customer 2 are equal once cleaned.
    assert len(customers) == 2 and ("no_key", None, "sweden", "2024-01-01") in customers
    assert customers & {("repeated_key", 2, "USA", "03/04/2024"), ("repeated_key", 2, "usa", "2024-04-03")}
    orders = Counter((r.reason, r.order_id, r.customer_id) for r in rejects.rejected_orders(raw["raw_orders"]).collect())
    assert orders == {("no_customer", 107, None): 1, ("repeated_key", 101, 1): 1, ("repeated_key", None, 6): 1}
    lines = Counter((r.reason, r.order_id, r.quantity) for r in rejects.rejected_order_items(raw["raw_order_items"]).collect())
    assert lines == {("bad_quantity", 108, 0): 1, ("bad_price", 108, 1): 1, ("bad_quantity", 108, None): 1}
    assert [(r.reason, r.product_name) for r in rejects.rejected_products(raw["raw_products"]).collect()] == [("bad_price", "Freebie")]


def test_many_equal_rows_are_written_out_again(spark, monkeypatch):
    monkeypatch.setattr(rejects, "COPIES", 7)
    row = (1, "a", "b", "c", "d", "2024-01-01")
    raw = spark.createDataFrame([row] * 50 + [(2, *row[1:])] + [(3, *row[1:])] * 8,
                                "customer_id long, first_name string, last_name string, email string, country string, registration_date string")
    got = rejects.rejected_customers(raw).collect()
    assert Counter(tuple(r) for r in got) == {(*row, "repeated_key"): 49, (3, *row[1:], "repeated_key"): 7}


def test_every_raw_row_is_accounted_for(spark, small_dir):
    got = {(r.dataset, r.outcome): r.row_count for r in jobs.rejected_rows(spark, small_dir).collect()}
    assert len(got) == 11
    for dataset, clean in zip(("raw_customers", "raw_orders", "raw_order_items", "raw_products"),
                              jobs.clean_inputs(spark, small_dir).values()):
        assert got[dataset, "kept"] == clean.count()
        rejected = spark.table(dataset.replace("raw", "rejected"))
        assert rejected.count() == sum(n for (d, o), n in got.items() if d == dataset and o != "kept")


def test_product_documents(spark, raw):
    products = cleaning.clean_products(raw["raw_products"])
    fact = modeling.sales_fact(cleaning.clean_customers(raw["raw_customers"]), cleaning.clean_orders(raw["raw_orders"]),
                               cleaning.clean_order_items(raw["raw_order_items"]), products)
    more = products.union(products.where("product_id = 10")).union(
        spark.sql("select 60L, 'Unsold', 1.00BD union all select null, 'No id', 1.00BD union all select 10L, null, 11.00BD"))
    got = {r.product_id: r for r in modeling.product_documents(more, fact, graph.purchase_edges(fact), k=2).collect()}
    assert set(got) == {10, 20, 30, 40, 60}
    mug = got[10]
    assert sorted((c.product_name or "", c.price) for c in mug.catalog) == [("", Decimal("11.00")), ("Mug", Decimal("11.00"))]
    # Orders 101 (2 mugs), 102 (1 and 2), 103 and 104 (1 each), by customers 1, 2 and 3.
    assert (mug.orders, mug.units, mug.revenue, mug.buyers) == (4, 7, Decimal("70.00"), 3)
    assert [tuple(r) for r in mug.related] == [(20, 2), (30, 1)]
    assert tuple(got[60])[2:] == (0, 0, Decimal("0.00"), 0, [])
