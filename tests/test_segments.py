"""Frequent baskets and customer scores against plain counting."""

from decimal import Decimal
from itertools import combinations

from shoplens.operators import segments

ORDER = "order_id long, order_date timestamp_ntz, total_revenue decimal(38,2), items array<struct<product_id:long>>, customer struct<customer_id:long>"


def order(i, products=(), customer=1, spent=Decimal(1), day=None):
    return i, day, spent, [(p,) for p in products], (customer,)


def test_frequent_baskets(spark):
    baskets = [(1, 2, 3), (1, 2, 3, 3), (1, 2), (2, 3), (1, 3, 2), (4,), (4, 5), (5, 4)]
    docs = spark.createDataFrame([order(i, b) for i, b in enumerate(baskets)], ORDER)
    for least in (2, 3, 4):
        sets = {s for b in baskets for n in range(2, 5) for s in combinations(sorted(set(b)), n)}
        counted = {s: sum(set(s) <= set(b) for b in baskets) for s in sets}
        found = {tuple(r.products): r.orders for r in segments.frequent_baskets(docs, least).collect()}
        assert found == {s: n for s, n in counted.items() if n >= least}
    assert not segments.frequent_baskets(docs, 9).count()
    assert not segments.frequent_baskets(docs.where("false")).count()


def test_equal_customers_score_alike(spark):
    spent = [1, 1, 1, 5, 5, 7, 8]
    docs = spark.createDataFrame([order(i, (), i, Decimal(s)) for i, s in enumerate(spent)], ORDER)
    found = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in segments.customer_rfm_scores(docs).collect()}
    assert found == {i: (1, 1, 1 + 5 * sum(x < s for x in spent) // len(spent)) for i, s in enumerate(spent)}
    assert not segments.customer_rfm_scores(docs.where("false")).count()
