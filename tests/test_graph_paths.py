"""Pair counts and path scores, whatever blocks and tiles they are worked out in."""

import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.operators import graph
from shoplens.operators.backtest import recommendation_backtest
from shoplens.operators.communities import product_communities

# Product 1 is a hub that everybody bought.
BOUGHT = [(c, 1) for c in range(40)] + [(c, 2) for c in range(0, 40, 3)] + [(5, 3), (6, 3), (6, 4)]
OWNED = {c: {p for c2, p in BOUGHT if c2 == c} for c in range(40)}


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(BOUGHT, "customer_id long, product_id long")


def common_products():
    return sorted((a, b, len(OWNED[a] & OWNED[b])) for a in OWNED for b in OWNED if a != b)


def test_hub_is_counted_in_blocks(edges):
    counts = graph.shared_neighbor_counts(edges, "product_id", "customer_id", "a", "b", "n", block=7)
    assert sorted(map(tuple, counts.collect())) == common_products()


@pytest.mark.parametrize("rows_per_tile", [10, 1_000_000])
def test_customer_pairs_in_tiles(edges, rows_per_tile):
    counts = graph.customer_pair_counts(edges, rows_per_tile)
    assert sorted(map(tuple, counts.select("customer1", "customer2", "common_products").collect())) == common_products()


@pytest.mark.parametrize("rows_per_tile", [10, 1_000_000])
def test_customer_scores_in_tiles(edges, rows_per_tile):
    paths = Counter((c, p2) for c in OWNED for p1 in OWNED[c] for other in OWNED if other != c and p1 in OWNED[other]
                    for p2 in OWNED[other] if p2 != p1)
    scores = graph.customer_path_scores(edges, rows_per_tile=rows_per_tile)
    assert {(r.customer_id, r.product_id): r.score for r in scores.collect()} == paths


@pytest.mark.parametrize("widest", [3, 12, 1_000])
def test_most_similar_customers(edges, widest):
    expected = sorted(common_products(), key=lambda r: (-r[2], r[0], r[1]))[:10]
    assert [tuple(r) for r in graph.top_similar_customers(edges, 10, widest).select(
        "customer1", "customer2", "common_products").collect()] == expected


@pytest.mark.parametrize("popular", [2, 3, 1_000])
def test_best_product_pairs_from_any_number_of_popular_products(spark, popular):
    draw = random.Random(3)
    bought = {(c, min(29, int(draw.expovariate(0.2)))) for c in range(60) for _ in range(draw.randint(1, 9))}
    buyers = {p: {c for c, p2 in bought if p2 == p} for p in range(30)}
    common = {(a, b): len(buyers[a] & buyers[b]) for a in buyers for b in buyers if a != b and buyers[a] & buyers[b]}
    scores = {(a, b): n * (len(buyers[a]) - 1) for (a, b), n in common.items()}
    edges = spark.createDataFrame(sorted(bought), "customer_id long, product_id long")
    for found, expected in ((graph.bought_together(edges, 5, popular), common), (graph.recommendations(edges, 5, popular), scores)):
        assert [((a, b), n) for a, b, n in found.collect()] == sorted(expected.items(), key=lambda r: (-r[1], r[0]))[:5]


def test_products_with_too_few_buyers_form_no_pairs(edges):
    paired = []

    def pairs(of):
        paired.append({r.product_id for r in of.select("product_id").distinct().collect()})
        return graph.product_pair_buyers(of)

    found = graph.top_product_pairs(edges, pairs, "frequency", 2, ["product1", "product2"], lambda buyers: buyers)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 14), (2, 1, 14)]
    assert paired[-1] == {1, 2}


@pytest.mark.parametrize("owned", [True, False])
def test_best_products_are_the_same_from_any_head(spark, owned):
    draw = random.Random(6)
    bought = sorted({(c, min(29, int(draw.expovariate(0.2)))) for c in range(50) for _ in range(draw.randint(1, 9))})
    edges = spark.createDataFrame(bought, "customer_id long, product_id long").checkpoint()
    scores = {}
    for r in graph.customer_path_scores(edges).collect():
        if owned or (r.customer_id, r.product_id) not in bought:
            scores.setdefault(r.customer_id, []).append((-r.score, r.product_id))
    expected = sorted((c, p, -s) for c, found in scores.items() for s, p in sorted(found)[:4])
    for head in (2, 100):
        assert sorted(map(tuple, graph.best_reached(edges, 4, owned=owned, head=head).collect())) == expected


def test_scores_of_popular_products_need_only_their_own_pairs(edges):
    head = graph.top_products(edges, 3).select(F.col("product").alias("product_id"))
    pairs = graph.pairs_with(edges, edges, head)
    popular = {r.product_id for r in head.collect()}
    assert {r.product2 for r in pairs.collect()} == popular
    expected = {tuple(r) for r in graph.customer_path_scores(edges).collect() if r.product_id in popular}
    assert {tuple(r) for r in graph.head_path_scores(edges, pairs, head).collect()} == expected


def test_best_scores_of_popular_products_leave_one_row_for_each_place(edges):
    head = graph.top_products(edges, 3).select(F.col("product").alias("product_id"))
    popular, bought = {r.product_id for r in head.collect()}, {tuple(r) for r in edges.collect()}
    scores = [tuple(r) for r in graph.customer_path_scores(edges).collect() if r.product_id in popular]
    for owned in (True, False):
        expected = {}
        for c, p, n in sorted(scores, key=lambda r: (-r[2], r[1])):
            if owned or (c, p) not in bought:
                expected.setdefault(c, []).append((c, p, n))
        found = graph.head_path_scores(edges, graph.pairs_with(edges, edges, head), head, 2, owned)
        assert sorted(map(tuple, found.collect())) == sorted(r for rows in expected.values() for r in rows[:2])


def test_following_every_path_gives_the_same_scores(edges):
    asking = edges.where("customer_id % 2 = 0")
    scores = {tuple(r) for r in graph.customer_path_scores(edges).collect() if r.customer_id % 2 == 0}
    for least in (1, 14):
        found = graph.followed_path_scores(edges, asking.withColumn("least", F.lit(least)))
        assert {tuple(r) for r in found.collect()} == {r for r in scores if r[2] >= least}


def test_customers_of_rare_products_need_no_larger_head(spark, monkeypatch):
    # Everybody buys one of ten popular products, but for pairs of customers who share two rare ones.
    bought = {(c, (c + i) % 10) for c in range(60) for i in range(5)} | {(100 + c, 100 + c // 2 * 2 + i) for c in range(40) for i in (0, 1)}
    edges = spark.createDataFrame(sorted(bought), "customer_id long, product_id long").checkpoint()
    monkeypatch.setattr(graph, "customer_path_scores", None)
    found = {tuple(r) for r in graph.best_reached(edges, 3, head=10, owned=True).collect() if r.customer_id >= 100}
    assert found == {(100 + c, 100 + c // 2 * 2 + i, 1) for c in range(40) for i in (0, 1)}


def test_batches_keep_groups_whole():
    batches = [pa.record_batch([pa.array(v, pa.int64())], ["k"]) for v in ([1, 1, 2], [2], [], [2, 3], [3])]
    assert [b.column(0).to_pylist() for b in graph.whole_groups(batches)] == [[1, 1], [2, 2, 2], [3, 3]]


def test_backtest_by_hand(spark):
    # Customer 1 owns a; customers 2 and 3 own a and b, 3 also c; 4 owns d alone. Ids: a=1, b=2, c=3, d=4.
    early, late = datetime(2024, 5, 1), datetime(2025, 1, 1)
    rows = [(1, 1, early), (2, 1, early), (2, 2, early), (3, 1, early), (3, 2, early), (3, 3, early), (4, 4, early), (4, 4, early),
            (1, 2, late), (1, 1, late), (2, 3, late), (3, 3, late), (4, 9, late), (5, 1, late), (1, 4, None)]
    fact = spark.createDataFrame(rows, "customer_id long, product_id long, order_date timestamp")
    # Judged are 1 (buys b), 2 (buys c) and 4 (buys 9); 3 buys nothing new, 5 isn't in the graph.
    # Paths: 1 -> b, c; 2 -> c; none for 4. Popular: 1 -> b, c, d; 2 -> c, d; 4 -> a, b, c.
    got = {tuple(r)[:4] for r in recommendation_backtest(fact, "2025-01-01").collect()}
    assert got == {("paths", 1, 2, 2), ("paths", 2, 1, 0), ("popular", 1, 3, 2), ("popular", 2, 3, 0), ("popular", 3, 2, 0)}


def test_communities_are_found_behind_a_hub(spark):
    draw = random.Random(9)
    bought = {(c, 0) for c in range(300)}
    for c in range(300):
        bought |= {(c, 1 + 10 * (c % 3) + p) for p in draw.sample(range(10), 6)} | {(c, draw.randint(1, 30))}
    found = product_communities(spark.createDataFrame(sorted(bought), "customer_id long, product_id long")).collect()
    assert {r.product_id: (r.community, r.members) for r in found} == {0: (0, 1)} | {
        p: (1 + 10 * ((p - 1) // 10), 10) for p in range(1, 31)}
    assert {r.buyers for r in found if r.product_id == 0} == {300}


def test_more_rows_make_more_tiles(spark):
    assert graph.tiles_for(spark, 10**9) > graph.tiles_for(spark, 10**6)


def test_no_edges_give_no_pairs(spark, edges):
    none = edges.where("false")
    assert not graph.customer_pair_counts(none).count()
    assert not graph.customer_recommendations(none).count()


def test_products_of_a_customer_travel_as_lists(spark):
    edges = spark.createDataFrame([(1, p) for p in range(9)] + [(2, 0), (2, 1)], "customer_id long, product_id long")
    found = {(r["a"], r["b"]): (r["a_degree"], r["b_degree"], r["shared"])
             for r in graph.neighbor_pairs(edges, "customer_id", "product_id", block=4).collect()}
    assert len(found) == 36 and found[0, 1] == (2, 2, 2) and found[8, 0] == (1, 2, 1)
    for pairs in (graph.product_pair_buyers(edges), graph.product_affinity_lift(edges), graph.recommendation_scores(edges)):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        counted = plan[:plan.index("Exchange")]
        # Pairs are formed after the last shuffle, and nothing is joined to them.
        assert "posexplode(_bs" in counted and "Join" not in counted
