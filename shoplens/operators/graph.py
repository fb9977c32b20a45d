"""The customer-product purchase graph.

Edges are distinct (customer_id, product_id) pairs, directed from customer to
product. Customer 7 and product 7 are different vertices: a vertex is keyed
by (label, id).

Two kinds of counts multiply the edges with a table that shares their products
or customers, and one hub vertex takes part in most of the work:

- Pairs of products are counted where the rarer product of each pair is. A
  customer's products travel there as lists, which take a fraction of the space
  of rows for single pairs.
- Pairs of customers, and scores of customers for products, hardly repeat. The
  result is cut into tiles, each task gets the rows that its tile needs and
  finishes it alone, so these many rows never travel. A hub's work is spread
  evenly over all tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.operators.ranking import mirror_pairs, top_k, top_k_per_group
from shoplens.session import checkpoint_dir

RELATIONSHIP = "BOUGHT"


def purchase_edges(fact: DataFrame) -> DataFrame:
    """Who ever bought what: distinct (customer_id, product_id) of the sales rows."""
    return fact.select("customer_id", "product_id").where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Every edge endpoint once, as (label, id)."""
    customers = edges.select(F.lit("Customer").alias("label"), F.col("customer_id").alias("id"))
    products = edges.select(F.lit("Product").alias("label"), F.col("product_id").alias("id"))
    return customers.unionByName(products).distinct()


def product_buyer_counts(edges: DataFrame) -> DataFrame:
    """In-degree of every product: its number of distinct buyers."""
    return edges.groupBy(F.col("product_id").alias("product")).agg(F.count("*").alias("purchases"))


def top_products(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most distinct buyers."""
    return top_k(product_buyer_counts(edges), "purchases", k, "product")


def graph_sample(edges: DataFrame, n: int = 50) -> DataFrame:
    """n relationships of the graph as (customer_id, 'BOUGHT', product_id) rows."""
    return (
        edges.orderBy("customer_id", "product_id")
        .limit(n)
        .select("customer_id", F.lit(RELATIONSHIP).alias("relationship"), "product_id")
    )


# Members of one shared neighbour that meet in one join key; its square bounds the pairs of a key.
BLOCK_MEMBERS = 2_000

# Rows that one tile of a result is made from, about.
ROWS_PER_TILE = 2_000_000


def tiles_for(spark: SparkSession, rows: int, rows_per_tile: int = ROWS_PER_TILE) -> int:
    """Number of tiles for a result made from so many rows: a few for each core, so that they even out."""
    return max(4 * spark.sparkContext.defaultParallelism, rows // rows_per_tile + 1)


def block_of(column: str, blocks: int) -> Column:
    """The block, from 0, that a vertex is dealt to."""
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def numbers(first: Column | int, last: Column | int) -> Column:
    """One row for each whole number from first to last."""
    return F.explode(F.sequence(*[F.lit(x).cast("int") for x in (first, last)]))


def neighbor_pairs(edges: DataFrame, via: str, member: str, block: int = BLOCK_MEMBERS) -> DataFrame:
    """(a, b, a_degree, b_degree, shared) of every unordered pair of members with shared `via` neighbours.

    Of each pair, a has fewer neighbours, or as many and the smaller id. The
    members of a `via` vertex travel as one list for each member a, not as one
    row for each pair, and a popular member is b in most of its pairs, so no
    task has to count a hub's pairs alone. Lists of more than `block` members
    are cut, and every two pieces meet in a row of their own.
    """
    degree = edges.groupBy(member).agg(F.count("*").cast("int").alias("_d"))
    place = F.row_number().over(Window.partitionBy(via).orderBy("_d", member))
    lists = edges.where(F.col(via).isNotNull()).join(degree, member).withColumn("_i", F.floor((place - 1) / block)).groupBy(
        F.col(via).alias("_via"), "_i").agg(F.sort_array(F.collect_list(F.struct("_d", F.col(member).alias("_m")))).alias("_l"))
    lists = lists.select("_via", "_i", F.col("_l._m").alias("_m"), F.col("_l._d").alias("_d"))
    sizes = edges.groupBy(via).agg(F.count("*").alias("_n"))
    # Edges are few bytes but many pairs, so the number of tasks goes by the pairs.
    tasks = tiles_for(edges.sparkSession, sizes.agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0)
    later = lists.where("_i > 0").select("_via", F.col("_i").alias("_j"), F.col("_m").alias("_bs"), F.col("_d").alias("_ds"))
    within = lists.select("*", F.col("_i").alias("_j"), F.lit(None).cast("array<bigint>").alias("_bs"), F.lit(None).cast("array<int>").alias("_ds"))
    across = lists.join(later, "_via").where(F.col("_i") < F.col("_j"))
    each = within.unionByName(across).repartition(tasks, "_via", "_i", "_j").select("*", F.posexplode("_m").alias("_at", "a"))

    def partners(others: str, own: str) -> Column:
        return F.coalesce(others, F.slice(own, F.col("_at") + 2, F.size(own))).alias(others)

    sent = each.select("a", F.get("_d", "_at").alias("a_degree"), partners("_bs", "_m"), partners("_ds", "_d")).where(F.size("_bs") > 0)
    pairs = sent.repartition(tasks, "a").select("a", "a_degree", "_ds", F.posexplode("_bs").alias("_at", "b")).where(F.col("a") != F.col("b"))
    return pairs.select("a", "b", "a_degree", F.get("_ds", "_at").alias("b_degree")).groupBy("a", "b").agg(
        F.any_value("a_degree").alias("a_degree"), F.any_value("b_degree").alias("b_degree"), F.count("*").alias("shared"))


def shared_neighbor_counts(edges: DataFrame, via: str, member: str, first: str, second: str, count: str,
                           block: int = BLOCK_MEMBERS) -> DataFrame:
    """For every ordered pair of different members, the number of shared `via` neighbours; none gives no row."""
    pairs = neighbor_pairs(edges, via, member, block)
    return mirror_pairs(pairs.select(F.col("a").alias(first), F.col("b").alias(second), F.col("shared").alias(count)), first, second)


def product_pair_buyers(edges: DataFrame) -> DataFrame:
    """Common buyers of every ordered pair of different products."""
    return shared_neighbor_counts(edges, "customer_id", "product_id", "product1", "product2", "frequency")


def product_affinity_lift(edges: DataFrame) -> DataFrame:
    """Common buyers of every ordered product pair, relative to what the products' popularity predicts."""
    customers = edges.select("customer_id").distinct().count()
    lift = F.col("shared") * F.lit(float(customers)) / (F.col("a_degree").cast("double") * F.col("b_degree"))
    pairs = neighbor_pairs(edges, "customer_id", "product_id").select(
        F.col("a").alias("product1"), F.col("b").alias("product2"), F.col("shared").alias("common_buyers"), lift.alias("lift"))
    return mirror_pairs(pairs, "product1", "product2")


def top_product_pairs(edges: DataFrame, pairs: Callable[[DataFrame], DataFrame], metric: str, k: int, ties: list[str],
                      most: Callable[[Column], Column], popular: int = 1_000) -> DataFrame:
    """The k best rows of pairs(edges) by a metric that a product's number of buyers bounds by most(buyers).

    The k-th best pair among the most popular products tells how many buyers a
    product needs to be in the result; all others are left out before pairs are formed.
    """
    def best(of: DataFrame) -> DataFrame:
        bought = edges.join(of.select(F.col("product").alias("product_id")), "product_id", "left_semi").checkpoint()
        return top_k(pairs(bought), metric, k, *ties)

    checkpoint_dir(edges.sparkSession)
    buyers = product_buyer_counts(edges).checkpoint()
    found, least = best(top_k(buyers, "purchases", popular, "product")).agg(F.count("*"), F.min(metric)).first()
    return best(buyers.where(most(F.col("purchases")) >= (least if found == k else 0)))


def bought_together(edges: DataFrame, k: int = 10, popular: int = 1_000) -> DataFrame:
    """The k ordered product pairs with the most common buyers; a pair has no more of them than either product has buyers."""
    return top_product_pairs(edges, product_pair_buyers, "frequency", k, ["product1", "product2"], lambda buyers: buyers, popular)


def customer_pair_counts(edges: DataFrame, rows_per_tile: int = ROWS_PER_TILE) -> DataFrame:
    """Shared products of every ordered pair of different customers.

    Customers are dealt into blocks, and a tile holds the pairs of two blocks.
    """
    buyers = product_buyer_counts(edges).agg(F.sum(F.col("purchases") * F.col("purchases"))).first()[0] or 0
    blocks = math.isqrt(2 * tiles_for(edges.sparkSession, buyers // 2, rows_per_tile)) + 1
    own, tiles = block_of("customer_id", blocks), blocks * (blocks + 1) // 2
    dealt = edges.select("product_id", "customer_id", own.alias("_own"))
    a = dealt.select("product_id", F.col("customer_id").alias("customer1"), F.col("_own").alias("_i"), numbers(F.col("_own"), blocks - 1).alias("_to"))
    b = dealt.select("product_id", F.col("customer_id").alias("customer2"), F.col("_own").alias("_j"), numbers(0, F.col("_own")).alias("_from"))
    a = a.select("product_id", "customer1", "_i", (F.col("_i") * blocks + F.col("_to")).alias("_tile")).repartition(tiles, "_tile")
    b = b.select("product_id", "customer2", "_j", (F.col("_from") * blocks + F.col("_j")).alias("_tile")).repartition(tiles, "_tile")
    pairs = a.join(b.hint("shuffle_hash"), ["_tile", "product_id"]).where(
        (F.col("_i") < F.col("_j")) | (F.col("customer1") < F.col("customer2")))
    counts = pairs.groupBy("_tile", "customer1", "customer2").agg(F.count("*").alias("common_products")).drop("_tile")
    return mirror_pairs(counts, "customer1", "customer2")


def similar_customers(edges: DataFrame) -> DataFrame:
    """Shared products of every ordered pair of different customers, most similar first.

    Equal counts are ordered by the customer ids, which also spreads a
    count shared by most pairs over all sort tasks.
    """
    return customer_pair_counts(edges).orderBy(
        F.col("common_products").desc(), "customer1", "customer2")


def top_similar_customers(edges: DataFrame, k: int = 10, widest: int = 1_000) -> DataFrame:
    """The k ordered customer pairs with the most shared products.

    Two customers share no more products than either of them has. So the k-th
    best pair among the widest customers tells how many products a customer
    needs to be in the result, and all others are left out before pairs are formed.
    """
    def best(of: DataFrame) -> DataFrame:
        pairs = customer_pair_counts(edges.join(of.select("customer_id"), "customer_id", "left_semi"))
        return top_k(pairs, "common_products", k, "customer1", "customer2")

    sizes = edges.groupBy("customer_id").agg(F.count("*").alias("n"))
    found, least = best(top_k(sizes, "n", widest, "customer_id")).agg(F.count("*"), F.min("common_products")).first()
    return best(sizes.where(F.col("n") >= (least if found == k else 0)))


def recommendation_scores(edges: DataFrame) -> DataFrame:
    """Number of paths c -> p1 <- other -> p2 (c != other) for every ordered pair p1 != p2.

    Such a path picks `other` among the common buyers of p1 and p2 and `c`
    among the remaining buyers of p1, so the count is
    |B(p1) & B(p2)| x (|B(p1)| - 1), computed from the pair counts and the
    degrees without listing a single path.
    """
    def scored(bought: str, recommended: str) -> Column:
        return F.struct(F.col(bought).alias("bought_product"), F.col(recommended).alias("recommended_product"),
                        (F.col("shared") * (F.col(f"{bought}_degree") - 1)).alias("score"))

    pairs = neighbor_pairs(edges, "customer_id", "product_id")
    return pairs.select(F.inline(F.array(scored("a", "b"), scored("b", "a")))).where(F.col("score") > 0)


def recommendations(edges: DataFrame, k: int = 10, popular: int = 1_000) -> DataFrame:
    """The k strongest product-to-product recommendations; none scores above a product's buyers times those of the most popular one."""
    widest = product_buyer_counts(edges).agg(F.max("purchases")).first()[0] or 0
    return top_product_pairs(edges, recommendation_scores, "score", k, ["bought_product", "recommended_product"],
                             lambda buyers: buyers * F.lit(widest), popular)


def customer_path_scores(edges: DataFrame, pairs: DataFrame | None = None, rows_per_tile: int = ROWS_PER_TILE) -> DataFrame:
    """For customer c and product p2, the number of paths c -> p1 <- other -> p2
    with other != c and p1 != p2.

    Summing, over the products p1 of c, the common buyers of p1 and p2 counts
    c itself as `other` whenever c also bought p2, once for each of its
    |P(c)| - 1 products p1 != p2. Those are subtracted by adding one negative
    row per owned product into the same sum. pairs is the result of
    product_pair_buyers for these edges; it is read several times, so give a
    stored one. A tile holds the scores of a block of customers for a block of
    products.
    """
    pairs = product_pair_buyers(edges) if pairs is None else pairs
    partners = pairs.groupBy(F.col("product1").alias("product")).agg(F.count("*").alias("n"))
    bought, rows = product_buyer_counts(edges).join(partners, "product").agg(
        F.sum("purchases"), F.sum(F.col("purchases") * F.col("n"))).first()
    tiles = tiles_for(edges.sparkSession, rows or 0, rows_per_tile)
    # Edges are copied to all product blocks and pairs to all customer blocks; this makes both about as many.
    customers = max(1, min(tiles, round(math.sqrt(tiles * (bought or 1) / max(1, pairs.count())))))
    products = -(-tiles // customers)
    degree = edges.groupBy("customer_id").agg(F.count("*").alias("_deg"))
    owned = edges.join(degree, "customer_id").select("customer_id", "product_id", "_deg", block_of("customer_id", customers).alias("_c"))
    asked = owned.select("customer_id", F.col("product_id").alias("_via"), "_c", numbers(0, products - 1).alias("_p"))
    near = pairs.select(F.col("product1").alias("_via"), F.col("product2").alias("product_id"), F.col("frequency").alias("_n"),
                        block_of("product2", products).alias("_p"), numbers(0, customers - 1).alias("_c"))
    itself = owned.select("customer_id", "product_id", (F.lit(1) - F.col("_deg")).alias("_own"), "_c", block_of("product_id", products).alias("_p"))
    asked, near, itself = (
        side.withColumn("_tile", F.col("_c") * products + F.col("_p")).drop("_c", "_p").repartition(tiles, "_tile")
        for side in (asked, near, itself))
    reach = near.join(asked.hint("shuffle_hash"), ["_tile", "_via"]).groupBy("_tile", "customer_id", "product_id").agg(
        F.sum("_n").alias("_n"))
    scored = reach.join(itself.hint("shuffle_hash"), ["_tile", "customer_id", "product_id"], "left").select(
        "customer_id", "product_id", (F.col("_n") + F.coalesce("_own", F.lit(0))).alias("score"))
    return scored.where(F.col("score") > 0)


def pairs_with(edges: DataFrame, asked: DataFrame, others: DataFrame, rows: int = 0) -> DataFrame:
    """Common buyers of the products in `asked` with different ones in `others`, as in product_pair_buyers; both name them product_id.

    rows is about how many pairs the customers have. The number of tasks goes by it, as edges are few bytes but many pairs.
    """
    tasks = tiles_for(edges.sparkSession, rows)
    one, two = (edges.join(side.select("product_id").distinct(), "product_id", "left_semi").select(
        "customer_id", F.col("product_id").alias(name)).repartition(tasks, "customer_id")
        for side, name in ((asked, "product1"), (others, "product2")))
    return one.join(two, "customer_id").where("product1 != product2").groupBy("product1", "product2").agg(F.count("*").alias("frequency"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by their first column, in batches that never part equal values of it."""
    rest = None
    for batch in batches:
        rows = pa.concat_batches([rest, batch]) if rest else batch
        keys = rows.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield rows.slice(0, last)
        rest = rows.slice(last)
    if rest:
        yield rest


def head_path_scores(edges: DataFrame, pairs: DataFrame, head: DataFrame, k: int | None = None, owned: bool = True) -> DataFrame:
    """The scores of customer_path_scores for the few products in head; pairs holds their common buyers with all products.

    What a product adds to the scores of its buyers is one short list, so lists travel to the customers, and
    neither edges nor pairs are copied. With k, only the k best scores of each customer are returned; with owned
    false, products that a customer has bought are left out.
    """
    products = np.array(sorted(r.product_id for r in head.select("product_id").collect()), np.int64)
    places = F.lit(products.tolist()).cast("array<bigint>")

    def place(column: str) -> Column:
        return (F.array_position(places, F.col(column)) - 1).cast("int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            customers, row, size = *np.unique(batch.column(0).to_numpy(), return_inverse=True), len(products)
            to, n = batch.column(2), batch.column(3)
            ends = np.repeat(row, pc.fill_null(pc.list_value_length(to), 0).to_numpy()) * size + to.flatten().to_numpy()
            scores = np.bincount(ends, n.flatten().to_numpy(), len(customers) * size).astype(np.int64).reshape(-1, size)
            # Paths from a product through its buyer to another one of theirs are no paths through others.
            own = batch.column(1).to_numpy()
            its = row[own >= 0], own[own >= 0]
            scores[its] = scores[its] - np.bincount(row)[its[0]] + 1 if owned else 0
            # Products are in the order of their ids, which so decide between equal scores.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(scores, best, 1)
            at, _ = kept = np.nonzero(found > 0)
            yield pa.record_batch([pa.array(customers[at]), pa.array(products[best[kept]]), pa.array(found[kept])],
                                  ["customer_id", "product_id", "score"])

    lists = pairs.groupBy(F.col("product1").alias("product_id")).agg(
        F.collect_list(F.struct(place("product2").alias("to"), F.col("frequency").cast("int").alias("n"))).alias("_l"))
    lists = lists.select("product_id", F.col("_l.to").alias("_to"), F.col("_l.n").alias("_n"))
    sent = edges.join(lists.hint("merge"), "product_id", "left").select("customer_id", place("product_id").alias("_own"), "_to", "_n")
    return sent.repartition("customer_id").sortWithinPartitions("customer_id").mapInArrow(
        run, "customer_id long, product_id long, score long")


def followed_path_scores(edges: DataFrame, asking: DataFrame, rows: int = 0) -> DataFrame:
    """The scores of customer_path_scores for the customers in asking, by following every path; good where they are few.

    Scores below `least`, a column of asking that is the same in all rows of a customer, are left out. rows is about
    how many paths there are.
    """
    asked = asking.select("customer_id", "least", F.col("product_id").alias("_via"))
    others = edges.select(F.col("customer_id").alias("_other"), F.col("product_id").alias("_via"))
    met = asked.join(others, "_via").where("customer_id != _other")
    tasks, owned = tiles_for(edges.sparkSession, rows), edges.select(F.col("customer_id").alias("_other"), "product_id")
    reached = met.repartition(tasks, "_other").join(owned.repartition(tasks, "_other"), "_other").where("product_id != _via")
    return reached.groupBy("customer_id", "least", "product_id").agg(F.count("*").alias("score")).where("score >= least").drop("least")


# Most popular products that are looked at first, how many times as many come into play each time that isn't enough,
# and the most before all products do.
HEAD, GROWTH, WIDEST = 64, 8, 40_000

# Paths for each edge of the graph that are few enough to follow all of them.
FEW_PATHS = 50


def best_reached(edges: DataFrame, k: int, pairs: DataFrame | None = None, asking: DataFrame | None = None,
                 owned: bool = True, head: int = HEAD) -> DataFrame:
    """(customer_id, product_id, score): per customer, the k products reached by the most paths, see customer_path_scores.

    Most paths lead to popular products. So scores are first worked out for the
    head most popular ones only. What a customer's paths can reach outside of
    them is bounded by the largest pair count that each of their products has
    there. Customers whose k-th score is above that bound are finished; the
    others go on with a larger head, or with all products as soon as few paths
    are left, which is where customers of rare products end up. pairs is the
    result of product_pair_buyers; it is read once, for the bounds, and need not
    be stored. asking holds the edges of the customers to answer, all by
    default. With owned false, products that a customer has bought are left out.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = product_pair_buyers(edges) if pairs is None else pairs
    asking, finished, heads, few = edges if asking is None else asking, [], [], False
    degree = edges.groupBy("customer_id").agg(F.count("*").alias("_deg"))
    buyers = edges.join(degree, "customer_id").groupBy(F.col("product_id").alias("product")).agg(
        F.count("*").alias("purchases"), F.sum(F.col("_deg") - 1).alias("paths")).checkpoint()
    products, total, most_paths = (n or 0 for n in buyers.agg(F.count("*"), F.sum("purchases"), F.sum("paths")).first())
    while head < products and (not heads or head <= WIDEST):
        heads, head = [*heads, head], head * GROWTH
    if heads:
        place = F.row_number().over(Window.orderBy(F.col("purchases").desc(), "product"))
        places = top_k(buyers, "purchases", heads[-1], "product").select(F.col("product").alias("product_id"), place.alias("_place")).checkpoint()
        # Most pairs have a single common buyer. They need no row here: a product without one counts as 1.
        outside = [F.max(F.when(F.col("_place").isNull() | (F.col("_place") > n), F.col("frequency"))).alias(f"_most{n}") for n in heads]
        most = pairs.where("frequency > 1").join(F.broadcast(places.withColumnRenamed("product_id", "product2")), "product2", "left").groupBy(
            F.col("product1").alias("product_id")).agg(*outside).checkpoint()
    for n in heads:
        popular = places.where(F.col("_place") <= n).select("product_id")
        reached = pairs_with(edges, asking, popular, most_paths)
        if n == heads[0]:
            best = head_path_scores(asking, reached, popular, k, owned).checkpoint()
        else:
            best = best_of(customer_path_scores(asking, reached.checkpoint()), asking, k, owned)
        bounds = asking.join(most, "product_id", "left").groupBy("customer_id").agg(F.sum(F.coalesce(f"_most{n}", F.lit(1))).alias("_bound"))
        least = best.groupBy("customer_id").agg(F.count("*").alias("_n"), F.min("score").alias("_least"))
        unsure = bounds.join(least, "customer_id", "left").where(
            F.col("_n").isNull() | (F.col("_n") < k) | (F.col("_least") <= F.col("_bound"))).select(
            "customer_id", F.when(F.col("_n") >= k, F.col("_least")).otherwise(1).alias("least")).checkpoint()
        finished.append(best.join(unsure, "customer_id", "left_anti"))
        asking = asking.join(unsure, "customer_id", "left_semi").checkpoint()
        paths = asking.join(buyers, F.col("product_id") == F.col("product")).agg(F.sum("paths")).first()[0] or 0
        few = paths <= FEW_PATHS * total
        if few:
            break
    if few:
        rest = followed_path_scores(edges, asking.join(unsure, "customer_id"), paths)
    else:
        rest = customer_path_scores(asking, pairs_with(edges, asking, edges, most_paths).checkpoint())
    return reduce(DataFrame.unionByName, finished, best_of(rest, asking, k, owned))


def best_of(scores: DataFrame, asking: DataFrame, k: int, owned: bool) -> DataFrame:
    """The k best scores of each customer, stored; with owned false, without the products in their edges."""
    if not owned:
        scores = scores.join(asking.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    return top_k_per_group(scores, "customer_id", "score", k, "product_id").checkpoint()


def customer_recommendations(edges: DataFrame, k: int = 10, pairs: DataFrame | None = None) -> DataFrame:
    """Per customer, the k products reached by the most paths; for pairs see best_reached."""
    return best_reached(edges, k, pairs)


def purchase_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest customer_id of its component, direction ignored."""
    def vertex(kind: int, column: str) -> Column:
        # Customers come before products, so a component's smallest vertex is a customer.
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))

    found = connected_components(
        edges.select(vertex(0, "customer_id").alias("a"), vertex(1, "product_id").alias("b")), "a", "b")
    label = F.when(F.col("vertex.kind") == 0, "Customer").otherwise("Product")
    return found.select(label.alias("label"), F.col("vertex.id").alias("id"), F.col("component.id").alias("component"))
