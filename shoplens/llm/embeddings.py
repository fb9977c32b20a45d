"""Near-duplicate embeddings by search in a robust-pruned proximity graph.

The vectors are dealt to overlapping clusters, each vector to the ones with the
nearest centres. Each cluster builds a graph: a vertex is joined to near
vertices, but not to one that is nearer to a vertex it is joined to already. Its
lists so stay short and still lead anywhere. The lists that a vertex got in
several clusters are united. Then every vector is searched for in its clusters:
greedily from the medoid to the nearest vertices, and from there on along all
vertices within a wider range. Vectors found are checked in double precision,
and a brute-force search for a sample of vectors measures how many of its links
each of them got; if too few, the clusters overlap more and the search starts
again. If that doesn't help either, all vectors are compared.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, stored
from shoplens.operators.components import connected_components

SIMILARITY = 0.95
# Similarity down to which the search goes on from a vertex that it has found.
RANGE = 0.9
# Vectors of a cluster, on average, and of one graph at most, about.
CLUSTER, BLOCK = 1000, 2000
# Vectors that the cluster centres are fitted on, and that recall is measured on, at most.
SAMPLE, AUDIT = 10_000, 1000
LEAST_RECALL = 0.98
DEGREE, NEAR, FAR, HOPS = 16, 40, 12, 16
QUERIES_AT_ONCE = 256
# Similarities that are worked out at once when vectors meet the cluster centres.
AT_ONCE = 1 << 21


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length one, in double precision."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column, all of one length and never empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    found = x[np.random.default_rng(1).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = (x @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, own, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), found)
    return found


def nearest(x: np.ndarray, middle: np.ndarray, k: int) -> np.ndarray:
    """The k nearest centres of each vector, in ascending order of their numbers."""
    if k == len(middle):
        return np.tile(np.arange(k, dtype=np.int32), (len(x), 1))
    rows = max(1, AT_ONCE // len(middle))
    parts = [np.argpartition(-(x[i:i + rows] @ middle.T), k - 1, 1)[:, :k] for i in range(0, len(x), rows)]
    return np.sort(np.concatenate(parts), 1).astype(np.int32)


def all_pairs(queries: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, vertex) places of all pairs at SIMILARITY or above."""
    return np.nonzero(queries @ x.T >= SIMILARITY)


def pruned_lists(x: np.ndarray, slack: float = 1.2) -> np.ndarray:
    """For each vertex the places of up to DEGREE neighbours, -1 where there are fewer."""
    n, draw = len(x), np.random.default_rng(1)
    distance = np.maximum(0, 1 - x @ x.T)
    np.fill_diagonal(distance, np.inf)
    near = np.argpartition(distance, min(NEAR, n - 1), 1)[:, :NEAR]
    known = np.concatenate([near, draw.integers(0, n, (n, FAR))], 1)
    left, every = distance[np.arange(n)[:, None], known], np.arange(n)
    lists = np.full((n, DEGREE), -1)
    for k in range(DEGREE):
        best = left.argmin(1)
        chosen, open_ = known[every, best], np.isfinite(left[every, best])
        lists[open_, k] = chosen[open_]
        between = distance[chosen[:, None], known]
        dropped = (slack * between <= left) | (known == chosen[:, None])
        left = np.where(dropped, np.inf, left)
    return lists


def found_pairs(queries: np.ndarray, x: np.ndarray, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(query, vertex) places of all pairs that the search finds at SIMILARITY or above."""
    n = len(x)
    ends = np.repeat(np.arange(n), [len(a) for a in lists]), np.concatenate(lists).astype(int)
    ends = np.unique(np.concatenate([ends[0] * n + ends[1], ends[1] * n + ends[0]]))
    degree = np.bincount(ends // n, minlength=n)
    # Vertex n stands for no neighbour and is never reached.
    table = np.full((n + 1, max(1, degree.max(initial=0))), n)
    table[ends // n, np.arange(len(ends)) - np.repeat(np.cumsum(degree) - degree, degree)] = ends % n
    medoid = int((x @ x.mean(0)).argmax())
    pairs = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        q = queries[at:at + QUERIES_AT_ONCE]
        rows = np.arange(len(q))
        score, done = np.full((len(q), n + 1), -np.inf), np.zeros((len(q), n + 1), bool)
        done[:, n] = True
        score[:, medoid] = q @ x[medoid]

        def visit(which: np.ndarray, vertices: np.ndarray, q=q, score=score, done=done) -> None:
            done[which, vertices] = True
            fresh = np.zeros(score.shape, bool)
            fresh[which[:, None], table[vertices]] = True
            a, b = np.nonzero(fresh[:, :n] & np.isneginf(score[:, :n]))
            score[a, b] = np.einsum("ij,ij->i", q[a], x[b])

        for _ in range(HOPS):
            visit(rows, np.where(done, -np.inf, score).argmax(1))
        while len((ahead := np.nonzero((score >= RANGE) & ~done))[0]):
            visit(*ahead)
        a, b = np.nonzero(score >= SIMILARITY)
        pairs.append((a + at, b))
    return tuple(np.concatenate(p) for p in zip(*pairs))


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each id in the pairs (a, b) to the smallest id that pairs lead to."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = place[:len(a)], place[len(a):], np.arange(len(ids))
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            return ids[label != np.arange(len(ids))], ids[label[label != np.arange(len(ids))]]
        label = low


def _search(vectors: DataFrame, middle: np.ndarray, overlap: int, exact: bool = False) -> DataFrame:
    """(id, other, n): links counted for each id where other is null, else an edge between two ids.

    With exact, all vectors that meet in a cluster are compared, without a graph.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = nearest(unit(matrix(batch.column(2))), middle, overlap)
                yield pa.record_batch([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                      ["id", "copies", "vector", "clusters"])

    dealt = stored(vectors.mapInArrow(deal, "id long, copies long, vector array<float>, clusters array<int>"), "clusters")
    members = dealt.withColumn("cluster", F.explode("clusters"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    def build(table: pa.Table) -> pa.Table:
        ids, lists = table["id"].to_numpy(), pruned_lists(unit(matrix(table["vector"])))
        return pa.table({"id": ids, "near": pa.array([ids[a[a >= 0]] for a in lists], pa.list_(pa.int64()))})

    if exact:
        members = members.withColumn("near", F.array().cast("array<long>"))
    else:
        lists = members.select("cluster", "own", "id", "vector").groupBy("cluster", "own").applyInArrow(
            build, "id long, near array<long>")
        lists = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        members = stored(members.join(lists, "id"), "graph")
    # Each block of a cluster is searched for the vectors of every block of it.
    other = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    kept = ["cluster", "id", "copies", "vector", "clusters"]
    roles = other.select(*kept, F.col("own").alias("asking"), F.col("other").alias("asked"), F.lit(None).cast(
        "array<long>").alias("near")).unionByName(other.select(*kept, F.col("other").alias("asking"), F.col("own").alias("asked"), "near"))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        vertex = table["near"].is_valid()
        graph, asking = table.filter(vertex), table.filter(pa.compute.invert(vertex))
        ids, own = graph["id"].to_numpy(), asking["id"].to_numpy()
        if not len(ids) or not len(own):
            return pa.table({"id": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        queries, x = unit(matrix(asking["vector"])), unit(matrix(graph["vector"]))
        if exact:
            a, b = all_pairs(queries, x)
        else:
            order = np.argsort(ids)
            near = [np.array(a, np.int64) for a in graph["near"].to_pylist()]
            place = [np.minimum(np.searchsorted(ids, a, sorter=order), len(ids) - 1) for a in near]
            a, b = found_pairs(queries, x, [order[p][ids[order[p]] == a] for p, a in zip(place, near)])
        a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
        # Two vectors may meet in several clusters; the first one counts their link.
        mine, theirs = matrix(asking["clusters"])[a], matrix(graph["clusters"])[b]
        common = (mine[:, :, None] == theirs[:, None, :]).any(2)
        counted = np.where(common, mine, np.iinfo(np.int32).max).min(1, initial=np.iinfo(np.int32).max) == key[0].as_py()
        sums = np.bincount(a[counted], graph["copies"].to_numpy()[b[counted]], len(own)).astype(np.int64)
        high, low = stars(own[a], ids[b])
        return pa.table({"id": np.concatenate([own, high]), "n": np.concatenate([sums, np.zeros(len(high), np.int64)]),
                         "other": pa.array([*[None] * len(own), *low.tolist()], pa.int64())}).select(["id", "other", "n"])

    return stored(roles.groupBy("cluster", "asking", "asked").applyInArrow(search, "id long, other long, n long"), "links")


def _recall(vectors: DataFrame, links: DataFrame) -> float:
    """Share of its links that a sampled vector got on average, found by comparing the sample with all vectors.

    Vectors count alike, so that a large group can't hide what small ones lost.
    """
    sample = vectors.orderBy(F.xxhash64("id", F.lit(7))).limit(AUDIT).select("id", "vector").toArrow()
    ids, asked = sample["id"].to_numpy(), unit(matrix(sample["vector"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = np.zeros(len(ids), np.int64)
        for batch in batches:
            x, own, copies = unit(matrix(batch.column(2))), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for i in range(0, len(x), AT_ONCE // AUDIT):
                part = slice(i, i + AT_ONCE // AUDIT)
                there += ((asked @ x[part].T >= SIMILARITY) & (ids[:, None] != own[part])) @ copies[part]
        yield pa.record_batch([pa.array(ids[there > 0]), pa.array(there[there > 0])], ["id", "there"])

    there = vectors.mapInArrow(count, "id long, there long").groupBy("id").agg(F.sum("there").alias("there"))
    found = links.groupBy("id").agg(F.sum("n").alias("found"))
    share = there.join(found, "id", "left").agg(F.avg(F.coalesce("found", F.lit(0)) / F.col("there"))).first()[0]
    return 1.0 if share is None else share


def _links(vectors: DataFrame, overlap: int) -> DataFrame:
    """The links among vectors of one length, as _search gives them, with a recall of LEAST_RECALL or more."""
    n = vectors.count()
    sample = unit(matrix(vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]))
    middle = centres(sample, min(len(sample), n // CLUSTER + 1))
    while overlap < 2 * len(middle):
        found = _search(vectors, middle, min(overlap, len(middle)))
        recall = _recall(vectors, found)
        logging.getLogger(__name__).info("%.4f of the links of %d sampled vectors found", recall, AUDIT)
        if recall >= LEAST_RECALL:
            return found
        overlap *= 2
    return _search(vectors, middle[:1], 1, exact=True)


def near_vectors(embeddings: DataFrame, overlap: int = 3) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Two vectors are linked at a cosine of SIMILARITY or more. component_id is
    the smallest vec_id that links lead to, kept marks the vector with that id.
    Null and zero vectors and those with null or non-finite components have no
    links; vectors of different lengths have none with each other, and each
    length is searched by itself. Repeated rows are linked like other equal
    vectors. Rows without vec_id are left out. Other columns are ignored. An
    empty table gives no rows.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    good = F.exists("vector", lambda v: v != 0) & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.withColumn("vector", F.when(good, F.col("vector")))
    vectors = stored(rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector"), "vectors")
    found = spark.createDataFrame([], "id long, other long, n long")
    for length, in vectors.groupBy(F.size("vector")).count().where("count > 1").select("size(vector)").collect():
        found = found.unionByName(_links(vectors.where(F.size("vector") == length), overlap))
    groups = connected_components(found.where(F.col("other").isNotNull()), "id", "other")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = vectors.join(counts, "id", "left").join(groups, F.col("id") == F.col("vertex"), "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
