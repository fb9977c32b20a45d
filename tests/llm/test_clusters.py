"""Clusters of small vectors against plain loops in whole numbers."""

import hashlib
import math
import random

import pytest

from shoplens.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, v string"


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        found = [near(v)[1] for _, v in kept]
        members = [[v for (_, v), f in zip(kept, found) if f == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    last = [(i, *near(v)) for i, v in kept]
    total = sum(d for _, d, _ in last)
    return sorted([(i or -1, c, d, sum(x for _, x, y in last if y == c), total,
                    hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in last])


@pytest.mark.parametrize("n", [3, 300])
def test_clusters_match_plain_loops(spark, n):
    draw = random.Random(n)
    # Quarters keep the float components exact.
    rows = [(i, [draw.randint(-9, 9) / 4 for _ in range(4)]) for i in range(1, n)]
    rows += [rows[0], (None, [0.0] * 4), (n + 1, [0.0] * 4)]
    unusable = [(1000, None), (1001, []), (1002, [1.0] * 3), (1003, [None, 1.0, 1.0, 1.0]), (1004, [math.nan] * 4), (1005, [1.0, -math.inf, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + unusable], SCHEMA).repartition(3)
    got = clusters.cluster_vectors(table, 7, 3, 4).collect()
    assert sorted([(r.vec_id or -1, *r[1:]) for r in got]) == plain_clusters(rows, 7, 3)


def test_huge_components_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [3e38] * 64, "", ""), (2, [-3e38] * 64, "", "")], SCHEMA)
    assert {r.distance for r in clusters.cluster_vectors(table).collect()} == {0}
    none = clusters.cluster_vectors(table.limit(0))
    assert none.count() == 0 and none.columns[0] == "vec_id" and len(none.columns) == 6
