import hashlib
import math
import random

import numpy as np

from revsight.llm.centroids import SortedCentroids, cluster_vectors


def plain_k_means(rows, clusters, rounds):
    """(id, cluster, distance) by measuring every distance."""
    centroids = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for turn in range(rounds + 1):
        nearest = [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in rows]
        if turn < rounds:
            for i in range(len(centroids)):
                own = [v for (_, v), (_, k) in zip(rows, nearest) if k == i]
                centroids[i] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[i]
    return sorted((i, k, d, tuple(centroids[k])) for (i, _), (d, k) in zip(rows, nearest))


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, distance string").repartition(3)


def test_equals_measuring_every_distance(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(i % 5, 0.3) for _ in range(6)]) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 340)] + [vectors[3]]  # copies and a repeated row
    bad = [(900, None), (901, [1.0] * 5), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6)]
    found = cluster_vectors(table(spark, [(*row, "x", "y") for row in vectors + bad]), clusters=12, width=6).collect()
    expected = plain_k_means([(i, [math.floor(64 * x) for x in v]) for i, v in vectors], 12, 3)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in found) == expected
    assert {r["inertia"] for r in found} == {sum(row[2] for row in expected)}
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, cluster, d, _ in expected if cluster == r["cluster"])


def test_search_finds_the_nearest_whatever_the_size():
    rng = np.random.default_rng(1)
    for _ in range(100):
        width, clusters, largest = int(rng.integers(1, 9)), int(rng.integers(1, 20)), int(rng.choice([2, 5, 100, 2 ** 26]))
        centroids = rng.integers(-largest, largest + 1, (clusters, width))
        vectors = np.concatenate([rng.integers(-largest, largest + 1, (200, width)), centroids])
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = SortedCentroids(centroids.tolist(), width).nearest(vectors)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_few_huge_and_no_vectors(spark):
    assert cluster_vectors(table(spark, []), width=2).count() == 0
    assert cluster_vectors(table(spark, [(1, None, "", "")]), width=2).count() == 0
    rows = cluster_vectors(table(spark, [(None, [0.5, 1.0], "", ""), (2, [1e300, -1e300], "", "")]), width=2).collect()
    assert {r["vec_id"]: r["distance"] for r in rows} == {None: 0, 2: 0}
