"""Exact k-means over integer vectors with the equal-average equal-variance search.

The squared distance of two vectors is at least their width times the squared
difference of their component means, and more exactly at least that plus the
squared difference of their deviations around those means. Centroids are kept
sorted by mean, and each vector looks at them outwards from its own mean: the
first bound ends its search, both together skip single centroids, and the
remaining centroids are measured in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.session import work_path
from revsight.sources.tables import write_parquet

# Components are held to this size, which keeps squared distances of up to 512 components in a long.
LARGEST_COMPONENT = 2 ** 26
# Bounds are computed in floating point and lowered by this share, so that they never exceed the true distance.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, width: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * component), without unusable vectors."""
    usable = F.forall("doubles", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("doubles", lambda x: F.greatest(F.lit(-LARGEST_COMPONENT), F.least(
        F.lit(LARGEST_COMPONENT), F.floor(x * F.lit(float(scale))))).cast("int"))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(vector_column).cast("array<double>").alias("doubles"))
            .where((F.size("doubles") == width) & usable).select("vec_id", whole.alias("vector")))


def sums_and_deviations(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each row, and the length of the row after its mean is taken from every component."""
    sums = rows.sum(axis=1)
    return sums, np.sqrt(((rows - (sums / rows.shape[1])[:, None]) ** 2).sum(axis=1))


class SortedCentroids:
    """Centroids in order of their means, with the numbers that both bounds need."""

    def __init__(self, centroids: list[list[int]], width: int):
        rows = np.array(centroids, dtype=np.int64).reshape(-1, width)
        self.number = np.argsort(rows.sum(axis=1), kind="stable")
        self.rows = rows[self.number]
        self.sums, self.deviations = sums_and_deviations(self.rows)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (ties: the smaller number) and its squared distance."""
        sums, deviations = sums_and_deviations(vectors)
        ends = np.concatenate([[-np.inf], self.sums, [np.inf]])  # place i + 1 holds the sum of centroid i
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.rows))
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            gap_below = sums[open_rows] - ends[below[open_rows] + 1]
            gap_above = ends[above[open_rows] + 1] - sums[open_rows]
            down = gap_below <= gap_above
            at = np.where(down, below[open_rows], above[open_rows])
            by_mean = np.minimum(gap_below, gap_above) ** 2 / vectors.shape[1] * (1 - SLACK)
            going = by_mean <= best[open_rows]  # every centroid further out is at least as far by its mean
            open_rows, at, by_mean, down = open_rows[going], at[going], by_mean[going], down[going]
            below[open_rows] -= down
            above[open_rows] += ~down
            by_deviation = (deviations[open_rows] - self.deviations[at]) ** 2 * (1 - SLACK) - SLACK
            close = by_mean + by_deviation <= best[open_rows]
            rows, at = open_rows[close], at[close]
            distance = ((vectors[rows] - self.rows[at]) ** 2).sum(axis=1)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = distance[better], number[better]
        return cluster, best


def each_matrix(summarise: Callable, centroids: list[list[int]], width: int) -> Callable:
    """A function over Arrow batches that hands ids, vectors, clusters and distances to ``summarise``."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SortedCentroids(centroids, width)
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
            yield summarise(batch["vec_id"], vectors, *index.nearest(vectors))
    return apply


def cluster_sums(ids: pa.Array, vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(cluster, kind="stable")
    numbers, first, counts = np.unique(cluster[order], return_index=True, return_counts=True)
    sums = np.add.reduceat(vectors[order], first) if len(first) else vectors[:0]
    return pa.RecordBatch.from_pydict({"cluster": pa.array(numbers, pa.int32()), "vectors": pa.array(counts, pa.int64()),
                                       "sums": pa.array(list(sums), pa.list_(pa.int64()))})


def assignments(ids: pa.Array, vectors: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": pa.array(cluster, pa.int32()),
                                       "distance": pa.array(distance, pa.int64())})


def moved_centroids(whole: DataFrame, centroids: list[list[int]], width: int) -> list[list[int]]:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays."""
    partial = whole.mapInArrow(each_matrix(cluster_sums, centroids, width), "cluster int, vectors long, sums array<long>")
    totals = partial.groupBy("cluster").agg(F.sum("vectors").alias("vectors"),
                                            F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = {row["cluster"]: [total // row["vectors"] for total in row["sums"]] for row in totals.collect()}
    return [moved.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every usable vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Components become floor(scale * component), held to 2**26 either way, and all
    arithmetic on them is exact, so results do not depend on the partitioning.
    The vectors whose ids hash lowest with ``seed`` are the first centroids, in
    that order. Returns vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all vectors) and
    centroid, the components of the cluster's last centroid.

    Vectors that are null, of another width, or hold a null, NaN or infinite
    component take no part. Repeated rows count each time; a null id hashes like
    an empty one. With fewer vectors than ``clusters`` each starts a centroid,
    and an empty table gives no rows. Other columns are ignored.

    Only the centroids and one row of sums for each reach the driver.
    """
    spark = vectors.sparkSession
    whole = write_parquet(whole_vectors(vectors, width, scale, id_column, vector_column), work_path(spark, "whole_vectors"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [list(row["vector"]) for row in whole.orderBy(draw, "vector").limit(clusters).collect()]
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids, width)
    assigned = write_parquet(whole.mapInArrow(each_matrix(assignments, centroids, width), "vec_id long, cluster int, distance long"),
                             work_path(spark, "cluster_assignments"))
    sums = {row["cluster"]: row["inertia"]
            for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame(
        [(number, inertia, sum(sums.values()), centroids[number]) for number, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(summary), "cluster")  # one row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
