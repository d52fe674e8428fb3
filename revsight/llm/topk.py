"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks of bounded size and every block is searched for
every block of queries. Within a block, each dimension has a list of the rows
sorted by its component. A query reads the lists from the end that suits the
sign of its own component, a step at a time, and scores each row it meets. The
rows not met yet can score at most the sum of the products at the current
depth; once that bound is below the k-th best score found, no unread row can
enter the result and the search stops.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_DEPTH = 32
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
# Sums of products below this are exact in double precision.
EXACT_DOUBLE = float(2 ** 53)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One finite vector per id as (vec_id, vector of doubles).

    Rows whose id or vector is null, or whose vector holds a null, NaN or
    infinite component, are left out. Where an id repeats, the smallest of its
    vectors counts.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & vector.isNotNull() & finite)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def quantise(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * component), kept as a double."""
    return F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))).cast("double"))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def inner_products(rows: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products, held to the range of a long."""
    if exact:
        return (rows @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([min(max(sum(int(a) * b for a, b in zip(row, whole, strict=True)), LONG_MIN), LONG_MAX)
                     for row in rows], dtype=np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties going to smaller ids."""
    if len(ids) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = scores >= kth
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, ~scores))[:k]  # ~score falls as the score rises, without overflow
    return ids[order], scores[order]


class SortedLists:
    """The rows of one block, with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.values = np.take_along_axis(rows, self.order, axis=0)
        self.largest = np.abs(rows).max(initial=0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.ids)
        exact = self.largest * np.abs(query).sum() < EXACT_DOUBLE
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = np.zeros(count, dtype=bool)
        met[self.ids == query_id] = True  # a query is no candidate of its own
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, read = min(FIRST_DEPTH, count), 0
        while True:
            fresh = np.zeros(count, dtype=bool)
            fresh[self.order[count - depth:count - read, up]] = True
            fresh[self.order[read:depth, down]] = True
            if depth == count:
                fresh[:] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            ids, scores = best(np.concatenate([ids, self.ids[new]]),
                               np.concatenate([scores, inner_products(self.rows[new], query, exact)]), k)
            if depth == count:
                return ids, scores
            bound = self.values[count - depth, up] @ query[up] + self.values[depth - 1, down] @ query[down]
            if len(ids) == k and exact and bound < scores[-1]:
                return ids, scores
            read, depth = depth, min(2 * depth, count)


def search_block(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found: list[pd.DataFrame] = []
    if len(queries) and len(candidates):
        width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
        lists = SortedLists(candidates["vec_id"].to_numpy(), as_matrix(candidates["vector"], width))
        for query_id, query in zip(queries["vec_id"], as_matrix(queries["vector"], width), strict=True):
            ids, scores = lists.search(query_id, query, k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def blocks_of(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def top_k_by_inner_product(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024,
                           id_column: str = "vec_id", vector_column: str = "embedding",
                           block_rows: int = 8192, block_queries: int = 4096) -> DataFrame:
    """The ``k`` best partners of every query vector by integer inner product.

    ``is_query`` is a condition on ``vec_id`` that names the queries; every
    other usable vector is a candidate of each query. Components are turned
    into floor(scale * component). Returns query_id, rank from 1, vec_id and
    score; ties go to smaller ids, and a query with fewer than ``k`` candidates
    gets them all. Vectors of different lengths are compared over the
    components they share; scores beyond a long are held to its range. Tables
    without queries or vectors give no rows.

    The work is one block of at most about ``block_rows`` vectors against one
    of ``block_queries`` queries at a time, so memory does not grow with the
    table.
    """
    usable = usable_vectors(vectors, id_column, vector_column).select(
        "vec_id", quantise(F.col("vector"), scale).alias("vector"))
    sizes = usable.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    row_blocks, query_blocks = blocks_of(sizes["rows"], block_rows), blocks_of(sizes["queries"], block_queries)
    spread = F.xxhash64("vec_id")
    queries = (usable.where(is_query)
               .withColumn("query_block", F.pmod(spread, F.lit(query_blocks)))
               .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)).cast("array<long>"))))
    candidates = (usable.withColumn("row_block", F.pmod(spread, F.lit(row_blocks)))
                  .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))))
    found = (queries.groupBy("row_block", "query_block")
             .cogroup(candidates.groupBy("row_block", "query_block"))
             .applyInPandas(lambda key, q, c: search_block(key, q, c, k),
                            "query_id long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
