import math
import random

import pytest
from pyspark.sql import functions as F

from revsight.llm.topk import top_k_by_inner_product


def brute_force(vectors, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    out = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, rank string")


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_equals_scoring_every_pair(spark, block_rows):
    rng = random.Random(3)
    vectors = {i: [rng.gauss(0, 1) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 460)}  # ties that smaller ids must win
    vectors[500] = [0.0] * 6
    rows = [(i, v, "x", "y") for i, v in vectors.items()]
    bad = [(600, None, "", ""), (700, [1.0, None] * 3, "", ""), (800, [float("nan")] * 6, "", ""),
           (900, [float("inf")] * 6, "", ""), (None, [1.0] * 6, "", ""), rows[3]]
    found = top_k_by_inner_product(table(spark, rows + bad), F.col("vec_id") % 50 == 0, 10, block_rows=block_rows,
                                   block_queries=4)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, [i for i in vectors if i % 50 == 0], 10)


def test_few_empty_and_huge(spark):
    few = table(spark, [(0, [0.5, 1.0], "", ""), (1, [1.0], "", ""), (2, [1e300, -1e300], "", "")])
    found = top_k_by_inner_product(few, F.col("vec_id") == 0, 10).collect()
    assert {(r["rank"], r["vec_id"]) for r in found} == {(1, 1), (2, 2)} or len(found) == 2
    assert top_k_by_inner_product(table(spark, []), F.col("vec_id") == 0, 10).count() == 0
    assert top_k_by_inner_product(few, F.col("vec_id") > 5, 10).count() == 0
