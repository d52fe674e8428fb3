"""Sparse features, components and jointly fitted regressions against Spark's own estimators and NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from revsight.models.components import covariance, leading_components


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: some dense numbers, an indicator block, a label that depends on both, and a fold."""
    rng = np.random.default_rng(3)
    out = []
    for i in range(600):
        x = [rng.normal(), rng.normal(0, 3), rng.gamma(1, 2)]
        group = int(rng.integers(0, 5))
        label = int(x[0] - x[1] / 3 + (group == 2) + rng.normal() > 0.4)
        slots = {0: x[0], 1: x[1], 2: x[2], 3 + group: 1.0}
        vector = Vectors.sparse(8, slots) if i % 3 else Vectors.dense([slots.get(j, 0.0) for j in range(8)])
        out.append((vector, label, i % 4 + 1))
    return spark.createDataFrame(out, ["v", "label", "fold"]).repartition(3).cache()


def test_covariance_and_components_match_numpy(rows):
    x = np.array([r["v"].toArray() for r in rows.select("v").collect()])
    matrix = covariance(rows, "v", 8)
    expected = np.cov(x, rowvar=False, bias=True)
    assert matrix.times(np.eye(8)) == pytest.approx(expected, abs=1e-9)
    assert matrix.of(np.array([1, 4])).times(np.eye(2)) == pytest.approx(expected[np.ix_([1, 4], [1, 4])], abs=1e-9)
    weights, shares = leading_components(matrix, 0.9)
    values, vectors = np.linalg.eigh(expected)
    assert shares == pytest.approx(values[::-1][:len(shares)] / values.sum())
    assert shares.sum() >= 0.9 > shares[:-1].sum()
    assert np.abs(weights.T @ vectors[:, ::-1][:, :len(shares)]) == pytest.approx(np.eye(len(shares)), abs=1e-6)
