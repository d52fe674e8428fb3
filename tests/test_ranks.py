"""Running totals, exact quantiles and row numbers against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsight.operators.ranks import exact_quantiles, row_numbers, value_counts_cdf


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", None):
        n = {"a": 500, "b": 3, None: 40}[g]
        for v in rng.integers(0, 30, size=n):
            rows.append((g, float(v)))
    rows += [("a", None), ("b", None)]
    return spark.createDataFrame(rows, "g string, x double")


def test_exact_quantiles_match_numpy(values):
    qs = {"q0": 0.0, "q10": 0.1, "q25": 0.25, "q50": 0.5, "q95": 0.95, "q100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(values, ["g"], "x", qs).collect()}
    data = values.collect()
    for g in ("a", "b", None):
        xs = np.array([r["x"] for r in data if r["g"] == g and r["x"] is not None])
        assert got[g]["n"] == len(xs)
        for name, q in qs.items():
            assert got[g][name] == pytest.approx(np.quantile(xs, q), abs=1e-12)


def test_running_totals_are_inclusive(values):
    cdf = value_counts_cdf(values, ["g"], "x", buckets=3).where(F.col("g") == "a").orderBy("x").collect()
    running = 0
    for r in cdf:
        running += r["n"]
        assert r["cum_n"] == running
        assert r["total_n"] == 500


def test_row_numbers_are_a_permutation_per_group(values):
    numbered = row_numbers(values.withColumn("id", F.monotonically_increasing_id()), ["g"],
                           [F.xxhash64("id"), "id"], buckets=5).collect()
    by_group = {}
    for r in numbered:
        by_group.setdefault(r["g"], []).append(r["row_number"])
    for g, nums in by_group.items():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_running_totals_do_not_depend_on_the_buckets(values):
    def totals(buckets):
        return {(r["g"], r["x"]): (r["cum_n"], r["total_n"]) for r in value_counts_cdf(values, ["g"], "x", buckets=buckets).collect()}
    assert totals(2) == totals(7) == totals(128)


def test_many_distinct_values_spread_over_buckets(spark):
    rows = spark.range(20_000).select((F.col("id") * F.col("id")).cast("double").alias("x"))
    got = exact_quantiles(rows, [], "x", {"median": 0.5, "p99": 0.99}).first()
    squares = np.arange(20_000, dtype=float) ** 2
    assert got["n"] == 20_000
    assert got["median"] == pytest.approx(np.quantile(squares, 0.5))
    assert got["p99"] == pytest.approx(np.quantile(squares, 0.99))
