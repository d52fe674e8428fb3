"""Drift statistics: golden values, brute-force checks and laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsight.operators import drift


def _sides(spark, ref, cur, dtype="double"):
    r = spark.createDataFrame([(v,) for v in ref], f"x {dtype}")
    c = spark.createDataFrame([(v,) for v in cur], f"x {dtype}")
    return r, c


def test_categorical_psi_and_tvd_golden(spark):
    ref, cur = _sides(spark, ["a", "b"], ["a", "b", "b", "b"], "string")
    tagged = drift.tag_sides(ref, cur, ["x"])
    shares = drift.category_shares(drift.category_counts(tagged, ["x"]))
    row = drift.categorical_drift(shares).first()
    assert row["psi"] == pytest.approx(0.27465, abs=1e-5)
    assert row["tvd"] == pytest.approx(0.25)
    assert row["categories"] == 2


def test_ks_golden(spark):
    ref, cur = _sides(spark, [1.0, 2.0, 3.0, 4.0], [3.0, 4.0, 5.0, 6.0])
    cdf = drift.numeric_cdf(drift.numeric_values(drift.tag_sides(ref, cur, ["x"]), ["x"]))
    row = drift.ks_test(cdf).first()
    assert row["ks_statistic"] == pytest.approx(0.5)
    assert row["p_value"] == pytest.approx(0.54546, abs=1e-5)


def _numpy_psi(ref, cur, eps=1e-6, bins=10):
    ref, cur = np.asarray(ref, float), np.asarray(cur, float)
    edges = np.unique(np.quantile(ref, np.linspace(0, 1, 11)))
    if len(edges) <= 2:
        lo, hi = min(ref.min(), cur.min()), max(ref.max(), cur.max())
        if math.isclose(lo, hi):
            return 0.0
        edges = np.linspace(lo, hi, bins + 1)
    inner = edges[1:-1]
    r = np.bincount(np.searchsorted(inner, ref, side="right"), minlength=len(edges) - 1) + eps
    c = np.bincount(np.searchsorted(inner, cur, side="right"), minlength=len(edges) - 1) + eps
    r, c = r / r.sum(), c / c.sum()
    return float(np.sum((c - r) * np.log(c / r)))


@pytest.mark.parametrize("case", ["shifted", "few_values", "constant", "edge_values"])
def test_numeric_psi_matches_brute_force(spark, case):
    rng = np.random.default_rng(3)
    if case == "shifted":
        ref, cur = rng.normal(size=300), rng.normal(0.5, 1.2, size=200)
    elif case == "few_values":
        ref, cur = rng.integers(0, 2, size=100).astype(float), rng.integers(0, 3, size=80).astype(float)
    elif case == "constant":
        ref, cur = np.ones(20), np.ones(10)
    else:
        ref = np.repeat(np.arange(10.0), 10)
        cur = np.arange(10.0)
    r, c = _sides(spark, [float(v) for v in ref], [float(v) for v in cur])
    cdf = drift.numeric_cdf(drift.numeric_values(drift.tag_sides(r, c, ["x"]), ["x"]))
    got = drift.numeric_psi(cdf).first()["psi"]
    assert got == pytest.approx(_numpy_psi(ref, cur), abs=1e-9)


def test_table_against_itself_raises_no_alert(spark):
    rows = [(i, f"c{i % 3}", float(i % 7) if i % 5 else None, i % 2 == 0) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, cat string, num double, flag boolean")
    report = drift.drift_report(df, df).collect()
    assert len(report) == 4
    assert not any(r["drift_detected"] for r in report)
    kinds = {r["column"]: r["feature_type"] for r in report}
    assert kinds["flag"] == "categorical" and kinds["num"] == "numeric"


def test_shifted_table_alerts(spark):
    ref = spark.createDataFrame([(float(i % 10), "a") for i in range(500)], "num double, cat string")
    cur = spark.createDataFrame([(float(i % 10) + 5, "b" if i % 2 else None) for i in range(500)],
                                "num double, cat string")
    report = {r["column"]: r for r in drift.drift_report(ref, cur).collect()}
    assert report["num"]["drift_detected"] and report["cat"]["drift_detected"]
    assert report["cat"]["current_missing_rate"] == 0.5


def test_empty_side_and_missing_columns(spark):
    ref = spark.createDataFrame([(1.0, "a")], "num double, cat string")
    cur = spark.createDataFrame([], "num double, cat string")
    report = {r["column"]: r for r in drift.drift_report(ref, cur).collect()}
    assert report["num"]["primary_value"] == 0.0 and report["num"]["secondary_value"] == 1.0
    assert report["cat"]["primary_value"] == 0.0
    with pytest.raises(ValueError):
        drift.drift_report(ref, cur, ["nope"])
    with pytest.raises(ValueError):
        drift.drift_report(ref.select("num"), cur.select(F.col("cat").alias("other")))


def test_schema_drift(spark):
    ref = spark.createDataFrame([], "a int, b string, c double")
    cur = spark.createDataFrame([], "a bigint, b string, d boolean")
    got = {r[0]: r for r in drift.schema_drift(ref, cur)}
    assert got["a"][1] == "retyped" and got["b"][1] == "same"
    assert got["c"][1] == "missing" and got["d"][1] == "added" and got["d"][2] is None
