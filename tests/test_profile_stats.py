"""Profiling and statistics: golden values and hand-checked edge cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsight.operators import profile, stats


def _ratings(spark):
    counts = {1: 965, 2: 616, 3: 1206, 4: 5648, 5: 19897}
    rows = [(r,) for r, c in counts.items() for _ in range(c)]
    return spark.createDataFrame(rows, "reviews_rating int")


def test_rating_moments_golden(spark):
    long = stats.numeric_long(_ratings(spark), {"reviews_rating": "reviews_rating"})
    row = stats.numeric_summary(long).first()
    assert row["count"] == 28332
    assert round(row["mean"], 2) == 4.51
    assert round(row["skewness"], 2) == -2.35
    assert round(row["kurtosis"], 2) == 5.30
    assert row["mode"] == 5.0 and row["distinct"] == 5


def test_class_balance_golden(spark):
    df = _ratings(spark)
    row = profile.class_balance(df).first()
    assert (row["negative_count"], row["neutral_count"], row["positive_count"]) == (1581, 1206, 25545)
    assert round(row["ratio"], 2) == 21.18
    assert row["band"] == "severe" and row["majority"] == "positive" and row["minority"] == "neutral"


def test_cramers_v_golden(spark):
    # Brand x manufacturer counts: rows are brands, columns manufacturers.
    table = [[16130, 18, 5, 0], [0, 0, 0, 10], [0, 0, 0, 12169]]
    rows = [(f"b{i}", f"m{j}", "u") for i, r in enumerate(table) for j, c in enumerate(r) for _ in range(c)]
    df = spark.createDataFrame(rows, "brand string, manufacturer string, reviews_username string")
    got = {(r["column_a"], r["column_b"]): r for r in profile.cramers_v(df, ["brand", "manufacturer"]).collect()}
    assert round(got[("brand", "manufacturer")]["v"], 4) == 0.7071


def test_cramers_v_two_by_two_uses_yates(spark):
    rows = [("x", "p")] * 10 + [("x", "q")] * 5 + [("y", "p")] * 3 + [("y", "q")] * 12
    df = spark.createDataFrame(rows, "a string, b string")
    v = profile.cramers_v(df, ["a", "b"]).first()["v"]
    obs = np.array([[10, 5], [3, 12]], dtype=float)
    n = obs.sum()
    exp = np.outer(obs.sum(1), obs.sum(0)) / n
    diff = np.abs(obs - exp)
    chi2 = (((diff - np.minimum(0.5, diff)) ** 2) / exp).sum()
    phi2 = max(0.0, chi2 / n - 1 / (n - 1))
    rc = 2 - 1 / (n - 1)
    assert v == pytest.approx(math.sqrt(phi2 / (rc - 1)))


def test_match_rate_ignores_case_and_edge_spaces(spark):
    # Made-up brand spellings, including a no-break space.
    rows = [("Acme", " acme "), ("Acme", "Acme Inc"), (None, "acme"), ("Bolt", "BOLT")]
    row = profile.match_rate(spark.createDataFrame(rows, "brand string, manufacturer string")).first()
    assert (row["rows"], row["matches"], row["differing"]) == (4, 2, 2)


def test_column_profile_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "a"), (None, None)], "k bigint, s string")
    got = {r["column"]: r for r in profile.column_profile(df).collect()}
    assert got["k"]["distinct"] == 3 and got["k"]["nulls"] == 1 and got["k"]["data_type"] == "bigint"
    assert got["s"]["distinct"] == 2 and got["s"]["null_pct"] == 50.0
    assert got["s"]["table_rows"] == 4 and got["s"]["table_columns"] == 2


def test_duplicate_summary(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, None), (4, None)], "k int, reviews_text string")
    got = {r["subset"]: r for r in profile.duplicate_summary(df).collect()}
    assert got["all_columns"]["duplicates"] == 1
    assert got["reviews_text"]["duplicates"] == 3


def test_box_stats_and_histogram_edges(spark):
    xs = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("positive", x) for x in xs], "sentiment string, x double")
    box = stats.box_stats(df).first()
    q1, q3 = np.quantile(xs, [0.25, 0.75])
    assert (box["q1"], box["q3"]) == (q1, q3)
    assert box["upper_whisker"] == 4.0 and box["outliers"] == 1
    hist = stats.histogram(df, bins=30).orderBy("bin").collect()
    assert len(hist) == 30 and hist[-1]["count"] == 1 and sum(r["count"] for r in hist) == 5


def test_pearson_handles_constant_and_pairwise_nulls(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.5, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r for r in stats.pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")]["pairs"] == 3
    assert got[("a", "b")]["r"] == pytest.approx(np.corrcoef([1, 2, 4], [2, 4, 8.5])[0, 1])
    assert got[("a", "c")]["r"] is None and got[("c", "c")]["r"] is None
    assert got[("a", "a")]["r"] == 1.0


def test_spearman_uses_mid_ranks(spark):
    rows = [(1.0, 10.0), (2.0, 10.0), (3.0, 30.0), (4.0, 20.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r["column_a"], r["column_b"]): r for r in stats.spearman_matrix(df, ["a", "b"]).collect()}
    ra, rb = [1, 2, 3, 4], [1.5, 1.5, 4, 3]
    assert got[("a", "b")]["rho"] == pytest.approx(np.corrcoef(ra, rb)[0, 1])
    assert got[("b", "a")]["pairs"] == 4


def test_vif_without_constant(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    got = {r["feature"]: r["vif"] for r in stats.vif(df, ["a", "b", "c"]).collect()}
    g = x.T @ x
    inv = np.linalg.inv(g)
    for i, f in enumerate("abc"):
        assert got[f] == pytest.approx(g[i, i] * inv[i, i])


def test_value_counts_orders_nulls_last(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("b",), (None,), ("a",)], "brand string")
    rows = profile.value_counts(df, ["brand"]).orderBy("rank").collect()
    assert [r["value"] for r in rows] == ["a", "b", None]
    assert rows[0]["pct"] == pytest.approx(100 / 3)


def test_crosstab_keeps_zero_cells(spark):
    df = spark.createDataFrame([("X", 5), ("X", 4), ("Y", 1)], "primary_categories string, reviews_rating int")
    got = {(r["primary_categories"], r["sentiment"]): r["count"] for r in profile.crosstab(df).collect()}
    assert got[("X", "positive")] == 2 and got[("X", "neutral")] == 0 and got[("Y", "negative")] == 1
    assert len(got) == 6


def test_zscore_summary_population_sd(spark):
    xs = [0.0] * 20 + [100.0]
    long = spark.createDataFrame([("v", x) for x in xs], "column string, x double")
    row = stats.zscore_outlier_summary(long).first()
    assert row["sd"] == pytest.approx(np.std(xs))
    assert row["outliers"] == 1 and row["outlier_min"] == 100.0


def test_column_kinds_rules(spark):
    import datetime as dt
    long_text = "x" * 40
    df = spark.createDataFrame(
        [(True, dt.date(2020, 1, 1), "2020-01-01", 1, long_text, "a"),
         (None, None, None, 2, long_text, "b"),
         (False, dt.date(2020, 1, 2), "2020-01-02", 2, None, "a")],
        "flag boolean, d date, updated_time string, n int, body string, cat string")
    got = {r["column"]: r for r in profile.column_kinds(df).collect()}
    assert [got[c]["kind"] for c in ("flag", "d", "updated_time", "n", "body", "cat")] == \
        ["boolean", "date", "date", "numeric", "text", "categorical"]
    assert got["flag"]["distinct_with_null"] == 3 and got["flag"]["distinct_non_null"] == 2
    assert got["n"]["distinct_with_null"] == 2


def test_null_map_blocks_by_review_year(spark):
    rows = [(1, "2018-05-01T00:00:00.000Z", None), (2, "2018-06-01T00:00:00.000Z", "t"),
            (3, "bad", "t"), (4, None, "")]
    df = spark.createDataFrame(rows, "review_id bigint, reviews_date string, reviews_text string")
    got = {(r["block"], r["column"]): r for r in profile.null_map(df).collect()}
    assert got[("2018", "reviews_text")]["null_share"] == 0.5 and got[("2018", "reviews_text")]["rows"] == 2
    assert got[("unknown", "reviews_text")]["null_share"] == 0.0
    assert got[("unknown", "reviews_date")]["null_share"] == 0.5
