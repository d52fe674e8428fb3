"""Tables whose columns differ from the declared ones."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revsight.plans import drift, profiling, reviews


@pytest.fixture(scope="module")
def changed(spark, sf0001):
    """The review tables with a column removed from the batch, one added and one retyped."""
    root = tempfile.mkdtemp(prefix="revsight-columns-")
    export = spark.read.parquet(os.path.join(sf0001, "product_reviews.parquet"))
    batch = spark.read.parquet(os.path.join(sf0001, "new_reviews.parquet"))
    export.selectExpr("*", "1 as added_column").write.parquet(root + "/product_reviews.parquet")
    (batch.drop("brand").selectExpr("*", "'x' as new_column")
     .withColumn("reviews_rating", batch["reviews_rating"].cast("string")).write.parquet(root + "/new_reviews.parquet"))
    return root


def test_schema_drift_reports_each_change(spark, changed):
    found = {r["column"]: r["change"] for r in drift.schema_drift_job(spark, changed).collect()}
    assert (found["brand"], found["new_column"], found["reviews_rating"]) == ("missing", "added", "retyped")


def test_profile_lists_a_new_column(spark, changed):
    assert "added_column" in {r[0] for r in profiling.column_profile_job(spark, changed).collect()}


def test_drift_and_cleaning_refuse_a_missing_column(spark, changed, sf0001):
    with pytest.raises(ValueError, match="brand"):
        drift.drift_report_job(spark, changed, columns=["brand", "manufacturer"])
    export = spark.read.parquet(os.path.join(sf0001, "product_reviews.parquet"))
    root = tempfile.mkdtemp(prefix="revsight-columns-")
    export.drop("brand").write.parquet(root + "/product_reviews.parquet")
    with pytest.raises(ValueError, match="brand: missing"):
        reviews.ingest_reviews_job(spark, root)


def test_a_column_without_values_keeps_its_row(spark, sf0001):
    root = tempfile.mkdtemp(prefix="revsight-columns-")
    for name in ("product_reviews", "new_reviews"):
        table = spark.read.parquet(os.path.join(sf0001, name + ".parquet"))
        table.withColumn("reviews_num_helpful", F.lit(None).cast("double")).write.parquet(f"{root}/{name}.parquet")

    def votes(job):
        return job(spark, root).where("column = 'reviews_num_helpful'").first().asDict()

    summary = votes(profiling.numeric_summary_job)
    assert (summary["count"], summary["distinct"], summary["mean"], summary["mode"]) == (0, 0, None, None)
    assert votes(profiling.distribution_shape_job)["skew_band"] is None
    for job in (profiling.iqr_outlier_summary_job, profiling.zscore_outlier_summary_job):
        assert (votes(job)["outliers"], votes(job)["outlier_min"]) == (0, None)
    assert votes(drift.numeric_psi_job)["psi"] == 0
    ks = votes(drift.ks_test_job)
    assert (ks["n_reference"], ks["n_current"], ks["ks_statistic"], ks["p_value"]) == (0, 0, 0, 1)


def test_sketched_profile_is_close_to_the_exact_one(spark, sf0001):
    exact = {r["column"]: r for r in profiling.column_profile_job(spark, sf0001).collect()}
    rows = profiling.approx_column_profile_job(spark, sf0001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        full = exact[r["column"]]
        assert (r["data_type"], r["non_null"], r["nulls"]) == (full["data_type"], full["non_null"], full["nulls"])
        filled = full["distinct"] - (full["nulls"] > 0)  # the exact profile counts null as a value
        assert r["approx_distinct"] == pytest.approx(filled, rel=0.05)
