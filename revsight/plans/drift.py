"""Drift jobs: the review export (reference) against the newer batch (current),
and each risk model's reference scoring snapshot against its current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.operators import drift
from revsight.operators.drift_history import PERIOD, column_profile, drift_by_period, with_drift_start
from revsight.operators.stats import every_column
from revsight.plans.common import raw_table
from revsight.session import materialize, work_path
from revsight.sources.tables import path_exists, write_parquet

TEXT_COLUMNS = ("reviews_text",)
DISTRIBUTION_COLUMNS = ("brand", "manufacturer", "primary_categories", "reviews_do_recommend", "reviews_rating")
NEW_CATEGORY_COLUMNS = ("name", "brand", "manufacturer", "primary_categories", "reviews_username")


def review_sides(spark: SparkSession, root: str, text_features: bool = True) -> tuple[DataFrame, DataFrame]:
    """Export and batch rows as given (repeated lines included)."""
    ref = raw_table(spark, root, "product_reviews")
    cur = raw_table(spark, root, "new_reviews")
    if text_features:
        ref = drift.add_text_monitor_features(ref, TEXT_COLUMNS)
        cur = drift.add_text_monitor_features(cur, TEXT_COLUMNS)
    return ref, cur


def drift_report_job(spark: SparkSession, root: str, columns=None, output: str | None = None) -> DataFrame:
    """Column-by-column drift report; the report and its summary are written
    under the work folder and the written report is returned."""
    ref, cur = review_sides(spark, root)
    report = drift.drift_report(ref, cur, columns)
    path = output or work_path(spark, "drift_report")
    written = write_parquet(report, path + "/report")
    summary = drift.drift_summary(written, *drift.side_sizes(ref, cur))
    summary.write.mode("overwrite").json(path + "/summary")
    return written


def drift_summary_job(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = review_sides(spark, root)
    return drift.drift_summary(drift.drift_report(ref, cur), *drift.side_sizes(ref, cur))


def _numeric_cdf(spark, root):
    """The columns that are numeric on both sides, and their running value counts."""
    ref, cur = review_sides(spark, root)
    numeric, _ = drift.monitored_columns(ref, cur)
    return numeric, drift.numeric_cdf(drift.numeric_values(drift.tag_sides(ref, cur, numeric), numeric))


def numeric_psi_job(spark: SparkSession, root: str) -> DataFrame:
    columns, cdf = _numeric_cdf(spark, root)
    return every_column(drift.numeric_psi(cdf), columns, {"bins": 0, "psi": 0.0})


def ks_test_job(spark: SparkSession, root: str) -> DataFrame:
    columns, cdf = _numeric_cdf(spark, root)
    return every_column(drift.ks_test(cdf), columns,
                        {"n_reference": 0, "n_current": 0, "ks_statistic": 0.0, "p_value": 1.0})


def _category_shares(spark, root, columns=None):
    ref, cur = review_sides(spark, root, text_features=False)
    if columns is None:
        _, columns = drift.monitored_columns(ref, cur)
    tagged = drift.tag_sides(ref, cur, list(columns))
    return drift.category_shares(drift.category_counts(tagged, list(columns)))


def categorical_psi_job(spark: SparkSession, root: str) -> DataFrame:
    return drift.categorical_drift(_category_shares(spark, root)).select("column", "categories", "psi")


def total_variation_job(spark: SparkSession, root: str) -> DataFrame:
    return drift.categorical_drift(_category_shares(spark, root)).select("column", "tvd")


def category_distributions_job(spark: SparkSession, root: str) -> DataFrame:
    shares = _category_shares(spark, root, DISTRIBUTION_COLUMNS)
    return shares.select("column", "value", F.col("reference_count").cast("bigint"),
                         F.col("current_count").cast("bigint"), "reference_share", "current_share")


def new_categories_job(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = review_sides(spark, root, text_features=False)
    counts = drift.category_counts(drift.tag_sides(ref, cur, list(NEW_CATEGORY_COLUMNS)),
                                   list(NEW_CATEGORY_COLUMNS))
    return counts.where((F.col("reference_count") == 0) & (F.col("current_count") > 0)).select(
        "column", "value", F.col("current_count").cast("bigint"))


def schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, missing or retyped between the export and the batch."""
    ref, cur = review_sides(spark, root, text_features=False)
    return spark.createDataFrame(drift.schema_drift(ref, cur),
                                 "column string, change string, reference_type string, current_type string")


HISTORY_NUMERIC = ("reviews_rating", "reviews_num_helpful", "reviews_text_char_count", "reviews_text_word_count")
HISTORY_CATEGORICAL = ("name", "brand", "primary_categories", "reviews_do_recommend")


def drift_history_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Drift of each month of arriving reviews against the export's stored profile, and since when it lasts.

    ``folder`` keeps the profile and the history from call to call: the export is
    read only when there is no profile yet, and months in the history stay as they are.
    """
    folder = folder or work_path(spark, "drift_history")
    if not path_exists(spark, f"{folder}/profile"):
        export = drift.add_text_monitor_features(raw_table(spark, root, "product_reviews"), TEXT_COLUMNS)
        write_parquet(column_profile(export, HISTORY_NUMERIC, HISTORY_CATEGORICAL), f"{folder}/profile")
    arrived = drift.add_text_monitor_features(raw_table(spark, root, "new_reviews"), TEXT_COLUMNS) \
        .withColumn(PERIOD, F.date_format("ingested_at", "yyyy-MM"))
    if path_exists(spark, f"{folder}/history"):
        arrived = arrived.join(spark.read.parquet(f"{folder}/history").select(PERIOD).distinct(), PERIOD, "left_anti")
    current = column_profile(arrived, HISTORY_NUMERIC, HISTORY_CATEGORICAL, [PERIOD])
    found = drift_by_period(spark.read.parquet(f"{folder}/profile"), materialize(current), HISTORY_NUMERIC, HISTORY_CATEGORICAL)
    history = write_parquet(found, f"{folder}/history", mode="append")
    return with_drift_start(history)


def prediction_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each risk model's probability (numeric) and predicted label
    (categorical) from its reference scoring snapshot to its current one."""
    scores = raw_table(spark, root, "risk_scores")
    ref = scores.where(F.col("snapshot") == "reference").select("model_name", "risk_probability", "predicted_risk")
    cur = scores.where(F.col("snapshot") == "current").select("model_name", "risk_probability", "predicted_risk")
    report = drift.drift_report(ref, cur, ["risk_probability", "predicted_risk"], keys=["model_name"],
                                force_categorical=["predicted_risk"])
    return report.select("model_name", "column", "reference_missing_rate", "current_missing_rate",
                         F.col("primary_value").alias("psi"), "secondary_value", "drift_detected")
