"""Jobs over the review export: cleaning, feature tables and text reports.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs that publish a table write it under the shared
work folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.operators import features, reviews
from revsight.plans.common import clean_review_table, modelling_rows, raw_reviews_per_id
from revsight.session import work_path
from revsight.sources.schemas import PRODUCT_REVIEWS
from revsight.sources.tables import read_csv, write_csv, write_parquet


def ingest_reviews_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Clean the raw export (explicit schema, one row per review) and write it."""
    clean = clean_review_table(spark, root)
    return write_parquet(clean, output or work_path(spark, "clean_reviews"))


def product_features_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Product feature table, written as Parquet and as CSV with a header row."""
    table = features.product_features(clean_review_table(spark, root))
    path = output or work_path(spark, "product_features")
    written = write_parquet(table, path + "/parquet")
    write_csv(written, path + "/csv")
    return written


def import_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """The review export from CSV: whole texts, true nulls and the declared types."""
    return read_csv(spark, path, PRODUCT_REVIEWS, multi_line=True)


def monthly_risk_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Product-month panel with lags, changes, rolling means and the risk label."""
    return features.monthly_risk_panel(clean_review_table(spark, root))


def next_month_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether a sales drop threatens each product in its next month, and which signals say so."""
    return features.next_month_risk(features.monthly_risk_panel(clean_review_table(spark, root)))


def modelling_table_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Modelling table (panel + product features + label), written as Parquet."""
    return write_parquet(modelling_rows(spark, root), output or work_path(spark, "modelling_table"))


def product_feature_history_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """What was known of each product when each of its months began, written as Parquet."""
    dated = features.product_month_partials(clean_review_table(spark, root).where(F.col("reviews_date").isNotNull()))
    return write_parquet(features.product_feature_history(dated), output or work_path(spark, "product_feature_history"))


def yearly_class_totals_job(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_review_table(spark, root)
    return features.yearly_class_totals(features.monthly_risk_panel(clean), clean)


def text_length_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.text_length(clean_review_table(spark, root))


def sentiment_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each review from its rating as exported."""
    return reviews.sentiment_labels(raw_reviews_per_id(spark, root))


def length_segment_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.length_segments(clean_review_table(spark, root))


def vote_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.vote_segments(clean_review_table(spark, root))


def clean_review_text_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.cleaned_texts(clean_review_table(spark, root))


def top_words_by_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.top_words_by_sentiment(clean_review_table(spark, root))


def complaint_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """What each product's negative reviews complain about."""
    return reviews.complaint_terms(clean_review_table(spark, root))


def sentiment_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.sentiment_over_time(clean_review_table(spark, root))


def dedupe_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.dedupe_reviews(clean_review_table(spark, root))


def brand_normalisation_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.brand_normalisation(clean_review_table(spark, root))


def top_category_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews.top_category_rows(clean_review_table(spark, root))
