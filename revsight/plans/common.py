"""Shared inputs of the jobs: raw tables, clean reviews and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.operators.features import modelling_table
from revsight.session import prepare_session
from revsight.sources.ingest import clean_reviews, one_row_per_review
from revsight.sources.tables import read_table, require_columns

# Rows of the modelling table whose month is at most this one are training
# rows for the fitted-transform reports; later months are held out.
TRAINING_CUTOFF_MONTH = "2017-12"


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, name)


def raw_reviews_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The raw export with repeated lines collapsed, values as exported."""
    return one_row_per_review(raw_table(spark, root, "product_reviews"))


def clean_review_table(spark: SparkSession, root: str, name: str = "product_reviews") -> DataFrame:
    return clean_reviews(require_columns(raw_table(spark, root, name), name))


def modelling_rows(spark: SparkSession, root: str) -> DataFrame:
    return modelling_table(clean_review_table(spark, root))
