"""No task may get a share of the work that grows with one column or with how far texts unpack."""

import pytest
from pyspark.sql import functions as F

from revsight.operators import drift, reviews


@pytest.fixture
def no_small_joins(spark):
    """Joins as on large tables, where Spark broadcasts nothing of its own accord."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def tasks_with_rows(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_values_of_one_column_are_not_brought_together(spark, no_small_joins):
    counts = spark.range(0, 400, 1, 4).select(F.lit("text").alias("column"), F.col("id").cast("string").alias("value"),
                                              F.lit(1).alias("reference_count"), F.lit(3).alias("current_count"))
    shares = drift.category_shares(counts)
    assert tasks_with_rows(shares) == 4
    assert shares.where("reference_share = 1 / 400D and current_share = 1 / 400D").count() == 400


def test_reviews_stay_dealt_out_while_their_terms_are_counted(spark):
    clean = spark.range(200).select(F.col("id").alias("review_id"), F.lit("one product").alias("name"),
                                    F.lit(1).alias("reviews_rating"), F.lit("screen broke").alias("reviews_text"))
    terms = reviews.terms_by_product(clean.repartition("review_id"))
    assert tasks_with_rows(terms) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r["term"], r["count"]) for r in terms.groupBy("term").count().collect()} == {
        ("", 200), ("screen", 200), ("broke", 200), ("screen broke", 200)}
