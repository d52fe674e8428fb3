"""Monthly product aggregates maintained from arriving review batches.

The batch files are read as a stream with a declared schema. Each review id
is counted once, however often its line arrives (the de-duplication state
lives in the checkpoint), and late reviews count in their own month: there
is no watermark, so nothing is dropped for lateness. Running aggregates per
(product, month) are kept in streaming state; each micro-batch upserts the
months it changed into a versioned Parquet table:

    <table>/version=<batch id>/...

Version b is version b-1 with the changed months replaced, so a micro-batch
that is re-run after a failure rewrites the same version, and a restarted
query resumes from its checkpoint without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revsight.functions.reviews import (is_negative, is_positive, not_recommended, parse_review_date,
                                        valid_rating, year_month)
from revsight.sources.schemas import NEW_REVIEWS
from revsight.sources.tables import read_review_stream

PANEL_COLUMNS = ["name", "year_month", "monthly_reviews", "monthly_avg_rating", "monthly_negative_reviews",
                 "monthly_positive_reviews", "monthly_not_recommended", "monthly_negative_rate"]
VERSION = "version"


def monthly_aggregates(reviews: DataFrame) -> DataFrame:
    """Running monthly sums of de-duplicated reviews (works on a stream)."""
    deduped = reviews.dropDuplicates(["review_id"])
    rating = valid_rating("reviews_rating")
    rows = deduped.select("name", year_month(parse_review_date("reviews_date")).alias("year_month"),
                          rating.alias("rating"), "reviews_do_recommend")
    rows = rows.where(F.col("name").isNotNull() & F.col("year_month").isNotNull())
    return rows.groupBy("name", "year_month").agg(
        F.count("rating").alias("monthly_reviews"), F.sum("rating").alias("_rating_sum"),
        F.count_if(is_negative("rating")).alias("monthly_negative_reviews"),
        F.count_if(is_positive("rating")).alias("monthly_positive_reviews"),
        F.count_if(not_recommended()).alias("monthly_not_recommended"))


def finish(aggregates: DataFrame) -> DataFrame:
    n = F.col("monthly_reviews")
    return aggregates.select(
        "name", "year_month", n.cast("bigint").alias("monthly_reviews"),
        F.when(n > 0, F.col("_rating_sum") / n).alias("monthly_avg_rating"),
        F.col("monthly_negative_reviews").cast("bigint"), F.col("monthly_positive_reviews").cast("bigint"),
        F.col("monthly_not_recommended").cast("bigint"),
        F.when(n > 0, F.col("monthly_negative_reviews") / n).alias("monthly_negative_rate"))


def latest_panel(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest version of the panel table (optionally older than ``before``)."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col(VERSION) < before)
    newest = versions.agg(F.max(VERSION)).first()[0]
    if newest is None:
        return None
    return versions.where(F.col(VERSION) == newest).drop(VERSION)


def _upsert(table: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        updates = finish(changed)
        previous = latest_panel(spark, table, before=batch_id)
        merged = updates if previous is None else previous.join(
            updates.select("name", "year_month"), on=["name", "year_month"], how="left_anti"
        ).select(*PANEL_COLUMNS).unionByName(updates.select(*PANEL_COLUMNS))
        merged.write.mode("overwrite").parquet(f"{table}/{VERSION}={batch_id}")
    return apply


def run_monthly_panel_stream(spark: SparkSession, source: str, checkpoint: str, table: str,
                             files_per_batch: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Process every batch file available under ``source`` and return the panel.

    ``source`` is a folder (or glob) of Parquet batch files. The query stops
    once it has caught up; calling it again later picks up only new files. A
    micro-batch takes ``files_per_batch`` files or, without it, files by size.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # De-duplication state grows with distinct review ids: keep it in RocksDB,
    # which spills to local disk and checkpoints incrementally.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = read_review_stream(spark, source, files_per_batch)
    query = (monthly_aggregates(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_upsert(table))
             .trigger(availableNow=True)
             .start())
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        query.stop()
    panel = latest_panel(spark, table)
    if panel is None:
        return spark.createDataFrame([], finish(monthly_aggregates(spark.createDataFrame([], NEW_REVIEWS))).schema)
    return panel
