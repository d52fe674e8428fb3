"""Jobs that maintain the clean review table and the monthly panel from the
newer review batch, and class re-sampling of the review target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.operators.features import product_month_partials
from revsight.operators.risk_changes import batch_risk_changes
from revsight.operators.sampling import over_sample, under_sample
from revsight.plans.common import clean_review_table, raw_table
from revsight.session import work_path
from revsight.sources.quality_gate import gate_batch
from revsight.sources.tables import require_columns, write_parquet
from revsight.sources.upsert import merge_review_batch
from revsight.streaming.alerts import run_negative_review_alerts
from revsight.streaming.monthly_panel import run_monthly_panel_stream


def review_batch_upsert_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the cleaned batch into the clean review table and write the result."""
    store = clean_review_table(spark, root, "product_reviews")
    batch = clean_review_table(spark, root, "new_reviews")
    return write_parquet(merge_review_batch(store, batch), table or work_path(spark, "clean_reviews_merged"))


def batch_quality_gate_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Let the usable reviews of the batch pass and put the others in quarantine with their reasons."""
    base = output or work_path(spark, "quality_gate")
    batch = require_columns(raw_table(spark, root, "new_reviews"), "new_reviews")
    return gate_batch(batch, base + "/accepted", base + "/quarantine")


def stream_monthly_panel_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the monthly panel stream over the batch until it has caught up."""
    base = state or work_path(spark, "monthly_panel_stream")
    # The stream source takes a folder or a glob; the glob also picks up later
    # batch files written beside the first one.
    source = f"{root.rstrip('/')}/new_reviews*.parquet"
    return run_monthly_panel_stream(spark, source, base + "/checkpoint", base + "/panel")


def batch_risk_impact_job(spark: SparkSession, root: str, months: str | None = None) -> DataFrame:
    """Product-months whose reviews, mean rating or risk label change when the batch is merged.

    ``months`` is the stored table of the store's product-month aggregates; it is written first when not given.
    """
    store = clean_review_table(spark, root, "product_reviews")
    batch = clean_review_table(spark, root, "new_reviews")
    partials = (spark.read.parquet(months) if months
                else write_parquet(product_month_partials(store), work_path(spark, "product_months")))
    return batch_risk_changes(partials, store, batch, merge_review_batch(store, batch))


def negative_review_alerts_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Alerts for the negative reviews of all batch files, read as a stream; ``state`` continues an earlier run."""
    base = state or work_path(spark, "negative_review_alerts")
    store = clean_review_table(spark, root, "product_reviews")
    return run_negative_review_alerts(spark, f"{root.rstrip('/')}/new_reviews*.parquet", store, base + "/checkpoint",
                                      base + "/alerts")


def class_resampling_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Positive vs not-positive reviews balanced by over- and by under-sampling."""
    clean = clean_review_table(spark, root).where(F.col("reviews_rating").isNotNull())
    rows = clean.select("review_id", F.when(F.col("reviews_rating") >= 4, "positive")
                        .otherwise("not_positive").alias("target"))
    over = over_sample(rows, "target", "review_id", seed).withColumn("method", F.lit("over"))
    under = under_sample(rows, "target", "review_id", seed).withColumn("method", F.lit("under"))
    return over.unionByName(under).select("method", "review_id", "target")
