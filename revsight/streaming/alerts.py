"""Alerts for negative reviews as their lines arrive, each written once.

Every micro-batch writes its alerts to a part of the alert table that carries the
micro-batch's number:

    <table>/batch=<id>/...

A review raises an alert unless the store already knows it as negative or an
earlier part holds it. A micro-batch that is run again after a failure replaces
its own part, and a restarted query goes on from its checkpoint, so no alert is
lost or repeated. The alert table itself is the memory of the query: there is no
other state to keep.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions.reviews import is_negative
from revsight.session import materialize
from revsight.sources.ingest import clean_reviews
from revsight.sources.schemas import NEW_REVIEWS
from revsight.sources.tables import path_exists, read_review_stream

PART = "batch"
ALERT_COLUMNS = ["review_id", "name", "reviews_date", "reviews_rating", "reviews_title", "reviews_text", "ingested_at"]


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts with the number of the micro-batch that raised them; none before the first part is written."""
    types = {f.name: f.dataType.simpleString() for f in NEW_REVIEWS.fields} | {"reviews_date": "timestamp"}
    schema = ", ".join(f"{c} {types[c]}" for c in ALERT_COLUMNS)
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, {PART} long")
    return spark.read.schema(f"{schema}, {PART} long").parquet(table)


def _raise_alerts(known: DataFrame, table: str) -> Callable[[DataFrame, int], None]:
    def apply(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        earlier = read_alerts(spark, table).where(F.col(PART) < batch_id).select("review_id")
        # Copies of a line share its rating, so the others need not be compared.
        fresh = (clean_reviews(lines.where(is_negative())).join(known, "review_id", "left_anti")
                 .join(earlier, "review_id", "left_anti"))
        fresh.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{table}/{PART}={batch_id}")
    return apply


def run_negative_review_alerts(spark: SparkSession, source: str, store: DataFrame, checkpoint: str, table: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Process all batch files under ``source`` (a folder or glob) that are new since the last call.

    ``store`` holds clean reviews. One that it holds as negative raises no alert
    again; one that has turned negative since does. Returns the whole alert table.
    A micro-batch takes ``files_per_batch`` files or, without it, files by size.
    """
    # Written once, as every micro-batch reads them.
    known = materialize(store.where(is_negative()).select("review_id"))
    lines = read_review_stream(spark, source, files_per_batch)
    query = (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_raise_alerts(known, table))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_alerts(spark, table).select(*ALERT_COLUMNS)
