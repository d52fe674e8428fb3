"""The check that an arriving review passes before it enters the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.functions.reviews import parse_review_date, valid_rating
from revsight.functions.text import is_blank
from revsight.sources.ingest import clean_reviews, one_row_per_review
from revsight.sources.tables import path_exists


def rejection_reasons() -> Column:
    """The rules that a raw review breaks, in ascending order; empty for a usable one."""
    no_text = lambda c: F.col(c).isNull() | is_blank(c)
    rules = {
        "bad_date": parse_review_date("reviews_date").isNull(),
        "bad_rating": valid_rating("reviews_rating").isNull(),
        "no_product": no_text("name"),
        "no_text": no_text("reviews_text"),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def append_arrivals(rows: DataFrame, path: str) -> None:
    """Append the reviews that the table at ``path`` does not hold from the same arrival yet."""
    if path_exists(rows.sparkSession, path):
        there = rows.sparkSession.read.parquet(path).select(
            F.col("review_id").alias("_id"), F.col("ingested_at").alias("_at"))
        rows = rows.join(there, (F.col("review_id") == F.col("_id")) & F.col("ingested_at").eqNullSafe(F.col("_at")), "left_anti")
    rows.write.mode("append").parquet(path)


def gate_batch(batch: DataFrame, accepted: str, quarantine: str) -> DataFrame:
    """Write usable reviews, cleaned, to one table and the others, as they arrived, to another.

    Returns the verdict on each review. Repeated lines count once. A batch that is
    run again, also after a failure between the two tables, adds only what is missing.
    """
    judged = batch.withColumn("reasons", rejection_reasons())
    usable = F.size("reasons") == 0
    append_arrivals(clean_reviews(judged.where(usable).drop("reasons")), accepted)
    append_arrivals(one_row_per_review(judged.where(~usable)), quarantine)
    return one_row_per_review(judged.select("review_id", usable.alias("accepted"), "reasons"))
