"""Cleaning of raw review lines into the clean review table.

The clean table has one row per ``review_id``: re-sent export lines are exact
copies and collapse to one. Review times are parsed (anything malformed is
null), missing helpful votes become 0 and ratings outside 1..5 become null.
Text is kept exactly as exported. Rows are never dropped for nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.functions.reviews import parse_review_date, valid_rating
from revsight.sources.schemas import DROPPED_REVIEW_COLUMNS


def one_row_per_review(raw: DataFrame, key: str = "review_id") -> DataFrame:
    """Collapse repeated lines; rows that share the key are exact copies.

    Dealing the rows out by key first spares a sort of whole rows before the shuffle,
    which seldom finds copies and spills when a file is large.
    """
    return raw.repartition(key).dropDuplicates([key])


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw export (or batch) lines to clean reviews, source column order kept."""
    df = one_row_per_review(raw)
    keep = [c for c in raw.columns if c not in DROPPED_REVIEW_COLUMNS]
    fixes = {
        "reviews_date": parse_review_date("reviews_date"),
        "reviews_num_helpful": F.coalesce(F.col("reviews_num_helpful"), F.lit(0.0)),
        "reviews_rating": valid_rating("reviews_rating"),
    }
    return df.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in keep])
