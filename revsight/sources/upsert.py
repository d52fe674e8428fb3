"""Merge of a newer review batch into the clean review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_review_batch(store: DataFrame, batch: DataFrame, key: str = "review_id") -> DataFrame:
    """Store rows whose key is not in the batch, plus every batch row.

    A re-sent review takes the batch version however old its review date is;
    rows only in the store keep ``ingested_at`` null. Applying the same batch
    twice gives the same table.
    """
    arrival = "ingested_at"
    if arrival not in store.columns:
        store = store.withColumn(arrival, F.lit(None).cast("timestamp"))
    columns = store.columns
    kept = store.join(batch.select(key), on=key, how="left_anti")
    return kept.select(*columns).unionByName(batch.select(*columns))
