"""What a newer review batch changes in the sales-drop risk of products.

A batch touches the product-months of its own reviews and of the older versions
that it replaces. Only those months are aggregated again from reviews; every
other month of the same products comes from the stored aggregates, and products
without a touched month are left out altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.functions.reviews import round9, year_month
from revsight.operators.features import panel_from_partials, product_month_partials

COMPARED = ("monthly_reviews", "monthly_avg_rating", "sales_drop_risk")


def _month() -> Column:
    """The month of a clean review; empty for undated ones, so that joins match them."""
    return F.coalesce(year_month("reviews_date"), F.lit("")).alias("touched_month")


def touched_months(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Product-months of the batch's reviews and of the store's versions of them."""
    replaced = store.join(batch.select("review_id"), "review_id", "left_semi")
    return (replaced.select("name", _month()).union(batch.select("name", _month()))
            .where(F.col("name").isNotNull()).distinct())


def updated_partials(partials: DataFrame, merged: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored product-month aggregates, with the touched months aggregated again from the merged reviews."""
    stored = partials.withColumn("touched_month", F.coalesce("year_month", F.lit("")))
    again = merged.withColumn("touched_month", _month()).join(touched, ["name", "touched_month"], "left_semi")
    return (stored.join(touched, ["name", "touched_month"], "left_anti").select(*partials.columns)
            .unionByName(product_month_partials(again)))


def risk_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Product-months that only one panel has, or whose reviews, mean rating or risk label differ."""
    key = ["name", "year_month"]
    old = before.select(*key, *[F.col(c).alias(f"{c}_before") for c in COMPARED], F.lit(True).alias("_old"))
    new = after.select(*key, *[F.col(c).alias(f"{c}_after") for c in COMPARED], F.lit(True).alias("_new"))
    same = F.lit(True)
    for c in COMPARED:
        a, b = F.col(f"{c}_before"), F.col(f"{c}_after")
        same = same & (round9(a).eqNullSafe(round9(b)) if c == "monthly_avg_rating" else a.eqNullSafe(b))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    return (old.join(new, key, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", *[f"{c}_{side}" for c in COMPARED for side in ("before", "after")]))


def batch_risk_changes(partials: DataFrame, store: DataFrame, batch: DataFrame, merged: DataFrame) -> DataFrame:
    """``risk_changes`` of merging ``batch`` into ``store``, whose product-month aggregates are ``partials``."""
    touched = touched_months(store, batch)
    stored = partials.join(touched.select("name").distinct(), "name", "left_semi")
    return risk_changes(panel_from_partials(stored), panel_from_partials(updated_partials(stored, merged, touched)))
