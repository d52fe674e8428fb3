"""Repeatable stratified splits, folds, samples and class re-sampling.

Membership is decided by ranking rows within their class by a seeded hash of
their key, so the same seed and input give the same assignment whatever the
partitioning; the ranking uses range buckets, so a large class is numbered
in parallel rather than in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.operators.ranks import row_numbers


def _hash_order(seed: int, key_cols: Sequence[str]):
    return [F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), *[F.col(c) for c in key_cols]]


def half_up(x: F.Column) -> F.Column:
    return F.floor(x + F.lit(0.5))


def stratified_split(df: DataFrame, label: str, key_cols: Sequence[str], seed: int = 42,
                     holdout: float = 0.15, test: float = 0.25) -> DataFrame:
    """Add ``split``: per label value with n rows, round(holdout * n) rows go to
    'holdout', round(test * remaining) to 'test' and the rest to 'train'."""
    ranked = row_numbers(df, [label], _hash_order(seed, key_cols), name="_rn")
    n = F.col("group_rows")
    h = half_up(F.lit(holdout) * n)
    t = half_up(F.lit(test) * (n - h))
    split = F.when(F.col("_rn") <= h, "holdout").when(F.col("_rn") <= h + t, "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_rn", "group_rows")


def stratified_folds(df: DataFrame, label: str, key_cols: Sequence[str], k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..k; within each label value fold sizes differ by at most one."""
    ranked = row_numbers(df, [label], _hash_order(seed, key_cols), name="_rn")
    return ranked.withColumn("fold", (((F.col("_rn") - 1) % k) + 1).cast("int")).drop("_rn", "group_rows")


def split_overlap(assigned: DataFrame, key_cols: Sequence[str], label: str,
                  split_col: str = "split") -> DataFrame:
    """Rows, positives and rows shared with another split, per split."""
    per_key = assigned.groupBy(*key_cols).agg(F.count_distinct(split_col).alias("_splits"))
    joined = assigned.join(per_key, on=list(key_cols))
    return joined.groupBy(split_col).agg(
        F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col("_splits") > 1).alias("shared_rows"))


def over_sample(df: DataFrame, target: str, id_col: str, seed: int = 42) -> DataFrame:
    """Every row once, plus minority rows drawn with replacement until both
    classes reach the majority count (two-class target)."""
    counts = {r[target]: r["count"] for r in df.groupBy(target).count().collect()}
    if len(counts) < 2:
        return df.select(id_col, target)
    minority = min(sorted(counts), key=lambda c: counts[c])
    majority = max(sorted(counts), key=lambda c: counts[c])
    extra = counts[majority] - counts[minority]
    base = df.select(id_col, target)
    if extra <= 0:
        return base
    pool = row_numbers(df.where(F.col(target) == minority).select(id_col, target), [],
                       _hash_order(seed, [id_col]), name="_idx").drop("group_rows")
    m = counts[minority]
    spark = df.sparkSession
    draws = spark.range(extra).select(
        (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(m)) + 1).alias("_idx"))
    drawn = draws.join(pool, on="_idx").select(id_col, target)
    return base.unionByName(drawn)


def under_sample(df: DataFrame, target: str, id_col: str, seed: int = 42) -> DataFrame:
    """Every minority row once, plus majority rows drawn without replacement
    up to the minority count."""
    counts = {r[target]: r["count"] for r in df.groupBy(target).count().collect()}
    if len(counts) < 2:
        return df.select(id_col, target)
    minority = min(sorted(counts), key=lambda c: counts[c])
    m = counts[minority]
    ranked = row_numbers(df.where(F.col(target) != minority).select(id_col, target), [target],
                         _hash_order(seed, [id_col]), name="_rn")
    kept = ranked.where(F.col("_rn") <= m).select(id_col, target)
    return df.where(F.col(target) == minority).select(id_col, target).unionByName(kept)
