"""Jobs without an exact SQL statement, checked against the laws they promise."""

import math
from collections import Counter

import numpy as np
import pytest

from revsight.functions.text import word_count
from revsight.plans import batch, profiling, scores, training
from revsight.plans.common import raw_reviews_per_id


def test_approx_quantiles_respect_rank_error(spark, sf001):
    got = profiling.approx_numeric_quantiles_job(spark, sf001).collect()
    reviews = raw_reviews_per_id(spark, sf001)
    values = {
        "reviews_num_helpful": [r[0] for r in reviews.select("reviews_num_helpful").collect() if r[0] is not None],
        "text_words": [r[0] for r in reviews.select(word_count("reviews_text")).collect() if r[0] is not None],
    }
    assert len(got) == 14
    for r in got:
        xs = np.array(values[r["column"]], dtype=float)
        n = len(xs)
        assert r["n"] == n and r["value"] in set(xs)
        assert np.sum(xs < r["value"]) <= (r["q"] + 0.001) * n
        assert np.sum(xs <= r["value"]) >= (r["q"] - 0.001) * n


def test_approx_auc_close_to_exact(spark, sf001):
    exact = {(r["model_name"], r["snapshot"]): r for r in scores.roc_auc_job(spark, sf001).collect()}
    for r in scores.approx_roc_auc_job(spark, sf001).collect():
        e = exact[(r["model_name"], r["snapshot"])]
        assert (r["positives"], r["negatives"]) == (e["positives"], e["negatives"])
        assert abs(r["roc_auc_approx"] - e["roc_auc"]) <= 0.005


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {r["column"]: r for r in profiling.column_profile_job(spark, sf001).collect()}
    for r in profiling.approx_column_profile_job(spark, sf001).collect():
        e = exact[r["column"]]
        assert (r["nulls"], r["non_null"]) == (e["nulls"], e["non_null"])
        true = e["distinct"] - (1 if e["nulls"] else 0)
        assert abs(r["approx_distinct"] - true) <= 0.05 * true


def test_sample_rows_is_exact_size_and_repeatable(spark, sf001):
    a = profiling.sample_rows_job(spark, sf001).collect()
    b = profiling.sample_rows_job(spark, sf001).collect()
    assert len(a) == 3000 and len({r["review_id"] for r in a}) == 3000
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r["rating"] is not None and r["votes"] is not None and r["words"] is not None for r in a)


def test_class_resampling_laws(spark, sf0001):
    rows = batch.class_resampling_job(spark, sf0001).collect()
    for method in ("over", "under"):
        counts = Counter(r["target"] for r in rows if r["method"] == method)
        assert counts["positive"] == counts["not_positive"] > 0
    under_ids = [r["review_id"] for r in rows if r["method"] == "under"]
    assert len(under_ids) == len(set(under_ids))


def test_split_and_fold_jobs(spark, sf0001):
    split = training.stratified_split_job(spark, sf0001).collect()
    keys = [(r["name"], r["year_month"]) for r in split]
    assert len(keys) == len(set(keys))
    for label in (0, 1):
        members = [r["split"] for r in split if r["sales_drop_risk"] == label]
        n = len(members)
        h = math.floor(0.15 * n + 0.5)
        assert abs(members.count("holdout") - h) <= 1
        assert abs(members.count("test") - math.floor(0.25 * (n - h) + 0.5)) <= 1
    folds = training.stratified_folds_job(spark, sf0001).collect()
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in folds if r["sales_drop_risk"] == label)
        assert max(sizes.values()) - min(sizes.values()) <= 1
    overlap = training.split_overlap_job(spark, sf0001).collect()
    assert sum(r["rows"] for r in overlap) == len(split) and all(r["shared_rows"] == 0 for r in overlap)
