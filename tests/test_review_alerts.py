"""Negative review alerts across restarts, and drift history against a stored profile."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revsight.operators import drift
from revsight.operators.drift_history import with_drift_start
from revsight.plans.common import raw_table
from revsight.plans.drift import HISTORY_CATEGORICAL, HISTORY_NUMERIC, TEXT_COLUMNS, drift_history_job
from revsight.sources.schemas import NEW_REVIEWS
from revsight.streaming.alerts import run_negative_review_alerts


def lines(spark, *reviews):
    """Made-up batch lines of (review_id, rating)."""
    known = {"review_id", "reviews_rating", "name", "ingested_at"}
    rows = spark.createDataFrame([(i, rating, "p", dt.datetime(2020, 1, 1)) for i, rating in reviews],
                                 "review_id long, reviews_rating int, name string, ingested_at timestamp")
    return rows.select(*[F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in NEW_REVIEWS.fields])


def test_alerts_are_raised_once_whatever_is_sent_again(spark, tmp_path):
    store = spark.createDataFrame([(1, 1), (2, 5), (3, None)], "review_id long, reviews_rating int")
    source = str(tmp_path / "in")

    def run():
        return sorted(r["review_id"] for r in run_negative_review_alerts(
            spark, source, store, str(tmp_path / "checkpoint"), str(tmp_path / "alerts")).collect())

    lines(spark, (1, 2), (2, 1), (3, 1), (4, 2), (4, 2), (5, 4), (6, None), (7, 0)).coalesce(1).write.parquet(source)
    assert run() == [2, 3, 4]  # 1 was negative before; 2 and 3 have turned negative
    assert run() == [2, 3, 4]
    lines(spark, (4, 2), (2, 1), (8, 1)).coalesce(1).write.mode("append").parquet(source)
    lines(spark, (8, 1), (9, 2), (5, 4)).coalesce(1).write.mode("append").parquet(source)
    assert run() == [2, 3, 4, 8, 9]
    # Small files share a micro-batch: one part of the table for each call that found new files.
    assert sorted(f.name for f in (tmp_path / "alerts").glob("batch=*")) == ["batch=0", "batch=1"]


def test_history_equals_comparing_each_month_with_the_export(spark, sf0001, tmp_path):
    folder = str(tmp_path / "history")
    found = {(r["arrival_month"], r["column"]): r for r in drift_history_job(spark, sf0001, folder).collect()}
    export, arrived = (drift.add_text_monitor_features(raw_table(spark, sf0001, name), TEXT_COLUMNS)
                       for name in ("product_reviews", "new_reviews"))
    months = sorted({month for month, _ in found})
    assert len(found) == len(months) * 8
    for month in months[:2]:
        current = arrived.where(F.date_format("ingested_at", "yyyy-MM") == month)
        report = drift.drift_report(export, current, [*HISTORY_NUMERIC, *HISTORY_CATEGORICAL])
        for r in report.collect():
            row = found[month, r["column"]]
            assert row["current_rows"] == current.count() and row["drift_detected"] == r["drift_detected"]
            assert row["psi"] == pytest.approx(r["primary_value"])
            assert row["missing_change"] == pytest.approx(r["current_missing_rate"] - r["reference_missing_rate"])
            if r["feature_type"] == "categorical":
                assert row["distance"] == pytest.approx(r["secondary_value"])
    # The stored profile and history serve the next call: nothing arrived, nothing changes, the export is not needed.
    assert {(r["arrival_month"], r["column"]): r for r in drift_history_job(spark, sf0001, folder).collect()} == found


def test_drift_start_follows_unbroken_runs(spark):
    flags = {"a": [0, 1, 1, 0, 1], "b": [1, 1, 0, 0, 0]}
    rows = [(f"2020-0{i + 1}", c, bool(f)) for c, fs in flags.items() for i, f in enumerate(fs)]
    found = with_drift_start(spark.createDataFrame(rows, "arrival_month string, column string, drift_detected boolean"))
    since = {(r["column"], r["arrival_month"][-1]): r["drift_since"] for r in found.collect()}
    assert [since["a", str(i)] for i in range(1, 6)] == [None, "2020-02", "2020-02", None, "2020-05"]
    assert [since["b", str(i)] for i in range(1, 6)] == ["2020-01", "2020-01", None, None, None]
