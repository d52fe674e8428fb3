"""Jobs that publish tables or reports write them, and refuse bad input."""

import glob
import json
import os
import tempfile

import pytest

from revsight.plans import drift as drift_jobs
from revsight.plans import reviews as review_jobs
from revsight.plans.scores import performance_comparison, performance_json


def test_drift_report_job_writes_report_and_summary(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="revsight-drift-"), "run")
    report = drift_jobs.drift_report_job(spark, sf0001, output=out)
    assert report.count() == 26
    summary_files = glob.glob(os.path.join(out, "summary", "*.json"))
    rows = [json.loads(line) for f in summary_files for line in open(f) if line.strip()]
    assert len(rows) == 1 and rows[0]["columns_monitored"] == 26
    with pytest.raises(ValueError):
        drift_jobs.drift_report_job(spark, sf0001, columns=["no_such_column"], output=out + "-bad")


def test_product_features_job_writes_csv_with_header(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="revsight-pf-"), "run")
    table = review_jobs.product_features_job(spark, sf0001, output=out)
    parts = glob.glob(os.path.join(out, "csv", "part-*.csv"))
    assert parts
    first = open(parts[0], encoding="utf-8").readline().strip()
    assert first.split(",")[:3] == ["name", "total_reviews", "avg_rating"]
    assert spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .csv(os.path.join(out, "csv")).count() == table.count()


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model_name string, snapshot string, target string, prediction string")


def test_performance_comparison_refuses_bad_input(spark):
    ok = _scored(spark, [("m", "reference", "a", "a"), ("m", "current", "a", "b")])
    with pytest.raises(ValueError):
        performance_comparison(ok.drop("prediction"))
    empty_side = _scored(spark, [("m", "reference", "a", "a"), ("m", "current", None, "b")])
    with pytest.raises(ValueError):
        performance_comparison(empty_side)


def test_performance_json_nests_both_sides(spark):
    rows = [("m", "reference", "a", "a"), ("m", "reference", "b", "b"), ("m", "current", "a", "b"),
            ("m", "current", "b", "b")]
    comparison, overall, per_class, cells = performance_comparison(_scored(spark, rows))
    rec = performance_json(comparison, overall, per_class, cells).first().asDict(recursive=True)
    # Class a: F1 1.0 -> 0.0; class b: F1 1.0 -> 0.67; both fall by at least 0.10.
    assert rec["alert_detected"] is True and rec["classes_with_f1_drop"] == ["a", "b"]
    assert rec["reference"]["accuracy"] == 1.0 and rec["current"]["accuracy"] == 0.5
    assert len(rec["current"]["confusion_matrix"]) == 4
    assert {c["label"] for c in rec["reference"]["class_metrics"]} == {"a", "b"}
