"""Monitoring suite and model-selection helpers."""

import inspect
from revsight.plans.monitoring import monitoring_suite


def test_monitoring_suite_sections(spark):
    ref = spark.createDataFrame([(1.0, "a", "t", "t"), (2.0, None, "f", "t"), (3.0, "b", "t", "f")],
                                "num double, cat string, target string, prediction string")
    cur = spark.createDataFrame([(5.0, "a", "t", "t"), (None, "c", "f", "f")],
                                "num double, cat string, target string, prediction string")
    rows = monitoring_suite(ref, cur, target="target", prediction="prediction").collect()
    got = {(r["section"], r["column"], r["metric"]): r for r in rows}
    assert got[("quality", "num", "rows")]["reference_value"] == 3.0
    assert got[("quality", "num", "null_share")]["current_value"] == 0.5
    assert got[("quality", "cat", "distinct_values")]["current_value"] == 2.0
    assert got[("numeric", "num", "mean")]["reference_value"] == 2.0
    assert got[("numeric", "num", "median")]["current_value"] == 5.0
    assert got[("drift", "cat", "missing_rate")]["reference_value"] == 1 / 3
    assert got[("classification", None, "accuracy")]["current_value"] == 1.0
    assert got[("classification", None, "accuracy")]["reference_value"] == 1 / 3
