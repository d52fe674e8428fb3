"""Tuning, retraining and the causes of a model's added errors: laws on small tables."""

import tempfile

import pytest

from revsight.operators.classification import segment_errors
from revsight.plans.training import METRIC_COLS


def test_segments_explain_the_whole_change(spark):
    # Made-up scores: the error rate goes from 1 in 4 to 3 in 5; one value is missing, one model has no current rows.
    rows = [("m", "reference", wrong, value) for wrong, value in [(True, "a"), (False, "a"), (False, "b"), (False, None)]]
    rows += [("m", "current", wrong, value) for wrong, value in [(True, "a"), (True, "b"), (True, "b"), (False, "c"), (False, "c")]]
    rows += [("new", "reference", True, "a"), ("m", "other", True, "d")]
    table = spark.createDataFrame(rows, "model_name string, snapshot string, error boolean, topic string")
    found = {(r["model_name"], r["value"]): r for r in segment_errors(table, ["topic"]).collect()}
    assert set(found) == {("m", "a"), ("m", "b"), ("m", "c"), ("m", "__MISSING__"), ("new", "a")}
    assert sum(r["added_error"] for (model, _), r in found.items() if model == "m") == pytest.approx(3 / 5 - 1 / 4)
    assert found["m", "b"]["added_error"] == pytest.approx(2 / 5) and found["m", "c"]["reference_accuracy"] is None
    assert found["new", "a"]["added_error"] is None
