"""Monthly monitoring of risk scores and conflicts between stars and text, on small made-up tables."""

import datetime as dt
import tempfile

import pytest

from revsight.plans import scores
from revsight.sources.schemas import PRODUCT_REVIEWS, RISK_SCORES, SENTIMENT_SCORES


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="revsight-scores-")

    def write(name, schema, rows):
        full = [tuple(row.get(column) for column in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")

    # Month, label, prediction and probability; the labels of April have yet to arrive.
    risk = [(1, 1, 1, .6), (1, 0, 0, .3), (2, 1, 1, .5), (2, 0, 0, .4), (4, None, 1, .9),
            (5, 1, 0, .3), (5, 0, 0, .21), (6, 1, 1, .7), (6, 0, None, .1)]
    write("risk_scores", RISK_SCORES, [
        {"model_name": "m", "scored_at": dt.datetime(2019, month, 15), "sales_drop_risk": label,
         "predicted_risk": predicted, "risk_probability": p} for month, label, predicted, p in risk])
    write("product_reviews", PRODUCT_REVIEWS, [
        {"review_id": i, "name": "Plug", "reviews_rating": stars, "reviews_date": "2019-01-05T10:00:00.000Z",
         "reviews_text": " as is "} for i, stars in [(1, 5), (2, 1), (3, 3), (4, None), (1, 5)]])
    write("sentiment_scores", SENTIMENT_SCORES, [
        {"score_id": n, "review_id": review, "prediction": text, "prob_negativo": 0.7, "prob_positivo": 0.2}
        for n, (review, text) in enumerate([(1, "negativo"), (1, "positivo"), (2, "positivo"), (3, "negativo"),
                                            (4, "negativo"), (9, "negativo"), (1, None), (1, "negativo")])])
    return folder


def test_predictions_show_before_labels(spark, root):
    got = {r["scored_month"]: tuple(r)[2:] for r in scores.prediction_over_time_job(spark, root).collect()}
    assert got["2019-04"] == (1, 1.0, 0, None)
    assert got["2019-06"] == (1, 1.0, 2, 0.5)
    assert len(got) == 5


def test_threshold_windows_skip_months_without_labels(spark, root):
    got = {r["window_end"]: r for r in scores.threshold_stability_job(spark, root).collect()}
    assert {m: (r["window_start"], r["rows"], r["positives"]) for m, r in got.items()} == {
        "2019-01": ("2019-01", 2, 1), "2019-02": ("2019-01", 4, 2), "2019-05": ("2019-01", 6, 3),
        "2019-06": ("2019-02", 6, 3)}
    assert got["2019-01"]["threshold"] == pytest.approx(0.31) and got["2019-01"]["threshold_change"] is None
    assert got["2019-02"]["threshold"] == pytest.approx(0.41)
    assert got["2019-02"]["threshold_change"] == pytest.approx(0.10)


def test_only_contradictions_are_listed(spark, root):
    got = {r["score_id"]: (r["review_id"], r["probability"], r["reviews_text"])
           for r in scores.rating_text_conflicts_job(spark, root).collect()}
    assert got == {0: (1, 0.7, " as is "), 2: (2, 0.2, " as is "), 7: (1, 0.7, " as is ")}
