"""Laws of the jobs around the risk model, all on one model fitted for the session, and of the text models."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revsight.models import risk
from revsight.plans import  training


@pytest.fixture(scope="module")
def trained(spark, sf001):
    table, path = training.train_risk_model(spark, sf001)
    return table.cache(), path


def test_splits_metrics_and_reloaded_scores(spark, trained):
    table, path = trained
    scored = risk.score(PipelineModel.load(path), table, keep=[*risk.KEY, "split", risk.LABEL]).cache()
    metrics = {r["split"]: r for r in risk.evaluate(scored, ["split"]).collect()}
    assert sum(r["rows"] for r in metrics.values()) == table.count() and metrics["test"]["roc_auc"] >= 0.70
    again = risk.score(PipelineModel.load(path), table).select(*risk.KEY, F.col("probability").alias("p"))
    assert scored.join(again, risk.KEY).where("probability != p").count() == 0


def test_shuffling_what_the_model_cannot_use_costs_nothing(trained):
    table, path = trained
    # A made-up column that the fitted model has never seen.
    test = table.where("split = 'test'").drop("split").withColumn("unused", F.xxhash64("name", "year_month"))
    found = {r["column"]: r for r in training.permutation_importance(PipelineModel.load(path), test, repeats=4).collect()}
    assert len(found) == len(test.columns) - 1
    assert found["unused"]["importance_mean"] == found["unused"]["importance_std"] == 0
    assert found["prev_month_avg_rating"]["importance_mean"] > 0.05
    assert all(r["importance_std"] >= 0 for r in found.values())


def test_every_shuffle_is_a_permutation():
    for _, _, step, shift in training.shuffles(["a", "b"], 10, 36, 1):
        assert sorted((i * step + shift) % 36 for i in range(36)) == list(range(36))


def test_a_repeat_shuffles_all_columns_alike():
    """So a row meets one other row per repeat, however many columns there are."""
    drawn = {(repeat, step, shift) for _, repeat, step, shift in training.shuffles(["a", "b", "c"], 10, 36, 1)}
    assert len(drawn) == 10


def test_cross_validation_summaries_and_unseen_rows(spark, sf0001):
    rows = {r["fold"]: r for r in training.cross_validate_job(spark, sf0001, k=3).collect()}
    assert set(rows) == {"1", "2", "3", "mean", "std"}
    for metric in training.METRIC_COLS:
        values = [rows[str(i)][metric] for i in (1, 2, 3)]
        mean = sum(values) / 3
        assert rows["mean"][metric] == pytest.approx(mean)
        assert rows["std"][metric] == pytest.approx((sum((v - mean) ** 2 for v in values) / 3) ** 0.5)
