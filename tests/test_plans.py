"""Plan-level properties: no Python evaluation in job plans, and results that
do not depend on how the input is partitioned."""

import pytest

from conftest import assert_same_rows, spark_rows
from revsight.operators import features, stats
from revsight.plans import drift, profiling, reviews, scores
from revsight.plans.common import clean_review_table, raw_reviews_per_id


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reviews.monthly_risk_panel_job, reviews.text_length_job,
                                 profiling.column_profile_job, profiling.cramers_v_job,
                                 drift.categorical_psi_job, scores.threshold_sweep_job,
                                 reviews.top_words_by_sentiment_job])
def test_no_python_evaluation_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_feature_tables_do_not_depend_on_partitioning(spark, sf0001):
    clean = clean_review_table(spark, sf0001)
    a = spark_rows(features.modelling_table(clean))
    b = spark_rows(features.modelling_table(clean.repartition(13, "review_id")))
    assert_same_rows(b, a, ["name", "year_month"])


def test_quantiles_do_not_depend_on_partitioning(spark, sf0001):
    long = stats.numeric_long(raw_reviews_per_id(spark, sf0001), stats.review_numeric_columns())
    a = spark_rows(stats.numeric_summary(long))
    b = spark_rows(stats.numeric_summary(long.repartition(11)))
    assert_same_rows(b, a, "column", tol=1e-9)
