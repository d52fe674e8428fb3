"""Fitted stages and the risk pipeline: train-only statistics, persistence,
robust scoring of unseen values, and optimality of the logistic fit."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from revsight.models import risk
from revsight.models.stages import HelpfulnessPressure, HybridImputer


def _panel(spark, n=240, seed=5):
    """A small made-up modelling table with nulls, dates and categories."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        name = f"p{i % 6}"
        ym = f"{2015 + i % 4}-{1 + i % 12:02d}"
        neg = float(rng.random())
        rating = float(5 - 3 * neg + rng.normal(0, 0.2))
        label = int(neg + rng.normal(0, 0.15) > 0.55)
        rows.append((name, ym, int(rng.integers(1, 30)), neg if i % 17 else None, rating,
                     float(rng.random() * 3), "B" + str(i % 3) if i % 11 else None, "C", label))
    schema = ("name string, year_month string, monthly_reviews bigint, monthly_negative_rate double, "
              "prev_month_avg_rating double, monthly_avg_helpful double, brand string, "
              "primary_categories string, sales_drop_risk int")
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("year_month_date", F.to_date(F.concat("year_month", F.lit("-01"))))


def test_imputer_learns_on_training_rows_only(spark):
    df = _panel(spark)
    train = df.where(F.col("year_month") < "2017")
    fills = HybridImputer(exclude=["sales_drop_risk"]).fit(train).fills()
    changed = df.withColumn("monthly_negative_rate", F.when(F.col("year_month") >= "2017", F.lit(None))
                            .otherwise(F.col("monthly_negative_rate")))
    again = HybridImputer(exclude=["sales_drop_risk"]).fit(changed.where(F.col("year_month") < "2017")).fills()
    assert fills == again
    values = [r[0] for r in train.select("monthly_negative_rate").collect() if r[0] is not None]
    assert fills["monthly_negative_rate"] == pytest.approx(float(np.median(values)))
    assert "brand" in fills and "monthly_reviews" not in fills


def test_pressure_flag_uses_training_quantile(spark):
    df = _panel(spark)
    model = HelpfulnessPressure().fit(df)
    cut = model.getOrDefault(model.cutoff)
    rows = model.transform(df).select("helpfulness_pressure", "high_helpfulness_pressure").collect()
    assert all((r[0] > cut) == bool(r[1]) for r in rows)


def test_pipeline_scores_unseen_categories_and_nulls_after_reload(spark):
    df = _panel(spark)
    model = risk.risk_pipeline(max_iter=200).fit(df)
    # Made-up rows: a product and brand never seen in training, and nulls everywhere.
    odd = spark.createDataFrame(
        [("new product", "2020-01", None, None, None, None, "Unknown", None, 0)],
        df.drop("year_month_date").schema).withColumn("year_month_date", F.lit(None).cast("date"))
    path = os.path.join(tempfile.mkdtemp(prefix="revsight-model-"), "m")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    both = df.unionByName(odd)
    a = {r["name"] + r["year_month"]: r["probability"] for r in risk.score(model, both).collect()}
    b = {r["name"] + r["year_month"]: r["probability"] for r in risk.score(loaded, both).collect()}
    assert a == b
    assert a["new product2020-01"] is not None and 0.0 <= a["new product2020-01"] <= 1.0
    # A row's score does not depend on the other rows scored with it.
    alone = risk.score(loaded, odd).first()["probability"]
    assert alone == pytest.approx(a["new product2020-01"])


def test_c_form_logistic_regression_is_optimal(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(0, 1, 300) > 0).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="v").transform(df)
    model = LogisticRegression(featuresCol="v", labelCol="y", regParam=1.0 / 300, standardization=False,
                               tol=1e-12, maxIter=500).fit(vec)
    w, b = model.coefficients.toArray(), model.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) + w  # sum of log-loss gradients + w / C with C = 1
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3
