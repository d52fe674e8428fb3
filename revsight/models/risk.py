"""The sales-drop risk model: pipeline, scoring and evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.models.components import SparseVariancePCA
from revsight.models.encoding import ScaledFeatures
from revsight.models.stages import (BalancedLogisticRegression, DateParts, DropSuffixColumns, HelpfulnessPressure,
                                    HybridImputer)
from revsight.operators import classification as clf

LABEL = "sales_drop_risk"
KEY = ["name", "year_month"]
CATEGORICAL = ("name", "brand", "primary_categories")


def feature_stages(label: str = LABEL, variance_threshold: float = 0.01):
    """Column steps, then scaled numbers and category indicators without those that hardly vary."""
    return [
        DropSuffixColumns("_y"),
        DateParts(exclude=[label]),
        HybridImputer(exclude=[label]),
        HelpfulnessPressure(),
        ScaledFeatures(categoricalCols=CATEGORICAL, labelCol=label, outputCol="selected", threshold=variance_threshold),
    ]


def preprocessing_stages(label: str = LABEL, variance_threshold: float = 0.01, pca_share: float = 0.95):
    """The features and their principal components."""
    return [*feature_stages(label, variance_threshold),
            SparseVariancePCA(inputCol="selected", outputCol="components", varianceShare=pca_share)]


def risk_pipeline(C: float = 1.0, penalty: str = "l2", class_weight: str = "balanced",
                  variance_threshold: float = 0.01, pca_share: float = 0.95, max_iter: int = 3000,
                  label: str = LABEL) -> Pipeline:
    """Train-only preprocessing followed by a (balanced) logistic regression."""
    return Pipeline(stages=[
        *preprocessing_stages(label, variance_threshold, pca_share),
        BalancedLogisticRegression(featuresCol="components", labelCol=label, C=C, penalty=penalty,
                                   classWeight=class_weight, maxIter=max_iter),
    ])


def forest_pipeline(seed: int = 42, trees: int = 100, label: str = LABEL) -> Pipeline:
    """The same preprocessing with a seeded random forest instead of the regression."""
    return Pipeline(stages=[
        *preprocessing_stages(label),
        RandomForestClassifier(featuresCol="components", labelCol=label, seed=seed, numTrees=trees),
    ])


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5, keep=KEY) -> DataFrame:
    """Probability of class 1 and the prediction at ``probability >= threshold``."""
    # Keys ride along in a struct: the pipeline replaces date-like key columns.
    scored = model.transform(df.withColumn("_keep", F.struct(*keep)))
    p = vector_to_array(F.col("probability")).getItem(1)
    out = scored.select("_keep.*", p.alias("probability"))
    return out.withColumn("prediction", (F.col("probability") >= F.lit(threshold)).cast("int"))


def evaluate(scored: DataFrame, keys, label: str = LABEL, prob: str = "probability",
             threshold: float = 0.5, roc_auc=clf.roc_auc) -> DataFrame:
    """rows, positives, accuracy, precision, recall, F1 (class 1) and ROC AUC per group."""
    pred = (F.col(prob) >= F.lit(threshold)).cast("int")
    counts = clf.with_binary_metrics(clf.binary_counts(scored, keys, label, pred))
    auc = roc_auc(scored.where(F.col(label).isNotNull()), keys, prob, F.col(label) == 1)
    out = counts.join(auc, on=list(keys), how="left")
    return out.select(*keys, (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("rows"),
                      (F.col("tp") + F.col("fn")).cast("bigint").alias("positives"),
                      "accuracy", "precision", "recall", "f1", "roc_auc")
