"""Risk model jobs: splits, training, scoring, validation and importance."""

from __future__ import annotations

import math
import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsight.models import risk
from revsight.operators import classification as clf
from revsight.operators.ranks import row_numbers
from revsight.operators.sampling import split_overlap, stratified_folds, stratified_split
from revsight.plans.common import modelling_rows
from revsight.session import work_path
from revsight.sources.tables import write_parquet

LABEL, KEY = risk.LABEL, risk.KEY
METRIC_COLS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def split_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The modelling table with its train / test / holdout assignment, written
    once so that every later fit and score reads the same rows."""
    base = work_path(spark, "risk_split")
    table = write_parquet(modelling_rows(spark, root), base + "/modelling_table")
    return write_parquet(stratified_split(table, LABEL, KEY, seed=seed), base + "/assigned")


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_split(modelling_rows(spark, root), LABEL, KEY).select(*KEY, LABEL, "split")


def stratified_folds_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_folds(modelling_rows(spark, root), LABEL, KEY).select(*KEY, LABEL, "fold")


def check_disjoint(assigned: DataFrame, split_col: str = "split") -> DataFrame:
    """Split sizes, positives and shared rows; raises if any row is in two splits."""
    report = split_overlap(assigned, KEY, LABEL, split_col)
    shared = report.agg(F.sum("shared_rows")).first()[0] or 0
    if shared:
        raise ValueError(f"{shared} rows sit in more than one split")
    return report


def split_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    assigned = stratified_split(modelling_rows(spark, root), LABEL, KEY)
    return check_disjoint(assigned).select("split", F.col("rows").cast("bigint"),
                                           F.col("positives").cast("bigint"), F.col("shared_rows").cast("bigint"))


def train_risk_model(spark: SparkSession, root: str, output: str | None = None):
    """Split, fit on training rows only, save. Returns (split table, model path)."""
    table = split_table(spark, root)
    check_disjoint(table)
    model = risk.risk_pipeline().fit(table.where(F.col("split") == "train"))
    path = output or work_path(spark, "risk_model")
    model.write().overwrite().save(path)
    return table, path


def risk_model_training_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per split: rows, positives and metrics of the saved model, reloaded."""
    table, path = train_risk_model(spark, root, output)
    model = PipelineModel.load(path)
    scored = risk.score(model, table, keep=[*KEY, "split", LABEL])
    return risk.evaluate(scored, ["split"])


def risk_scoring_job(spark: SparkSession, root: str, model_path: str | None = None,
                     threshold: float = 0.5) -> DataFrame:
    """Probability and prediction for every modelling-table row from a saved
    model (trained and saved first when no path is given)."""
    if model_path is None:
        _, model_path = train_risk_model(spark, root)
    model = PipelineModel.load(model_path)
    return risk.score(model, modelling_rows(spark, root), threshold)


def _fold_scores(rows: DataFrame, k: int = 5, seed: int = 42, pipeline_factory=risk.risk_pipeline) -> DataFrame:
    """Score each fold's rows with a model fitted on the other folds."""
    spark = rows.sparkSession
    folded = write_parquet(stratified_folds(rows, LABEL, KEY, k=k, seed=seed), work_path(spark, "risk_folds"))
    parts = []
    for fold in range(1, k + 1):
        model = pipeline_factory().fit(folded.where(F.col("fold") != fold))
        parts.append(risk.score(model, folded.where(F.col("fold") == fold), keep=[*KEY, "fold", LABEL]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per-fold metrics of models refitted on the other folds, with their mean
    and population standard deviation."""
    scored = _fold_scores(modelling_rows(spark, root), k)
    per_fold = risk.evaluate(scored, ["fold"]).select(F.col("fold").cast("string").alias("fold"), *METRIC_COLS)
    per_fold = write_parquet(per_fold, work_path(spark, "risk_cv"))
    mean = per_fold.agg(*[F.avg(m).alias(m) for m in METRIC_COLS]).select(F.lit("mean").alias("fold"), *METRIC_COLS)
    std = per_fold.agg(*[F.stddev_pop(m).alias(m) for m in METRIC_COLS]).select(F.lit("std").alias("fold"), *METRIC_COLS)
    return per_fold.unionByName(mean).unionByName(std)


def out_of_fold_scores_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each training row's probability from the fold model that did not see it."""
    table = split_table(spark, root)
    scored = _fold_scores(table.where(F.col("split") == "train").drop("split"), k)
    return scored.select(*KEY, "fold", F.col(LABEL).cast("int"), "probability")


def random_forest_comparison_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The logistic risk model against a seeded random forest on the same split."""
    table = split_table(spark, root)
    train, test = table.where(F.col("split") == "train"), table.where(F.col("split") == "test")
    parts = []
    for name, pipeline in (("logistic", risk.risk_pipeline()), ("random_forest", risk.forest_pipeline(seed))):
        model = pipeline.fit(train)
        scored = risk.score(model, test, keep=[*KEY, LABEL]).withColumn("model", F.lit(name))
        parts.append(risk.evaluate(scored, ["model"]).select("model", *METRIC_COLS))
    return parts[0].unionByName(parts[1])


def shuffles(columns: list[str], repeats: int, rows: int, seed: int) -> list[tuple[str, int, int, int]]:
    """(column, repeat, step, shift) of a permutation i -> (step * i + shift) mod rows for every shuffle.

    Each repeat draws one permutation, by which every column is shuffled in turn.
    """
    rng = random.Random(seed)
    out = []
    for repeat in range(repeats):
        step = rng.randrange(1, rows + 1)
        while math.gcd(step, rows) != 1:
            step = rng.randrange(1, rows + 1)
        shift = rng.randrange(rows)
        out += [(column, repeat, step, shift) for column in columns]
    return out


def permutation_importance(model: PipelineModel, test: DataFrame, repeats: int = 20, seed: int = 42) -> DataFrame:
    """Mean and population std of the F1 drop when one raw input column is shuffled among the ``test`` rows.

    Rows are numbered once in a random order. In each repeat a row then meets one
    other row, whose number follows from its own by arithmetic, and takes over its
    values one column at a time. So rows travel once per repeat, not once per
    repeat and column, and all shuffles are scored in one pass.
    """
    spark = test.sparkSession
    numbered = row_numbers(test, [], [F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY]), *KEY],
                           name="_n")
    numbered = numbered.withColumn("_i", F.col("_n") - 1).drop("_n", "group_rows")
    numbered = write_parquet(numbered, work_path(spark, "importance_rows"))
    columns = [c for c in test.columns if c != LABEL]

    def f1(scored: DataFrame, keys: list[str]) -> DataFrame:
        return clf.with_binary_metrics(clf.binary_counts(scored, keys, LABEL, F.col("prediction"))).select(*keys, "f1")

    base = f1(risk.score(model, numbered, keep=[LABEL]).withColumn("_g", F.lit(1)), ["_g"]).first()
    rows = numbered.count()
    if not rows or base is None:
        return spark.createDataFrame([], "column string, importance_mean double, importance_std double")
    permutations = sorted({shuffle[1:] for shuffle in shuffles(columns, repeats, rows, seed)})
    plan = F.broadcast(spark.createDataFrame(permutations, "_rep int, _step long, _shift long"))
    givers = numbered.select(F.col("_i").alias("_j"), F.struct(*columns).alias("_given")).crossJoin(plan).select(
        "_rep", "_given", ((F.col("_j") * F.col("_step") + F.col("_shift")) % F.lit(rows)).alias("_i"))
    # Every pair is scored once per column, far more work than its size tells: the number of tasks is fixed.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = givers.repartition(tasks, "_i").join(numbered, "_i")
    shuffled = pairs.withColumn("_column", F.explode(F.array(*[F.lit(c) for c in columns]))).select(
        "_column", "_rep", LABEL, *[F.when(F.col("_column") == c, F.col("_given")[c]).otherwise(F.col(c)).alias(c)
                                    for c in columns])
    drops = f1(risk.score(model, shuffled, keep=["_column", "_rep", LABEL]), ["_column", "_rep"])
    drop = F.lit(base["f1"]) - F.col("f1")
    return drops.groupBy(F.col("_column").alias("column")).agg(
        F.avg(drop).alias("importance_mean"), F.stddev_pop(drop).alias("importance_std"))


def permutation_importance_job(spark: SparkSession, root: str, repeats: int = 20, top: int = 15,
                               seed: int = 42) -> DataFrame:
    """The raw input columns whose shuffling among the test rows lowers the risk model's F1 most."""
    table, path = train_risk_model(spark, root)
    test = table.where(F.col("split") == "test").drop("split")
    found = permutation_importance(PipelineModel.load(path), test, repeats, seed)
    # One row per input column: a single ordered window is enough.
    ranked = found.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance_mean"), F.asc("column"))).cast("int"))
    return ranked.where(F.col("rank") <= top)
