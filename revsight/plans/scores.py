"""Model-quality jobs over the scored risk and sentiment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsight.functions.reviews import round9
from revsight.functions.text import word_count
from revsight.operators import classification as clf
from revsight.operators.reviews import length_segment_of
from revsight.plans.common import clean_review_table, raw_table
from revsight.session import work_path
from revsight.sources.tables import write_parquet

RISK_KEYS = ["model_name", "snapshot"]
BASELINE_MODEL = "lr_baseline"
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
# A threshold for use is picked by this rule among k / 100 for k in this range.
FLOOR_RULE, TUNED_STEPS = "precision_floor_0.35", (15, 80)
# Probability column of each sentiment class in the scored table.
SENTIMENT_SCORES = {"negativo": "prob_negativo", "neutro": "prob_neutro", "positivo": "prob_positivo"}
# Alert thresholds of the performance comparison.
ACCURACY_DROP = -0.05
MACRO_F1_DROP = -0.05
CLASS_F1_DROP = 0.10


# ---------------------------------------------------------------- risk models

def _risk(spark, root):
    return raw_table(spark, root, "risk_scores")


def risk_binary_metrics(scores: DataFrame) -> DataFrame:
    counts = clf.binary_counts(scores, RISK_KEYS, "sales_drop_risk", F.col("predicted_risk"))
    return clf.with_binary_metrics(counts)


def risk_roc_auc(scores: DataFrame) -> DataFrame:
    rows = scores.where(F.col("sales_drop_risk").isNotNull())
    return clf.roc_auc(rows, RISK_KEYS, "risk_probability", F.col("sales_drop_risk") == 1)


def binary_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    m = risk_binary_metrics(_risk(spark, root))
    return m.select(*RISK_KEYS, *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
                    "accuracy", "precision", "recall", "f1")


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return risk_roc_auc(_risk(spark, root))


def approx_roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _risk(spark, root).where(F.col("sales_drop_risk").isNotNull())
    return clf.approx_roc_auc(rows, RISK_KEYS, "risk_probability", F.col("sales_drop_risk") == 1)


def threshold_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    scores = _risk(spark, root)
    sweep = clf.threshold_sweep(scores, RISK_KEYS, "sales_drop_risk", "risk_probability")
    auc = risk_roc_auc(scores).select(*RISK_KEYS, "roc_auc")
    return sweep.join(auc, on=RISK_KEYS, how="left").select(
        *RISK_KEYS, "threshold", "accuracy", "precision", "recall", "f1", "roc_auc")


def best_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    sweep = clf.threshold_sweep(_risk(spark, root), RISK_KEYS, "sales_drop_risk", "risk_probability")
    return clf.best_thresholds(sweep, RISK_KEYS)


def _scored_month() -> F.Column:
    return F.date_format("scored_at", "yyyy-MM")


def prediction_over_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of predicted and of true risk per model. Each share leaves out only its
    own nulls, so a month shows its predictions before its labels arrive."""
    return _risk(spark, root).groupBy("model_name", _scored_month().alias("scored_month")).agg(
        F.count("predicted_risk").alias("scored_rows"),
        F.avg((F.col("predicted_risk") == 1).cast("int")).alias("predicted_share"),
        F.count("sales_drop_risk").alias("labelled_rows"),
        F.avg((F.col("sales_drop_risk") == 1).cast("int")).alias("true_share"))


def threshold_stability_job(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """The threshold with the best F1 on each model's latest ``months`` scored months, month by month."""
    scores = _risk(spark, root).where(F.col("sales_drop_risk").isNotNull() & F.col("risk_probability").isNotNull())
    scores = scores.select("model_name", _scored_month().alias("month"), "sales_drop_risk", "risk_probability")
    by_month = Window.partitionBy("model_name").orderBy("month")
    # One row per model and month: the windows that a month belongs to end with it or with one of the next.
    ends = scores.select("model_name", "month").distinct().select(
        "model_name", "month", F.collect_list("month").over(by_month.rowsBetween(0, months - 1)).alias("ends"))
    rows = scores.join(F.broadcast(ends), ["model_name", "month"]).withColumn("window_end", F.explode("ends"))
    keys = ["model_name", "window_end"]
    sizes = rows.groupBy(*keys).agg(F.min("month").alias("window_start"), F.count("*").alias("rows"),
                                    F.count_if(F.col("sales_drop_risk") == 1).alias("positives"))
    best = clf.best_thresholds(clf.threshold_sweep(rows, keys, "sales_drop_risk", "risk_probability"), keys)
    change = F.col("threshold") - F.lag("threshold").over(Window.partitionBy("model_name").orderBy("window_end"))
    return sizes.join(best.where(F.col("rule") == "f1"), keys).select(
        *keys, "window_start", "rows", "positives", "threshold", "precision", "recall", "f1",
        change.alias("threshold_change"))


def rating_text_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores whose predicted sentiment contradicts the stars of the review, for manual review."""
    reviews = clean_review_table(spark, root).select("review_id", "name", "reviews_rating", "reviews_title", "reviews_text")
    scores = raw_table(spark, root, "sentiment_scores").where(F.col("prediction").isin("negativo", "positivo"))
    negative = F.col("prediction") == "negativo"
    conflict = F.when(negative, F.col("reviews_rating").isin(4, 5)).otherwise(F.col("reviews_rating").isin(1, 2))
    return scores.join(reviews, "review_id").where(conflict).select(
        "score_id", "review_id", "model_name", "snapshot", "name", "reviews_rating", "prediction",
        F.when(negative, F.col("prob_negativo")).otherwise(F.col("prob_positivo")).alias("probability"),
        "reviews_title", "reviews_text")


def threshold_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Current-snapshot metrics at 0.5 and at the threshold tuned by F1 on the
    model's reference snapshot."""
    scores = _risk(spark, root).where(F.col("sales_drop_risk").isNotNull() & F.col("risk_probability").isNotNull())
    ref = scores.where(F.col("snapshot") == "reference")
    cur = scores.where(F.col("snapshot") == "current")
    tuned = clf.best_thresholds(clf.threshold_sweep(ref, ["model_name"], "sales_drop_risk", "risk_probability"),
                                ["model_name"]).where(F.col("rule") == "f1") \
        .select("model_name", F.lit("tuned").alias("kind"), "threshold")
    default = cur.select("model_name").distinct().select(
        "model_name", F.lit("default").alias("kind"), F.lit(0.5).alias("threshold"))
    metrics = clf.metrics_at_thresholds(cur, default.unionByName(tuned), "model_name", "sales_drop_risk", "risk_probability")
    return metrics.select("model_name", "kind", "threshold", "accuracy", "precision", "recall", "f1", "roc_auc")


def promoted_risk_model(scores: DataFrame) -> DataFrame:
    """Every risk model's score and tuned threshold on reference rows, with the best one marked, and how
    it does on current rows at that threshold. Current rows decide nothing."""
    label, score, key = "sales_drop_risk", "risk_probability", ["model_name"]
    rows = scores.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    past, newer = rows.where(F.col("snapshot") == "reference"), rows.where(F.col("snapshot") == "current")
    tuned = clf.best_thresholds(clf.threshold_sweep(past, key, label, score, *TUNED_STEPS), key).where(
        F.col("rule") == FLOOR_RULE).select("model_name", "threshold", "floor_met")
    default = past.select("model_name").distinct().withColumn("threshold", F.lit(0.5))
    judged = clf.metrics_at_thresholds(past, default, "model_name", label, score).select(
        "model_name", clf.composite_score(**clf.PRECISION_MINDED_CHOICE).alias("score"))
    # One row per model: ranking them needs no partitioning.
    first = F.row_number().over(Window.orderBy(round9(F.col("score")).desc(), F.asc("model_name"))) == 1
    checked = clf.metrics_at_thresholds(newer, tuned.drop("floor_met"), "model_name", label, score)
    return judged.withColumn("promoted", first).join(tuned, key).join(checked.drop("threshold"), key, "left").select(
        "model_name", "score", "promoted", "threshold", "floor_met", *METRICS)


def model_promotion_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Compare the risk models and record the one to put into use with its threshold."""
    base = output or work_path(spark, "model_promotion")
    models = write_parquet(promoted_risk_model(_risk(spark, root)), base + "/models", mode="errorifexists")
    write_parquet(models.where("promoted").select("model_name", "threshold", "score", "floor_met"), base + "/promoted",
                  mode="errorifexists")
    return models


def risk_model_metrics(scores: DataFrame) -> DataFrame:
    """Unrounded five metrics per (model, snapshot)."""
    return risk_binary_metrics(scores).join(
        risk_roc_auc(scores).select(*RISK_KEYS, "roc_auc"), on=RISK_KEYS, how="full")


def leaderboard(metrics: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    rounded = metrics.select(*RISK_KEYS, *[F.round(F.col(m), 4).alias(m) for m in METRICS])
    rank = F.row_number().over(Window.partitionBy("snapshot").orderBy(
        F.desc_nulls_last("f1"), F.desc_nulls_last("roc_auc"), F.asc("model_name")))
    ranked = rounded.withColumn("rank", rank.cast("int"))
    return ranked.select("snapshot", "model_name", *METRICS, "rank", (F.col("rank") == 1).alias("is_best"))


def model_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard(risk_model_metrics(_risk(spark, root)))


def model_delta_job(spark: SparkSession, root: str, baseline: str = BASELINE_MODEL) -> DataFrame:
    board = model_leaderboard_job(spark, root)
    base = board.where(F.col("model_name") == baseline).select(
        "snapshot", *[F.col(m).alias(f"_b_{m}") for m in METRICS])
    chal = board.where(F.col("model_name") != baseline)
    joined = chal.join(base, on="snapshot", how="inner")
    wins = (F.col("f1") > F.col("_b_f1")) | ((F.col("f1") == F.col("_b_f1")) & (F.col("roc_auc") > F.col("_b_roc_auc")))
    joined = joined.withColumn("challenger_wins", F.coalesce(wins, F.lit(False)))
    long = joined.select("snapshot", F.col("model_name").alias("challenger"), "challenger_wins", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_b_{m}").alias("baseline_value"),
                 F.col(m).alias("challenger_value")) for m in METRICS])))
    return long.select("snapshot", "challenger", "metric", "baseline_value", "challenger_value",
                       (F.col("challenger_value") - F.col("baseline_value")).alias("delta"), "challenger_wins")


def composite_selection_job(spark: SparkSession, root: str) -> DataFrame:
    metrics = risk_model_metrics(_risk(spark, root))
    return clf.composite_scores(metrics, ["snapshot", "model_name"], ["snapshot"])


# ---------------------------------------------------------------- sentiment models

def _sentiment(spark, root):
    return raw_table(spark, root, "sentiment_scores")


def label_universe_job(spark: SparkSession, root: str) -> DataFrame:
    return clf.label_universe(_sentiment(spark, root))


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    df = _sentiment(spark, root)
    return clf.confusion_matrix(df, clf.label_universe(df))


def class_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    df = _sentiment(spark, root)
    return clf.class_metrics(df, clf.label_universe(df)).drop("correct")


def dataset_performance_job(spark: SparkSession, root: str) -> DataFrame:
    df = _sentiment(spark, root)
    return clf.dataset_performance(df, clf.class_metrics(df, clf.label_universe(df)))


def balanced_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    df = _sentiment(spark, root)
    return clf.balanced_accuracy(clf.class_metrics(df, clf.label_universe(df)), RISK_KEYS)


def multiclass_auc_job(spark: SparkSession, root: str) -> DataFrame:
    df = _sentiment(spark, root)
    rows = df.where(F.col("target").isNotNull() & F.col("prob_negativo").isNotNull()
                    & F.col("prob_neutro").isNotNull() & F.col("prob_positivo").isNotNull())
    return clf.one_vs_rest_auc(rows, RISK_KEYS, "target", SENTIMENT_SCORES)


def performance_comparison(df: DataFrame, target: str = "target", prediction: str = "prediction",
                           check: bool = True) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Per-model comparison of the current snapshot against the reference.

    Returns (comparison, dataset metrics, class metrics, confusion cells).
    Raises when a label column is missing or a side has no evaluable row.
    """
    for col in (target, prediction):
        if col not in df.columns:
            raise ValueError(f"column {col!r} is missing")
    universe = clf.label_universe(df, target=target, prediction=prediction)
    per_class = clf.class_metrics(df, universe, target=target, prediction=prediction)
    overall = clf.dataset_performance(df, per_class, target=target, prediction=prediction)
    if check:
        sides = {(r["model_name"], r["snapshot"]): r["evaluated_rows"] for r in
                 overall.select("model_name", "snapshot", "evaluated_rows").collect()}
        models = {m for m, _ in sides}
        empty = [(m, s) for m in models for s in ("reference", "current") if not sides.get((m, s))]
        if empty:
            raise ValueError(f"no evaluable rows for {empty}")
    ref = overall.where(F.col("snapshot") == "reference").select(
        "model_name", *[F.col(c).alias(f"reference_{c}") for c in ("accuracy", "macro_f1", "weighted_f1")])
    cur = overall.where(F.col("snapshot") == "current").select(
        "model_name", *[F.col(c).alias(f"current_{c}") for c in ("accuracy", "macro_f1", "weighted_f1")])
    f1s = per_class.groupBy("model_name", "label").agg(
        F.max(F.when(F.col("snapshot") == "reference", F.col("f1_score"))).alias("_rf"),
        F.max(F.when(F.col("snapshot") == "current", F.col("f1_score"))).alias("_cf"))
    drops = f1s.where(round9(F.col("_rf") - F.col("_cf")) >= CLASS_F1_DROP).groupBy("model_name").agg(
        F.array_sort(F.collect_list("label")).alias("classes_with_f1_drop"))
    t = ref.join(cur, on="model_name").join(drops, on="model_name", how="left")
    t = t.withColumns({
        "accuracy_delta": F.col("current_accuracy") - F.col("reference_accuracy"),
        "macro_f1_delta": F.col("current_macro_f1") - F.col("reference_macro_f1"),
        "weighted_f1_delta": F.col("current_weighted_f1") - F.col("reference_weighted_f1"),
        "classes_with_f1_drop": F.coalesce(F.col("classes_with_f1_drop"), F.array().cast("array<string>")),
    })
    alert = ((round9(F.col("accuracy_delta")) <= ACCURACY_DROP) | (round9(F.col("macro_f1_delta")) <= MACRO_F1_DROP)
             | (F.size("classes_with_f1_drop") > 0))
    comparison = t.select("model_name", "reference_accuracy", "current_accuracy", "accuracy_delta",
                          "reference_macro_f1", "current_macro_f1", "macro_f1_delta", "weighted_f1_delta",
                          "classes_with_f1_drop", alert.alias("alert_detected"))
    cells = clf.confusion_matrix(df, universe, target=target, prediction=prediction)
    return comparison, overall, per_class, cells


def performance_json(comparison: DataFrame, overall: DataFrame, per_class: DataFrame,
                     cells: DataFrame) -> DataFrame:
    """One nested record per model: alert, deltas, dropped classes and for each
    side its counts, metrics, class metrics and confusion matrix."""
    keys = ["model_name", "snapshot"]
    classes = per_class.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "label", "support", "precision", "recall", "f1_score"))).alias("class_metrics"))
    matrix = cells.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "actual", "predicted", "count"))).alias("confusion_matrix"))
    side = overall.join(classes, on=keys, how="left").join(matrix, on=keys, how="left")
    side = side.select(*keys, F.struct(*[c for c in side.columns if c not in keys]).alias("side"))
    per_model = side.groupBy("model_name").agg(
        F.max(F.when(F.col("snapshot") == "reference", F.col("side"))).alias("reference"),
        F.max(F.when(F.col("snapshot") == "current", F.col("side"))).alias("current"))
    return comparison.join(per_model, on="model_name", how="left")


def performance_report_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Compare each sentiment model's snapshots and write one JSON report per model."""
    comparison, overall, per_class, cells = performance_comparison(_sentiment(spark, root))
    report = performance_json(comparison, overall, per_class, cells)
    path = output or work_path(spark, "performance_report")
    report.write.mode("overwrite").partitionBy("model_name").json(path)
    return comparison


def performance_loss_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """The products, categories and review lengths in which a sentiment model errs more than it did."""
    reviews = clean_review_table(spark, root).select(
        "review_id", "name", "primary_categories", length_segment_of(word_count("reviews_text")).alias("length_segment"))
    scores = _sentiment(spark, root).where(F.col("target").isNotNull() & F.col("prediction").isNotNull()).select(
        "review_id", "model_name", "snapshot", (F.col("target") != F.col("prediction")).alias("error"))
    return clf.segment_errors(scores.join(reviews, "review_id", "left"), ["name", "primary_categories", "length_segment"])
