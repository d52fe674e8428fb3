"""One long metrics table comparing a reference and a current snapshot:
data quality per side, numeric and categorical summaries, drift, and
classification quality when label columns are given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.operators import drift
from revsight.plans.common import raw_table
from revsight.plans.drift import review_sides
from revsight.plans.scores import performance_comparison

SCHEMA = "section string, column string, metric string, reference_value double, current_value double"


def quality_metrics(tagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows, null share and distinct non-null values of each column per side."""
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in columns]
    long = tagged.select(drift.SIDE, F.inline(F.array(*structs)))
    per = long.groupBy("column", drift.SIDE).agg(
        F.count("*").alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_distinct("v").alias("distinct"))
    pivoted = per.groupBy("column").agg(*[
        F.max(F.when(F.col(drift.SIDE) == s, F.col(m))).alias(f"{m}_{s}")
        for m in ("rows", "nulls", "distinct") for s in (0, 1)])
    metric = lambda name, r, c: F.struct(F.lit("quality").alias("section"), F.col("column"), F.lit(name).alias("metric"),
                                          r.cast("double").alias("reference_value"), c.cast("double").alias("current_value"))
    share = lambda n, d: F.when(F.col(d) > 0, F.col(n) / F.col(d))
    return pivoted.select(F.inline(F.array(
        metric("rows", F.col("rows_0"), F.col("rows_1")),
        metric("null_share", share("nulls_0", "rows_0"), share("nulls_1", "rows_1")),
        metric("distinct_values", F.col("distinct_0"), F.col("distinct_1")))))


def numeric_metrics(tagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and median of each numeric column per side, from one per-value table."""
    summ = drift.side_summaries(drift.numeric_cdf(drift.numeric_values(tagged, columns)))
    metric = lambda name, r, c: F.struct(F.lit("numeric").alias("section"), F.col("column"), F.lit(name).alias("metric"),
                                          F.col(r).alias("reference_value"), F.col(c).alias("current_value"))
    return summ.select(F.inline(F.array(metric("mean", "reference_mean", "current_mean"),
                                        metric("median", "ref_q5", "cur_median"))))


def drift_metrics(report: DataFrame) -> DataFrame:
    """Each drift statistic as a metric row (the value in the current column)."""
    metric = lambda name, v: F.struct(F.lit("drift").alias("section"), F.col("column"), F.lit(name).alias("metric"),
                                       F.lit(None).cast("double").alias("reference_value"),
                                       v.cast("double").alias("current_value"))
    return report.select(F.inline(F.array(
        metric("psi", F.col("primary_value")),
        F.struct(F.lit("drift").alias("section"), F.col("column"),
                 F.lower(F.col("secondary_metric")).alias("metric"),
                 F.lit(None).cast("double").alias("reference_value"),
                 F.col("secondary_value").cast("double").alias("current_value")),
        metric("drift_detected", F.col("drift_detected").cast("int")),
        F.struct(F.lit("drift").alias("section"), F.col("column"), F.lit("missing_rate").alias("metric"),
                 F.col("reference_missing_rate").alias("reference_value"),
                 F.col("current_missing_rate").alias("current_value")))))


def monitoring_suite(reference: DataFrame, current: DataFrame, text_columns: Sequence[str] = (),
                     target: str | None = None, prediction: str | None = None) -> DataFrame:
    ref = drift.add_text_monitor_features(reference, text_columns)
    cur = drift.add_text_monitor_features(current, text_columns)
    numeric, categorical = drift.monitored_columns(ref, cur)
    tagged = drift.tag_sides(ref, cur, numeric + categorical)
    parts = [quality_metrics(tagged, numeric + categorical)]
    if numeric:
        parts.append(numeric_metrics(tagged, numeric))
    parts.append(drift_metrics(drift.drift_report(ref, cur)))
    if target and prediction:
        both = (ref.select(F.lit("model").alias("model_name"), F.lit("reference").alias("snapshot"),
                           F.col(target).cast("string").alias("target"),
                           F.col(prediction).cast("string").alias("prediction"))
                .unionByName(cur.select(F.lit("model").alias("model_name"), F.lit("current").alias("snapshot"),
                                        F.col(target).cast("string").alias("target"),
                                        F.col(prediction).cast("string").alias("prediction"))))
        comparison, _, _, _ = performance_comparison(both)
        metric = lambda name, r, c: F.struct(F.lit("classification").alias("section"), F.lit(None).cast("string").alias("column"),
                                              F.lit(name).alias("metric"), F.col(r).alias("reference_value"),
                                              F.col(c).alias("current_value"))
        parts.append(comparison.select(F.inline(F.array(
            metric("accuracy", "reference_accuracy", "current_accuracy"),
            metric("macro_f1", "reference_macro_f1", "current_macro_f1")))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monitoring_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """The review export against the newer batch, review text included."""
    ref, cur = review_sides(spark, root, text_features=False)
    return monitoring_suite(ref, cur, text_columns=["reviews_text"])


def sentiment_monitoring_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """Reference against current scored sentiment rows, with classification quality."""
    scores = raw_table(spark, root, "sentiment_scores").drop("score_id", "review_id", "scored_at")
    ref = scores.where(F.col("snapshot") == "reference").drop("snapshot")
    cur = scores.where(F.col("snapshot") == "current").drop("snapshot")
    return monitoring_suite(ref, cur, target="target", prediction="prediction")
