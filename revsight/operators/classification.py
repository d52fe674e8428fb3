"""Classification quality from scored rows.

Every metric is a grouped aggregation over (group keys, label, prediction)
counts or over per-score counts, so scored tables of any size reduce to a
few rows per group before any per-group logic runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.reviews import ratio_or_zero, round9, safe_ratio
from revsight.operators.ranks import cuts_below, value_counts_cdf

# ---------------------------------------------------------------- binary


def binary_counts(df: DataFrame, keys: Sequence[str], label: str, prediction: F.Column) -> DataFrame:
    """tp, fp, fn, tn per group with class 1 positive; rows with a null label
    or prediction are left out."""
    y, p = F.col(label), prediction
    rows = df.where(y.isNotNull() & p.isNotNull())
    return rows.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"), F.count_if((y != 1) & (p != 1)).alias("tn"))


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; zero denominators give 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    out = counts.withColumns({
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
    })
    pr = F.col("precision") + F.col("recall")
    return out.withColumn("f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"), pr))


def roc_auc(df: DataFrame, keys: Sequence[str], score: str, positive: F.Column) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs where
    the positive scores higher, ties counting one half (Mann-Whitney U).

    Rows are first reduced to per-score counts; running negative counts come
    from range-bucketed running totals, not a whole-group sort.
    """
    rows = df.where(F.col(score).isNotNull() & positive.isNotNull())
    cdf = value_counts_cdf(rows, list(keys), score, measures={
        "pos": positive.cast("long"), "neg": (~positive).cast("long")})
    below = F.col("cum_neg") - F.col("neg")
    agg = cdf.groupBy(*keys).agg(
        F.max("total_pos").alias("positives"), F.max("total_neg").alias("negatives"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"))
    return agg.select(*keys, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"))


def _rank_sums(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """For each group in a partition: its lowest score, its positives and negatives, and the pairs won among them."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    *groups, score, positive = (table[name].to_numpy() for name in (*keys, "_score", "_positive"))
    order = np.lexsort((score, *reversed(groups)))
    groups, score, positive = [g[order] for g in groups], score[order], positive[order]
    new_group = np.append(True, np.any([g[1:] != g[:-1] for g in groups], axis=0))
    ties = np.flatnonzero(new_group | np.append(True, score[1:] != score[:-1]))
    pos, neg = np.add.reduceat(positive, ties), np.add.reduceat(1 - positive, ties)
    first = np.flatnonzero(new_group[ties])
    earlier = np.cumsum(neg) - neg
    below = earlier - np.repeat(earlier[first], np.diff(np.append(first, len(ties))))
    yield pa.RecordBatch.from_pydict(
        {key: g[ties[first]] for key, g in zip(keys, groups)}
        | {"_lowest": score[ties[first]], "pos": np.add.reduceat(pos, first), "neg": np.add.reduceat(neg, first),
           "won": np.add.reduceat(pos * (below + 0.5 * neg), first)})


def roc_auc_of_many(df: DataFrame, keys: Sequence[str], score: str, positive: F.Column) -> DataFrame:
    """``roc_auc`` for hundreds of groups with whole-number keys, such as all candidates of a search.

    Rows are range-partitioned once by group and score. Each partition counts the
    pairs within it, and a few sums per partition give those across partitions.
    """
    keys = list(keys)
    rows = df.where(F.col(score).isNotNull() & positive.isNotNull()).select(
        *[F.col(k).cast("long").alias(k) for k in keys], F.col(score).cast("double").alias("_score"),
        positive.cast("long").alias("_positive"))
    parts = rows.repartitionByRange(*keys, "_score").mapInArrow(
        lambda batches: _rank_sums(batches, keys),
        ", ".join([*[f"`{k}` long" for k in keys], "_lowest double, pos long, neg long, won double"]))
    earlier = Window.partitionBy(*keys).orderBy("_lowest").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(earlier), F.lit(0))
    agg = parts.withColumn("won", F.col("won") + F.col("pos") * below).groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("won").alias("_u"))
    return agg.select(*keys, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"))


# Cut points of the approximate AUC.
AUC_CUTS = 511


def approx_roc_auc(df: DataFrame, keys: Sequence[str], score: str, positive: F.Column) -> DataFrame:
    """ROC AUC from score buckets of equal rank, whatever the scores' size.

    A sketch cuts each group at ``AUC_CUTS`` evenly spaced ranks. A score that
    many rows share is a cut point itself and keeps a bucket of its own. Other
    pairs within a bucket count as ties, which moves the result by less than
    1 / AUC_CUTS, as a bucket holds no larger share of the rows.
    """
    rows = df.where(F.col(score).isNotNull() & positive.isNotNull()).select(
        *keys, F.col(score).cast("double").alias("_s"), positive.alias("_pos"))
    ranks = F.array(*[F.lit(i / (AUC_CUTS + 1)) for i in range(1, AUC_CUTS + 1)])
    cuts = F.broadcast(rows.groupBy(*keys).agg(F.percentile_approx("_s", ranks, F.lit(10_000)).alias("_cuts")))
    at_cut = F.coalesce(F.get("_cuts", F.col("_below")) == F.col("_s"), F.lit(False))
    buckets = (rows.join(cuts, list(keys)).withColumn("_below", cuts_below("_cuts", "_s", AUC_CUTS))
               .groupBy(*keys, (2 * F.col("_below") + at_cut.cast("int")).alias("_b"))
               .agg(F.count_if("_pos").alias("pos"), F.count_if(~F.col("_pos")).alias("neg")))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_lower", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = buckets.groupBy(*keys).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                     F.sum(F.col("pos") * (F.col("_lower") + 0.5 * F.col("neg"))).alias("_u"))
    return agg.select(*keys, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc_approx"))


def threshold_index(p: F.Column, steps: int = 100) -> F.Column:
    """Largest k in 0..steps with k / steps <= p, using exact double comparisons."""
    k0 = F.floor(p * steps)
    up = (k0 + 1) / F.lit(float(steps))
    cur = k0 / F.lit(float(steps))
    return F.when(up <= p, k0 + 1).when(cur > p, k0 - 1).otherwise(k0).cast("int")


def threshold_sweep(df: DataFrame, keys: Sequence[str], label: str, score: str,
                    k_from: int = 20, k_to: int = 70, steps: int = 100) -> DataFrame:
    """Metrics of predicting 1 when score >= k / steps for each grid point.

    Each row is reduced to the highest grid point it passes; each distinct
    (group, point, label) count is then spread over the grid points it passes,
    a bounded expansion of at most the grid size.
    """
    y = F.col(label)
    rows = df.where(y.isNotNull() & F.col(score).isNotNull())
    counts = rows.groupBy(*keys, threshold_index(F.col(score), steps).alias("_k")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg"))
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    spread = counts.where(F.col("_k") >= k_from).select(
        *keys, "pos", "neg", F.explode(F.sequence(F.lit(k_from), F.least(F.col("_k"), F.lit(k_to)))).alias("k"))
    passed = spread.groupBy(*keys, "k").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    grid = totals.select(*keys, "P", "N", F.explode(F.sequence(F.lit(k_from), F.lit(k_to))).alias("k"))
    full = grid.join(passed, on=[*keys, "k"], how="left").fillna(0, subset=["tp", "fp"])
    full = full.select(*keys, (F.col("k") / F.lit(float(steps))).alias("threshold"),
                       F.col("tp"), F.col("fp"), (F.col("P") - F.col("tp")).alias("fn"),
                       (F.col("N") - F.col("fp")).alias("tn"))
    return with_binary_metrics(full)


def best_thresholds(sweep: DataFrame, keys: Sequence[str], floor: float = 0.35) -> DataFrame:
    """Two picks per group: by F1 (then recall, precision, lowest threshold) and
    under a precision floor (F1, precision, recall among qualifying rows, or
    F1, precision over all rows when none qualifies)."""
    f1, pr, rc = round9(F.col("f1")), round9(F.col("precision")), round9(F.col("recall"))
    g = Window.partitionBy(*keys)
    by_f1 = sweep.withColumn("_r", F.row_number().over(
        g.orderBy(f1.desc(), rc.desc(), pr.desc(), F.col("threshold").asc())))
    plain = by_f1.where(F.col("_r") == 1).withColumn("rule", F.lit("f1"))
    q = (pr >= floor).cast("int")
    any_q = F.max(q).over(g)
    floored = sweep.withColumn("_q", q).withColumn("_any", any_q)
    recall_key = F.when(F.col("_any") == 1, rc).otherwise(F.lit(0.0))
    floored = floored.withColumn("_r", F.row_number().over(
        g.orderBy(F.col("_q").desc(), f1.desc(), pr.desc(), recall_key.desc(), F.col("threshold").asc())))
    floor_pick = floored.where(F.col("_r") == 1).withColumn("rule", F.lit(f"precision_floor_{floor}"))
    cols = [*keys, "rule", "threshold", "accuracy", "precision", "recall", "f1"]
    both = plain.select(*cols).unionByName(floor_pick.select(*cols))
    return both.withColumn("floor_met", round9(F.col("precision")) >= floor)


# Metric weights of two composite scores, with the precision below which a penalty applies.
BALANCED_CHOICE = {"weights": (("f1", 0.42), ("roc_auc", 0.28), ("precision", 0.22), ("recall", 0.08)),
                   "precision_floor": 0.25, "penalty": 0.05}
PRECISION_MINDED_CHOICE = {"weights": (("f1", 0.38), ("roc_auc", 0.32), ("precision", 0.24), ("recall", 0.06)),
                           "precision_floor": 0.30, "penalty": 0.04}


def composite_score(weights, precision_floor: float, penalty: float, prefix: str = "") -> F.Column:
    """Weighted sum of the metric columns ``prefix + name``, nulls as 0, less a penalty under a precision floor."""
    metric = lambda name: F.coalesce(F.col(prefix + name), F.lit(0.0))
    score = sum((F.lit(w) * metric(m) for m, w in weights), F.lit(0.0))
    return score - F.when(round9(metric("precision")) < precision_floor, penalty).otherwise(0.0)


def composite_scores(metrics: DataFrame, keys: Sequence[str], choose_within: Sequence[str],
                     choice: dict = BALANCED_CHOICE, name_col: str = "model_name") -> DataFrame:
    """The composite score of each row; the best per ``choose_within`` group is
    selected (ties to the smallest name)."""
    scored = metrics.withColumn("score", composite_score(**choice))
    rank = F.row_number().over(Window.partitionBy(*choose_within).orderBy(F.desc("score"), F.asc(name_col)))
    return scored.withColumn("selected", rank == 1).select(*keys, "score", "selected")


def metrics_at_thresholds(scored: DataFrame, thresholds: DataFrame, model: str, label: str, score: str) -> DataFrame:
    """Binary metrics and ROC AUC of each model's rows at each of its ``thresholds``, whose columns are kept.

    ``thresholds`` has a few rows per model, so the rows are expanded by a small factor.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    counts = binary_counts(rows.join(thresholds, on=model), thresholds.columns, label,
                           (F.col(score) >= F.col("threshold")).cast("int"))
    auc = roc_auc(rows, [model], score, F.col(label) == 1).select(model, "roc_auc")
    return with_binary_metrics(counts).join(auc, on=model, how="left")


def segment_errors(scored: DataFrame, dimensions: Sequence[str], missing: str = "__MISSING__") -> DataFrame:
    """Where the errors that a model added between the snapshots come from.

    ``scored`` has model_name, snapshot, a boolean ``error`` and one text column
    per dimension. For every value of a dimension: its rows and accuracy in either
    snapshot, and ``added_error``, its part of the model's change in error rate;
    over the values of one dimension these parts add up to the whole change.
    """
    sides = ("reference", "current")
    rows = scored.where(F.col("snapshot").isin(*sides))

    def counts(suffix: str) -> list[F.Column]:
        return [F.count_if((F.col("snapshot") == side) & cond).alias(f"{side}_{name}{suffix}")
                for side in sides for name, cond in (("rows", F.lit(True)), ("errors", F.col("error")))]

    long = rows.select("model_name", "snapshot", "error", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit(missing)).alias("value")) for d in dimensions])))
    per_value = long.groupBy("model_name", "dimension", "value").agg(*counts(""))
    per_model = rows.groupBy("model_name").agg(*counts("_all"))
    part = {s: safe_ratio(F.col(f"{s}_errors"), F.col(f"{s}_rows_all")) for s in sides}
    return per_value.join(per_model, on="model_name").select(
        "model_name", "dimension", "value", *[f"{s}_rows" for s in sides],
        *[safe_ratio(F.col(f"{s}_rows") - F.col(f"{s}_errors"), F.col(f"{s}_rows")).alias(f"{s}_accuracy") for s in sides],
        (part["current"] - part["reference"]).alias("added_error"))


# ---------------------------------------------------------------- multiclass


def label_universe(df: DataFrame, model: str = "model_name", snapshot: str = "snapshot",
                   target: str = "target", prediction: str = "prediction",
                   sides=("reference", "current")) -> DataFrame:
    """Every non-null target or prediction of a model on either snapshot."""
    labels = (df.select(model, snapshot, F.col(target).alias("label"))
              .unionByName(df.select(model, snapshot, F.col(prediction).alias("label")))
              .where(F.col("label").isNotNull()))
    return labels.groupBy(model, "label").agg(
        *[F.bool_or(F.col(snapshot) == s).alias(f"in_{s}") for s in sides])


def confusion_cells(df: DataFrame, keys: Sequence[str], target: str, prediction: str) -> DataFrame:
    rows = df.where(F.col(target).isNotNull() & F.col(prediction).isNotNull())
    return rows.groupBy(*keys, F.col(target).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count("*").alias("count"))


def confusion_matrix(df: DataFrame, universe: DataFrame, model: str = "model_name",
                     snapshot: str = "snapshot", target: str = "target",
                     prediction: str = "prediction") -> DataFrame:
    """Full label x label grid per (model, snapshot) with zero cells."""
    keys = [model, snapshot]
    groups = df.select(*keys).distinct()
    labels = universe.select(model, "label")
    grid = (groups.join(labels.withColumnRenamed("label", "actual"), on=model)
            .join(labels.withColumnRenamed("label", "predicted"), on=model))
    cells = confusion_cells(df, keys, target, prediction)
    return grid.join(cells, on=[*keys, "actual", "predicted"], how="left").select(
        *keys, "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def class_metrics(df: DataFrame, universe: DataFrame, model: str = "model_name",
                  snapshot: str = "snapshot", target: str = "target",
                  prediction: str = "prediction") -> DataFrame:
    """Support, precision, recall and F1 per label of the model's universe."""
    keys = [model, snapshot]
    cells = confusion_cells(df, keys, target, prediction)
    support = cells.groupBy(*keys, F.col("actual").alias("label")).agg(F.sum("count").alias("support"))
    predicted = cells.groupBy(*keys, F.col("predicted").alias("label")).agg(F.sum("count").alias("_pred"))
    correct = cells.where(F.col("actual") == F.col("predicted")).select(
        *keys, F.col("actual").alias("label"), F.col("count").alias("_ok"))
    grid = df.select(*keys).distinct().join(universe.select(model, "label"), on=model)
    t = (grid.join(support, on=[*keys, "label"], how="left")
         .join(predicted, on=[*keys, "label"], how="left")
         .join(correct, on=[*keys, "label"], how="left")
         .fillna(0, subset=["support", "_pred", "_ok"]))
    t = t.withColumns({"precision": ratio_or_zero(F.col("_ok"), F.col("_pred")),
                       "recall": ratio_or_zero(F.col("_ok"), F.col("support"))})
    t = t.withColumn("f1_score", ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                               F.col("precision") + F.col("recall")))
    return t.select(*keys, "label", F.col("support").cast("bigint"), "precision", "recall", "f1_score",
                    F.col("_ok").cast("bigint").alias("correct"))


def dataset_performance(df: DataFrame, per_class: DataFrame, model: str = "model_name",
                        snapshot: str = "snapshot", target: str = "target",
                        prediction: str = "prediction") -> DataFrame:
    """Rows, evaluated and dropped rows, accuracy, macro and weighted metrics."""
    keys = [model, snapshot]
    ok = F.col(target).isNotNull() & F.col(prediction).isNotNull()
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.count_if(ok).alias("evaluated_rows"),
        F.count_if(ok & (F.col(target) == F.col(prediction))).alias("_correct"))
    s = F.col("support")
    macro = per_class.groupBy(*keys).agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1_score").alias("macro_f1"), F.sum(s).alias("_support"),
        F.sum(s * F.col("precision")).alias("_wp"), F.sum(s * F.col("recall")).alias("_wr"),
        F.sum(s * F.col("f1_score")).alias("_wf"))
    t = counts.join(macro, on=keys, how="left")
    return t.select(
        *keys, F.col("row_count").cast("bigint"), F.col("evaluated_rows").cast("bigint"),
        (F.col("row_count") - F.col("evaluated_rows")).cast("bigint").alias("dropped_rows"),
        ratio_or_zero(F.col("_correct"), F.col("evaluated_rows")).alias("accuracy"),
        F.coalesce(F.col("macro_precision"), F.lit(0.0)).alias("macro_precision"),
        F.coalesce(F.col("macro_recall"), F.lit(0.0)).alias("macro_recall"),
        F.coalesce(F.col("macro_f1"), F.lit(0.0)).alias("macro_f1"),
        ratio_or_zero(F.col("_wp"), F.col("_support")).alias("weighted_precision"),
        ratio_or_zero(F.col("_wr"), F.col("_support")).alias("weighted_recall"),
        ratio_or_zero(F.col("_wf"), F.col("_support")).alias("weighted_f1"))


def balanced_accuracy(per_class: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean recall over the labels that occur as targets."""
    present = per_class.where(F.col("support") > 0)
    groups = per_class.select(*keys).distinct()
    agg = present.groupBy(*keys).agg(F.count("*").alias("classes"), F.avg("recall").alias("balanced_accuracy"))
    return groups.join(agg, on=list(keys), how="left").select(
        *keys, F.coalesce(F.col("classes"), F.lit(0)).cast("int").alias("classes"), "balanced_accuracy")


def one_vs_rest_auc(df: DataFrame, keys: Sequence[str], target: str, scores: dict[str, str]) -> DataFrame:
    """AUC of each class's probability against all other rows, plus the macro mean."""
    structs = [F.struct(F.lit(label).alias("label"), F.col(col).alias("score"),
                        (F.col(target) == label).alias("positive")) for label, col in scores.items()]
    long = df.select(*keys, F.inline(F.array(*structs)))
    per = roc_auc(long, [*keys, "label"], "score", F.col("positive")).select(*keys, "label",
                                                                           F.col("roc_auc").alias("auc"))
    macro = per.groupBy(*keys).agg(F.avg("auc").alias("auc")).select(*keys, F.lit("macro").alias("label"), "auc")
    return per.unionByName(macro)
