"""Classification metrics against golden values and brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsight.operators import classification as clf


def test_binary_metrics_golden(spark):
    rows = [(1, 1)] * 4 + [(0, 1)] * 8 + [(1, 0)] * 9 + [(0, 0)] * 98 + [(None, 1), (1, None)]
    df = spark.createDataFrame(rows, "y int, p int").withColumn("g", F.lit("m"))
    m = clf.with_binary_metrics(clf.binary_counts(df, ["g"], "y", F.col("p"))).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (4, 8, 9, 98)
    assert [round(m[k], 4) for k in ("accuracy", "precision", "recall", "f1")] == [0.8571, 0.3333, 0.3077, 0.32]


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int").withColumn("g", F.lit("m"))
    m = clf.with_binary_metrics(clf.binary_counts(df, ["g"], "y", F.col("p"))).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_with_ties_matches_pairs(spark):
    rng = np.random.default_rng(11)
    scores = np.round(rng.random(400), 2)
    labels = (rng.random(400) < scores).astype(int)
    rows = [(float(s), int(y), "g" + str(i % 2)) for i, (s, y) in enumerate(zip(scores, labels))]
    df = spark.createDataFrame(rows, "s double, y int, g string")
    got = {r["g"]: r for r in clf.roc_auc(df, ["g"], "s", F.col("y") == 1).collect()}
    approx = {r["g"]: r for r in clf.approx_roc_auc(df, ["g"], "s", F.col("y") == 1).collect()}
    for g in ("g0", "g1"):
        sel = [(s, y) for s, y, gg in rows if gg == g]
        want = _brute_auc([s for s, _ in sel], [y for _, y in sel])
        assert got[g]["roc_auc"] == pytest.approx(want)
        assert abs(approx[g]["roc_auc_approx"] - want) < 0.005
        assert got[g]["positives"] == sum(y for _, y in sel)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.3, 1), (0.5, 1)], "s double, y int").withColumn("g", F.lit("m"))
    assert clf.roc_auc(df, ["g"], "s", F.col("y") == 1).first()["roc_auc"] is None


def test_threshold_sweep_matches_brute_force(spark):
    probs = [0.2, 0.29, 0.3, 0.45, 0.5, 0.7, 0.71, 0.05, 0.99, 0.33]
    ys = [0, 1, 0, 1, 1, 0, 1, 0, 1, 0]
    df = spark.createDataFrame([(p, y, "m") for p, y in zip(probs, ys)], "p double, y int, g string")
    sweep = {round(r["threshold"], 2): r for r in clf.threshold_sweep(df, ["g"], "y", "p").collect()}
    assert len(sweep) == 51
    for k in range(20, 71):
        t = k / 100
        pred = [1 if p >= t else 0 for p in probs]
        tp = sum(1 for a, b in zip(pred, ys) if a == b == 1)
        fp = sum(1 for a, b in zip(pred, ys) if a == 1 and b == 0)
        fn = sum(1 for a, b in zip(pred, ys) if a == 0 and b == 1)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        assert sweep[t]["precision"] == pytest.approx(prec) and sweep[t]["recall"] == pytest.approx(rec)
    best = {r["rule"]: r for r in clf.best_thresholds(
        clf.threshold_sweep(df, ["g"], "y", "p"), ["g"]).collect()}
    assert set(best) == {"f1", "precision_floor_0.35"}


def test_multiclass_universe_confusion_and_metrics(spark):
    rows = [("m", "reference", "a", "a"), ("m", "reference", "a", "b"), ("m", "reference", "b", "b"),
            ("m", "current", "a", "a"), ("m", "current", "c", "a"), ("m", "current", None, "b"),
            ("m", "current", "b", None)]
    df = spark.createDataFrame(rows, "model_name string, snapshot string, target string, prediction string")
    uni = {r["label"]: r for r in clf.label_universe(df).collect()}
    assert set(uni) == {"a", "b", "c"} and uni["c"]["in_reference"] is False and uni["c"]["in_current"]
    cm = clf.confusion_matrix(df, clf.label_universe(df)).collect()
    assert len(cm) == 18
    assert sum(r["count"] for r in cm if r["snapshot"] == "current") == 2
    per = clf.class_metrics(df, clf.label_universe(df))
    got = {(r["snapshot"], r["label"]): r for r in per.collect()}
    assert got[("reference", "b")]["precision"] == 0.5 and got[("reference", "b")]["recall"] == 1.0
    assert got[("reference", "c")]["support"] == 0 and got[("reference", "c")]["f1_score"] == 0.0
    overall = {r["snapshot"]: r for r in clf.dataset_performance(df, per).collect()}
    assert overall["current"]["dropped_rows"] == 2 and overall["current"]["accuracy"] == 0.5
    # Macro averages run over all three labels, including ones absent this side.
    ref_f1 = [got[("reference", lab)]["f1_score"] for lab in "abc"]
    assert overall["reference"]["macro_f1"] == pytest.approx(sum(ref_f1) / 3)
    bal = {r["snapshot"]: r for r in clf.balanced_accuracy(per, ["model_name", "snapshot"]).collect()}
    assert bal["reference"]["classes"] == 2 and bal["reference"]["balanced_accuracy"] == pytest.approx(0.75)


def test_approximate_auc_of_tiny_and_tied_scores(spark):
    rng = np.random.default_rng(8)
    rows = [("tiny", float(s) * 1e-7, int(rng.random() < s)) for s in rng.random(3000)]
    rows += [("tied", 0.25 if rng.random() < 0.6 else float(rng.random()), int(rng.random() < 0.1)) for _ in range(3000)]
    rows += [("rare", float(rng.random()) ** 9 + i / 3000, int(i > 2980)) for i in range(3000)]
    rows += [("two", 0.00001, 0), ("two", 0.00002, 1), ("one label", 0.5, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    exact = {r["g"]: r["roc_auc"] for r in clf.roc_auc(df, ["g"], "s", F.col("y") == 1).collect()}
    found = {r["g"]: r["roc_auc_approx"] for r in clf.approx_roc_auc(df, ["g"], "s", F.col("y") == 1).collect()}
    assert found.pop("one label") is exact.pop("one label") is None
    assert found == pytest.approx(exact, abs=0.005)


def test_auc_of_many_groups_equals_the_plain_one(spark):
    # Made-up scores: many ties, a constant score, missing scores and labels, and a group without positives.
    rows = spark.range(6000).select(
        (F.col("id") % 3).cast("int").alias("candidate"), (F.col("id") % 2).cast("int").alias("fold"),
        F.when(F.col("id") % 3 == 2, 0.5).when(F.col("id") % 41 != 0, F.pmod(F.xxhash64("id"), F.lit(500)) / 500).alias("p"),
        F.when((F.col("id") % 6 != 1) & (F.col("id") % 37 != 0), F.pmod(F.hash("id"), F.lit(2))).otherwise(0).alias("y"))
    rows = rows.withColumn("y", F.when(F.col("p") != 0.25, F.col("y")))
    plain, many = ({(r["candidate"], r["fold"]): tuple(r)[2:] for r in auc(rows, ["candidate", "fold"], "p", F.col("y") == 1).collect()}
                   for auc in (clf.roc_auc, clf.roc_auc_of_many))
    assert many == plain and len(plain) == 6
    assert plain[1, 1][2] is None and plain[2, 0][2] == 0.5
