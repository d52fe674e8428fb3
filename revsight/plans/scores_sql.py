"""Reference SQL (DuckDB dialect) for the model-quality jobs on scored tables."""

from revsight.plans.profiling_sql import LENGTH_SEGMENT_SQL

BINARY_METRICS_SQL = """
WITH c AS (
  SELECT model_name, snapshot,
         count(*) FILTER (WHERE sales_drop_risk = 1 AND predicted_risk = 1) AS tp,
         count(*) FILTER (WHERE sales_drop_risk <> 1 AND predicted_risk = 1) AS fp,
         count(*) FILTER (WHERE sales_drop_risk = 1 AND predicted_risk <> 1) AS fn,
         count(*) FILTER (WHERE sales_drop_risk <> 1 AND predicted_risk <> 1) AS tn
  FROM risk_scores WHERE sales_drop_risk IS NOT NULL AND predicted_risk IS NOT NULL
  GROUP BY model_name, snapshot
), m AS (
  SELECT *, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM c
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
"""

ROC_AUC_SQL = """
WITH s AS (
  SELECT model_name, snapshot, risk_probability AS p,
         count(*) FILTER (WHERE sales_drop_risk = 1) AS pos,
         count(*) FILTER (WHERE sales_drop_risk <> 1) AS neg
  FROM risk_scores WHERE sales_drop_risk IS NOT NULL AND risk_probability IS NOT NULL
  GROUP BY model_name, snapshot, risk_probability
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, snapshot ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT model_name, snapshot, sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY model_name, snapshot
"""

THRESHOLD_SWEEP_SQL = """
WITH rows AS (
  SELECT model_name, snapshot, sales_drop_risk AS y, risk_probability AS p
  FROM risk_scores WHERE sales_drop_risk IS NOT NULL AND risk_probability IS NOT NULL
), grid AS (SELECT k / 100.0 AS threshold FROM range(20, 71) t(k)),
c AS (
  SELECT model_name, snapshot, threshold,
         count(*) FILTER (WHERE y = 1 AND p >= threshold) AS tp,
         count(*) FILTER (WHERE y <> 1 AND p >= threshold) AS fp,
         count(*) FILTER (WHERE y = 1 AND p < threshold) AS fn,
         count(*) FILTER (WHERE y <> 1 AND p < threshold) AS tn
  FROM rows, grid GROUP BY model_name, snapshot, threshold
), m AS (
  SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM c
), auc AS ({roc})
SELECT m.model_name, m.snapshot, threshold, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       auc.roc_auc
FROM m JOIN auc USING (model_name, snapshot)
""".replace("{roc}", ROC_AUC_SQL)

_SENTIMENT_UNIVERSE = """
universe AS (
  SELECT model_name, label, bool_or(snapshot = 'reference') AS in_reference,
         bool_or(snapshot = 'current') AS in_current
  FROM (SELECT model_name, snapshot, target AS label FROM sentiment_scores
        UNION ALL SELECT model_name, snapshot, prediction FROM sentiment_scores)
  WHERE label IS NOT NULL GROUP BY model_name, label
)"""

LABEL_UNIVERSE_SQL = f"WITH {_SENTIMENT_UNIVERSE} SELECT * FROM universe"

CONFUSION_MATRIX_SQL = f"""
WITH {_SENTIMENT_UNIVERSE},
groups AS (SELECT DISTINCT model_name, snapshot FROM sentiment_scores),
cells AS (
  SELECT model_name, snapshot, target AS actual, prediction AS predicted, count(*) AS count
  FROM sentiment_scores WHERE target IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
)
SELECT g.model_name, g.snapshot, a.label AS actual, p.label AS predicted, coalesce(c.count, 0) AS count
FROM groups g JOIN universe a ON a.model_name = g.model_name JOIN universe p ON p.model_name = g.model_name
LEFT JOIN cells c ON c.model_name = g.model_name AND c.snapshot = g.snapshot
                 AND c.actual = a.label AND c.predicted = p.label
"""

CLASS_METRICS_SQL = f"""
WITH {_SENTIMENT_UNIVERSE},
groups AS (SELECT DISTINCT model_name, snapshot FROM sentiment_scores),
ev AS (SELECT * FROM sentiment_scores WHERE target IS NOT NULL AND prediction IS NOT NULL),
m AS (
  SELECT g.model_name, g.snapshot, u.label,
         (SELECT count(*) FROM ev WHERE ev.model_name = g.model_name AND ev.snapshot = g.snapshot
                                    AND ev.target = u.label) AS support,
         (SELECT count(*) FROM ev WHERE ev.model_name = g.model_name AND ev.snapshot = g.snapshot
                                    AND ev.prediction = u.label) AS predicted,
         (SELECT count(*) FROM ev WHERE ev.model_name = g.model_name AND ev.snapshot = g.snapshot
                                    AND ev.prediction = u.label AND ev.target = u.label) AS correct
  FROM groups g JOIN universe u ON u.model_name = g.model_name
), p AS (
  SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall
  FROM m
)
SELECT model_name, snapshot, label, support, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1_score
FROM p
"""

DATASET_PERFORMANCE_SQL = f"""
WITH cm AS ({CLASS_METRICS_SQL}),
t AS (
  SELECT model_name, snapshot, count(*) AS row_count,
         count(*) FILTER (WHERE target IS NOT NULL AND prediction IS NOT NULL) AS evaluated_rows,
         count(*) FILTER (WHERE target = prediction) AS correct
  FROM sentiment_scores GROUP BY model_name, snapshot
), a AS (
  SELECT model_name, snapshot, avg(precision) AS macro_precision, avg(recall) AS macro_recall,
         avg(f1_score) AS macro_f1, sum(support) AS s, sum(support * precision) AS wp,
         sum(support * recall) AS wr, sum(support * f1_score) AS wf
  FROM cm GROUP BY model_name, snapshot
)
SELECT t.model_name, t.snapshot, row_count, evaluated_rows, row_count - evaluated_rows AS dropped_rows,
       CASE WHEN evaluated_rows > 0 THEN correct / evaluated_rows ELSE 0 END AS accuracy,
       macro_precision, macro_recall, macro_f1,
       CASE WHEN s > 0 THEN wp / s ELSE 0 END AS weighted_precision,
       CASE WHEN s > 0 THEN wr / s ELSE 0 END AS weighted_recall,
       CASE WHEN s > 0 THEN wf / s ELSE 0 END AS weighted_f1
FROM t JOIN a USING (model_name, snapshot)
"""

BALANCED_ACCURACY_SQL = f"""
WITH cm AS ({CLASS_METRICS_SQL})
SELECT model_name, snapshot, CAST(count(*) FILTER (WHERE support > 0) AS INTEGER) AS classes,
       avg(recall) FILTER (WHERE support > 0) AS balanced_accuracy
FROM cm GROUP BY model_name, snapshot
"""

BEST_THRESHOLD_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL}),
r AS (SELECT *, round(f1, 9) AS rf, round(precision, 9) AS rp, round(recall, 9) AS rr FROM s),
f AS (SELECT *, row_number() OVER (PARTITION BY model_name, snapshot ORDER BY rf DESC, rr DESC, rp DESC, threshold) AS k FROM r),
q AS (SELECT *, max(CASE WHEN rp >= 0.35 THEN 1 ELSE 0 END) OVER (PARTITION BY model_name, snapshot) AS anyq FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY model_name, snapshot ORDER BY
                  CASE WHEN rp >= 0.35 THEN 1 ELSE 0 END DESC, rf DESC, rp DESC,
                  CASE WHEN anyq = 1 THEN rr ELSE 0 END DESC, threshold) AS k FROM q)
SELECT model_name, snapshot, 'f1' AS rule, threshold, accuracy, precision, recall, f1, rp >= 0.35 AS floor_met FROM f WHERE k = 1
UNION ALL
SELECT model_name, snapshot, 'precision_floor_0.35', threshold, accuracy, precision, recall, f1, rp >= 0.35 FROM p WHERE k = 1
"""

_RISK_METRICS = f"""
b AS ({BINARY_METRICS_SQL}), a AS ({ROC_AUC_SQL}),
m AS (SELECT b.model_name, b.snapshot, accuracy, precision, recall, f1, roc_auc
      FROM b FULL JOIN a ON a.model_name = b.model_name AND a.snapshot = b.snapshot)"""

MODEL_LEADERBOARD_SQL = f"""
WITH {_RISK_METRICS},
r AS (SELECT snapshot, model_name, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision,
             round(recall, 4) AS recall, round(f1, 4) AS f1, round(roc_auc, 4) AS roc_auc FROM m),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot ORDER BY f1 DESC NULLS LAST, roc_auc DESC NULLS LAST,
                                        model_name) AS INTEGER) AS rank FROM r)
SELECT *, rank = 1 AS is_best FROM k
"""

COMPOSITE_SELECTION_SQL = f"""
WITH {_RISK_METRICS},
s AS (SELECT snapshot, model_name,
             0.42 * coalesce(f1, 0) + 0.28 * coalesce(roc_auc, 0) + 0.22 * coalesce(precision, 0)
             + 0.08 * coalesce(recall, 0) - CASE WHEN coalesce(precision, 0) < 0.25 THEN 0.05 ELSE 0 END AS score
      FROM m)
SELECT snapshot, model_name, score,
       row_number() OVER (PARTITION BY snapshot ORDER BY score DESC, model_name) = 1 AS selected
FROM s
"""

MULTICLASS_AUC_SQL = """
WITH rows AS (
  SELECT * FROM sentiment_scores
  WHERE target IS NOT NULL AND prob_negativo IS NOT NULL AND prob_neutro IS NOT NULL AND prob_positivo IS NOT NULL
), long AS (
  SELECT model_name, snapshot, 'negativo' AS label, prob_negativo AS s, target = 'negativo' AS pos FROM rows
  UNION ALL SELECT model_name, snapshot, 'neutro', prob_neutro, target = 'neutro' FROM rows
  UNION ALL SELECT model_name, snapshot, 'positivo', prob_positivo, target = 'positivo' FROM rows
), v AS (
  SELECT model_name, snapshot, label, s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n
  FROM long GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY model_name, snapshot, label ORDER BY s
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM v
), a AS (
  SELECT model_name, snapshot, label,
         CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
  FROM c GROUP BY model_name, snapshot, label
)
SELECT * FROM a
UNION ALL SELECT model_name, snapshot, 'macro', avg(auc) FROM a GROUP BY model_name, snapshot
"""

MODEL_DELTA_SQL = f"""
WITH lb AS ({MODEL_LEADERBOARD_SQL}),
long AS (
  SELECT snapshot, model_name, 'accuracy' AS metric, accuracy AS v, f1, roc_auc FROM lb
  UNION ALL SELECT snapshot, model_name, 'precision', precision, f1, roc_auc FROM lb
  UNION ALL SELECT snapshot, model_name, 'recall', recall, f1, roc_auc FROM lb
  UNION ALL SELECT snapshot, model_name, 'f1', f1, f1, roc_auc FROM lb
  UNION ALL SELECT snapshot, model_name, 'roc_auc', roc_auc, f1, roc_auc FROM lb
)
SELECT c.snapshot, c.model_name AS challenger, c.metric, b.v AS baseline_value, c.v AS challenger_value,
       c.v - b.v AS delta,
       coalesce(c.f1 > b.f1 OR (c.f1 = b.f1 AND c.roc_auc > b.roc_auc), false) AS challenger_wins
FROM long c JOIN long b ON b.snapshot = c.snapshot AND b.metric = c.metric AND b.model_name = 'lr_baseline'
WHERE c.model_name <> 'lr_baseline'
"""

THRESHOLD_COMPARISON_SQL = f"""
WITH best AS ({BEST_THRESHOLD_SQL}),
cur AS (SELECT * FROM risk_scores WHERE snapshot = 'current' AND sales_drop_risk IS NOT NULL
                                    AND risk_probability IS NOT NULL),
choice AS (SELECT DISTINCT model_name, 'default' AS kind, 0.5 AS threshold FROM cur
           UNION ALL SELECT model_name, 'tuned', threshold FROM best WHERE snapshot = 'reference' AND rule = 'f1'),
c AS (SELECT choice.model_name, kind, threshold,
             count(*) FILTER (WHERE sales_drop_risk = 1 AND risk_probability >= threshold) AS tp,
             count(*) FILTER (WHERE sales_drop_risk <> 1 AND risk_probability >= threshold) AS fp,
             count(*) FILTER (WHERE sales_drop_risk = 1 AND risk_probability < threshold) AS fn,
             count(*) FILTER (WHERE sales_drop_risk <> 1 AND risk_probability < threshold) AS tn
      FROM choice JOIN cur USING (model_name) GROUP BY ALL),
m AS (SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c),
auc AS ({ROC_AUC_SQL})
SELECT m.model_name, kind, threshold, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       auc.roc_auc
FROM m LEFT JOIN auc ON auc.model_name = m.model_name AND auc.snapshot = 'current'
"""

PERFORMANCE_REPORT_SQL = f"""
WITH dp AS ({DATASET_PERFORMANCE_SQL}), cm AS ({CLASS_METRICS_SQL}),
ref AS (SELECT * FROM dp WHERE snapshot = 'reference'), cur AS (SELECT * FROM dp WHERE snapshot = 'current'),
f AS (SELECT model_name, label, max(f1_score) FILTER (WHERE snapshot = 'reference') AS rf,
             max(f1_score) FILTER (WHERE snapshot = 'current') AS cf FROM cm GROUP BY ALL),
drops AS (SELECT model_name, list_sort(list(label) FILTER (WHERE round(rf - cf, 9) >= 0.10)) AS classes_with_f1_drop
          FROM f GROUP BY model_name)
SELECT ref.model_name, ref.accuracy AS reference_accuracy, cur.accuracy AS current_accuracy,
       cur.accuracy - ref.accuracy AS accuracy_delta, ref.macro_f1 AS reference_macro_f1,
       cur.macro_f1 AS current_macro_f1, cur.macro_f1 - ref.macro_f1 AS macro_f1_delta,
       cur.weighted_f1 - ref.weighted_f1 AS weighted_f1_delta,
       coalesce(drops.classes_with_f1_drop, []) AS classes_with_f1_drop,
       round(cur.accuracy - ref.accuracy, 9) <= -0.05 OR round(cur.macro_f1 - ref.macro_f1, 9) <= -0.05
         OR len(coalesce(drops.classes_with_f1_drop, [])) > 0 AS alert_detected
FROM ref JOIN cur USING (model_name) LEFT JOIN drops USING (model_name)
"""

# The sweep over 0.15 to 0.80 holds the metrics at 0.5 as well as those at every threshold to choose from.
MODEL_PROMOTION_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL.replace("range(20, 71)", "range(15, 81)")}),
r AS (SELECT *, round(precision, 9) >= 0.35 AS met FROM s WHERE snapshot = 'reference'),
pick AS (SELECT model_name, threshold, met AS floor_met,
                row_number() OVER (PARTITION BY model_name ORDER BY met DESC, round(f1, 9) DESC, round(precision, 9) DESC,
                                   CASE WHEN met THEN round(recall, 9) END DESC, threshold) AS k FROM r),
score AS (SELECT model_name, 0.38 * f1 + 0.32 * coalesce(roc_auc, 0) + 0.24 * precision + 0.06 * recall
                             - CASE WHEN round(precision, 9) < 0.30 THEN 0.04 ELSE 0 END AS score
          FROM r WHERE threshold = 0.5)
SELECT score.model_name, score, row_number() OVER (ORDER BY round(score, 9) DESC, score.model_name) = 1 AS promoted,
       pick.threshold, floor_met, cur.accuracy, cur.precision, cur.recall, cur.f1, cur.roc_auc
FROM score JOIN pick ON pick.model_name = score.model_name AND k = 1
LEFT JOIN s AS cur ON cur.model_name = score.model_name AND cur.snapshot = 'current' AND cur.threshold = pick.threshold
"""

PERFORMANCE_LOSS_BY_SEGMENT_SQL = f"""
WITH lengths AS ({LENGTH_SEGMENT_SQL}),
rows AS (
  SELECT model_name, snapshot, CAST(target <> prediction AS INTEGER) AS error, name, primary_categories, segment
  FROM sentiment_scores LEFT JOIN (SELECT DISTINCT review_id, name, primary_categories FROM product_reviews) USING (review_id)
  LEFT JOIN lengths USING (review_id)
  WHERE target IS NOT NULL AND prediction IS NOT NULL AND snapshot IN ('reference', 'current')),
long AS (SELECT model_name, snapshot, error, 'name' AS dimension, coalesce(name, '__MISSING__') AS value FROM rows
         UNION ALL SELECT model_name, snapshot, error, 'primary_categories', coalesce(primary_categories, '__MISSING__') FROM rows
         UNION ALL SELECT model_name, snapshot, error, 'length_segment', coalesce(segment, '__MISSING__') FROM rows),
total AS (SELECT model_name, count(*) FILTER (WHERE snapshot = 'reference') AS ref,
                 count(*) FILTER (WHERE snapshot = 'current') AS cur FROM rows GROUP BY model_name)
SELECT model_name, dimension, value, count(*) FILTER (WHERE snapshot = 'reference') AS reference_rows,
       count(*) FILTER (WHERE snapshot = 'current') AS current_rows,
       avg(1 - error) FILTER (WHERE snapshot = 'reference') AS reference_accuracy,
       avg(1 - error) FILTER (WHERE snapshot = 'current') AS current_accuracy,
       CASE WHEN any_value(ref) > 0 AND any_value(cur) > 0
            THEN coalesce(sum(error) FILTER (WHERE snapshot = 'current'), 0) / any_value(cur)
                 - coalesce(sum(error) FILTER (WHERE snapshot = 'reference'), 0) / any_value(ref) END AS added_error
FROM long JOIN total USING (model_name) GROUP BY model_name, dimension, value
"""
