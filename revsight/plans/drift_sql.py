"""Reference SQL (DuckDB dialect) for the categorical drift jobs."""

from pyspark.sql.types import BooleanType, FractionalType, IntegralType

from revsight.sources.schemas import NEW_REVIEWS, PRODUCT_REVIEWS


def _categorical_shared() -> list[str]:
    cur = {f.name: f.dataType for f in NEW_REVIEWS.fields}
    out = []
    for f in PRODUCT_REVIEWS.fields:
        if f.name not in cur:
            continue
        numeric = all(isinstance(t, (IntegralType, FractionalType)) and not isinstance(t, BooleanType)
                      for t in (f.dataType, cur[f.name]))
        if not numeric:
            out.append(f.name)
    return out


def _shares(columns) -> str:
    parts = []
    for c in columns:
        for side, table in ((0, "product_reviews"), (1, "new_reviews")):
            parts.append(f"SELECT {side} AS side, '{c}' AS \"column\", "
                         f"coalesce(CAST({c} AS VARCHAR), '__MISSING__') AS value FROM {table}")
    long = "\n  UNION ALL ".join(parts)
    return f"""
long AS (
  {long}
), sizes AS (SELECT (SELECT count(*) FROM product_reviews) AS nr, (SELECT count(*) FROM new_reviews) AS nc),
counts AS (
  SELECT "column", value, count(*) FILTER (WHERE side = 0) AS reference_count,
         count(*) FILTER (WHERE side = 1) AS current_count
  FROM long GROUP BY "column", value
), shares AS (
  SELECT counts.*, nr, nc,
         CASE WHEN nr > 0 THEN reference_count / nr ELSE 0 END AS reference_share,
         CASE WHEN nc > 0 THEN current_count / nc ELSE 0 END AS current_share
  FROM counts, sizes
)"""


DISTRIBUTION_COLUMNS = ("brand", "manufacturer", "primary_categories", "reviews_do_recommend", "reviews_rating")
NEW_CATEGORY_COLUMNS = ("name", "brand", "manufacturer", "primary_categories", "reviews_username")

CATEGORY_DISTRIBUTIONS_SQL = f"""
WITH {_shares(DISTRIBUTION_COLUMNS)}
SELECT "column", value, reference_count, current_count, reference_share, current_share FROM shares
"""

NEW_CATEGORIES_SQL = f"""
WITH {_shares(NEW_CATEGORY_COLUMNS)}
SELECT "column", value, current_count FROM shares WHERE reference_count = 0 AND current_count > 0
"""

TOTAL_VARIATION_SQL = f"""
WITH {_shares(_categorical_shared())}
SELECT "column", CASE WHEN max(nr) > 0 AND max(nc) > 0 THEN 0.5 * sum(abs(current_share - reference_share))
                    ELSE 0 END AS tvd
FROM shares GROUP BY "column"
"""

CATEGORICAL_PSI_SQL = f"""
WITH {_shares(_categorical_shared())},
k AS (SELECT "column", count(*) AS categories FROM shares GROUP BY "column"),
smoothed AS (
  SELECT s."column", k.categories, nr, nc,
         (reference_share + 1e-6) / (1 + k.categories * 1e-6) AS r,
         (current_share + 1e-6) / (1 + k.categories * 1e-6) AS c
  FROM shares s JOIN k USING ("column")
)
SELECT "column", max(categories) AS categories,
       CASE WHEN max(nr) > 0 AND max(nc) > 0 THEN sum((c - r) * ln(c / r)) ELSE 0 END AS psi
FROM smoothed GROUP BY "column"
"""

# White space as the word counter sees it, for RE2.
_SPACE = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}"
_TEXT = "coalesce(reviews_text, '')"
_NUMERIC = {
    "review_id": "CAST(review_id AS DOUBLE)",
    "reviews_num_helpful": "reviews_num_helpful",
    "reviews_rating": "CAST(reviews_rating AS DOUBLE)",
    "reviews_text_char_count": f"CAST(length({_TEXT}) AS DOUBLE)",
    "reviews_text_word_count": f"CAST(len(regexp_extract_all({_TEXT}, '[^{_SPACE}]+')) AS DOUBLE)",
    "reviews_text_empty": f"CASE WHEN regexp_matches({_TEXT}, '[^{_SPACE}]') THEN 0.0 ELSE 1.0 END",
}

KS_TEST_SQL = """
WITH vals AS (
  {union}
), v AS (
  SELECT "column", x, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS c
  FROM vals WHERE x IS NOT NULL GROUP BY ALL
), cum AS (
  SELECT *, sum(r) OVER w AS cr, sum(c) OVER w AS cc,
         sum(r) OVER (PARTITION BY "column") AS n, sum(c) OVER (PARTITION BY "column") AS m
  FROM v WINDOW w AS (PARTITION BY "column" ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
  SELECT "column", max(n) AS n_reference, max(m) AS n_current,
         CASE WHEN max(n) > 0 AND max(m) > 0 THEN max(abs(cr / n - cc / m)) ELSE 0 END AS ks_statistic
  FROM cum GROUP BY "column"
)
SELECT *, CASE WHEN n_reference > 0 AND n_current > 0 THEN
         least(1.0, 2 * exp(-2 * pow((sqrt(n_reference * n_current / (n_reference + n_current)) + 0.12
               + 0.11 / sqrt(n_reference * n_current / (n_reference + n_current))) * ks_statistic, 2)))
         ELSE 1.0 END AS p_value
FROM d
""".replace("{union}", "\n  UNION ALL ".join(
    f"SELECT {side} AS side, '{c}' AS \"column\", {expr} AS x FROM {table}"
    for c, expr in _NUMERIC.items() for side, table in ((0, "product_reviews"), (1, "new_reviews"))))

NUMERIC_PSI_SQL = """
WITH vals AS (
  {union}
), ref_edges AS (
  SELECT "column", list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
         AS dec
  FROM vals WHERE side = 0 AND x IS NOT NULL GROUP BY "column"
), rng AS (
  SELECT "column", min(x) AS lo, max(x) AS hi, count(*) FILTER (WHERE side = 0) AS nr,
         count(*) FILTER (WHERE side = 1) AS nc
  FROM vals WHERE x IS NOT NULL GROUP BY "column"
), spec AS (
  SELECT rng.*, CASE WHEN nr = 0 OR nc = 0 THEN NULL WHEN len(dec) > 2 THEN dec
                     WHEN abs(hi - lo) <= 1e-9 * greatest(abs(lo), abs(hi)) THEN NULL
                     ELSE list_transform(range(11), lambda i: lo + i * (hi - lo) / 10) END AS edges
  FROM rng LEFT JOIN ref_edges USING ("column")
), binned AS (
  SELECT v."column", v.side, len(list_filter(edges[2:len(edges) - 1], lambda e: e <= v.x)) AS bin
  FROM vals v JOIN spec USING ("column") WHERE v.x IS NOT NULL AND edges IS NOT NULL
), grid AS (
  SELECT "column", nr, nc, len(edges) - 1 AS bins, unnest(range(len(edges) - 1)) AS bin FROM spec WHERE edges IS NOT NULL
), cnt AS (
  SELECT "column", bin, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS c
  FROM binned GROUP BY ALL
), shares AS (
  SELECT g."column", (coalesce(c, 0) + 1e-6) / (nc + bins * 1e-6) AS cs, (coalesce(r, 0) + 1e-6) / (nr + bins * 1e-6) AS rs
  FROM grid g LEFT JOIN cnt ON cnt."column" = g."column" AND cnt.bin = g.bin
), psi AS (SELECT "column", sum((cs - rs) * ln(cs / rs)) AS psi FROM shares GROUP BY "column")
SELECT spec."column", CAST(coalesce(len(edges) - 1, 0) AS INTEGER) AS bins, coalesce(psi.psi, 0) AS psi
FROM spec LEFT JOIN psi USING ("column")
""".replace("{union}", "\n  UNION ALL ".join(
    f"SELECT {side} AS side, '{c}' AS \"column\", {expr} AS x FROM {table}"
    for c, expr in _NUMERIC.items() for side, table in ((0, "product_reviews"), (1, "new_reviews"))))


def _missing_union() -> str:
    cols = list(_NUMERIC) + _categorical_shared()
    parts = []
    for c in cols:
        expr = _NUMERIC.get(c, c)
        parts.append(f"""SELECT '{c}' AS "column",
       coalesce((SELECT avg(CASE WHEN {expr} IS NULL THEN 1.0 ELSE 0.0 END) FROM product_reviews), 0.0) AS reference_missing_rate,
       coalesce((SELECT avg(CASE WHEN {expr} IS NULL THEN 1.0 ELSE 0.0 END) FROM new_reviews), 0.0) AS current_missing_rate""")
    return "\n  UNION ALL ".join(parts)


DRIFT_REPORT_SQL = f"""
WITH miss AS (
  {_missing_union()}
), npsi AS ({NUMERIC_PSI_SQL}), ks AS ({KS_TEST_SQL}), cpsi AS ({CATEGORICAL_PSI_SQL}), tvd AS ({TOTAL_VARIATION_SQL}),
num AS (
  SELECT m.*, 'numeric' AS feature_type, 'PSI' AS primary_metric, npsi.psi AS primary_value,
         'KS p-value' AS secondary_metric, ks.p_value AS secondary_value,
         round(ks.p_value, 9) < 0.05 OR round(npsi.psi, 9) >= 0.20
           OR round(abs(current_missing_rate - reference_missing_rate), 9) >= 0.10 AS drift_detected
  FROM miss m JOIN npsi ON npsi."column" = m."column" JOIN ks ON ks."column" = m."column"
), cat AS (
  SELECT m.*, 'categorical' AS feature_type, 'PSI' AS primary_metric, cpsi.psi AS primary_value,
         'TVD' AS secondary_metric, tvd.tvd AS secondary_value,
         round(cpsi.psi, 9) >= 0.20 OR round(tvd.tvd, 9) >= 0.20
           OR round(abs(current_missing_rate - reference_missing_rate), 9) >= 0.10 AS drift_detected
  FROM miss m JOIN cpsi ON cpsi."column" = m."column" JOIN tvd ON tvd."column" = m."column"
)
SELECT "column", feature_type, reference_missing_rate, current_missing_rate, primary_metric, primary_value,
       secondary_metric, secondary_value, drift_detected FROM num
UNION ALL
SELECT "column", feature_type, reference_missing_rate, current_missing_rate, primary_metric, primary_value,
       secondary_metric, secondary_value, drift_detected FROM cat
"""

DRIFT_SUMMARY_SQL = f"""
WITH r AS ({DRIFT_REPORT_SQL})
SELECT (SELECT count(*) FROM product_reviews) AS reference_rows, (SELECT count(*) FROM new_reviews) AS current_rows,
       count(*) AS columns_monitored, count(*) FILTER (WHERE drift_detected) AS alert_count,
       coalesce(list_sort(list("column") FILTER (WHERE drift_detected)), []) AS alerted_columns
FROM r
"""

PREDICTION_DRIFT_SQL = """
WITH vals AS (
  SELECT model_name, CASE WHEN snapshot = 'reference' THEN 0 ELSE 1 END AS side, risk_probability AS x,
         coalesce(CAST(predicted_risk AS VARCHAR), '__MISSING__') AS pv, predicted_risk IS NULL AS pv_null
  FROM risk_scores WHERE snapshot IN ('reference', 'current')
), miss AS (
  SELECT model_name,
         coalesce(avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 0), 0) AS xr,
         coalesce(avg(CASE WHEN x IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 1), 0) AS xc,
         coalesce(avg(CASE WHEN pv_null THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 0), 0) AS pr,
         coalesce(avg(CASE WHEN pv_null THEN 1.0 ELSE 0.0 END) FILTER (WHERE side = 1), 0) AS pc
  FROM vals GROUP BY model_name
), ref_edges AS (
  SELECT model_name, list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
         AS dec
  FROM vals WHERE side = 0 AND x IS NOT NULL GROUP BY model_name
), rng AS (
  SELECT model_name, min(x) AS lo, max(x) AS hi, count(*) FILTER (WHERE side = 0) AS nr,
         count(*) FILTER (WHERE side = 1) AS nc
  FROM vals WHERE x IS NOT NULL GROUP BY model_name
), spec AS (
  SELECT rng.*, CASE WHEN nr = 0 OR nc = 0 THEN NULL WHEN len(dec) > 2 THEN dec
                     WHEN abs(hi - lo) <= 1e-9 * greatest(abs(lo), abs(hi)) THEN NULL
                     ELSE list_transform(range(11), lambda i: lo + i * (hi - lo) / 10) END AS edges
  FROM rng LEFT JOIN ref_edges USING (model_name)
), binned AS (
  SELECT v.model_name, v.side, len(list_filter(edges[2:len(edges) - 1], lambda e: e <= v.x)) AS bin
  FROM vals v JOIN spec USING (model_name) WHERE v.x IS NOT NULL AND edges IS NOT NULL
), grid AS (
  SELECT model_name, nr, nc, len(edges) - 1 AS bins, unnest(range(len(edges) - 1)) AS bin
  FROM spec WHERE edges IS NOT NULL
), cnt AS (
  SELECT model_name, bin, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS c
  FROM binned GROUP BY ALL
), nshares AS (
  SELECT g.model_name, (coalesce(c, 0) + 1e-6) / (nc + bins * 1e-6) AS cs, (coalesce(r, 0) + 1e-6) / (nr + bins * 1e-6) AS rs
  FROM grid g LEFT JOIN cnt ON cnt.model_name = g.model_name AND cnt.bin = g.bin
), npsi AS (SELECT model_name, sum((cs - rs) * ln(cs / rs)) AS psi FROM nshares GROUP BY model_name),
v AS (
  SELECT model_name, x, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS c
  FROM vals WHERE x IS NOT NULL GROUP BY ALL
), cum AS (
  SELECT *, sum(r) OVER w AS cr, sum(c) OVER w AS cc, sum(r) OVER (PARTITION BY model_name) AS n,
         sum(c) OVER (PARTITION BY model_name) AS m
  FROM v WINDOW w AS (PARTITION BY model_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), ks AS (
  SELECT model_name, CASE WHEN max(n) > 0 AND max(m) > 0 THEN
           least(1.0, 2 * exp(-2 * pow((sqrt(max(n) * max(m) / (max(n) + max(m))) + 0.12
                 + 0.11 / sqrt(max(n) * max(m) / (max(n) + max(m)))) * max(abs(cr / n - cc / m)), 2)))
         ELSE 1.0 END AS p_value
  FROM cum GROUP BY model_name
), cc AS (
  SELECT model_name, pv, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS c
  FROM vals GROUP BY ALL
), tot AS (SELECT model_name, sum(r) AS nr, sum(c) AS nc, count(*) AS k FROM cc GROUP BY model_name),
sh AS (
  SELECT cc.model_name, k, nr, nc, CASE WHEN nr > 0 THEN r / nr ELSE 0 END AS rs,
         CASE WHEN nc > 0 THEN c / nc ELSE 0 END AS cs
  FROM cc JOIN tot USING (model_name)
), cat AS (
  SELECT model_name,
         CASE WHEN max(nr) > 0 AND max(nc) > 0 THEN
           sum(((cs + 1e-6) / (1 + k * 1e-6) - (rs + 1e-6) / (1 + k * 1e-6)) * ln((cs + 1e-6) / (rs + 1e-6))) ELSE 0 END AS psi,
         CASE WHEN max(nr) > 0 AND max(nc) > 0 THEN 0.5 * sum(abs(cs - rs)) ELSE 0 END AS tvd
  FROM sh GROUP BY model_name
)
SELECT miss.model_name, 'risk_probability' AS "column", xr AS reference_missing_rate, xc AS current_missing_rate,
       coalesce(npsi.psi, 0) AS psi, coalesce(ks.p_value, 1.0) AS secondary_value,
       round(coalesce(ks.p_value, 1.0), 9) < 0.05 OR round(coalesce(npsi.psi, 0), 9) >= 0.20
         OR round(abs(xc - xr), 9) >= 0.10 AS drift_detected
FROM miss LEFT JOIN npsi USING (model_name) LEFT JOIN ks USING (model_name)
UNION ALL
SELECT miss.model_name, 'predicted_risk', pr, pc, cat.psi, cat.tvd,
       round(cat.psi, 9) >= 0.20 OR round(cat.tvd, 9) >= 0.20 OR round(abs(pc - pr), 9) >= 0.10
FROM miss JOIN cat USING (model_name)
"""

# Spark's names for the column types DuckDB reports for the review tables.
_SPARK_TYPE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
  WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
  WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END"""

SCHEMA_DRIFT_SQL = f"""
WITH r AS (SELECT column_name, {_SPARK_TYPE} AS t FROM information_schema.columns WHERE table_name = 'product_reviews'),
c AS (SELECT column_name, {_SPARK_TYPE} AS t FROM information_schema.columns WHERE table_name = 'new_reviews')
SELECT coalesce(r.column_name, c.column_name) AS "column",
       CASE WHEN r.t IS NULL THEN 'added' WHEN c.t IS NULL THEN 'missing' WHEN r.t <> c.t THEN 'retyped' ELSE 'same' END
         AS change,
       r.t AS reference_type, c.t AS current_type
FROM r FULL JOIN c ON r.column_name = c.column_name
"""
