"""Reference SQL (DuckDB dialect) for the review feature jobs.

Each statement reads the raw tables registered as views under their own
names and states the job's result independently of the Spark code; the test
suite runs both and compares them.
"""

# White space as the word counter sees it (Unicode spaces plus the ASCII
# information separators), spelled out for RE2.
RE2_SPACE = r"\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{1c}-\x{1f}"

CLEAN_REVIEWS_CTE = rf"""
clean AS (
  SELECT review_id, id, date_added, date_updated, name, asins, brand, categories, primary_categories,
         image_urls, listing_keys, manufacturer, manufacturer_number,
         CASE WHEN regexp_full_match(reviews_date, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z')
              THEN try_strptime(reviews_date, '%Y-%m-%dT%H:%M:%S.%gZ') END AS reviews_date,
         reviews_date_seen, reviews_do_recommend,
         coalesce(reviews_num_helpful, 0.0) AS reviews_num_helpful,
         CASE WHEN reviews_rating BETWEEN 1 AND 5 THEN reviews_rating END AS reviews_rating,
         reviews_source_urls, reviews_text, reviews_title, reviews_username, source_urls
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id) AS _k FROM product_reviews) WHERE _k = 1
)"""

WORDS_OF_TITLE_AND_BODY = (
    f"len(regexp_extract_all(coalesce(reviews_title, '') || ' ' || coalesce(reviews_text, ''), '[^{RE2_SPACE}]+'))")

MONTHLY_RISK_PANEL_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
named AS (
  SELECT *, strftime(reviews_date, '%Y-%m') AS ym, {WORDS_OF_TITLE_AND_BODY} AS words
  FROM clean WHERE name IS NOT NULL
),
first_attr AS (
  SELECT name, min({{'r': review_id, 'b': brand, 'c': primary_categories}}) AS f FROM named GROUP BY name
),
m AS (
  SELECT name, ym AS year_month,
         count(reviews_rating) AS monthly_reviews,
         avg(reviews_rating) AS monthly_avg_rating,
         count(*) FILTER (WHERE reviews_rating BETWEEN 1 AND 2) AS monthly_negative_reviews,
         count(*) FILTER (WHERE reviews_rating BETWEEN 4 AND 5) AS monthly_positive_reviews,
         count(*) FILTER (WHERE reviews_do_recommend = false) AS monthly_not_recommended,
         avg(reviews_num_helpful) AS monthly_avg_helpful,
         avg(words) AS monthly_avg_length_words
  FROM named WHERE reviews_date IS NOT NULL GROUP BY name, ym
),
m2 AS (
  SELECT m.*, first_attr.f.b AS brand, first_attr.f.c AS primary_categories,
         CASE WHEN monthly_reviews > 0 THEN monthly_negative_reviews / monthly_reviews END AS monthly_negative_rate,
         CASE WHEN monthly_reviews > 0 THEN monthly_positive_reviews / monthly_reviews END AS monthly_positive_rate,
         CASE WHEN monthly_reviews > 0 THEN monthly_not_recommended / monthly_reviews END AS monthly_not_recommended_rate,
         CAST(year_month || '-01' AS DATE) AS year_month_date
  FROM m LEFT JOIN first_attr USING (name)
),
w AS (
  SELECT *,
         lag(monthly_avg_rating) OVER win AS prev_month_avg_rating,
         lag(monthly_negative_rate) OVER win AS prev_month_negative_rate,
         monthly_avg_rating - lag(monthly_avg_rating) OVER win AS rating_change,
         monthly_negative_rate - lag(monthly_negative_rate) OVER win AS negative_rate_change,
         avg(monthly_avg_rating) OVER (win ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_avg_rating,
         avg(monthly_negative_rate) OVER (win ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_negative_rate
  FROM m2 WINDOW win AS (PARTITION BY name ORDER BY year_month)
),
flagged AS (
  SELECT *, CASE WHEN coalesce(round(rating_change, 9) <= -0.5, false)
                   OR coalesce(round(negative_rate_change, 9) >= 0.10, false)
                   OR coalesce(round(rolling_3m_negative_rate, 9) >= 0.15, false)
                   OR coalesce(round(monthly_avg_rating, 9) < 4.0, false) THEN 1 ELSE 0 END AS warn
  FROM w
)
SELECT name, year_month, monthly_reviews, monthly_avg_rating, monthly_negative_reviews,
       monthly_positive_reviews, monthly_not_recommended, monthly_avg_helpful, monthly_avg_length_words,
       brand, primary_categories, monthly_negative_rate, monthly_positive_rate,
       monthly_not_recommended_rate, year_month_date, prev_month_avg_rating, prev_month_negative_rate,
       rating_change, negative_rate_change, rolling_3m_avg_rating, rolling_3m_negative_rate,
       coalesce(lag(warn) OVER (PARTITION BY name ORDER BY year_month), 0) AS sales_drop_risk
FROM flagged
"""

PRODUCT_FEATURES_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
named AS (SELECT *, {WORDS_OF_TITLE_AND_BODY} AS words FROM clean WHERE name IS NOT NULL),
p AS (
  SELECT name,
         count(reviews_rating) AS total_reviews,
         avg(reviews_rating) AS avg_rating,
         min(reviews_rating) AS min_rating,
         max(reviews_rating) AS max_rating,
         count(*) FILTER (WHERE reviews_rating BETWEEN 1 AND 2) AS negative_reviews,
         count(*) FILTER (WHERE reviews_rating = 3) AS neutral_reviews,
         count(*) FILTER (WHERE reviews_rating BETWEEN 4 AND 5) AS positive_reviews,
         count(*) FILTER (WHERE reviews_do_recommend = false) AS not_recommended_count,
         avg(reviews_num_helpful) AS avg_helpful_votes,
         sum(reviews_num_helpful) AS total_helpful_votes,
         avg(words) AS avg_review_length_words,
         min(reviews_date) AS first_review_date,
         max(reviews_date) AS last_review_date,
         min({{'r': review_id, 'b': brand, 'c': primary_categories}}) AS f
  FROM named GROUP BY name
)
SELECT name, total_reviews, avg_rating, min_rating, max_rating, negative_reviews, neutral_reviews,
       positive_reviews, not_recommended_count, avg_helpful_votes, total_helpful_votes,
       avg_review_length_words, first_review_date, last_review_date, f.b AS brand,
       f.c AS primary_categories,
       CASE WHEN total_reviews > 0 THEN negative_reviews / total_reviews END AS negative_review_rate,
       CASE WHEN total_reviews > 0 THEN positive_reviews / total_reviews END AS positive_review_rate,
       CASE WHEN total_reviews > 0 THEN not_recommended_count / total_reviews END AS not_recommended_rate,
       CAST(floor(date_diff('microsecond', first_review_date, last_review_date) / 86400000000) AS BIGINT) AS review_period_days,
       CASE WHEN floor(date_diff('microsecond', first_review_date, last_review_date) / 86400000000) > 0
            THEN total_reviews / floor(date_diff('microsecond', first_review_date, last_review_date) / 86400000000) END
         AS review_frequency
FROM p
"""

MODELLING_TABLE_SQL = f"""
WITH panel AS ({MONTHLY_RISK_PANEL_SQL}), pf AS ({PRODUCT_FEATURES_SQL})
SELECT panel.name, year_month, monthly_reviews, monthly_negative_reviews, monthly_positive_reviews,
       monthly_not_recommended, monthly_avg_helpful, monthly_avg_length_words, panel.brand, panel.primary_categories,
       monthly_negative_rate, monthly_positive_rate, monthly_not_recommended_rate, year_month_date,
       prev_month_avg_rating, prev_month_negative_rate, rolling_3m_avg_rating, total_reviews, avg_rating,
       min_rating, max_rating, negative_reviews, neutral_reviews, positive_reviews, not_recommended_count,
       avg_helpful_votes, total_helpful_votes, avg_review_length_words, first_review_date, last_review_date,
       negative_review_rate, positive_review_rate, not_recommended_rate, review_period_days, review_frequency,
       sales_drop_risk
FROM panel LEFT JOIN pf ON pf.name = panel.name
"""

_STOP_WORDS = ", ".join(f"'{w}'" for w in (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "i", "in", "is", "it",
    "my", "of", "on", "or", "so", "that", "the", "this", "to", "was", "with"))

_CLEAN_WORDS = f"""
words AS (
  SELECT review_id, reviews_rating,
         list_filter(string_split_regex(regexp_replace(lower(reviews_text), '[^\\pL\\pN{RE2_SPACE}]', '', 'g'),
                                        '[{RE2_SPACE}]+'),
                     lambda w: w <> '' AND NOT list_contains([{_STOP_WORDS}], w)) AS ws
  FROM clean WHERE reviews_text IS NOT NULL
)"""

CLEAN_REVIEW_TEXT_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_CLEAN_WORDS}
SELECT review_id, array_to_string(ws, ' ') AS clean_text, CAST(len(ws) AS INTEGER) AS words FROM words WHERE len(ws) > 0
"""

TOP_WORDS_BY_SENTIMENT_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_CLEAN_WORDS},
s AS (SELECT review_id, CASE WHEN reviews_rating IN (1, 2) THEN 'negative' WHEN reviews_rating = 3 THEN 'neutral'
                             WHEN reviews_rating IN (4, 5) THEN 'positive' END AS sentiment, unnest(ws) AS word
      FROM words WHERE len(ws) > 0),
c AS (SELECT sentiment, word, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
      FROM s WHERE sentiment IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, word) AS INTEGER) AS rank FROM c)
SELECT sentiment, rank, word, occurrences, reviews FROM r WHERE rank <= 20
"""

COMPLAINT_TERMS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_CLEAN_WORDS},
texts AS (SELECT name, CAST(words.reviews_rating <= 2 AS INTEGER) AS bad, ws FROM words JOIN clean USING (review_id)
          WHERE len(ws) > 0 AND name IS NOT NULL AND words.reviews_rating <> 3),
total AS (SELECT name, sum(bad) AS bad, sum(1 - bad) AS good FROM texts GROUP BY name),
terms AS (SELECT name, bad, unnest(list_distinct(list_concat(ws, list_transform(
                 range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])))) AS term FROM texts),
counts AS (SELECT name, term, sum(bad) AS negative_reviews, sum(1 - bad) AS positive_reviews FROM terms GROUP BY name, term),
scored AS (SELECT counts.*, negative_reviews / total.bad
                            - CASE WHEN total.good > 0 THEN positive_reviews / total.good ELSE 0 END AS score
           FROM counts JOIN total USING (name) WHERE negative_reviews >= 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY round(score, 9) DESC, negative_reviews DESC, term) AS rank
           FROM scored WHERE round(score, 9) > 0)
SELECT name, rank, term, negative_reviews, positive_reviews, score FROM ranked WHERE rank <= 10
"""

BRAND_NORMALISATION_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
b AS (SELECT brand, lower(regexp_replace(brand, '^[{RE2_SPACE}]+|[{RE2_SPACE}]+$', '', 'g')) AS normalised,
             count(*) AS reviews FROM clean WHERE brand IS NOT NULL GROUP BY brand),
n AS (SELECT normalised, sum(reviews) AS nr FROM b GROUP BY normalised),
t AS (SELECT sum(reviews) AS total FROM b)
SELECT brand, b.normalised, CASE WHEN nr < 0.01 * total THEN 'other' ELSE b.normalised END AS grouped, reviews
FROM b JOIN n USING (normalised), t
"""

# Numeric features of the modelling table (all but keys, categories, dates and the label).
MODELLING_NUMERIC_FEATURES = (
    "monthly_reviews", "monthly_negative_reviews", "monthly_positive_reviews", "monthly_not_recommended",
    "monthly_avg_helpful", "monthly_avg_length_words", "monthly_negative_rate", "monthly_positive_rate",
    "monthly_not_recommended_rate", "prev_month_avg_rating", "prev_month_negative_rate", "rolling_3m_avg_rating",
    "total_reviews", "avg_rating", "min_rating", "max_rating", "negative_reviews", "neutral_reviews",
    "positive_reviews", "not_recommended_count", "avg_helpful_votes", "total_helpful_votes",
    "avg_review_length_words", "negative_review_rate", "positive_review_rate", "not_recommended_rate",
    "review_period_days", "review_frequency",
)

STATS_BY_CLASS_SQL = f"""
WITH mt AS ({MODELLING_TABLE_SQL}),
long AS ({" UNION ALL ".join(f"SELECT sales_drop_risk, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM mt"
                             for c in MODELLING_NUMERIC_FEATURES)})
SELECT CAST(sales_drop_risk AS INTEGER) AS sales_drop_risk, feature, count(x) AS count, avg(x) AS mean,
       quantile_cont(x, 0.5) AS median, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
       min(x) AS min, max(x) AS max
FROM long WHERE x IS NOT NULL GROUP BY ALL
"""

_PANEL_FEATURES = ("monthly_reviews", "monthly_negative_rate", "monthly_positive_rate",
                   "monthly_not_recommended_rate", "monthly_avg_helpful", "monthly_avg_length_words",
                   "prev_month_avg_rating", "rolling_3m_avg_rating")

PEARSON_MATRIX_SQL = f"""
WITH mt AS ({MODELLING_TABLE_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r
FROM mt""" for a in _PANEL_FEATURES for b in _PANEL_FEATURES)

INGEST_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE} SELECT * FROM clean"

_CLEAN_BATCH = CLEAN_REVIEWS_CTE.replace("clean AS (", "batch AS (").replace(
    "source_urls\n  FROM (SELECT *",
    "source_urls, CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at\n  FROM (SELECT *").replace(
    "FROM product_reviews) WHERE _k = 1", "FROM new_reviews) WHERE _k = 1")

REVIEW_BATCH_UPSERT_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_CLEAN_BATCH}
SELECT *, CAST(NULL AS TIMESTAMP) AS ingested_at FROM clean WHERE review_id NOT IN (SELECT review_id FROM batch)
UNION ALL SELECT * FROM batch
"""

_NON_SPACE = f"'[^{RE2_SPACE}]'"

BATCH_QUALITY_GATE_SQL = f"""
WITH {_CLEAN_BATCH},
verdicts AS (SELECT review_id, list_filter([
               CASE WHEN reviews_date IS NULL THEN 'bad_date' END,
               CASE WHEN reviews_rating IS NULL THEN 'bad_rating' END,
               CASE WHEN name IS NULL OR NOT regexp_matches(name, {_NON_SPACE}) THEN 'no_product' END,
               CASE WHEN reviews_text IS NULL OR NOT regexp_matches(reviews_text, {_NON_SPACE}) THEN 'no_text' END],
             lambda reason: reason IS NOT NULL) AS reasons FROM batch)
SELECT review_id, len(reasons) = 0 AS accepted, reasons FROM verdicts
"""

STREAM_MONTHLY_PANEL_SQL = f"""
WITH {_CLEAN_BATCH}
SELECT name, strftime(reviews_date, '%Y-%m') AS year_month, count(reviews_rating) AS monthly_reviews,
       avg(reviews_rating) AS monthly_avg_rating,
       count(*) FILTER (WHERE reviews_rating IN (1, 2)) AS monthly_negative_reviews,
       count(*) FILTER (WHERE reviews_rating IN (4, 5)) AS monthly_positive_reviews,
       count(*) FILTER (WHERE reviews_do_recommend = false) AS monthly_not_recommended,
       CASE WHEN count(reviews_rating) > 0
            THEN count(*) FILTER (WHERE reviews_rating IN (1, 2)) / count(reviews_rating) END AS monthly_negative_rate
FROM batch WHERE name IS NOT NULL AND reviews_date IS NOT NULL GROUP BY ALL
"""

CORRELATED_PAIRS_SQL = f"""
WITH p AS ({PEARSON_MATRIX_SQL}),
u AS (SELECT column_a, column_b, r, abs(r) AS abs_r FROM p WHERE column_a < column_b AND r IS NOT NULL)
SELECT column_a, column_b, r, abs_r,
       CASE WHEN abs_r >= 0.8 THEN 'very strong' WHEN abs_r >= 0.6 THEN 'strong' WHEN abs_r >= 0.4 THEN 'moderate'
            WHEN abs_r >= 0.2 THEN 'weak' ELSE 'very weak' END AS band,
       abs_r >= 0.70 AS high,
       CAST(row_number() OVER (ORDER BY abs_r DESC, column_a, column_b) AS INTEGER) AS rank
FROM u
"""

SPEARMAN_MATRIX_SQL = f"""
WITH mt AS ({MODELLING_TABLE_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(ra) > 0 AND stddev_samp(rb) > 0
            THEN {'1.0' if a == b else 'corr(ra, rb)'} END AS rho
FROM (SELECT (rank() OVER (ORDER BY {a}) + rank() OVER (ORDER BY {a}) + count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra,
             (rank() OVER (ORDER BY {b}) + rank() OVER (ORDER BY {b}) + count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb
      FROM mt WHERE {a} IS NOT NULL AND {b} IS NOT NULL)""" for a in _PANEL_FEATURES for b in _PANEL_FEATURES)

_FEATURE_UNION = " UNION ALL ".join(
    "SELECT name, year_month, year_month <= '2017-12' AS train, '%s' AS \"column\", CAST(%s AS DOUBLE) AS x FROM mt"
    % (c, c) for c in MODELLING_NUMERIC_FEATURES)

_FEATURE_LONG = f"""
mt AS ({MODELLING_TABLE_SQL}),
long AS ({_FEATURE_UNION})"""

ROBUST_SCALE_SQL = f"""
WITH {_FEATURE_LONG},
s AS (SELECT "column", quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
      FROM long WHERE train AND x IS NOT NULL GROUP BY "column")
SELECT name, year_month, long."column", (x - med) / CASE WHEN iqr <> 0 THEN iqr ELSE 1 END AS scaled
FROM long LEFT JOIN s ON s."column" = long."column"
"""

STANDARD_SCALE_SQL = f"""
WITH {_FEATURE_LONG},
s AS (SELECT "column", avg(x) AS m, stddev_pop(x) AS sd FROM long WHERE train AND x IS NOT NULL GROUP BY "column")
SELECT name, year_month, long."column", (x - m) / CASE WHEN coalesce(sd, 0) <> 0 THEN sd ELSE 1 END AS scaled
FROM long LEFT JOIN s ON s."column" = long."column"
"""

VARIANCE_REPORT_SQL = f"""
WITH r AS ({ROBUST_SCALE_SQL}), t AS (SELECT * FROM r WHERE year_month <= '2017-12')
SELECT "column", var_pop(scaled) AS variance, coalesce(var_pop(scaled) > 0.01, false) AS kept FROM t GROUP BY "column"
"""

SCALING_AUDIT_SQL = f"""
WITH {_FEATURE_LONG},
s AS (SELECT "column", quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
      FROM long WHERE train AND x IS NOT NULL GROUP BY "column"),
t AS (SELECT long."column", x, (x - med) / CASE WHEN iqr <> 0 THEN iqr ELSE 1 END AS y
      FROM long JOIN s ON s."column" = long."column" WHERE train)
SELECT "column", quantile_cont(x, 0.5) AS median_before, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr_before,
       min(x) AS min_before, max(x) AS max_before, quantile_cont(y, 0.5) AS median_after,
       quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqr_after, min(y) AS min_after, max(y) AS max_after
FROM t GROUP BY "column"
"""

HYBRID_IMPUTE_SQL = f"""
WITH {_FEATURE_LONG},
s AS (SELECT "column", coalesce(quantile_cont(x, 0.5), 0) AS fill FROM long WHERE train GROUP BY "column"
      HAVING count(*) FILTER (WHERE x IS NULL) > 0)
SELECT name, year_month, long."column", x IS NULL AS was_null, coalesce(x, fill) AS value
FROM long JOIN s ON s."column" = long."column"
"""

IMPUTATION_AUDIT_SQL = f"""
WITH {_FEATURE_LONG},
s AS (SELECT "column" FROM long WHERE train GROUP BY "column" HAVING count(*) FILTER (WHERE x IS NULL) > 0)
SELECT CASE WHEN train THEN 'train' ELSE 'test' END AS split, long."column",
       count(*) FILTER (WHERE x IS NULL) AS nulls_before,
       100.0 * count(*) FILTER (WHERE x IS NULL) / count(*) AS pct_before,
       count(*) FILTER (WHERE x IS NULL AND s."column" IS NULL) AS nulls_after,
       100.0 * count(*) FILTER (WHERE x IS NULL AND s."column" IS NULL) / count(*) AS pct_after
FROM long LEFT JOIN s ON s."column" = long."column" GROUP BY ALL
"""

HELPFULNESS_PRESSURE_SQL = f"""
WITH mt AS ({MODELLING_TABLE_SQL}),
p AS (SELECT name, year_month, coalesce(monthly_negative_rate, 0) * ln(1 + greatest(coalesce(monthly_avg_helpful, 0), -0.99999))
             AS pressure FROM mt),
c AS (SELECT quantile_cont(pressure, 0.75) AS cut FROM p WHERE year_month <= '2017-12')
SELECT name, year_month, pressure, CAST(pressure > cut AS INTEGER) AS high_pressure FROM p, c
"""

ONE_HOT_ENCODE_SQL = f"""
WITH mt AS ({MODELLING_TABLE_SQL}),
long AS (SELECT name, year_month, year_month <= '2017-12' AS train, 'name' AS "column", coalesce(name, 'missing') AS v FROM mt
         UNION ALL SELECT name, year_month, year_month <= '2017-12', 'brand', coalesce(brand, 'missing') FROM mt
         UNION ALL SELECT name, year_month, year_month <= '2017-12', 'primary_categories',
                          coalesce(primary_categories, 'missing') FROM mt),
cats AS (SELECT "column", v, CAST(row_number() OVER (PARTITION BY "column" ORDER BY v) - 1 AS INTEGER) AS position,
                CAST(count(*) OVER (PARTITION BY "column") AS INTEGER) AS category_count
         FROM (SELECT DISTINCT "column", v FROM long WHERE train))
SELECT name, year_month, long."column", (SELECT max(category_count) FROM cats WHERE cats."column" = long."column")
       AS category_count, cats.position
FROM long LEFT JOIN cats ON cats."column" = long."column" AND cats.v = long.v
"""

DATE_PARTS_SQL = f"""
WITH mt AS ({MODELLING_TABLE_SQL})
SELECT name, year_month, CAST(year(strptime(year_month, '%Y-%m')) AS INTEGER) AS year_month_year,
       CAST(month(strptime(year_month, '%Y-%m')) AS INTEGER) AS year_month_month,
       CAST(year(year_month_date) AS INTEGER) AS year_month_date_year,
       CAST(month(year_month_date) AS INTEGER) AS year_month_date_month,
       CAST(year(first_review_date) AS INTEGER) AS first_review_date_year,
       CAST(month(first_review_date) AS INTEGER) AS first_review_date_month,
       CAST(year(last_review_date) AS INTEGER) AS last_review_date_year,
       CAST(month(last_review_date) AS INTEGER) AS last_review_date_month
FROM mt
"""
