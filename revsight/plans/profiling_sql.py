"""Reference SQL (DuckDB dialect) for profiling and review-report jobs."""

from revsight.plans.reviews_sql import CLEAN_REVIEWS_CTE, RE2_SPACE
from revsight.sources.schemas import PRODUCT_REVIEWS

_PER_ID = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id) AS _k FROM product_reviews) WHERE _k = 1)"
_SENTIMENT = ("CASE WHEN reviews_rating IN (1, 2) THEN 'negative' WHEN reviews_rating = 3 THEN 'neutral' "
              "WHEN reviews_rating IN (4, 5) THEN 'positive' END")

SENTIMENT_LABEL_SQL = f"""
SELECT review_id, reviews_rating AS rating, {_SENTIMENT} AS sentiment,
       CASE WHEN reviews_rating IN (1, 2) THEN 0 WHEN reviews_rating = 3 THEN 1
            WHEN reviews_rating IN (4, 5) THEN 2 END AS code
FROM {_PER_ID}
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS column, '{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null,
       count(*) - count({f.name}) AS nulls, 100.0 * (count(*) - count({f.name})) / count(*) AS null_pct,
       count(DISTINCT {f.name}) + CASE WHEN count(*) > count({f.name}) THEN 1 ELSE 0 END AS distinct,
       count(*) AS table_rows, {len(PRODUCT_REVIEWS.fields)} AS table_columns FROM product_reviews"""
    for f in PRODUCT_REVIEWS.fields)

DUPLICATE_SUMMARY_SQL = """
SELECT 'all_columns' AS subset, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_reviews)) AS duplicates,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_reviews))) / count(*) AS duplicate_pct
FROM product_reviews
UNION ALL
SELECT 'reviews_text', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT reviews_text FROM product_reviews)),
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT reviews_text FROM product_reviews))) / count(*)
FROM product_reviews
"""

DUPLICATE_ROWS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
t AS (SELECT reviews_text, count(*) AS occurrences, count(DISTINCT name) AS products
      FROM clean WHERE reviews_text IS NOT NULL GROUP BY reviews_text HAVING count(*) >= 2)
SELECT *, CAST(row_number() OVER (ORDER BY occurrences DESC, reviews_text) AS INTEGER) AS rank FROM t
"""

_CATEGORY_COLUMNS = ("name", "brand", "manufacturer", "primary_categories", "reviews_username")

CATEGORICAL_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column, count(*) AS cardinality, 100.0 * count(*) / sum(n) AS cardinality_pct,
       arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS top_value,
       max(n) FILTER (WHERE v IS NOT NULL) AS top_count,
       100.0 * max(n) FILTER (WHERE v IS NOT NULL) / sum(n) AS top_pct,
       count(*) FILTER (WHERE v IS NOT NULL AND n <= 5) AS rare_values
FROM (SELECT {c} AS v, count(*) AS n FROM {_PER_ID} GROUP BY {c})""" for c in _CATEGORY_COLUMNS)

RARE_CATEGORIES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column, {c} AS value, count(*) AS count FROM {_PER_ID}
WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) BETWEEN 1 AND 5""" for c in _CATEGORY_COLUMNS[1:])

CROSSTAB_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
c AS (SELECT primary_categories,
             count(*) FILTER (WHERE reviews_rating IN (1, 2)) AS negative,
             count(*) FILTER (WHERE reviews_rating = 3) AS neutral,
             count(*) FILTER (WHERE reviews_rating IN (4, 5)) AS positive
      FROM clean WHERE primary_categories IS NOT NULL AND reviews_rating IS NOT NULL GROUP BY primary_categories)
SELECT primary_categories, 'negative' AS sentiment, negative AS count FROM c
UNION ALL SELECT primary_categories, 'neutral', neutral FROM c
UNION ALL SELECT primary_categories, 'positive', positive FROM c
"""

MATCH_RATE_SQL = f"""
WITH r AS (
  SELECT brand IS NOT NULL AND manufacturer IS NOT NULL AND
         lower(regexp_replace(brand, '^[{RE2_SPACE}]+|[{RE2_SPACE}]+$', '', 'g')) =
         lower(regexp_replace(manufacturer, '^[{RE2_SPACE}]+|[{RE2_SPACE}]+$', '', 'g')) AS same
  FROM {_PER_ID}
)
SELECT count(*) AS rows, count(*) FILTER (WHERE same) AS matches, count(*) FILTER (WHERE NOT same OR same IS NULL) AS differing,
       100.0 * count(*) FILTER (WHERE same) / count(*) AS match_pct
FROM r
"""

SENTIMENT_OVER_TIME_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT strftime(reviews_date, '%Y-%m') AS year_month, count(*) AS reviews,
       count(*) FILTER (WHERE reviews_rating IN (1, 2)) AS negative,
       count(*) FILTER (WHERE reviews_rating = 3) AS neutral,
       count(*) FILTER (WHERE reviews_rating IN (4, 5)) AS positive,
       count(*) FILTER (WHERE reviews_rating IN (1, 2)) / count(*) AS negative_share,
       count(*) FILTER (WHERE reviews_rating = 3) / count(*) AS neutral_share,
       count(*) FILTER (WHERE reviews_rating IN (4, 5)) / count(*) AS positive_share
FROM clean WHERE reviews_date IS NOT NULL AND reviews_rating IS NOT NULL GROUP BY 1
"""

DEDUPE_REVIEWS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT min(review_id) AS kept_review_id, name, reviews_text, reviews_rating, count(*) - 1 AS duplicates
FROM clean GROUP BY name, reviews_text, reviews_rating
"""

TOP_CATEGORY_ROWS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
top AS (SELECT primary_categories, CAST(row_number() OVER (ORDER BY count(*) DESC, primary_categories) AS INTEGER) AS category_rank
        FROM clean WHERE primary_categories IS NOT NULL GROUP BY primary_categories
        ORDER BY count(*) DESC, primary_categories LIMIT 5)
SELECT review_id, primary_categories, category_rank FROM clean JOIN top USING (primary_categories)
"""

_WORDS = f"len(regexp_extract_all(reviews_text, '[^{RE2_SPACE}]+'))"
_REVIEW_NUMBERS = f"""
long AS (
  SELECT 'reviews_rating' AS "column", CAST(reviews_rating AS DOUBLE) AS x FROM {_PER_ID}
  UNION ALL SELECT 'reviews_num_helpful', reviews_num_helpful FROM {_PER_ID}
  UNION ALL SELECT 'text_words', CAST({_WORDS} AS DOUBLE) FROM {_PER_ID}
)"""

NUMERIC_SUMMARY_SQL = f"""
WITH {_REVIEW_NUMBERS},
vals AS (SELECT "column", x, count(*) AS c FROM long WHERE x IS NOT NULL GROUP BY ALL),
modes AS (SELECT "column", arg_max(x, (c, -x)) AS mode FROM vals GROUP BY "column")
SELECT "column", count(x) AS count, avg(x) AS mean, quantile_cont(x, 0.5) AS median, any_value(modes.mode) AS mode,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90,
       quantile_cont(x, 0.95) AS p95, max(x) AS max, stddev_samp(x) AS std, skewness(x) AS skewness,
       kurtosis(x) AS kurtosis, count(DISTINCT x) AS distinct
FROM long JOIN modes USING ("column") WHERE x IS NOT NULL GROUP BY "column"
"""

IQR_OUTLIER_SUMMARY_SQL = f"""
WITH {_REVIEW_NUMBERS},
q AS (SELECT "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, count(x) AS n
      FROM long WHERE x IS NOT NULL GROUP BY "column"),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f."column", q1, q3, iqr, lower_fence, upper_fence,
       count(x) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outliers,
       100.0 * count(x) FILTER (WHERE x < lower_fence OR x > upper_fence) / max(n) AS outlier_pct,
       min(x) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outlier_min,
       max(x) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outlier_max
FROM f JOIN long ON long."column" = f."column" AND long.x IS NOT NULL
GROUP BY f."column", q1, q3, iqr, lower_fence, upper_fence
"""

ZSCORE_OUTLIER_SUMMARY_SQL = f"""
WITH {_REVIEW_NUMBERS},
s AS (SELECT "column", avg(x) AS mean, stddev_pop(x) AS sd, count(x) AS n FROM long WHERE x IS NOT NULL GROUP BY "column")
SELECT s."column", mean, sd,
       count(x) FILTER (WHERE sd > 0 AND abs(x - mean) / sd > 3) AS outliers,
       100.0 * count(x) FILTER (WHERE sd > 0 AND abs(x - mean) / sd > 3) / max(n) AS outlier_pct,
       min(x) FILTER (WHERE sd > 0 AND abs(x - mean) / sd > 3) AS outlier_min,
       max(x) FILTER (WHERE sd > 0 AND abs(x - mean) / sd > 3) AS outlier_max
FROM s JOIN long ON long."column" = s."column" AND long.x IS NOT NULL GROUP BY s."column", mean, sd
"""

TRIM_TO_QUANTILE_SQL = f"""
WITH r AS (SELECT * FROM {_PER_ID}),
cut AS (SELECT quantile_cont(reviews_num_helpful, 0.95) AS c FROM r)
SELECT review_id, reviews_num_helpful AS votes FROM r, cut WHERE reviews_num_helpful <= c
"""

WINSORIZE_SQL = f"""
WITH r AS (SELECT review_id, {_WORDS} AS words, reviews_num_helpful AS votes FROM {_PER_ID}),
b AS (SELECT quantile_cont(words, 0.01) AS wl, quantile_cont(words, 0.99) AS wh,
             quantile_cont(votes, 0.01) AS vl, quantile_cont(votes, 0.99) AS vh FROM r)
SELECT review_id, words, CASE WHEN words IS NOT NULL THEN least(greatest(words, wl), wh) END AS words_winsorized,
       votes, CASE WHEN votes IS NOT NULL THEN least(greatest(votes, vl), vh) END AS votes_winsorized
FROM r, b
"""

VALUE_COUNTS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
long AS (
  SELECT 'brand' AS "column", brand AS value FROM clean
  UNION ALL SELECT 'primary_categories', primary_categories FROM clean
  UNION ALL SELECT 'reviews_rating', CAST(reviews_rating AS VARCHAR) FROM clean
  UNION ALL SELECT 'reviews_do_recommend', CAST(reviews_do_recommend AS VARCHAR) FROM clean
), c AS (SELECT "column", value, count(*) AS count FROM long GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
             sum(count) OVER (PARTITION BY "column") AS rows FROM c)
SELECT "column", rank, value, count, 100.0 * count / rows AS pct FROM r WHERE rank <= 15
"""

CLASS_BALANCE_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
c AS (SELECT count(*) FILTER (WHERE reviews_rating IN (1, 2)) AS negative_count,
             count(*) FILTER (WHERE reviews_rating = 3) AS neutral_count,
             count(*) FILTER (WHERE reviews_rating IN (4, 5)) AS positive_count
      FROM clean WHERE reviews_rating BETWEEN 1 AND 5),
l AS (SELECT * FROM (VALUES ('negative'), ('neutral'), ('positive')) t(label)),
k AS (SELECT label, CASE label WHEN 'negative' THEN negative_count WHEN 'neutral' THEN neutral_count
                    ELSE positive_count END AS n FROM l, c),
mm AS (SELECT arg_min(label, (-n, label)) AS majority, arg_min(label, (n, label)) AS minority,
              max(n) AS hi, min(n) AS lo FROM k)
SELECT negative_count, neutral_count, positive_count,
       negative_count / (negative_count + neutral_count + positive_count) AS negative_share,
       neutral_count / (negative_count + neutral_count + positive_count) AS neutral_share,
       positive_count / (negative_count + neutral_count + positive_count) AS positive_share,
       majority, minority, hi / lo AS ratio,
       CASE WHEN hi / lo < 2 THEN 'acceptable' WHEN hi / lo < 5 THEN 'moderate'
            WHEN hi / lo < 10 THEN 'high' ELSE 'severe' END AS band
FROM c, mm
"""

TOP_BY_CLASS_SHARE_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
p AS (SELECT name, count(*) AS reviews, count(*) FILTER (WHERE reviews_rating IN (1, 2)) AS negative,
             count(*) FILTER (WHERE reviews_rating IN (4, 5)) AS positive
      FROM clean WHERE name IS NOT NULL AND reviews_rating IS NOT NULL GROUP BY name HAVING count(*) >= 20),
l AS (SELECT 'negative' AS class, name, reviews, negative AS class_reviews FROM p
      UNION ALL SELECT 'positive', name, reviews, positive FROM p),
r AS (SELECT *, class_reviews / reviews AS share,
             CAST(row_number() OVER (PARTITION BY class ORDER BY class_reviews / reviews DESC, reviews DESC, name) AS INTEGER) AS rank
      FROM l)
SELECT class, rank, name, reviews, class_reviews, share FROM r WHERE rank <= 10
"""

NULL_MAP_SQL = "\nUNION ALL\n".join(f"""
SELECT coalesce(strftime(CASE WHEN regexp_full_match(reviews_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
                        THEN try_strptime(reviews_date, '%Y-%m-%dT%H:%M:%S.%gZ') END, '%Y'), 'unknown') AS block,
       '{f.name}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_share
FROM {_PER_ID} GROUP BY 1""" for f in PRODUCT_REVIEWS.fields)

_FULL = "coalesce(reviews_title, '') || ' ' || coalesce(reviews_text, '')"

TEXT_LENGTH_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}
SELECT review_id, length({_FULL}) AS chars,
       len(regexp_extract_all({_FULL}, '[^{RE2_SPACE}]+')) AS words, {_WORDS} AS body_words
FROM clean
"""

LENGTH_SEGMENT_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, w AS (SELECT review_id, {_WORDS} AS words FROM clean)
SELECT review_id, words, CASE WHEN words IS NULL OR words <= 0 THEN NULL WHEN words <= 10 THEN '1-10'
                              WHEN words <= 30 THEN '11-30' WHEN words <= 75 THEN '31-75' ELSE '76+' END AS segment
FROM w
"""

VOTE_SEGMENTS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
w AS (SELECT review_id, reviews_num_helpful AS votes, len(regexp_extract_all({_FULL}, '[^{RE2_SPACE}]+')) AS words FROM clean)
SELECT review_id, votes, words, CASE WHEN words <> 0 THEN votes / words END AS votes_per_word,
       CASE WHEN votes <= 0 THEN '0' WHEN votes <= 5 THEN '1-5' WHEN votes <= 20 THEN '6-20' ELSE '21+' END AS segment
FROM w
"""

CROSSTAB_SHARES_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
s AS (SELECT primary_categories, {_SENTIMENT} AS sentiment,
             CASE WHEN {_WORDS} IS NULL OR {_WORDS} <= 0 THEN NULL WHEN {_WORDS} <= 10 THEN '1-10'
                  WHEN {_WORDS} <= 30 THEN '11-30' WHEN {_WORDS} <= 75 THEN '31-75' ELSE '76+' END AS seg
      FROM clean WHERE reviews_rating IS NOT NULL),
l AS (SELECT * FROM (VALUES ('negative'), ('neutral'), ('positive')) t(sentiment)),
rows AS (SELECT 'primary_categories' AS dimension, primary_categories AS row_value FROM s WHERE primary_categories IS NOT NULL
         UNION SELECT 'length_segment', seg FROM s WHERE seg IS NOT NULL),
c AS (SELECT r.dimension, r.row_value, l.sentiment,
             (SELECT count(*) FROM s WHERE s.sentiment = l.sentiment AND
                 CASE WHEN r.dimension = 'primary_categories' THEN s.primary_categories = r.row_value
                      ELSE s.seg = r.row_value END) AS count
      FROM rows r, l),
p AS (SELECT *, 100.0 * count / sum(count) OVER (PARTITION BY dimension, row_value) AS pct FROM c)
SELECT dimension, row_value, sentiment, count, pct,
       CAST(count AS VARCHAR) || ' (' || printf('%.1f', round(pct, 1)) || '%)' AS cell
FROM p
"""

YEARLY_CLASS_TOTALS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE},
d AS (SELECT * FROM clean WHERE name IS NOT NULL AND reviews_date IS NOT NULL),
y AS (SELECT CAST(year(reviews_date) AS INTEGER) AS year,
             count(*) FILTER (WHERE reviews_rating IN (1, 2)) AS year_negative,
             count(*) FILTER (WHERE reviews_rating = 3) AS year_neutral,
             count(*) FILTER (WHERE reviews_rating IN (4, 5)) AS year_positive FROM d GROUP BY 1),
p AS (SELECT DISTINCT name, strftime(reviews_date, '%Y-%m') AS year_month FROM d)
SELECT name, year_month, CAST(substr(year_month, 1, 4) AS INTEGER) AS year, year_negative, year_neutral, year_positive
FROM p JOIN y ON y.year = CAST(substr(year_month, 1, 4) AS INTEGER)
"""

_SENTIMENT_X = f"""
x AS (SELECT {_SENTIMENT} AS sentiment, CAST(len(regexp_extract_all({_FULL}, '[^{RE2_SPACE}]+')) AS DOUBLE) AS x
      FROM clean WHERE reviews_rating IS NOT NULL)"""

BOX_STATS_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_SENTIMENT_X},
q AS (SELECT sentiment, count(*) AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x GROUP BY sentiment)
SELECT q.sentiment, any_value(rows) AS rows, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN x USING (sentiment) GROUP BY q.sentiment, q1, median, q3
"""

HISTOGRAM_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_SENTIMENT_X},
r AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
w AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 30 ELSE 1.0 END AS w FROM r),
b AS (SELECT sentiment, CAST(least(floor((x - lo) / w), 29) AS INTEGER) AS bin FROM x, w),
g AS (SELECT sentiment, CAST(bin AS INTEGER) AS bin, n FROM (SELECT sentiment, count(*) AS n FROM x GROUP BY sentiment),
      range(30) t(bin))
SELECT g.sentiment, g.bin, lo + g.bin * w AS bin_start, lo + g.bin * w + w AS bin_end,
       count(b.bin) AS count, count(b.bin) / (any_value(g.n) * w) AS density
FROM g CROSS JOIN w LEFT JOIN b ON b.sentiment = g.sentiment AND b.bin = g.bin
GROUP BY g.sentiment, g.bin, lo, w
"""

DISTRIBUTION_SHAPE_SQL = f"""
WITH s AS ({NUMERIC_SUMMARY_SQL})
SELECT "column", skewness, kurtosis,
       CASE WHEN skewness > 1 THEN 'strong right' WHEN skewness > 0.5 THEN 'moderate right'
            WHEN skewness < -1 THEN 'strong left' WHEN skewness < -0.5 THEN 'moderate left'
            WHEN skewness IS NOT NULL THEN 'symmetric' END AS skew_band,
       CASE WHEN kurtosis > 1 THEN 'heavy tails' WHEN kurtosis < -1 THEN 'flat'
            WHEN kurtosis IS NOT NULL THEN 'near normal' END AS kurtosis_band
FROM s
"""

IQR_OUTLIER_ROWS_SQL = f"""
WITH r AS (SELECT review_id, CAST(reviews_rating AS DOUBLE) AS a, reviews_num_helpful AS b,
                  CAST({_WORDS} AS DOUBLE) AS c FROM {_PER_ID}),
q AS (SELECT quantile_cont(a, 0.25) AS a1, quantile_cont(a, 0.75) AS a3, quantile_cont(b, 0.25) AS b1,
             quantile_cont(b, 0.75) AS b3, quantile_cont(c, 0.25) AS c1, quantile_cont(c, 0.75) AS c3 FROM r),
f AS (SELECT review_id,
             coalesce(a < a1 - 1.5 * (a3 - a1) OR a > a3 + 1.5 * (a3 - a1), false) AS rating_outlier,
             coalesce(b < b1 - 1.5 * (b3 - b1) OR b > b3 + 1.5 * (b3 - b1), false) AS helpful_outlier,
             coalesce(c < c1 - 1.5 * (c3 - c1) OR c > c3 + 1.5 * (c3 - c1), false) AS words_outlier FROM r, q)
SELECT *, CAST(rating_outlier AS INTEGER) + CAST(helpful_outlier AS INTEGER) + CAST(words_outlier AS INTEGER)
          AS outlier_columns
FROM f WHERE rating_outlier OR helpful_outlier OR words_outlier
"""

ZSCORE_OUTLIER_ROWS_SQL = f"""
WITH r AS (SELECT * FROM {_PER_ID}),
s AS (SELECT avg(reviews_num_helpful) AS m, stddev_pop(reviews_num_helpful) AS sd FROM r)
SELECT review_id, name, reviews_num_helpful AS votes, (reviews_num_helpful - m) / sd AS z
FROM r, s WHERE sd > 0 AND abs((reviews_num_helpful - m) / sd) > 3
"""

COLUMN_KINDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS column,
       {("'boolean'" if f.dataType.simpleString() == 'boolean' else
         "'date'" if ('date' in f.name.lower() or 'time' in f.name.lower()) else
         "'numeric'" if f.dataType.simpleString() in ('bigint', 'int', 'double') else
         "CASE WHEN avg(length(" + f.name + ")) > 30 THEN 'text' ELSE 'categorical' END")} AS kind,
       count(DISTINCT {f.name}) + CASE WHEN count(*) > count({f.name}) THEN 1 ELSE 0 END AS distinct_with_null,
       count(DISTINCT {f.name}) AS distinct_non_null
FROM product_reviews""" for f in PRODUCT_REVIEWS.fields)

DENSITY_CURVE_SQL = f"""
WITH {CLEAN_REVIEWS_CTE}, {_SENTIMENT_X},
r AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
st AS (SELECT sentiment, count(*) AS n, stddev_samp(x) AS s FROM x GROUP BY sentiment),
h AS (SELECT *, CASE WHEN n >= 2 AND s > 0 THEN s * pow(n, -0.2) END AS h FROM st),
g AS (SELECT CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 199 AS gx FROM r, range(200) t(p)),
v AS (SELECT sentiment, x, count(*) AS c FROM x GROUP BY ALL)
SELECT h.sentiment, g.point, g.gx AS x,
       CASE WHEN h.h IS NOT NULL THEN sum(v.c * exp(-0.5 * pow((g.gx - v.x) / h.h, 2)) / sqrt(2 * pi())) / (h.n * h.h) END
         AS density
FROM h CROSS JOIN g JOIN v ON v.sentiment = h.sentiment
GROUP BY h.sentiment, g.point, g.gx, h.h, h.n
"""

CRAMERS_V_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, any_value(n) AS rows,
       CASE WHEN least(any_value(r) - pow(any_value(r) - 1, 2) / (any_value(n) - 1),
                       any_value(k) - pow(any_value(k) - 1, 2) / (any_value(n) - 1)) - 1 > 0
            THEN sqrt(greatest(0, any_value(chi2) / any_value(n) - (any_value(k) - 1) * (any_value(r) - 1) / (any_value(n) - 1))
                      / (least(any_value(r) - pow(any_value(r) - 1, 2) / (any_value(n) - 1),
                               any_value(k) - pow(any_value(k) - 1, 2) / (any_value(n) - 1)) - 1)) END AS v
FROM (
  WITH d AS (SELECT coalesce({a}, 'missing') AS x, coalesce({b}, 'missing') AS y FROM {_PER_ID}),
  xs AS (SELECT DISTINCT x FROM d), ys AS (SELECT DISTINCT y FROM d),
  o AS (SELECT x, y, count(*) AS o FROM d GROUP BY ALL),
  rt AS (SELECT x, count(*) AS rt FROM d GROUP BY x), ct AS (SELECT y, count(*) AS ct FROM d GROUP BY y),
  dims AS (SELECT (SELECT count(*) FROM xs) AS r, (SELECT count(*) FROM ys) AS k, (SELECT count(*) FROM d) AS n),
  cells AS (SELECT xs.x, ys.y, coalesce(o.o, 0) AS o, rt.rt * ct.ct / dims.n AS e, dims.r, dims.k, dims.n
            FROM xs CROSS JOIN ys JOIN rt ON rt.x = xs.x JOIN ct ON ct.y = ys.y CROSS JOIN dims
            LEFT JOIN o ON o.x = xs.x AND o.y = ys.y)
  SELECT r, k, n, sum(CASE WHEN r = 2 AND k = 2 THEN pow(abs(o - e) - least(0.5, abs(o - e)), 2) / e
                           ELSE pow(o - e, 2) / e END) AS chi2
  FROM cells GROUP BY r, k, n
)""" for a, b in (("brand", "manufacturer"), ("brand", "reviews_username"), ("manufacturer", "reviews_username")))
