"""Reference SQL (DuckDB dialect) for the TF-IDF and naive Bayes reports."""

# Word characters as the tokenizer sees them (letters, marks, decimal digits,
# connector punctuation and the two joiners), spelled out for RE2; a token is
# a maximal run of two or more of them, lower-cased.
_WORD = r"[\p{L}\p{Mn}\p{Me}\p{Mc}\p{Nd}\p{Pc}\x{200c}\x{200d}]"

_TOKENS = f"""
docs AS (SELECT sample_id, regexp_extract_all(lower(review_text), '{_WORD}{{2,}}') AS tok
         FROM labelled_reviews WHERE review_text IS NOT NULL)"""

TFIDF_FEATURES_SQL = f"""
WITH {_TOKENS},
terms AS (
  SELECT sample_id, unnest(tok) AS term FROM docs
  UNION ALL
  SELECT sample_id, unnest(list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) FROM docs
  WHERE len(tok) >= 2
), tf AS (SELECT sample_id, term, count(*) AS tf FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf FROM tf, n GROUP BY term, n),
w AS (SELECT sample_id, term, tf * idf AS w FROM tf JOIN idf USING (term))
SELECT sample_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY sample_id)) AS weight FROM w
"""

SENTIMENT_NAIVE_BAYES_SQL = f"""
WITH rows AS (SELECT * FROM labelled_reviews WHERE review_text IS NOT NULL AND sentiment IS NOT NULL),
docs AS (SELECT sample_id, sentiment, regexp_extract_all(lower(review_text), '{_WORD}{{2,}}') AS tok FROM rows),
tf AS (SELECT sample_id, sentiment, term, count(*) AS tf FROM (SELECT sample_id, sentiment, unnest(tok) AS term FROM docs)
       GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
idf AS (SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf FROM tf, n GROUP BY term, n),
w AS (SELECT sample_id, sentiment, term, tf * idf AS w FROM tf JOIN idf USING (term)),
nw AS (SELECT sample_id, sentiment, term, w / sqrt(sum(w * w) OVER (PARTITION BY sample_id)) AS weight FROM w),
vocab AS (SELECT DISTINCT term FROM nw),
classes AS (SELECT sentiment, count(*) AS rows FROM rows GROUP BY sentiment),
s AS (SELECT sentiment, term, sum(weight) AS s FROM nw GROUP BY ALL),
cs AS (SELECT sentiment, sum(s) AS total FROM s GROUP BY sentiment),
v AS (SELECT count(*) AS v FROM vocab)
SELECT c.sentiment, vocab.term, ln(c.rows / (SELECT sum(rows) FROM classes)) AS log_prior,
       ln((coalesce(s.s, 0) + 1) / (coalesce(cs.total, 0) + v.v)) AS log_prob
FROM classes c CROSS JOIN vocab CROSS JOIN v
LEFT JOIN s ON s.sentiment = c.sentiment AND s.term = vocab.term
LEFT JOIN cs ON cs.sentiment = c.sentiment
"""
