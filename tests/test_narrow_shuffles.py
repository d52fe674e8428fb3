"""Reports on whole tables move and group short values, not whole rows or texts."""

from pyspark.sql import functions as F

from revsight.operators import profile, reviews
from revsight.sources.ingest import one_row_per_review


def aggregates(df):
    """The lines of the optimised plan that group rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate [" in line]


def test_top_words_count_occurrences_and_reviews_without_grouping_by_review(spark):
    # Made-up reviews.
    rows = spark.createDataFrame([(1, 1, "bad bad plug"), (2, 2, "Bad!"), (3, 5, "fine"), (4, None, "bad"), (5, 1, None)],
                                 "review_id long, reviews_rating int, reviews_text string")
    top = reviews.top_words_by_sentiment(rows)
    assert {tuple(r) for r in top.collect()} == {("negative", 1, "bad", 3, 2), ("negative", 2, "plug", 1, 1),
                                                 ("positive", 1, "fine", 1, 1)}
    assert not [line for line in aggregates(top) if "review_id" in line]


def test_null_map_counts_repeated_lines_once_by_their_flags(spark):
    # Made-up reviews; the last has an impossible date.
    rows = spark.createDataFrame([(1, "2019-07-03T00:00:00.000Z", None), (1, "2019-07-03T00:00:00.000Z", None),
                                  (2, "2019-08-03T00:00:00.000Z", ""), (3, "2019-02-31T00:00:00.000Z", "x")],
                                 "review_id long, reviews_date string, reviews_text string")
    # More columns than one bigint has flags.
    rows = rows.select("*", *[F.lit(None if i == 69 else i).cast("int").alias(f"c{i}") for i in range(70)])
    found = profile.null_map(rows, key="review_id")
    shares = {(r["block"], r["column"]): (r["rows"], r["null_share"]) for r in found.collect()}
    assert len(shares) == 2 * 73
    assert shares["2019", "reviews_text"] == (2, 0.5) and shares["unknown", "reviews_text"] == (1, 0.0)
    assert {c for (_, c), (_, share) in shares.items() if share == 1.0} == {"c69"}
    assert not [line for line in aggregates(found) if "reviews_text#" in line]


def test_duplicate_summary_tells_all_values_apart_by_digests(spark):
    # Made-up rows whose texts run together alike.
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("a", None), (None, "a"), ("a", ""), ("a", None), ("1:a", "-")],
                                 "reviews_title string, reviews_text string")
    found = profile.duplicate_summary(rows)
    assert {r["subset"]: (r["rows"], r["duplicates"]) for r in found.collect()} == {
        "all_columns": (7, 1), "reviews_text": (7, 1)}
    assert {r["duplicates"] for r in profile.duplicate_summary(rows.limit(0)).collect()} == {0}
    assert not [line for line in aggregates(found) if "reviews_text#" in line]


def test_repeated_lines_collapse_without_a_sort_before_the_shuffle(spark):
    # Made-up reviews.
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "review_id long, reviews_text string")
    kept = one_row_per_review(rows)
    assert sorted(r["review_id"] for r in kept.collect()) == [1, 2]
    before_shuffle = kept._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
