"""Text features, splits, re-sampling, batch merge and the monthly stream."""

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from revsight.operators import reviews
from revsight.operators.sampling import over_sample, stratified_folds, stratified_split, under_sample
from revsight.sources.ingest import clean_reviews
from revsight.sources.schemas import NEW_REVIEWS, PRODUCT_REVIEWS
from revsight.sources.upsert import merge_review_batch
from revsight.streaming.monthly_panel import run_monthly_panel_stream


def test_stratified_split_and_folds_sizes(spark):
    rows = [(f"p{i}", f"m{i}", 1 if i % 4 == 0 else (None if i % 9 == 0 else 0)) for i in range(403)]
    df = spark.createDataFrame(rows, "name string, year_month string, sales_drop_risk int")
    split = stratified_split(df, "sales_drop_risk", ["name", "year_month"]).collect()
    again = stratified_split(df.repartition(7), "sales_drop_risk", ["name", "year_month"]).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, again))
    for label in (0, 1, None):
        members = [r["split"] for r in split if r["sales_drop_risk"] == label]
        n = len(members)
        h = math.floor(0.15 * n + 0.5)
        assert abs(members.count("holdout") - h) <= 1
        assert abs(members.count("test") - math.floor(0.25 * (n - h) + 0.5)) <= 1
    folds = stratified_folds(df, "sales_drop_risk", ["name", "year_month"]).collect()
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in folds if r["sales_drop_risk"] == label)
        assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1


def test_over_and_under_sampling_laws(spark):
    rows = [(i, "positive" if i % 5 else "not_positive") for i in range(200)]
    df = spark.createDataFrame(rows, "review_id bigint, target string")
    over = over_sample(df, "target", "review_id").collect()
    under = under_sample(df, "target", "review_id").collect()
    oc, uc = Counter(r["target"] for r in over), Counter(r["target"] for r in under)
    assert oc["positive"] == oc["not_positive"] == 160
    assert uc["positive"] == uc["not_positive"] == 40
    assert {r["review_id"] for r in over} == set(range(200))
    assert len({r["review_id"] for r in under}) == len(under)
    assert sorted(map(tuple, over)) == sorted(map(tuple, over_sample(df.repartition(5), "target", "review_id").collect()))


def _line(review_id, name, date, rating, ingested=None, text="ok"):
    row = {f.name: None for f in NEW_REVIEWS.fields}
    row.update(review_id=review_id, name=name, reviews_date=date, reviews_rating=rating, reviews_text=text,
               reviews_do_recommend=rating > 2, ingested_at=ingested)
    return row


def test_batch_merge_is_idempotent(spark):
    import datetime as dt
    store_rows = [{**{f.name: None for f in PRODUCT_REVIEWS.fields}, "review_id": i, "name": "p",
                   "reviews_date": "2019-01-01T00:00:00.000Z", "reviews_rating": 4} for i in (1, 2, 3)]
    store = clean_reviews(spark.createDataFrame(store_rows, PRODUCT_REVIEWS))
    t = dt.datetime(2020, 1, 1)
    batch = clean_reviews(spark.createDataFrame(
        [_line(2, "p", "2009-01-01T00:00:00.000Z", 1, t), _line(2, "p", "2009-01-01T00:00:00.000Z", 1, t),
         _line(9, "q", "2019-12-01T00:00:00.000Z", 5, t)], NEW_REVIEWS))
    once = merge_review_batch(store, batch)
    twice = merge_review_batch(once, batch)
    key = lambda r: r["review_id"]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    got = {r["review_id"]: r for r in once.collect()}
    assert sorted(got) == [1, 2, 3, 9]
    assert got[2]["reviews_rating"] == 1 and got[1]["ingested_at"] is None


def test_stream_restart_counts_each_review_once(spark):
    import datetime as dt
    src = tempfile.mkdtemp(prefix="revsight-stream-src-")
    state = tempfile.mkdtemp(prefix="revsight-stream-state-")
    t = dt.datetime(2019, 12, 1)
    first = [_line(1, "p", "2019-07-03T00:00:00.000Z", 5, t), _line(2, "p", "2019-07-09T00:00:00.000Z", 1, t)]
    second = [_line(2, "p", "2019-07-09T00:00:00.000Z", 1, t),  # the same line again
              _line(3, "p", "2018-01-05T00:00:00.000Z", 2, t),  # late review
              _line(4, None, "2019-07-05T00:00:00.000Z", 5, t), _line(5, "q", "bad", 4, t)]
    spark.createDataFrame(first, NEW_REVIEWS).coalesce(1).write.parquet(os.path.join(src, "b1"))
    run = lambda: run_monthly_panel_stream(spark, src + "/*", state + "/cp", state + "/panel")
    panel1 = {(r["name"], r["year_month"]): r for r in run().collect()}
    assert panel1[("p", "2019-07")]["monthly_reviews"] == 2
    spark.createDataFrame(second, NEW_REVIEWS).coalesce(1).write.parquet(os.path.join(src, "b2"))
    panel2 = {(r["name"], r["year_month"]): r for r in run().collect()}
    panel3 = {(r["name"], r["year_month"]): r for r in run().collect()}
    assert panel2 == panel3
    assert panel2[("p", "2019-07")]["monthly_reviews"] == 2
    assert panel2[("p", "2019-07")]["monthly_negative_rate"] == 0.5
    assert panel2[("p", "2018-01")]["monthly_negative_reviews"] == 1
    assert set(panel2) == {("p", "2019-07"), ("p", "2018-01")}


def test_stream_takes_small_files_together(spark):
    import datetime as dt
    # Made-up reviews, one per file.
    src, state = tempfile.mkdtemp(prefix="revsight-stream-src-"), tempfile.mkdtemp(prefix="revsight-stream-state-")
    lines = [_line(i, "p", "2019-07-03T00:00:00.000Z", 5, dt.datetime(2019, 12, 1)) for i in range(6)]
    spark.createDataFrame(lines, NEW_REVIEWS).repartition(3).write.parquet(os.path.join(src, "b"))
    panel = run_monthly_panel_stream(spark, src + "/*", state + "/cp", state + "/panel").collect()
    assert [r["monthly_reviews"] for r in panel] == [6]
    assert [f for f in os.listdir(state + "/panel") if f.startswith("version=")] == ["version=0"]


def test_text_length_and_segments(spark):
    # Made-up bodies with a no-break space, a newline and blanks.
    rows = [(1, "Title", "two words"), (2, None, "  "), (3, "t", None), (4, "x", "a\nb c"),
            (5, None, " ".join(["w"] * 11))]
    df = spark.createDataFrame(rows, "review_id bigint, reviews_title string, reviews_text string")
    got = {r["review_id"]: r for r in reviews.text_length(df).collect()}
    assert got[1]["words"] == 3 and got[1]["body_words"] == 2 and got[1]["chars"] == len("Title two words")
    assert got[2]["words"] == 0 and got[2]["chars"] == 3
    assert got[3]["body_words"] is None and got[3]["words"] == 1
    seg = {r["review_id"]: r["segment"] for r in reviews.length_segments(df).collect()}
    assert seg[2] is None and seg[3] is None and seg[4] == "1-10" and seg[5] == "11-30"


def test_clean_text_removes_punctuation_and_stop_words(spark):
    # Made-up review body.
    df = spark.createDataFrame([(1, "Don't buy THIS, it's the worst!  Café"), (2, "the and a"), (3, None)],
                               "review_id bigint, reviews_text string")
    got = {r["review_id"]: r for r in reviews.cleaned_texts(df).collect()}
    assert got[1]["clean_text"] == "dont buy its worst café" and got[1]["words"] == 5
    assert 2 not in got and 3 not in got
