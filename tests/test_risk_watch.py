"""Backtest, next-month risk, and what a newer batch changes: laws on the small review tables."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from revsight.operators import features
from revsight.operators.risk_changes import batch_risk_changes, risk_changes
from revsight.plans.backtest import risk_backtest, year_rows
from revsight.plans.common import clean_review_table
from revsight.sources.upsert import merge_review_batch

KEY = ["name", "year_month"]


@pytest.fixture(scope="module")
def store(spark, sf0001):
    return clean_review_table(spark, sf0001).cache()


@pytest.fixture(scope="module")
def batch(spark, sf0001):
    return clean_review_table(spark, sf0001, "new_reviews").cache()


@pytest.fixture(scope="module")
def months(store):
    return features.product_month_partials(store.where("reviews_date is not null")).cache()


def test_next_month_risk_tells_the_next_label(store):
    panel = features.monthly_risk_panel(store).cache()
    cut = "2018-06"
    told = {r["name"]: r for r in features.next_month_risk(features.monthly_risk_panel(
        store.where(F.col("reviews_date") < f"{cut}-01"))).collect()}
    following = panel.where(F.col("year_month") >= cut).groupBy("name").agg(F.min_by("sales_drop_risk", "year_month").alias("y"))
    checked = [r for r in following.collect() if r["name"] in told]
    assert len(checked) > 3 and all(told[r["name"]]["at_risk"] == r["y"] for r in checked)
    for r in told.values():
        signals = (r["rating_fell"], r["negative_rate_rose"], r["negative_rate_high"], r["rating_low"])
        assert None not in signals and r["at_risk"] == int(any(signals))


def test_test_rows_know_their_product_only_as_the_year_began(store, months):
    train, test = year_rows(months, 2017)
    known = {r["name"]: r for r in features.product_features(store.where("reviews_date < '2017-01-01'")).collect()}
    rows = test.collect()
    assert rows and {r["year_month"][:4] for r in rows} == {"2017"}
    for r in rows:
        past = known.get(r["name"])
        assert r["total_reviews"] == (past and past["total_reviews"]) and r["avg_rating"] == (past and past["avg_rating"])
    assert_same_rows(spark_rows(train), spark_rows(features.modelling_table(store.where("reviews_date < '2017-01-01'"))), KEY)


def test_later_reviews_do_not_change_a_backtested_year(months):
    upto = months.where("year_month < '2014'")
    found = {r["test_year"]: r for r in risk_backtest(upto).collect()}
    altered = upto.where("year_month < '2013'").unionByName(
        upto.where("year_month >= '2013'").withColumns({"rating_sum": F.col("rated"), "negative": F.col("rated")}))
    again = {r["test_year"]: r for r in risk_backtest(altered).collect()}
    assert max(found) == max(again) == 2013
    for year in set(found) - {2013}:
        assert found[year].asDict() == pytest.approx(again[year].asDict(), nan_ok=True)
    assert found[2013]["train_rows"] == again[2013]["train_rows"]


def test_batch_changes_equal_recomputing_everything(store, batch):
    merged = merge_review_batch(store, batch).cache()
    expected = risk_changes(features.monthly_risk_panel(store), features.monthly_risk_panel(merged))
    found = batch_risk_changes(features.product_month_partials(store), store, batch, merged)
    rows = spark_rows(found)
    assert {r["change"] for r in rows} >= {"added", "changed"}
    assert_same_rows(rows, spark_rows(expected), KEY)


def test_a_moved_review_removes_its_month_and_a_known_batch_changes_nothing(spark, store):
    late = store.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    same = late.limit(40).cache()
    partials = features.product_month_partials(store)
    assert batch_risk_changes(partials, store, same, merge_review_batch(store, same)).count() == 0
    alone = partials.where("rows = 1 and rated = 1 and year_month is not null").select("first_row.review_id", *KEY).first()
    moved = late.where(F.col("review_id") == alone["review_id"]).withColumn("name", F.lit("another product")).cache()
    found = {(r["name"], r["change"]) for r in batch_risk_changes(
        partials, store, moved, merge_review_batch(store, moved)).collect()}
    assert {(alone["name"], "removed"), ("another product", "added")} <= found


def test_feature_history_equals_features_of_the_past(store, months):
    history = features.product_feature_history(months).cache()
    assert history.count() == features.panel_from_partials(months).count()
    for month in ("2014-03", "2018-11"):
        rows = {r["name"]: r.asDict() for r in history.where(F.col("year_month") == month).collect()}
        past = {r["name"]: r.asDict() for r in features.product_features(
            store.where(F.col("reviews_date") < f"{month}-01")).collect()}
        columns = [c for c in history.columns if c in features.PRODUCT_FEATURE_COLUMNS]
        known = [name for name in rows if name in past]
        assert known
        assert_same_rows([{c: rows[n][c] for c in columns} for n in known], [{c: past[n][c] for c in columns} for n in known], "name")
        for name in set(rows) - set(past):
            assert rows[name]["total_reviews"] == rows[name]["negative_reviews"] == 0 and rows[name]["avg_rating"] is None
