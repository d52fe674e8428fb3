"""Feature tables against independent SQL, plus hand-built edge cases."""

import datetime as dt

from conftest import assert_same_rows, duck_rows, spark_rows
from revsight.operators import features
from revsight.plans import reviews as jobs
from revsight.plans.reviews_sql import MONTHLY_RISK_PANEL_SQL, PRODUCT_FEATURES_SQL
from revsight.sources.ingest import clean_reviews
from revsight.sources.schemas import PRODUCT_REVIEWS


def test_monthly_panel_matches_sql(spark, sf001):
    got = spark_rows(jobs.monthly_risk_panel_job(spark, sf001))
    want = duck_rows(sf001, MONTHLY_RISK_PANEL_SQL, ["product_reviews"])
    assert len(got) > 100
    assert_same_rows(got, want, ["name", "year_month"])


def test_product_features_match_sql(spark, sf001):
    got = spark_rows(jobs.product_features_job(spark, sf001))
    want = duck_rows(sf001, PRODUCT_FEATURES_SQL, ["product_reviews"])
    assert_same_rows(got, want, "name")


def _review(review_id, name, date, rating, text="fine", title="t", helpful=None, recommend=None, brand="B"):
    row = {f.name: None for f in PRODUCT_REVIEWS.fields}
    row.update(review_id=review_id, name=name, reviews_date=date, reviews_rating=rating,
               reviews_text=text, reviews_title=title, reviews_num_helpful=helpful,
               reviews_do_recommend=recommend, brand=brand, primary_categories="C")
    return row


def test_label_uses_previous_row_and_exact_thresholds(spark):
    rows = [
        # month 1: rating 5, month 2: rating 4.5 (change -0.5 exactly), month 4: any
        _review(1, "p", "2019-01-05T00:00:00.000Z", 5),
        _review(2, "p", "2019-02-05T00:00:00.000Z", 5),
        _review(3, "p", "2019-02-06T00:00:00.000Z", 4),
        _review(4, "p", "2019-04-01T00:00:00.000Z", 5),
        # undated and bad-date reviews count for the product, not the panel
        _review(5, "p", "2019-02-30T00:00:00.000Z", 1),
        _review(6, "p", None, 2),
        # a repeated line collapses
        _review(4, "p", "2019-04-01T00:00:00.000Z", 5),
        # null name is left out
        _review(7, None, "2019-01-01T00:00:00.000Z", 1),
    ]
    raw = spark.createDataFrame(rows, PRODUCT_REVIEWS)
    panel = {r["year_month"]: r for r in spark_rows(features.monthly_risk_panel(clean_reviews(raw)))}
    assert sorted(panel) == ["2019-01", "2019-02", "2019-04"]
    assert panel["2019-01"]["sales_drop_risk"] == 0
    assert panel["2019-02"]["rating_change"] == -0.5
    assert panel["2019-02"]["sales_drop_risk"] == 0
    # previous observed row (2019-02) had a change of exactly -0.5
    assert panel["2019-04"]["sales_drop_risk"] == 1
    assert panel["2019-04"]["prev_month_avg_rating"] == 4.5
    prod = spark_rows(features.product_features(clean_reviews(raw)))
    assert len(prod) == 1
    assert prod[0]["total_reviews"] == 6
    assert prod[0]["negative_reviews"] == 2


def test_zero_day_span_gives_null_frequency(spark):
    rows = [_review(1, "p", "2019-01-05T23:00:00.000Z", 5),
            _review(2, "p", "2019-01-06T01:00:00.000Z", 4)]
    raw = spark.createDataFrame(rows, PRODUCT_REVIEWS)
    prod = spark_rows(features.product_features(clean_reviews(raw)))[0]
    assert prod["review_period_days"] == 0
    assert prod["review_frequency"] is None
    assert prod["first_review_date"] == dt.datetime(2019, 1, 5, 23, 0)


def test_modelling_table_equals_panel_joined_to_products(spark, sf001):
    from revsight.plans.common import clean_review_table
    clean = clean_review_table(spark, sf001)
    direct = spark_rows(features.modelling_table(clean))
    joined = spark_rows(features.modelling_table_from(features.monthly_risk_panel(clean),
                                                      features.product_features(clean)))
    assert len(direct) == len(joined) > 0
    assert_same_rows(direct, joined, ["name", "year_month"])
