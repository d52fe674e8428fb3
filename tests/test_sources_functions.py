"""CSV round trip, cleaning rules and small column helpers."""

import datetime as dt
import os
import tempfile

from revsight.functions.reviews import calendar_features, fill_categories, rating_flags
from revsight.operators import features
from revsight.sources.ingest import clean_reviews
from revsight.sources.schemas import PRODUCT_REVIEWS
from revsight.sources.tables import read_csv, write_csv


def _raw(spark):
    rows = []
    # Made-up export lines: a quoted name with a comma, a multi-line body, a
    # repeated line, an impossible date, a zero rating and missing votes.
    for rid, name, date, rating, text, votes in [
        (1, 'Tab 7, 16 GB, 7" Screen', "2019-01-05T10:00:00.000Z", 5, "line one\nline two", None),
        (1, 'Tab 7, 16 GB, 7" Screen', "2019-01-05T10:00:00.000Z", 5, "line one\nline two", None),
        (2, "Plug", "2019-02-30T00:00:00.000Z", 0, "bad date", 3.0),
        (3, "Plug", "2019-03-01T00:00:00.000Z", 2, None, 1.0),
    ]:
        row = {f.name: None for f in PRODUCT_REVIEWS.fields}
        row.update(review_id=rid, name=name, reviews_date=date, reviews_rating=rating, reviews_text=text,
                   reviews_num_helpful=votes, brand="B")
        rows.append(row)
    return spark.createDataFrame(rows, PRODUCT_REVIEWS)


def test_cleaning_rules(spark):
    clean = {r["review_id"]: r for r in clean_reviews(_raw(spark)).collect()}
    assert sorted(clean) == [1, 2, 3]
    assert clean[1]["reviews_num_helpful"] == 0.0 and clean[1]["reviews_date"] == dt.datetime(2019, 1, 5, 10)
    assert clean[2]["reviews_date"] is None and clean[2]["reviews_rating"] is None
    assert "reviews_did_purchase" not in clean[1] and clean[1]["reviews_text"] == "line one\nline two"


def test_product_features_csv_round_trip(spark):
    table = features.product_features(clean_reviews(_raw(spark)))
    path = os.path.join(tempfile.mkdtemp(prefix="revsight-csv-"), "pf")
    write_csv(table, path)
    back = read_csv(spark, path, schema=table.schema)
    key = lambda r: r["name"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_small_column_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 5, 31, 23, 0), 2, False, None),
                                (None, None, None, "x")], "reviews_date timestamp, reviews_rating int, "
                               "reviews_do_recommend boolean, brand string")
    cal = calendar_features(df).first()
    assert (cal["year"], cal["month"], cal["quarter"], cal["year_month"]) == (2019, 5, 2, "2019-05")
    flags = rating_flags(df).collect()
    assert (flags[0]["is_negative"], flags[0]["is_not_recommended"]) == (1, 1)
    assert (flags[1]["is_negative"], flags[1]["is_positive"], flags[1]["is_not_recommended"]) == (0, 0, 0)
    filled = fill_categories(df, ["brand"], "missing").collect()
    assert [r["brand"] for r in filled] == ["missing", "x"]


def test_csv_types_do_not_depend_on_missing_values(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="revsight-csv-"), "made-up.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(' votes ,seen,text\n3,true,"two\nlines, ""quoted"" \\ "\nNA,NA,NA\n10,false,  \n')
    back = read_csv(spark, path, multi_line=True)
    assert dict(back.dtypes) == {"votes": "bigint", "seen": "boolean", "text": "string"}
    assert [tuple(r) for r in back.collect()] == [(3, True, 'two\nlines, "quoted" \\ '), (None, None, None), (10, False, "  ")]
