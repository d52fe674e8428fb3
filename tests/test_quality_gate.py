"""The gate for arriving reviews, on made-up reviews."""

import datetime as dt
import tempfile

import pytest

from revsight.sources.quality_gate import gate_batch
from revsight.sources.schemas import NEW_REVIEWS

GOOD = {"name": "Plug", "reviews_rating": 4, "reviews_date": "2019-01-05T10:00:00.000Z", "reviews_text": " fine "}
BROKEN = {
    2: ({"reviews_date": "2019-02-30T10:00:00.000Z"}, ["bad_date"]),
    3: ({"reviews_rating": 6}, ["bad_rating"]),
    4: ({"name": " \n"}, ["no_product"]),
    5: ({"reviews_text": None}, ["no_text"]),
    6: ({"reviews_date": None, "reviews_rating": None, "name": None, "reviews_text": "\t"},
        ["bad_date", "bad_rating", "no_product", "no_text"]),
}


def arrival(spark, rows, day=1):
    full = [tuple({**GOOD, "ingested_at": dt.datetime(2020, 1, day), **row}.get(c) for c in NEW_REVIEWS.fieldNames())
            for row in rows]
    return spark.createDataFrame(full, NEW_REVIEWS)


@pytest.fixture
def gate(spark):
    folder = tempfile.mkdtemp(prefix="revsight-gate-")

    def run(batch):
        verdicts = {r["review_id"]: (r["accepted"], r["reasons"]) for r in
                    gate_batch(batch, folder + "/accepted", folder + "/quarantine").collect()}
        tables = [spark.read.parquet(f"{folder}/{name}").orderBy("review_id", "ingested_at").collect()
                  for name in ("accepted", "quarantine")]
        return verdicts, *tables
    return run


def test_each_review_ends_in_one_table(spark, gate):
    rows = [{"review_id": 1}, {"review_id": 1}, *[{"review_id": i, **change} for i, (change, _) in BROKEN.items()]]
    verdicts, accepted, quarantine = gate(arrival(spark, rows))
    assert verdicts == {1: (True, [])} | {i: (False, reasons) for i, (_, reasons) in BROKEN.items()}
    assert [r["review_id"] for r in accepted] == [1]
    assert accepted[0]["reviews_date"] == dt.datetime(2019, 1, 5, 10) and accepted[0]["reviews_num_helpful"] == 0
    assert {r["review_id"]: r["reasons"] for r in quarantine} == {i: reasons for i, (_, reasons) in BROKEN.items()}
    assert quarantine[0]["reviews_date"] == "2019-02-30T10:00:00.000Z" and quarantine[1]["reviews_rating"] == 6


def test_running_again_adds_nothing_and_a_mended_review_passes_later(spark, gate):
    first = arrival(spark, [{"review_id": 1}, {"review_id": 2, "name": " "}])
    once, again = gate(first), gate(first)
    assert once == again
    verdicts, accepted, quarantine = gate(arrival(spark, [{"review_id": 2}], day=2))
    assert verdicts == {2: (True, [])}
    assert [(r["review_id"], r["ingested_at"].day) for r in accepted] == [(1, 1), (2, 2)] and len(quarantine) == 1


def test_an_empty_batch_writes_empty_tables(spark, gate):
    assert gate(arrival(spark, [])) == ({}, [], [])
