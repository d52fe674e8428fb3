import os

import corpus_pipeline
from pyspark.sql import functions as F

from revsight.llm import quality


def test_stages_take_effect_in_turn(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf0001)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max("sequence_tokens").alias("full"))
    assert sequences.where("tokens != full or tokens > 1024").count() == 0
    kept = packed.select("doc_id").distinct()
    assert kept.join(documents, "doc_id", "left_anti").count() == 0
    labels = spark.read.parquet(os.path.join(sf0001, "labels.parquet")).join(documents, "doc_id")
    low = labels.where("quality = 0")
    assert low.join(kept, "doc_id").count() <= 0.2 * low.count()


def test_documents_keep_their_columns(spark, odd_documents, make_documents, sf0001):
    docs = odd_documents.union(make_documents([(None, "a text that has no id", "a")]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.dtypes == odd_documents.dtypes
    assert docs.count() > 0


def test_quality_judges_rows_without_an_id_and_repeated_ids(spark, make_documents):
    # Made-up texts: junk with even ids and prose with odd ones, then both without an id and with an id of the other kind.
    junk, prose = "$$ ## 1 1 1 1 %% " * 40, "The river ran slowly past the old mill, and nobody on the bridge said a word. " * 8
    rows = [(i, f"{text} {i}", "a") for i, text in enumerate([junk, prose] * 40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    rows += [(None, junk + " 90", "a"), (None, prose + " 91", "a"), (71, junk + " 92", "a"), (70, prose + " 93", "a")]
    kept = quality.good_documents(make_documents(rows), labels)
    assert kept.columns == make_documents([]).columns
    found = [(r["doc_id"], r["text"][:5]) for r in kept.collect()]
    assert len(found) == 42 and all(text == prose[:5] for _, text in found)
    assert (None, prose[:5]) in found and (70, prose[:5]) in found
