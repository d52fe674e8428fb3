"""Training corpus pipeline: filter, de-duplicate, mix and pack a table of documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the
input tables, and returns a DataFrame. Its result is written as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns
of ``documents``.

Null texts count as empty. Rows with null ids and rows that repeat an id go
through the stages like any others, and an empty table gives an empty result;
each operator's own documentation says more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.llm import line_dedup, mixing, packing, quality, queries, simhash
from revsight.session import work_path
from revsight.sources.tables import read_table, write_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, queries.training_labels(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each longer line only in the first document that has it."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words that its target weight asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line de-duplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    folder = work_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
