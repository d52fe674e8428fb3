"""Jobs that apply each corpus operator to a whole table and return digests of its output.

Every job takes the session and the folder of the input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm import (centroids, license_scan, line_dedup, mixing, order_minhash, packing, periodic_runs, quality,
                          secret_scan, sharding, simhash, substring_dedup, topk)
from revsight.session import work_path
from revsight.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def top_k_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best partners, by integer inner product, of every hundredth vector."""
    return topk.top_k_by_inner_product(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, scanned once per different text."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"), work_path(spark, "secret_ledger"))
    counts = [_count(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def edit_fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of a half overwritten copy."""
    return order_minhash.fingerprint_with_edits(read_table(spark, root, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning: a quarter of them, by CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    scores = quality.score_quality(read_table(spark, root, "documents"), training_labels(spark, root))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document after its repeated lines are dropped."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def passage_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document after its repeated passages are removed."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen contiguous shards of near equal bytes."""
    placed = sharding.balanced_shards(sharding.byte_sizes(read_table(spark, root, "documents")), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def run_digests(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the strongest, and digests of all runs and of the collapsed text."""
    strongest = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs.periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), strongest["start"].alias("start"),
        strongest["length"].alias("length"), strongest["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def vector_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen exact k-means clusters of the embeddings."""
    found = centroids.cluster_vectors(read_table(spark, root, "embeddings"), clusters=16, rounds=3, width=64, scale=64)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


# The notices whose places are counted and listed on their own.
COMMON_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and labels of every document, and how freely it may be used."""
    scanned = license_scan.scan_licences(read_table(spark, root, "documents"))
    common = scanned.withColumn("common", F.filter("notices", lambda n: n["phrase"].isin(*COMMON_NOTICES)))
    return common.select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"),
        F.array_min("common.word").alias("first_word"), F.array_max("common.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("common.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("permission").alias("score"))
