"""Near-duplicate groups by SimHash with a byte-position index.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` of their 8 bytes at the same positions. Postings of single bytes
would hold a 256th of the corpus each, so the index keeps postings of every
combination of ``8 - d`` positional bytes: a pair meets in one exactly when its
tally of shared bytes reaches the minimum. Pairs that meet are then verified by
their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.components import connected_components
from revsight.session import materialize

HASH_SEED = 42
SHINGLES_AT_A_TIME = 1 << 18
PAIRS_AT_A_TIME = 1 << 22


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over all word shingles, repeats included; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    votes, total = np.zeros(64, dtype=np.int64), len(words) - shingle_words + 1
    for at in range(0, total, SHINGLES_AT_A_TIME):
        part = words[at:at + SHINGLES_AT_A_TIME + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int, *others: Column) -> DataFrame:
    """doc_id, the SimHash of each whole text as a signed long, and ``others``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            simhash(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("fingerprint"), *others)


def close_pairs(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs at most ``max_bits`` apart, block by block."""
    step = max(1, PAIRS_AT_A_TIME // len(values))
    for at in range(0, len(values), step):
        distance = np.bitwise_count(values[at:at + step, None] ^ values[None, :])
        left, right = np.nonzero(distance <= max_bits)
        yield left + at, right


def close_by_flips(values: np.ndarray, free_bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs, found by looking up every value with up to ``max_bits`` free bits turned."""
    for count in range(1, max_bits + 1):
        for bits in combinations(free_bits, count):
            turned = values ^ np.bitwise_or.reduce(np.array(bits, dtype=np.uint64))
            at = np.minimum(np.searchsorted(values, turned), len(values) - 1)
            hit = np.flatnonzero(values[at] == turned)
            yield hit, at[hit]


def group_posting(values: np.ndarray, free_bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted distinct fingerprints of one posting, the position of each one's group.

    Small postings compare all pairs. In a large one the free bytes leave only a
    fixed number of neighbours to a value, and looking those up is less work.
    """
    neighbours = sum(comb(len(free_bits), k) for k in range(1, max_bits + 1))
    group = np.arange(len(values))
    while True:
        before = group.copy()
        pairs = (close_pairs(values, max_bits) if len(values) <= neighbours
                 else close_by_flips(values, free_bits, max_bits))
        for left, right in pairs:
            np.minimum.at(group, left, group[right])
        group = group[group]
        if (group == before).all():
            return group


def posting_links(batches: Iterable[pd.DataFrame], keys: list[tuple[int, np.ndarray]],
                  max_bits: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes, others = [], []
        for key, posting in zip(batch["key"], batch["posting"], strict=True):
            values = np.unique(np.asarray(posting, dtype=np.int64).view(np.uint64))
            if len(values) == 2:
                if int(values[0] ^ values[1]).bit_count() <= max_bits:
                    nodes.append(values[1:])
                    others.append(values[:1])
                continue
            group = group_posting(values, keys[key][1], max_bits)
            linked = np.flatnonzero(group != np.arange(len(values)))
            nodes.append(values[linked])
            others.append(values[group[linked]])
        if nodes:
            yield pd.DataFrame({"node": np.concatenate(nodes).view(np.int64),
                                "other": np.concatenate(others).view(np.int64)})


def posting_keys(max_bits: int) -> list[tuple[int, np.ndarray]]:
    """For each choice of bytes that must agree: their mask (signed) and the bits left free."""
    keys = []
    for free in combinations(range(8), max_bits):
        free_bits = np.array([1 << (8 * byte + bit) for byte in free for bit in range(8)], dtype=np.uint64)
        mask = ~np.bitwise_or.reduce(free_bits)
        keys.append((int(mask.view(np.int64)), free_bits))
    return keys


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that join all fingerprints at most ``max_bits`` apart.

    Within a posting only links to a group's smallest fingerprint are returned,
    so large groups of copies give one link each, not all pairs.
    """
    keys = posting_keys(max_bits)
    masks = F.array(*[F.lit(mask) for mask, _ in keys])
    # Every fingerprint becomes dozens of rows: an explicit number of partitions keeps this small table spread out.
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    postings = (spread.select("fingerprint", F.posexplode(masks).alias("key", "mask"))
                .groupBy("key", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
                .agg(F.collect_list("fingerprint").alias("posting"))
                .where(F.size("posting") > 1))
    return postings.select("key", "posting").mapInPandas(
        lambda batches: posting_links(batches, keys, max_bits), "node long, other long")


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with its first_id, the smallest doc_id, and its component, a fingerprint."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(close_fingerprints(distinct, max_bits))
    return (distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at ``max_bits`` or fewer differing bits.

    Texts are lower-cased (A to Z) and split at ASCII white space. Returns
    doc_id, fingerprint (signed long) and component_id, the smallest doc_id
    reachable over links. Documents without words, null texts included, have
    fingerprint 0 and are linked like others. Rows that repeat an id keep their
    own fingerprints; an empty table gives no rows. ``max_bits`` is 1 to 7.

    Exact copies and other documents of one fingerprint are indexed once, by
    their smallest doc_id. A posting holds distinct fingerprints that agree in
    all but ``max_bits`` bytes, which bounds its size whatever the corpus.
    """
    # The only pass over texts; everything after it works on fingerprints.
    marked = materialize(fingerprints(documents, shingle_words))
    members = fingerprint_groups(marked, max_bits)
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, all columns kept: the one of smallest id, null ids last.

    Rows that share an id are told apart by a hash of all their columns; of
    equal rows one stays.
    """
    row_hash = F.xxhash64(*[documents[c] for c in documents.columns])
    marked = materialize(fingerprints(documents, shingle_words, row_hash.alias("row_hash")))
    rows = marked.groupBy("fingerprint", "doc_id", "row_hash").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "copies")).alias("first")
    chosen = materialize(rows.join(fingerprint_groups(marked, max_bits).select("fingerprint", "component"), "fingerprint")
                         .groupBy("component").agg(first)
                         .select(F.col("first.doc_id").alias("first_id"), F.col("first.row_hash").alias("first_hash"),
                                 F.col("first.copies").alias("copies")))
    # The document travels in one column, so its own column names cannot clash with these.
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"),
                             documents["doc_id"].cast("long").alias("row_id"), row_hash.alias("row_hash"))

    def kept(keys: DataFrame) -> DataFrame:
        same = (F.col("row_hash") == F.col("first_hash")) & F.col("row_id").eqNullSafe(F.col("first_id"))
        return whole.join(keys, same, "left_semi")

    # Only rows that have equals are grouped; the other texts are not shuffled for it.
    once = kept(chosen.where("copies = 1"))
    repeated = kept(chosen.where("copies > 1")).dropDuplicates(["row_id", "row_hash"])
    return once.union(repeated).select("document.*")
