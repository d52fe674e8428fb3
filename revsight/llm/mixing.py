"""Mix sources to target weights in fixed-length blocks of words.

The words of each source form one long line, cut into blocks of equal length.
The mix has slots of one block each, as many for a source as its target asks for.
A multinomial draw deals each source's slots out to the output shards. Slot numbers go through a pseudorandom
permutation of the source's block numbers, a new one for each pass over the
source, and the blocks are joined by number. All draws are functions of the
seed, so a repeated run gives the same mix.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from revsight.llm.texts import WORD_PATTERN, full_text, word_count

DEFAULT_WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 64
SHARD_SLOTS = 65536
MAX_PASSES = 2.0
# Hashed groups of documents within a source; running sums work on one at a time.
LINE_GROUPS = 4096
SHARDS_AT_A_TIME = 65536


def _source_key(source: Column) -> Column:
    """A join key that is never null: the name behind a sign, or empty for null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def word_sizes(documents: DataFrame, *more: Column) -> DataFrame:
    """doc_id, source, the number of words and a mark of the text of each document."""
    text = full_text(documents)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col("source").cast("string").alias("source"),
                            word_count(text).alias("size"), F.xxhash64(text).alias("mark"), *more)


def source_targets(sized: DataFrame, share: float = 1.5, weights: Sequence[float] = DEFAULT_WEIGHTS,
                   max_passes: float = MAX_PASSES) -> DataFrame:
    """Words to take from each source: source, source_size, weight and target.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times all words by weight. A source gives at most ``max_passes``
    times its own words; what is left over goes to the others by weight. In
    terms of a water level: each source is a vessel as wide as its weight, and
    the level at which the vessels hold all the words is the highest one found
    when they are filled up in order of their height.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows see one row per source.
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_height = Window.orderBy("height", F.col("source").asc_nulls_last())
    lower, rest = (by_height.rowsBetween(Window.unboundedPreceding, -1),
                   by_height.rowsBetween(0, Window.unboundedFollowing))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    return (per_source
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(float(max_passes)))
            .withColumn("height", F.col("most") / F.col("weight"))
            .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("words") - F.coalesce(F.sum("most").over(lower), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "weight",
                    F.greatest(F.lit(0.0), F.least("most", F.col("level") * F.col("weight"))).alias("target")))


def source_lines(sized: DataFrame) -> DataFrame:
    """Add ``line_start``: the words of the same source that lie before a document.

    Documents follow each other in hashed order. Sums run within hashed groups,
    and group totals give the offsets, so a large source is not one task.
    """
    keyed = (sized.withColumn("source_key", _source_key(F.col("source")))
             .withColumn("line_group", F.pmod(F.xxhash64("doc_id"), F.lit(LINE_GROUPS))))
    earlier_groups = (Window.partitionBy("source_key").orderBy("line_group")
                      .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (keyed.groupBy("source_key", "line_group").agg(F.sum("size").alias("group_size"))
               .select("source_key", "line_group",
                       F.coalesce(F.sum("group_size").over(earlier_groups), F.lit(0)).alias("group_start")))
    earlier = (Window.partitionBy("source_key", "line_group").orderBy("doc_id", "mark")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (keyed.withColumn("start_in_group", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .join(offsets, ["source_key", "line_group"])
            .withColumn("line_start", F.col("group_start") + F.col("start_in_group"))
            .drop("line_group", "group_start", "start_in_group"))


def _scramble(values: np.ndarray, key: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (values ^ key) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def permuted_index(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. count - 1, chosen by ``key``, sends ``index``.

    A four-round Feistel network permutes the smallest square power of two that
    holds ``count`` numbers; a number that lands outside is sent on until it
    lands inside, which keeps the map one to one. ``index`` must be below ``count``.
    """
    out, count, key = (np.asarray(a).astype(np.uint64) for a in (index, count, key))
    bits = np.ceil(np.log2(np.maximum(count, np.uint64(2)).astype(float) + 1) / 2).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    moving = np.arange(len(out))
    while len(moving):
        half, low = bits[moving], mask[moving]
        left, right = out[moving] >> half, out[moving] & low
        for turn in range(4):
            left, right = right, left ^ (_scramble(right, key[moving] + np.uint64(turn)) & low)
        out[moving] = (left << half) | right
        moving = moving[out[moving] >= count[moving]]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permuted(index: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted_index(index.to_numpy(), count.to_numpy(), key.to_numpy()))


def draw_shard_counts(plans: Iterable[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """One row for each source and shard: the first of its slots and how many the multinomial draw gives it."""
    for batch in plans:
        for plan in batch.itertuples():
            rng = np.random.default_rng([seed, zlib.crc32(plan.source_key.encode("utf-8", "surrogatepass"))])
            counts = rng.multinomial(plan.slots, np.full(plan.shards, 1 / plan.shards))
            firsts = np.cumsum(counts) - counts
            for at in range(0, plan.shards, SHARDS_AT_A_TIME):
                part = slice(at, at + SHARDS_AT_A_TIME)
                yield pd.DataFrame({"source_key": plan.source_key, "shard": np.arange(plan.shards)[part],
                                    "first": firsts[part], "count": counts[part]})


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
               seed: int = 42) -> DataFrame:
    """The slots of the mix: source_key, pass, block, words taken of it, shard and place.

    A pass over a source takes its whole blocks in permuted order and then the
    shorter block at its end. The last slot is cut where the target is reached,
    so each source gives its target to the word. ``place`` orders a shard.
    """
    whole, per_pass = F.floor(F.col("source_size") / block_words), F.ceil(F.col("source_size") / block_words)
    goal = F.round("target").cast("long")
    passes = F.floor(goal / F.col("source_size"))
    plans = (targets.where((F.col("source_size") > 0) & (goal > 0))
             .select(_source_key(F.col("source")).alias("source_key"), "source_size", goal.alias("goal"),
                     whole.alias("whole"), per_pass.alias("per_pass"),
                     (passes * per_pass + F.ceil((goal - passes * F.col("source_size")) / block_words)).alias("slots"))
             .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots)))
    drawn = plans.select("source_key", "slots", "shards").mapInPandas(
        lambda batches: draw_shard_counts(batches, seed), "source_key string, shard long, first long, count long")
    # The slots of a source are spread over tasks by shard before they become rows.
    slots = (drawn.where("count > 0").join(plans.drop("slots", "shards"), "source_key").repartition("source_key", "shard")
             .withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)))
             .withColumn("pass", F.floor(F.col("slot") / F.col("per_pass")))
             .withColumn("step", F.pmod("slot", "per_pass")))
    key = F.xxhash64(F.lit(seed), "source_key", "pass")
    words_before = F.col("pass") * F.col("source_size") + F.col("step") * block_words
    return slots.select(
        "source_key", "pass",
        F.when(F.col("step") < F.col("whole"), permuted(F.greatest(F.least("step", F.col("whole") - 1), F.lit(0)),
                                                             F.greatest("whole", F.lit(1)), key))
        .otherwise(F.col("whole")).alias("block"),
        F.least(F.lit(block_words), F.col("source_size") - F.col("step") * block_words,
                F.col("goal") - words_before).alias("take"),
        "shard", F.xxhash64(F.lit(seed), "source_key", "slot").alias("place"))


def mixed_pieces(lines: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                 shard_slots: int = SHARD_SLOTS, seed: int = 42) -> DataFrame:
    """What the mix holds: runs of words of documents, by output shard and place.

    One row per slot and document in its block: shard, place, pass, source_key,
    doc_id, line_start, and the run's first word in the document and its length.
    ``lines`` comes from :func:`source_lines`, ``targets`` from
    :func:`source_targets`.
    """
    end = F.col("line_start") + F.col("size")
    in_blocks = (lines.where(F.col("size") > 0)
                 .withColumn("block", F.explode(F.sequence(F.floor(F.col("line_start") / block_words),
                                                           F.floor((end - 1) / block_words)))))
    block_start = F.col("block") * block_words
    first = F.greatest(F.col("line_start"), block_start)
    words = F.least(end, block_start + F.col("take")) - first
    # Slots grow out of a few rows per source, so Spark would take them for small and broadcast them.
    slots = draw_slots(targets, block_words, shard_slots, seed).hint("merge")
    return (in_blocks.join(slots, ["source_key", "block"])
            .select("shard", "place", "pass", "source_key", "doc_id", "line_start",
                    (first - F.col("line_start")).alias("first_word"), words.alias("words"))
            .where(F.col("words") > 0))


def mix_sources(documents: DataFrame, share: float = 1.5, weights: Sequence[float] = DEFAULT_WEIGHTS,
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 42) -> DataFrame:
    """How much of each document the mix takes, with its source's size and target.

    Returns one row per document: doc_id, size, source_size, target, taken
    (words, repeats counted) and first_shard, the first output shard that gets
    some of them (null if none does). Every source gives its target to the word, and no
    document gives more than twice its words. Null texts and texts without words
    have size 0 and give nothing; null is a source of its own; rows that repeat
    an id count as documents of their own. An empty table gives no rows.
    """
    sized = word_sizes(documents)
    targets = source_targets(sized, share, weights)
    lines = source_lines(sized)
    taken = (mixed_pieces(lines, targets, block_words, shard_slots, seed)
             .groupBy("source_key", "line_start").agg(F.sum("words").alias("words"), F.min("shard").alias("first_shard"))
             .withColumn("has_words", F.lit(True)))
    per_source = targets.select(_source_key(F.col("source")).alias("source_key"), "source_size", "target")
    # A place in a source's line belongs to one document with words.
    return (lines.withColumn("has_words", F.col("size") > 0)
            .join(taken, ["source_key", "line_start", "has_words"], "left")
            .join(per_source, "source_key")
            .select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"),
                    "first_shard"))


def taken_text(text: str, size: int, runs: Sequence[dict]) -> str:
    """The runs of words cut out of a text of ``size`` words, each pass on a line of its own."""
    joined: list[list[int]] = []
    for run in runs:  # sorted by pass and first word
        if joined and joined[-1][0] == run["pass"] and joined[-1][2] == run["first_word"]:
            joined[-1][2] += run["words"]
        else:
            joined.append([run["pass"], run["first_word"], run["first_word"] + run["words"]])
    if all(end - first == size for _, first, end in joined):
        return "\n".join([text] * len(joined))
    words = [match.span() for match in re.finditer(WORD_PATTERN, text)]
    return "\n".join(text[words[first][0]:words[end - 1][1]] for _, first, end in joined)


@F.pandas_udf(StringType())
def taken_texts(texts: pd.Series, sizes: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([taken_text(*row) for row in zip(texts, sizes, runs, strict=True)], dtype=object)


def mixed_documents(documents: DataFrame, share: float = 1.5, weights: Sequence[float] = DEFAULT_WEIGHTS,
                    block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 42) -> DataFrame:
    """The documents as the mix of :func:`mix_sources` takes them, with the same columns.

    ``text`` holds the words taken, in text order; what a second pass takes
    follows on a new line. ``n_chars``, if there, is the new length. Documents of
    which nothing is taken are left out; null texts are among them. Null and
    repeated ids are kept as they are. An empty table gives no rows.
    """
    sized = word_sizes(documents)
    runs = (mixed_pieces(source_lines(sized), source_targets(sized, share, weights), block_words, shard_slots, seed)
            .groupBy("source_key", "line_start")
            .agg(F.sort_array(F.collect_list(F.struct("pass", "first_word", "words"))).alias("runs")))
    whole = F.struct(*[documents[c] for c in documents.columns]).alias("document")
    rows = source_lines(word_sizes(documents, whole)).where(F.col("size") > 0).join(runs, ["source_key", "line_start"])
    mixed = rows.select("document", taken_texts(F.col("document.text").cast("string"), "size", "runs").alias("taken"))
    replaced = {"text": F.col("taken"), "n_chars": F.length("taken").cast("long")}
    return mixed.select(*[replaced.get(c, F.col("document")[c]).alias(c) for c in documents.columns])
