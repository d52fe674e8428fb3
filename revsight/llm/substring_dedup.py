"""Removal of repeated word passages with a count-min prefilter.

A passage repeats when a window of consecutive words starts at two places. Most
windows are unique, so a sketch first rules them out: every window is counted
under its rarest-looking word run (the one with the smallest hash), which moves
along the text slowly, so a document has far fewer counters than windows. The
counters of all partitions are summed. Two equal windows share their word run,
so the sum never underestimates a window. Only windows whose counter exceeds one
are then grouped exactly.

Equal texts are settled first: all their windows repeat, and only one of them
goes through the sketch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm.texts import full_text
from revsight.session import materialize

WINDOW_WORDS = 35
COUNTER_BITS = 48
TEXT = ["text_a", "text_b"]  # two hashes that together name a text
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of each run of ``length`` words: a polynomial over the word hashes, modulo 2^64."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(words), base, np.uint64))
    backwards = np.cumprod(np.full(len(words) - length + 1, pow(base, -1, 2 ** 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    return (sums[length:] - sums[:-length]) * backwards


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``length`` neighbours, by doubling."""
    span = 1
    while 2 * span <= length:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:len(values) - (length - span)], values[length - span:]) if span < length else values


def counters(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word run that stands for a window as a counter, and each window's own counter."""
    run = (window + 1) // 2
    hashes = run_hashes(words, run, _BASES[0]) * np.uint64(_BASES[1]) >> np.uint64(64 - COUNTER_BITS)
    runs = window - run + 1
    if len(hashes) < runs:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    smallest = sliding(hashes, runs, np.minimum)
    edge = np.zeros(runs - 1, np.uint64)
    # A run stands for some window when the largest minimum around it is its own value.
    around = sliding(np.concatenate([edge, smallest, edge]), runs, np.maximum)
    return hashes[hashes == around], smallest


def sketch(batches: Iterable[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [counters(word_hashes(text), window)[0].view(np.int64) for text in batch["text"]]
        yield batch[["doc_id", *TEXT]].assign(counters=found)


def suspected_windows(batches: Iterable[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Per text: where the windows start whose counter exceeds one, and two hashes of each."""
    for batch in batches:
        found: list[tuple] = []
        for text, suspects in zip(batch["text"], batch["suspects"], strict=True):
            words = word_hashes(text)
            at = np.flatnonzero(np.isin(counters(words, window)[1], np.asarray(suspects, np.int64).view(np.uint64)))
            found.append((at.astype(np.int32), run_hashes(words, window, _BASES[0])[at].view(np.int64),
                          run_hashes(words ^ (words >> np.uint64(29)), window, _BASES[1])[at].view(np.int64)))
        if found:
            positions, window_a, window_b = map(list, zip(*found, strict=True))
            yield batch[TEXT].assign(position=positions, window_a=window_a, window_b=window_b)


def with_content(documents: DataFrame) -> DataFrame:
    """doc_id, whole text and its two hashes."""
    text = full_text(documents)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                            F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where repeated windows start: (text_a, text_b, positions).

    Texts that occur more than once have null positions: all their windows repeat.
    """
    rows = with_content(documents)
    sketches = materialize(rows.mapInPandas(lambda batches: sketch(batches, window),
                                            "doc_id long, text_a long, text_b long, counters array<long>")
                           .where(F.size("counters") > 0))
    texts = sketches.groupBy(*TEXT).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    # One row per counter of each different text, named by its first hash alone: texts
    # that share it also share their suspects, which only means more windows to group.
    counted = (sketches.join(texts, TEXT).where(F.col("doc_id").eqNullSafe(F.col("first_id")))
               .select("text_a", F.explode("counters").alias("counter")))
    merged = counted.groupBy("counter").count().where(F.col("count") > 1)
    suspects = (counted.join(merged, "counter", "left_semi")
                .groupBy("text_a").agg(F.collect_set("counter").alias("suspects"))
                .join(texts.drop("copies"), "text_a"))
    # Joined by the text's hashes alone, like the final cut, so that both read one shuffle of the texts.
    # A plain comparison of the ids would become a join key and deal the texts out anew.
    ids = F.col("doc_id"), F.col("first_id")
    windows = (rows.join(suspects, TEXT).where(F.least(*ids).eqNullSafe(F.greatest(*ids)))
               .select(*TEXT, "text", "suspects")
               .mapInPandas(lambda batches: suspected_windows(batches, window),
                            "text_a long, text_b long, position array<int>, window_a array<long>, window_b array<long>"))
    # Windows that turn out to start only once are few, and carry their place with them.
    lone = (windows.select(*TEXT, F.explode(F.arrays_zip("position", "window_a", "window_b")).alias("w"))
            .groupBy("w.window_a", "w.window_b")
            .agg(F.count("*").alias("starts"), *[F.min(c).alias(c) for c in TEXT], F.min("w.position").alias("position"))
            .where(F.col("starts") == 1)
            .groupBy(*TEXT).agg(F.collect_list("position").alias("lone")))
    positions = (windows.select(*TEXT, "position").join(lone, TEXT, "left")
                 .select(*TEXT, F.array_except("position", F.coalesce("lone", F.array().cast("array<int>"))).alias("positions"))
                 .where(F.size("positions") > 0))
    copied = texts.where(F.col("copies") > 1).select(*TEXT, F.lit(None).cast("array<int>").alias("positions"))
    return positions.join(copied, TEXT, "left_anti").union(copied)


def without_windows(text: str, positions: np.ndarray | None, all_repeat: bool, window: int) -> tuple[str, int, int]:
    """The words that no repeated window covers, joined by a space; all words; covered words."""
    words = text.encode("utf-8", "surrogatepass").split()
    total = len(words)
    if all_repeat:
        words = []
    elif positions is not None:
        change = np.zeros(total + 1, np.int64)
        np.add.at(change, positions, 1)
        np.add.at(change, np.asarray(positions) + window, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass"), total, total - len(words)


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that starts anywhere else too.

    Words are compared unchanged; a window may repeat in another document or in
    its own, and is judged on the input. Returns doc_id, text (the words that
    stay, joined by one space), n_words before and n_removed, one row per input
    row. Null texts count as empty; texts shorter than the window stay; rows that
    share an id are documents of their own. An empty table gives no rows.
    """
    found = repeated_windows(documents, window).withColumn("repeats", F.lit(True))
    rows = with_content(documents).join(found, TEXT, "left").select("doc_id", "text", "positions", "repeats")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [without_windows(text, positions, bool(repeats) and positions is None, window)
                    for text, positions, repeats in zip(batch["text"], batch["positions"], batch["repeats"], strict=True)]
            texts, n_words, n_removed = zip(*kept, strict=True) if kept else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_words": n_words, "n_removed": n_removed})

    return rows.mapInPandas(cut, "doc_id long, text string, n_words long, n_removed long")
