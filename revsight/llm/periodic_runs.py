"""Stretches of a text that repeat themselves, found with string synchronising sets.

A run is a stretch of words that is periodic and cannot be extended either way.
Stretches of up to ``MAX_SHORT_PERIOD`` words that repeat are found directly. For
longer periods, every dyadic scale selects positions by a hash of the words after
them, so that equal surroundings select equal positions; a position one period
further on is selected too. Selected positions with equal surroundings therefore
propose the periods, and each proposal is extended as far as the period holds.
Surroundings that are themselves highly periodic select nothing: the runs found
at smaller scales cover them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RUN_WORDS = 24
MIN_REPEATS = 3
# Periods found by comparing each word with the one a period later.
MAX_SHORT_PERIOD = 5
FIRST_SCALE = 4
WORDS_AT_A_TIME = 1 << 18

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
OUTPUT = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "strongest struct<start: long, length: long, period: long>, text string")
UNSELECTED = np.uint64(2 ** 64 - 1)


class Runs(NamedTuple):
    """Periodic stretches: first word, word after the last, and period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, keep: np.ndarray) -> Runs:
        return Runs(*(column[keep] for column in self))

    def and_also(self, other: Runs) -> Runs:
        return Runs(*(np.concatenate(pair) for pair in zip(self, other)))


def scrambled(x: np.ndarray) -> np.ndarray:
    """A fixed pseudorandom permutation of 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def name_stretches(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Level k holds a 64-bit name of the 2**k words from each position on.

    Texts come longest first, and a level covers only those with as many words.
    """
    levels = [scrambled(words.astype(np.uint64) + np.uint64(1))]
    while True:
        half = 1 << (len(levels) - 1)
        long_enough = np.count_nonzero(lengths >= 2 * half)
        if not long_enough:
            return levels
        below = levels[-1][:ends[long_enough - 1] - half + 1]
        levels.append(scrambled(below[:-half] * np.uint64(0x9E3779B97F4A7C15) + below[half:]))


def common_length(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on (or the words before them); left < right."""
    same = np.zeros(len(left), dtype=np.int64)
    for k in reversed(range(len(levels))):
        step = 1 << k
        a, b = (left - same - step, right - same - step) if backwards else (left + same, right + same)
        inside = np.flatnonzero((a >= 0) & (b < len(levels[k])))
        same[inside] += step * (levels[k][a[inside]] == levels[k][b[inside]])
    return same


def short_period_runs(words: np.ndarray) -> Runs:
    found = Runs(*np.empty((3, 0), dtype=np.int64))
    for period in range(1, MAX_SHORT_PERIOD + 1):
        same = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        start, end = edges[::2], edges[1::2] + period
        found = found.and_also(Runs(start, end, np.full(len(start), period)).where(end - start >= MIN_REPEATS * period))
    return found


def selected_positions(names: np.ndarray, scale: int, periodic: Runs) -> np.ndarray:
    """The synchronising set: positions whose own name, or the one ``scale`` on, is the least between them.

    Stretches inside highly periodic regions have no say.
    """
    inside = periodic.where((periodic.period <= scale // 3) & (periodic.end - periodic.start >= scale)
                            & (periodic.end <= len(names)))
    change = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(change, inside.start, 1)
    np.add.at(change, inside.end - scale + 1, -1)
    names = np.where(np.cumsum(change[:-1]) > 0, UNSELECTED, names)
    least, width = names, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    first, last = names[:-scale], names[scale:]
    least = np.minimum(least[:len(last)], last)
    return np.flatnonzero((least != UNSELECTED) & ((least == first) | (least == last)))


def proposed_periods(positions: np.ndarray, surroundings: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions with equal surroundings, as the first position and the distance.

    A scale proposes distances from 1.5 times itself up to just under 3 times.
    Equal surroundings lie at least a third of the scale apart, so a position has
    few partners so near.
    """
    order = np.argsort(surroundings, kind="stable")
    at, around = positions[order], surroundings[order]
    firsts, distances = [at[:0]], [at[:0]]
    for step in count(1):
        distance = at[step:] - at[:-step]
        near = (around[step:] == around[:-step]) & (distance < 3 * scale)
        if not near.any():
            return np.concatenate(firsts), np.concatenate(distances)
        near &= 2 * distance >= 3 * scale
        firsts.append(at[:-step][near])
        distances.append(distance[near])


def find_runs(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> Runs:
    """All runs of the texts laid end to end, longest first, each closed by a number of its own."""
    found = short_period_runs(words)
    levels = name_stretches(words, ends, lengths)
    for k in count(FIRST_SCALE.bit_length() - 1):
        scale = 1 << k
        long_enough = np.count_nonzero(lengths >= max(MIN_RUN_WORDS, MIN_REPEATS * 3 * scale // 2))
        if not long_enough:
            break
        reach = ends[long_enough - 1]
        positions = selected_positions(levels[k][:reach], scale, found)
        positions = positions[positions < len(levels[k + 1])]
        first, period = proposed_periods(positions, levels[k + 1][positions], scale)
        start = first - common_length(levels, first, first + period, backwards=True)
        end = first + period + common_length(levels, first, first + period)
        new = Runs(start, end, period).where(end - start >= np.maximum(MIN_RUN_WORDS, MIN_REPEATS * period))
        found = found.and_also(Runs(*np.unique(np.stack(new), axis=1)))
    found = found.where(found.end - found.start >= MIN_RUN_WORDS)
    # A multiple of a period describes the same stretch; its smallest period counts.
    found = found.where(np.lexsort((found.period, found.end, found.start)))
    again = (np.diff(found.start, prepend=-1) == 0) & (np.diff(found.end, prepend=-1) == 0)
    found = found.where(~again)
    return found.where(np.lexsort((found.period, found.start)))


def repeated_words(runs: Runs, size: int) -> np.ndarray:
    """Whether each word lies in a run after the run's first period."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    return np.cumsum(change[:-1]) > 0


def strongest_run(runs: list[dict]) -> dict | None:
    """The run with most repeats, compared exactly; ties go to the first, then to the shorter period."""
    return max(runs, key=lambda r: ((r["length"] << 64) // r["period"], -r["start"], -r["period"]), default=None)


def collapse_texts(doc_ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    ends = np.cumsum(lengths + 1)
    numbers: dict[bytes, int] = defaultdict(count().__next__)  # words in order of appearance
    laid = np.empty(ends[-1], dtype=np.int64)
    for i, end in zip(order, ends):
        laid[end - 1 - len(texts[i]):end - 1] = np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i]))
    laid[ends - 1] = len(numbers) + np.arange(len(texts))
    runs = find_runs(laid, ends, lengths)
    kept = ~repeated_words(runs, len(laid))
    owner = np.searchsorted(ends, runs.start, side="right")
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    columns: list[tuple] = [()] * len(texts)
    for place, i in enumerate(order):
        begin = ends[place] - 1 - lengths[place]
        own = [{"start": int(s - begin), "length": int(e - s), "period": int(p)}
               for s, e, p in zip(*(column[offsets[place]:offsets[place + 1]] for column in runs))]
        words = compress(texts[i], kept[begin:ends[place] - 1].tolist()) if own else texts[i]
        columns[i] = (own, strongest_run(own), b" ".join(words))
    own, strongest, collapsed = zip(*columns)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array([len(words) for words in texts], pa.int64()),
         pa.array(own, pa.list_(RUN_TYPE)), pa.array(strongest, RUN_TYPE), pa.array(collapsed, pa.binary()).cast(pa.string())],
        names=["doc_id", "n_words", "runs", "strongest", "text"])


def collapse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts, a bounded number of words at a time unless one text is longer."""
    for batch in batches:
        doc_ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = text.as_py().split()  # on bytes: at ASCII white space only
            doc_ids.append(doc_id)
            texts.append(words)
            size += len(words) + 1
            if size >= WORDS_AT_A_TIME:
                yield collapse_texts(doc_ids, texts)
                doc_ids, texts, size = [], [], 0
        if texts:
            yield collapse_texts(doc_ids, texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run collapsed to its first period.

    Words are separated by ASCII white space and numbered from 0. A run is a
    stretch of at least 24 words and at least three times its smallest period
    that no neighbouring word extends. Returns doc_id, n_words, runs (start,
    length and period, by start, then period), strongest (the run with the
    largest length / period; null without runs) and text: the words outside
    runs and each run's first period, joined by single spaces.

    One row comes back for each row of ``documents``, in whatever order: repeated
    rows stay repeated, null ids stay null, and a null or blank text has no
    words, no runs and an empty text. Other columns are ignored. An empty table
    gives no rows. Texts never leave their task, so nothing is shuffled.

    Stretches are compared by 64-bit names; two different ones of a text share a
    name with a chance of about 2**-64.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(collapse_batches, OUTPUT)
