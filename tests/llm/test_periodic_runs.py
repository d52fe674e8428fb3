import random
import re
from fractions import Fraction

import pytest

from revsight.llm.periodic_runs import collapse_texts, periodic_runs


def every_run(words):
    """Runs by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def odd_words(rng):
    """Words that repeat in many ways: cycles, cycles with a fault, sparse marks, and aperiodic sequences."""
    size = rng.choice([0, 1, 5, 23, 24, 30, 60, 150, 400])
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(size)]
    kind = rng.randrange(5)
    if kind < 2 and size > 24:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.choice([3, 4, 5, 7, 10])
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        words[rng.randrange(size)] = rng.choice([words[-1], 99])
    elif kind == 2:
        words = ([0] * rng.randrange(1, 40) + [1] + [0] * rng.randrange(1, 20) + [rng.randrange(3)]) * rng.randrange(2, 6)
    elif kind == 3:
        words = [i.bit_count() % 2 for i in range(size)] * 3
    return [str(w).encode() for w in words]


@pytest.mark.parametrize("seed", range(8))
def test_equals_trying_every_period(seed):
    rng = random.Random(seed)
    texts = [odd_words(rng) for _ in range(60)]
    for words, row in zip(texts, collapse_texts(list(range(60)), texts).to_pylist()):
        assert [tuple(run.values()) for run in row["runs"]] == every_run(words)


def test_odd_documents(odd_documents, odd_rows):
    rows = periodic_runs(odd_documents).collect()
    expected = []
    for doc_id, text, _ in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 2000 else []  # the longest text here has no runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        strongest = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        expected.append((doc_id, len(words), runs, strongest, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["strongest"] and tuple(r["strongest"]),
              r["text"]) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_null_ids_and_empty_table(make_documents):
    assert periodic_runs(make_documents([])).count() == 0
    rows = periodic_runs(make_documents([(None, None, "a"), (None, "on and " * 20, "a")])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == [(None, ""), (None, "on and")]
