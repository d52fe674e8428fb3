from collections import Counter

import numpy as np
import pytest

from revsight.llm.substring_dedup import counters, drop_repeated_passages, run_hashes, sliding, word_hashes


def brute_force(rows, window):
    texts = [(i, (t or "").encode().split()) for i, t, _ in rows]
    count = Counter(tuple(w[at:at + window]) for _, w in texts for at in range(len(w) - window + 1))
    out = []
    for doc_id, words in texts:
        covered = [False] * len(words)
        for at in range(len(words) - window + 1):
            if count[tuple(words[at:at + window])] > 1:
                covered[at:at + window] = [True] * window
        kept = [w for w, c in zip(words, covered, strict=True) if not c]
        out.append((doc_id, b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("window", [35, 6])
def test_equals_counting_every_window(odd_documents, odd_rows, window):
    found = drop_repeated_passages(odd_documents, window)
    rows = sorted((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in found.collect())
    assert rows == brute_force(odd_rows, window)
    assert any(r[3] for r in rows) and not all(r[3] for r in rows)


def test_equal_windows_always_share_a_counter_and_count():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 3, 3000).astype(np.uint64)  # few different words: many repeats and ties
    for window in (3, 8, 35):
        found, own = counters(words, window)
        tally, windows = Counter(found.tolist()), Counter()
        for at, counter in enumerate(own.tolist()):
            windows[(counter, words[at:at + window].tobytes())] += 1
        for (counter, _), times in windows.items():
            assert tally[counter] >= times
        assert len({key for _, key in windows}) == len(windows)


def test_sliding_and_run_hashes():
    values = np.random.default_rng(1).integers(0, 99, 50)
    for length in (1, 2, 5, 16, 50):
        assert sliding(values, length, np.minimum).tolist() == [min(values[i:i + length]) for i in range(51 - length)]
    words = word_hashes("a b c a b c a b")
    runs = run_hashes(words, 3, 0x9E3779B97F4A7C15)
    assert runs[0] == runs[3] and runs[1] == runs[4] and len(set(runs.tolist())) == 3


def test_empty_table(make_documents):
    assert drop_repeated_passages(make_documents([])).count() == 0
