from collections import Counter, defaultdict
from math import isclose

import numpy as np
import pytest

from revsight.llm import mixing


def n_words(text):
    return len((text or "").encode().split())


def expected_targets(sizes):
    """Share out by weight, again and again, what sources at their limit leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2 * sizes[s]
                open_.discard(s)
    return target


def test_targets_limits_and_repeats(odd_documents, odd_rows):
    rows = mixing.mix_sources(odd_documents).collect()
    source = {(doc_id): s for doc_id, _, s in odd_rows}
    sizes = Counter()
    for _, text, s in odd_rows:
        sizes[s] += n_words(text)
    targets = expected_targets(sizes)
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, n_words(t)) for i, t, _ in odd_rows)
    taken = defaultdict(int)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s]
        assert r["target"] == pytest.approx(targets[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert (r["first_shard"] is None) == (r["taken"] == 0)
        taken[s] += r["taken"]
    assert all(isclose(taken[s], t, abs_tol=0.5001) for s, t in targets.items())
    again = mixing.mix_sources(odd_documents.repartition(3)).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


def test_permutation_is_one_to_one():
    for count in (1, 2, 3, 5, 64, 1000, 4097):
        index = np.arange(count)
        for key in (-5, 7):
            sent = mixing.permuted_index(index, np.full(count, count), np.full(count, key))
            assert sorted(sent) == list(range(count))
    assert list(sent[:50]) != list(range(50))


def test_shards_draw_all_sources(odd_documents):
    sized = mixing.word_sizes(odd_documents)
    slots = mixing.draw_slots(mixing.source_targets(sized), block_words=8, shard_slots=200).collect()
    shards = defaultdict(Counter)
    for slot in slots:
        shards[slot["shard"]][slot["source_key"]] += 1
    everywhere = Counter(slot["source_key"] for slot in slots)
    assert len(shards) > 3
    per_source = defaultdict(list)
    for slot in slots:
        per_source[slot["source_key"]].append((slot["pass"], slot["block"]))
    assert all(len(set(blocks)) == len(blocks) for blocks in per_source.values())
    for counts in shards.values():
        share = counts["=a"] / sum(counts.values())
        assert share == pytest.approx(everywhere["=a"] / len(slots), abs=0.15)


def test_mixed_texts_hold_what_is_taken(odd_documents, odd_rows):
    texts = defaultdict(list)
    for doc_id, text, _ in odd_rows:
        texts[doc_id].append((text or "").encode().split())
    taken = Counter()
    for r in mixing.mix_sources(odd_documents).collect():
        taken[r["doc_id"]] += r["taken"]
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    got = Counter()
    for r in mixed.collect():
        words = r["text"].encode().split()
        assert r["n_chars"] == len(r["text"])
        assert set(words) <= set(texts[r["doc_id"]][0])
        got[r["doc_id"]] += len(words)
    assert got == +taken


def test_empty_table(make_documents):
    assert mixing.mix_sources(make_documents([])).count() == 0
    nothing = mixing.mix_sources(make_documents([(1, None, "a"), (2, "  ", None)])).collect()
    assert {(r["size"], r["taken"], r["target"]) for r in nothing} == {(0, 0, 0.0)}
