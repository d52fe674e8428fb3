import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from revsight.llm import simhash
from revsight.llm.components import connected_components


def by_bit(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest id reachable, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_equals_comparing_all_pairs(odd_documents, odd_rows):
    prints = {i: by_bit(t) for i, t, _ in odd_rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = components(prints, links)
    found = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(found) == len(odd_rows)
    for r in found:
        assert r["fingerprint"] % 2 ** 64 == prints[r["doc_id"]]
        assert r["component_id"] == expected[r["doc_id"]]


def chained_fingerprints(count, seed):
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(20)]
    while len(values) < count:
        value = rng.choice(values)
        for _ in range(rng.randrange(1, 5)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    return sorted(set(values))


def test_all_links_within_three_bits(spark):
    values = chained_fingerprints(600, 8)
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    pairs = [(signed[i], signed[j]) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    expected = components(signed, pairs)
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == expected


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_large_postings_find_the_same_groups(max_bits):
    rng = np.random.default_rng(4)
    free = simhash.posting_keys(3)[5][1]
    picked = rng.random((3000, 24)) < 0.3
    values = np.unique((picked * free).sum(axis=1).astype(np.uint64))
    by_pair, by_flip = defaultdict(set), defaultdict(set)
    for links, out in ((simhash.close_pairs(values, max_bits), by_pair), (simhash.close_by_flips(values, free, max_bits), by_flip)):
        for left, right in links:
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                if a != b:
                    out[a].add(b)
    assert by_pair == by_flip


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "node long, other long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}


def test_one_document_of_each_group_stays(odd_documents, make_documents):
    kept = simhash.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    groups = simhash.near_duplicate_groups(odd_documents)
    assert kept.select("doc_id").distinct().count() == groups.select("component_id").distinct().count()
    assert simhash.near_duplicate_groups(make_documents([])).count() == 0


def test_rows_without_or_with_shared_ids(make_documents):
    texts = [" ".join(f"w{at}x{i}" for i in range(80)) for at in range(6)]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1], "b"),  # no ids; a copy from another source
            (1, texts[2], "a"), (1, texts[2], "a"), (1, texts[3], "a"),           # one id for equal rows and another text
            (None, texts[4], "a"), (7, texts[4], "a"), (8, texts[5], "a")]
    kept = simhash.one_per_group(make_documents(rows)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert {r["text"]: r["doc_id"] for r in kept}[texts[4]] == 7
