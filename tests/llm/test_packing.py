import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revsight.llm.packing import assign, load_encoder, pack_documents, token_ids


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer_file(path, odd_rows):
    odd = ["a \n b", "a\n \nb", "  x", "x  ", " ", "a   b\t c", "it's  we're", "a <|endoftext|> b<|endoftext|>c",
           "  x   y", "a \x1c b", "1 23  456 ,. !!", " " * 200_000 + "x", "ab" * 100_000]
    whole, encoder = Tokenizer.from_file(path), load_encoder(path)
    for text in [text or "" for _, text, _ in odd_rows] + odd:
        ids = np.frombuffer(token_ids(encoder, text), "<u4").tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 0], repr(text[:40])


def test_round_trip_and_full_sequences(path, odd_documents, odd_rows):
    rows = pack_documents(odd_documents, path).collect()
    whole = Tokenizer.from_file(path)
    expected = Counter((i, tuple([*whole.encode(t or "", add_special_tokens=False).ids, 0])) for i, t, _ in odd_rows)
    repeated = Counter(i for i, _, _ in odd_rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], tuple(ids), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["sequence_tokens"]))
    for doc_id, ids in expected:
        if repeated[doc_id] == 1:
            parts = sorted(pieces[doc_id])
            assert tuple(x for _, part, _ in parts for x in part) == ids
            assert [p[0] for p in parts] == [sum(len(q[1]) for q in parts[:i]) for i in range(len(parts))]
            assert {p[2] for p in parts} == {len(ids)}
    assert sum(r["length"] for r in rows) == sum(len(ids) * n for (_, ids), n in expected.items())
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024 and (end & (end - 1)) == 0  # full or a power of two: no padding
        assert {p[2] for p in parts} == {end}


def test_costs_are_balanced():
    lengths = np.random.default_rng(6).integers(1, 1024, 600).tolist()
    placed = assign(lengths, 1024, 6144.0)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in placed:
        cost[sequence] += 6144.0 * length + length ** 2
    full = sorted(cost.values())[10:]  # without the short sequences at the end
    assert max(full) < 1.25 * min(full)
    assert sum(p[2] for p in placed) == sum(lengths)
    assert len(placed) < 1.5 * len(lengths)


def test_empty_table(path, make_documents):
    assert pack_documents(make_documents([]), path).count() == 0
