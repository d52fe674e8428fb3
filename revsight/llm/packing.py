"""Cost-balanced packing of tokenised documents into training sequences.

Training cost of a run of n tokens is linear in n plus n squared for attention.
Documents are cut into whole sequences and a tail. Tails are taken in windows,
longest first, and each goes to the sequence of lowest cost that still has room
for it; when no sequence has room for a whole tail, it is cut to fill the largest gap.

Each task packs its own documents as they stream by, so token ids are made once
and never shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 1024
# Tails packed together; the only state a task keeps.
WINDOW_TAILS = 2048
# Linear cost per token in units of the quadratic term: about six times the
# model width, here 1,024.
LINEAR_COST = 6144.0

# Where byte-level BPE may not merge: between words, numbers, signs and white space.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")


def byte_of_character() -> dict[str, int]:
    """How vocabularies of byte-level tokenizers write bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def load_encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer in a ``tokenizers`` file, run by ``tiktoken``, which gives the same ids in less time."""
    tokenizer, byte = Tokenizer.from_file(path), byte_of_character()
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(byte[c] for c in token): number for token, number in tokenizer.get_vocab(with_added_tokens=False).items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def encoder_of_worker(path: str) -> tiktoken.Encoding:
    """One encoder per Python worker, shared by the worker's tasks."""
    return load_encoder(path)


def token_ids(encoder: tiktoken.Encoding, text: str) -> bytes:
    """Little-endian 32-bit ids of the text, then id 0."""
    return encoder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + bytes(4)


def capacities(tokens: int, sequence_tokens: int) -> list[int]:
    """Sequences that hold exactly ``tokens``: full ones, then powers of two.

    Sequences as long as a power of two need no padding, so nothing is padded.
    """
    full, rest = divmod(tokens, sequence_tokens)
    return [sequence_tokens] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], sequence_tokens: int, linear_cost: float) -> list[tuple[int, int, int, int, int]]:
    """Place runs of the given lengths: (run, its start, length, sequence, offset) for each piece."""
    size = np.array(capacities(sum(lengths), sequence_tokens), dtype=np.int64)
    room, cost, out = size.copy(), np.zeros(len(size)), []
    for run in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[run]:
            left = lengths[run] - start
            fits = room >= left
            at = int(np.argmin(np.where(fits, cost, np.inf)) if fits.any() else np.argmax(room))
            piece = min(left, int(room[at]))
            out.append((run, start, piece, at, int(size[at] - room[at])))
            room[at] -= piece
            cost[at] += linear_cost * piece + float(piece) ** 2
            start += piece
    return out


class SequenceNumbers:
    """Numbers for new sequences that no other task gives out."""

    def __init__(self, partition: int):
        self.next = partition << 33

    def take(self, count: int) -> int:
        self.next += count
        return self.next - count


def packed_window(tails: list[tuple], numbers: SequenceNumbers, sequence_tokens: int, linear_cost: float) -> Iterator[tuple]:
    lengths = [len(ids) // 4 for _, _, ids, _ in tails]
    sizes = capacities(sum(lengths), sequence_tokens)
    base = numbers.take(len(sizes))
    for run, skip, length, sequence, offset in assign(lengths, sequence_tokens, linear_cost):
        doc_id, start, ids, doc_tokens = tails[run]
        yield (doc_id, start + skip, length, ids[4 * skip:4 * (skip + length)], doc_tokens,
               base + sequence, offset, sizes[sequence])


def packed_rows(batches: Iterable[pa.RecordBatch], tokenizer_path: str, sequence_tokens: int,
                linear_cost: float) -> Iterator[tuple]:
    encoder, numbers = encoder_of_worker(tokenizer_path), SequenceNumbers(TaskContext.get().partitionId())
    tails: list[tuple] = []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = token_ids(encoder, text.as_py())
            tokens = len(ids) // 4
            whole = tokens - tokens % sequence_tokens
            for start in range(0, whole, sequence_tokens):
                yield (doc_id, start, sequence_tokens, ids[4 * start:4 * (start + sequence_tokens)], tokens,
                       numbers.take(1), 0, sequence_tokens)
            if tokens > whole:
                tails.append((doc_id, whole, ids[4 * whole:], tokens))
            if len(tails) == WINDOW_TAILS:
                yield from packed_window(tails, numbers, sequence_tokens, linear_cost)
                tails = []
    yield from packed_window(tails, numbers, sequence_tokens, linear_cost)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), schema.types, strict=True)], schema=schema)
            kept = []
    if kept:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), schema.types, strict=True)], schema=schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   linear_cost: float = LINEAR_COST) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens.

    A document is the ids of its whole text followed by id 0; a null text is
    empty, and an empty one is id 0 alone. Returns one row per piece: doc_id,
    start (the document's ids before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset in the sequence and
    sequence_tokens. Sequences are gapless, and one that is not full is as long
    as a power of two, so none needs padding. Rows that repeat an id are packed
    as documents of their own. An empty table gives no rows.

    ``tokenizer_path`` is a byte-level BPE file that every executor can read;
    ``sequence_tokens`` is a power of two.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("sequence_tokens", pa.int64())])
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return texts.mapInArrow(
        lambda batches: in_batches(packed_rows(batches, tokenizer_path, sequence_tokens, linear_cost), schema), SCHEMA)
