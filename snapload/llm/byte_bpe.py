"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens by the usual pattern for such vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A pre-token that is in the vocabulary as a whole gets its id from a minimal
perfect hash, for all pre-tokens of a block at once.  Any other one is merged
from its bytes: a heap holds the neighbouring pairs by rank over a linked list
of pieces, so a long pre-token costs n log n.  Its ids are then remembered.

The vocabulary file is read where the job starts and sent to the tasks once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from snapload.llm.spans import blocks, gather, mix, span_hashes
from snapload.sources.tables import read_table

LETTER, NUMBER, WHITE, OTHER = range(4)
#: Merged pre-tokens that a task remembers at once.
REMEMBERED = 1_000_000


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point in the split pattern."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            lo, hi = ord(m[0][0]), ord(m[0][-1])
            table[lo:hi + 1] = kind
    return table


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pre-tokens of all texts start."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes()[points]
    text_start = np.zeros(len(points) + 1, bool)
    text_start[np.searchsorted(at, offsets)] = True
    text_end, text_start = text_start[1:], text_start[:-1]

    run = text_start.copy()  # first character of a run of one class
    run[1:] |= kind[1:] != kind[:-1]
    start = run.copy()
    # The last white space before other text stands alone; a plain space joins what follows.
    white = kind == WHITE
    last = white & ~text_end
    last[:-1] &= ~white[1:]
    start |= last
    joined = np.zeros(len(points), bool)
    joined[1:] = (last & (points == 32))[:-1]
    start &= ~joined
    # A lone apostrophe that no space precedes takes s, t, m, d, re, ve or ll from the letters after it.
    quote = np.flatnonzero((points == 39) & run & ~joined & ~text_end)
    padded = np.concatenate([points, np.zeros(2, np.uint32)])
    room = np.concatenate([text_end, [True, True]])
    one, two = padded[quote + 1], np.where(room[quote + 1], 0, padded[quote + 2])
    taken = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for a, b in ("re", "ve", "ll"):
        taken[(one == ord(a)) & (two == ord(b))] = 2
    quote, taken = quote[taken > 0], taken[taken > 0]
    start[quote + 1] = False
    after = quote + 1 + taken
    inside = after < len(points)
    start[after[inside]] = True
    return at[start]


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: always merge the neighbours of lowest rank, leftmost first."""
    n = len(token)
    piece: list[bytes | None] = [token[i:i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, 2) for i in range(n - 1) if (r := ranks.get(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, length = heapq.heappop(heap)
        left, j = piece[i], after[i]
        if left is None or j >= n or len(left) + len(piece[j]) != length:
            continue  # one of the two has been merged since
        piece[i], piece[j] = left + piece[j], None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(piece[i] + piece[k])) is not None:
                heapq.heappush(heap, (r, i, length + len(piece[k])))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h] + piece[i])) is not None:
            heapq.heappush(heap, (r, h, length + len(piece[h])))
    return [ranks[p] for p in piece if p is not None]


class KnownIds:
    """Ids of pre-tokens by their hash, in sorted arrays: some 30 bytes for each, and found for a whole block at once."""

    def __init__(self):
        self.keys, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros((2, 0), np.int64)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Indexes of the keys whose ids aren't known."""
        if not len(self.keys):
            return np.arange(len(keys))
        return np.flatnonzero(self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys)

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        """Remember the ids of new keys, which are in ascending order."""
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.pool) + np.cumsum(lengths) - lengths)
        self.keys, self.lengths = np.insert(self.keys, at, keys), np.insert(self.lengths, at, lengths)
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of known keys start in ``pool``, and how many there are."""
        at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.lengths[at]


class PerfectHash:
    """Minimal perfect hash of 64-bit keys: ``n`` keys fill ``n`` slots.

    Keys that share a bucket are moved together by the bucket's displacement
    until each finds a free slot; a key alone in its bucket takes a slot that
    is left, noted as a negative displacement.
    """

    def __init__(self, keys: np.ndarray):
        n = self.n = len(keys)
        order = np.argsort(keys % np.uint64(n), kind="stable")
        bucket, first, count = np.unique((keys % np.uint64(n))[order], return_index=True, return_counts=True)
        self.shift = np.zeros(n, np.int64)
        slot_of, free = np.zeros(n, np.int64), np.ones(n, bool)
        for b in np.argsort(-count, kind="stable"):
            mine = order[first[b]:first[b] + count[b]]
            if count[b] == 1:
                break
            shift, slots = 0, None
            while slots is None or len(set(slots)) < len(slots) or not free[slots].all():
                shift += 1
                slots = self._moved(keys[mine], np.int64(shift)).tolist()
            self.shift[bucket[b]], slot_of[mine], free[slots] = shift, slots, False
        alone = count == 1
        left = np.flatnonzero(free)
        self.shift[bucket[alone]] = -left - 1
        slot_of[order[first[alone]]] = left
        self.keys, self.value = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        self.keys[slot_of], self.value[slot_of] = keys, np.arange(n)

    def _moved(self, keys: np.ndarray, shift) -> np.ndarray:
        return (mix(keys + np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among those hashed, or -1."""
        shift = self.shift[(keys % np.uint64(self.n)).astype(np.int64)]
        slot = np.where(shift < 0, -shift - 1, self._moved(keys, shift))
        return np.where(self.keys[slot] == keys, self.value[slot], -1)


class ByteBpe:
    """Encoder and decoder for one vocabulary of ``(bytes, id)`` lines in base64."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        tokens = list(self.ranks)
        lengths = np.array([len(t) for t in tokens])
        ends = np.cumsum(lengths)
        hashes = span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - lengths, ends)
        self.whole, self.whole_ids = PerfectHash(hashes), np.array(list(self.ranks.values()))
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_start, self.token_length = np.zeros((2, int(self.whole_ids.max()) + 1), np.int64)
        self.token_start[self.whole_ids], self.token_length[self.whole_ids] = ends - lengths, lengths
        self.merged = KnownIds()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's offsets in them."""
        starts = pretoken_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        found = self.whole.find(keys)
        missing = np.flatnonzero(found < 0)
        if len(self.merged.keys) > REMEMBERED:
            self.merged = KnownIds()
        if len(new := missing[self.merged.missing(keys[missing])]):
            raw = data.tobytes()
            self.merged.add(keys[new], [merge_bytes(raw[a:b], self.ranks) for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
        # One pool of ids: first those of merged pre-tokens, then those of whole ones.
        lengths, pool_start = np.ones(len(keys), np.int64), len(self.merged.pool) + found
        pool_start[missing], lengths[missing] = self.merged.find(keys[missing])
        ids = gather(np.concatenate([self.merged.pool, self.whole_ids.astype(np.uint32)]), pool_start[which], lengths[which])
        upto = np.concatenate([[0], np.cumsum(lengths[which])])
        return ids, upto[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.token_bytes, self.token_start[ids], self.token_length[ids]).tobytes()


@lru_cache(2)
def _bpe(ranks_file: bytes) -> ByteBpe:
    return ByteBpe(ranks_file)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, tokens): the ids of every whole text; null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_file)
        for batch in batches:
            for i, data, offsets in blocks(batch.column(1)):
                ids, upto = bpe.encode(data, offsets)
                tokens = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(upto) - 1), tokens], ["key", "tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, tokens array<int>").withColumnRenamed("key", key)


def decode_tokens(encoded: DataFrame, ranks_file: bytes, key: str = "doc_id") -> DataFrame:
    """(key, text) from (key, tokens); bytes that aren't valid UTF-8 can't come from whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_file)
        for batch in batches:
            texts = [None if t is None else bpe.decode(np.asarray(t, np.int64)).decode("utf-8") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "tokens").mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def round_trip_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes decoded from them."""
    ranks_file = read_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_file)
        for batch in batches:
            for i, data, offsets in blocks(batch.column(1)):
                ids, upto = bpe.encode(data, offsets)
                each = [ids[a:b] for a, b in zip(upto[:-1], upto[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, len(each)), pa.array(np.diff(upto), pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in each], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, tables, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
