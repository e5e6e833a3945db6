"""Token ids of a corpus as binary files for training, and random access to every document in them.

A file holds the ids of a range of documents, one after another, in two or four
bytes each.  Where documents end, and what their doc_ids are, are increasing
numbers, so both are Elias-Fano coded: the low bits lie side by side, the high
bits are counted in unary in a bit string.  The position of every 256th one in
that string is noted, so any document is found by reading a few bytes of it, and
a document costs a few bits rather than two 64-bit numbers.

Layout: ids, then the two coded sequences, then a JSON footer, its length in four
bytes and ``MAGIC``.  A ``manifest`` table lists the files in document order with
the number of ids before each.  Tasks write their files under names of their own
and the manifest lists those of finished tasks only, so a task can be repeated
at any time.  Files are written with pyarrow, to any store it can reach.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.byte_bpe import REMEMBERED, KnownIds, pretoken_starts
from snapload.llm.spans import blocks, gather, span_hashes
from snapload.sources.tables import read_table

MAGIC = b"TOKENS01"
#: Distance between noted positions, and documents read at once.
SAMPLE, DOCUMENTS_AT_ONCE = 256, 4096
#: Ids read at once, unless a single document has more.
IDS_AT_ONCE = 1 << 20


class EliasFano:
    """Numbers that never decrease, in about 2 + log2(largest / count) bits each."""

    def __init__(self, count: int, bits: int, low: np.ndarray, high: np.ndarray, noted: np.ndarray):
        self.count, self.bits, self.low, self.high, self.noted = count, bits, low, high, noted

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = [np.packbits((values[i:i + 65536, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8), bitorder="little")
               for i in range(0, n, 65536)]
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        high[ones] = True
        return cls(n, bits, np.concatenate([np.zeros(0, np.uint8), *low]), np.packbits(high, bitorder="little"),
                   ones[::SAMPLE].astype("<u4"))

    def values(self, start: int, end: int) -> np.ndarray:
        """The numbers at positions ``start`` to ``end`` (exclusive)."""
        if start >= end:
            return np.zeros(0, np.uint64)
        at, after = start // SAMPLE, -(-end // SAMPLE)
        first = int(self.noted[at])
        last = int(self.noted[after]) if after < len(self.noted) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[first // 8:-(-last // 8)], bitorder="little")) + first // 8 * 8
        ones = ones[np.searchsorted(ones, first):][start - at * SAMPLE:end - at * SAMPLE]
        high = (ones - np.arange(start, end)).astype(np.uint64)
        a, b = start * self.bits, end * self.bits
        low = np.unpackbits(self.low[a // 8:-(-b // 8)], bitorder="little")[a % 8:a % 8 + b - a].reshape(end - start, self.bits)
        return (high << np.uint64(self.bits)) | (low.astype(np.uint64) << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)

    def dump(self) -> tuple[dict, bytes]:
        parts = [self.low.tobytes(), self.high.tobytes(), self.noted.tobytes()]
        return {"count": self.count, "bits": self.bits, "bytes": [len(p) for p in parts]}, b"".join(parts)

    @classmethod
    def load(cls, about: dict, raw: bytes) -> EliasFano:
        a, b, _ = accumulate(about["bytes"])
        return cls(about["count"], about["bits"], np.frombuffer(raw[:a], np.uint8), np.frombuffer(raw[a:b], np.uint8),
                   np.frombuffer(raw[b:], "<u4"))


class TokenFileWriter:
    """Writes documents in ascending order of doc_id, those without one first."""

    def __init__(self, out, id_bytes: int):
        self.out, self.id_bytes, self.ends, self.names = out, id_bytes, [np.zeros(1, np.int64)], []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, upto: np.ndarray) -> None:
        """Documents whose ids are ``ids[upto[i]:upto[i + 1]]``."""
        self.out.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.ends.append(upto[1:] + self.ends[-1][-1])
        self.names.append(doc_ids)

    def close(self) -> tuple[int, int]:
        """Numbers of documents and of ids."""
        ends, names = np.concatenate(self.ends), pa.chunked_array(self.names, pa.int64())
        named = names.drop_null().to_numpy()
        first = int(named[0]) if len(named) else 0
        about_ends, raw_ends = EliasFano.encode(ends).dump()
        about_names, raw_names = EliasFano.encode(named.astype(np.uint64) - np.array(first).astype(np.uint64)).dump()
        footer = json.dumps({"id_bytes": self.id_bytes, "ids": int(ends[-1]), "unnamed": names.null_count, "first": first,
                             "ends": about_ends, "names": about_names}).encode()
        self.out.write(raw_ends + raw_names + footer + len(footer).to_bytes(4, "little") + MAGIC)
        self.out.close()
        return len(names), int(ends[-1])


class TokenFile:
    """Reads any documents of one file by their place in it."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        tail = source.read_at(4 + len(MAGIC), size - 4 - len(MAGIC))
        if tail[4:] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:4], "little")
        about = json.loads(source.read_at(length, size - len(tail) - length))
        self.id_bytes, self.unnamed, self.first = about["id_bytes"], about["unnamed"], about["first"]
        at = about["ids"] * self.id_bytes
        sizes = [sum(about[part]["bytes"]) for part in ("ends", "names")]
        self._ends = EliasFano.load(about["ends"], source.read_at(sizes[0], at))
        self._names = EliasFano.load(about["names"], source.read_at(sizes[1], at + sizes[0]))

    def __len__(self) -> int:
        return self._ends.count - 1

    def bounds(self, start: int, end: int) -> np.ndarray:
        """Where documents ``start`` to ``end`` (exclusive) begin, and where the last one ends."""
        return self._ends.values(start, end + 1).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        none = max(0, min(end, self.unnamed) - start)
        named = self._names.values(max(0, start - self.unnamed), max(0, end - self.unnamed)) + np.array(self.first).astype(np.uint64)
        return pa.concat_arrays([pa.nulls(none, pa.int64()), pa.array(named.astype(np.int64))])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids at positions ``start`` to ``end`` (exclusive) of the file."""
        raw = self.source.read_at((end - start) * self.id_bytes, start * self.id_bytes)
        return np.frombuffer(raw, f"<u{self.id_bytes}")

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """(doc_ids, bounds, ids) of all documents, some at a time."""
        for a in range(0, len(self), DOCUMENTS_AT_ONCE):
            b = min(a + DOCUMENTS_AT_ONCE, len(self))
            bounds, names, i = self.bounds(a, b), self.doc_ids(a, b), 0
            while i < b - a:
                j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + IDS_AT_ONCE, "right")) - 1)
                yield names.slice(i, j - i), bounds[i:j + 1], self.ids(int(bounds[i]), int(bounds[j]))
                i = j


class Encoder:
    """A tokenizer that looks at every different pre-token once."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already take all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 65536 else 4
        self.known = KnownIds()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's offsets in them."""
        starts = pretoken_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, sample, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known.keys) > REMEMBERED:
            self.known = KnownIds()
        if len(new := self.known.missing(keys)):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]
            self.known.add(keys[new], [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        at, lengths = self.known.find(keys)
        ids = gather(self.known.pool, at[which], lengths[which])
        return ids, np.concatenate([[0], np.cumsum(lengths[which])])[np.searchsorted(starts, offsets)]


@lru_cache(1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every whole text of (doc_id, text) and write the ids to ``folder`` in ascending doc_id order.

    ``vocabulary`` is the content of a tokenizer's JSON file that splits texts
    as byte-level BPE does.  ``end_id`` follows each document; null and empty
    texts have nothing else.  Rows without a doc_id come first; repeated ones
    are written each.  Texts are dealt into ranges of doc_ids, and Spark's
    target size of shuffled partitions decides how large a file gets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(vocabulary), None
        for batch in batches:
            for i, data, offsets in blocks(batch.column(1)):
                if writer is None:
                    store, path = fs.FileSystem.from_uri(folder)
                    name = f"{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}"), encoder.id_bytes)
                ids, upto = encoder.encode(data, offsets)
                writer.add(batch.column(0).slice(i, len(upto) - 1), np.insert(ids, upto[1:], end_id), upto + np.arange(len(upto)))
        if writer is not None:
            n_docs, n_ids = writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (TaskContext.get().partitionId(), name, n_docs, n_ids)],
                                             ["place", "file", "n_docs", "n_ids"])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = sorted(dealt.mapInArrow(run, "place long, file string, n_docs long, n_ids long").collect())
    starts = accumulate((f["n_ids"] for f in files), initial=0)
    spark.createDataFrame([(f["file"], start, f["n_docs"], f["n_ids"]) for f, start in zip(files, starts)],
                          "file string, start long, n_docs long, n_ids long").coalesce(1).write.parquet(f"{folder}/manifest")


def _read(spark: SparkSession, folder: str, columns: str, describe) -> DataFrame:
    """``describe(bounds, ids)`` gives the columns after doc_id and start for some documents at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{path}/{name}") as source:
                    for names, bounds, ids in TokenFile(source).documents():
                        yield pa.RecordBatch.from_arrays([names, pa.array(bounds[:-1] + start), *describe(bounds - bounds[0], ids)],
                                                         [c.split()[0] for c in schema.split(", ")])

    schema = f"doc_id long, start long, {columns}"
    files = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return files.repartition(max(1, files.count())).mapInArrow(run, schema)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, tokens) of every document; start is the number of ids before it in all files."""
    return _read(spark, folder, "tokens array<int>", lambda upto, ids: [
        pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids.astype(np.int32)))])


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, to check files after a copy."""
    return _read(spark, folder, "n_tokens long, ids_crc32 long", lambda upto, ids: [
        pa.array(np.diff(upto)), pa.array([crc32(ids[a:b].astype("<u4")) for a, b in zip(upto[:-1], upto[1:])], pa.int64())])


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def corpus_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and read their places and checksums back from them."""
    folder = f"{run_folder(spark, 'tokens')}/files"
    write_token_files(spark, read_table(spark, tables, "documents"), folder, read_vocabulary())
    return token_checksums(spark, folder)
