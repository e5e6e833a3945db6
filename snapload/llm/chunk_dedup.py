"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text and cuts it where the hash hits
a pattern.  Cuts depend on the bytes just before them only, so a passage is cut
alike wherever it stands, and text inserted before it shifts nothing.  Chunks
meet by digest.  Of a repeated chunk, the document with the smallest doc_id
keeps its copy.  In other documents, repeated chunks in a row form a run.  It
grows at both ends, byte by byte, for as long as the text agrees with the one
that its outermost chunks come from.  Runs go if they are then long enough to be
a passage rather than a common phrase, or if they are the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.spans import blocks, mix, span_hashes
from snapload.sources.tables import read_table

#: Bytes that the rolling hash sees, and least distance of two cuts.
WINDOW = 16
#: One position in 16 hits; a hit is a cut if none of the 15 bytes before it hits.
HIT_BITS = 4
#: Shortest run that is removed, in bytes, unless it is the whole text.
MIN_RUN = 100
#: Chunks before a run that its start can reach into.  Cuts depend on the 31 bytes before them, so the first 31
#: bytes of a passage can be cut differently, twice at most.  Its end stays inside the next chunk.
CHUNKS_BEFORE = 3

#: Letters and digits of scripts that put spaces between words.
_WORD = re.compile(rb"(?:[0-9A-Za-z]|[\xC2-\xDF][\x80-\xBF])+")
_WORD_AT_END = re.compile(_WORD.pattern + rb"\Z")

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of all texts; a text's end is a cut too.

    Doubling the window four times gives ``sum(gear[byte] << age)`` over the
    last 16 bytes.  Cuts fall between characters only.
    """
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] = h[step:] + (h[:-step] << np.uint16(step))
    hits = np.flatnonzero(h >> np.uint16(16 - HIT_BITS) == 0) + 1
    hits = hits[np.diff(hits, prepend=-WINDOW) >= WINDOW]
    hits = hits[hits < len(data)]
    hits = hits[(data[hits] & 0xC0) != 0x80]
    own = hits - offsets[np.searchsorted(offsets, hits, "right") - 1]
    cuts = np.union1d(hits[own >= 2 * WINDOW], offsets)
    return cuts[:-1], cuts[1:]


def document_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, at, length, digest) of every chunk of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data, offsets in blocks(batch.column(1)):
                starts, ends = chunk_bounds(data, offsets)
                row = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + i)), pa.array((starts - offsets[row]).astype(np.int32)),
                    pa.array((ends - starts).astype(np.int32)), pa.array(span_hashes(data, starts, ends).view(np.int64)),
                ], ["doc_id", "at", "length", "digest"])

    return (docs.where("doc_id IS NOT NULL AND text != ''").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, at int, length int, digest long"))


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated chunks that touch become one run, with the digests of its first and last chunk."""
    for batch in batches:
        out = []
        for doc_id, chunks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            last = None
            for c in sorted(chunks, key=lambda c: (c["at"], c["length"], c["digest"])):
                end = c["at"] + c["length"]
                if last is None or c["at"] > last[2]:
                    out.append(last := [doc_id, c["at"], end, c["digest"], c["digest"]])
                elif end > last[2]:
                    last[2], last[4] = end, c["digest"]
        columns = list(zip(*out)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end", "head", "tail"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(digest, before, after): the bytes around the first copy of each wanted chunk of a text."""
    for batch in batches:
        wanted = batch.column(1).to_pylist()
        for i, data, offsets in blocks(batch.column(0)):
            starts, ends = chunk_bounds(data, offsets)
            digests = span_hashes(data, starts, ends).view(np.int64)
            upto = np.searchsorted(starts, offsets)
            out = []
            for row, (a, b) in enumerate(zip(upto[:-1], upto[1:])):
                found, at = np.unique(digests[a:b], return_index=True)
                for k in a + at[np.isin(found, wanted[i + row])]:
                    out.append((int(digests[k]), data[starts[max(a, k - CHUNKS_BEFORE)]:starts[k]].tobytes(),
                                data[ends[k]:ends[min(b - 1, k + 1)]].tobytes()))
            columns = list(zip(*out)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                ["digest", "before", "after"])


def _grown(text: bytes, run: dict) -> tuple[int, int]:
    """Start and end of a run, moved outwards over whole characters while the bytes agree.

    A neighbouring word that agrees by a few letters only stays whole.
    """
    start, end, before, after = run["start"], run["end"], run["before"] or b"", run["after"] or b""
    start -= len(os.path.commonprefix([text[:start][-len(before):][::-1], before[::-1]])) if before else 0
    end += len(os.path.commonprefix([text[end:end + len(after)], after]))
    while start < run["start"] and text[start] & 0xC0 == 0x80:
        start += 1
    while run["end"] < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    if start < run["start"] and _WORD_AT_END.search(text[max(0, start - 2):start]):
        part = _WORD.match(text, start, run["start"])
        start = part.end() if part and part.end() < run["start"] else start
    if end > run["end"] and _WORD.match(text, end):
        part = _WORD_AT_END.search(text[run["end"]:end])
        end = run["end"] + part.start() if part and part.start() else end
    return start, end


def _without(text: bytes, runs: list[dict], min_run: int) -> tuple[bytes, int, int]:
    """The text without its long runs, the bytes removed, and the number of runs."""
    kept, upto, removed, spans = [], 0, 0, 0
    grown = sorted(_grown(text, r) for r in runs)
    i = 0
    while i < len(grown):
        start, end = grown[i]
        while i + 1 < len(grown) and grown[i + 1][0] <= end:
            i += 1
            end = max(end, grown[i][1])
        i += 1
        if end - start >= min_run or (start == 0 and end >= len(text)):
            kept.append(text[upto:start])
            upto, removed, spans = end, removed + end - start, spans + 1
    return b"".join(kept) + text[upto:], removed, spans


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """(doc_id, text, n_bytes, n_removed, n_spans) for every row of ``docs``.

    Null texts stay null with 0 bytes; rows without a doc_id keep their text.
    Rows that share a doc_id are one document: they are cleaned alike and never
    of each other.  Repeats inside one document stay.  Other columns are ignored.
    """
    folder = run_folder(spark, "chunks")
    (document_chunks(docs).groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
     .where("first < last").select("digest", "first").write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    (document_chunks(docs).join(repeated, "digest").where(F.col("doc_id") > F.col("first"))
     .select("doc_id", "at", "length", "digest").distinct()
     .groupBy("doc_id").agg(F.collect_list(F.struct("at", "length", "digest")).alias("chunks"))
     .mapInArrow(_joined_runs, "doc_id long, start long, end long, head long, tail long").write.parquet(f"{folder}/runs"))
    runs = spark.read.parquet(f"{folder}/runs")
    (runs.select(F.explode(F.array("head", "tail")).alias("digest")).distinct().join(repeated, "digest")
     .groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("digest").alias("wanted")).write.parquet(f"{folder}/wanted"))
    (docs.select(F.col("doc_id").cast("long"), "text").join(spark.read.parquet(f"{folder}/wanted"), "doc_id")
     .select("text", "wanted").mapInArrow(_surroundings, "digest long, before binary, after binary")
     .groupBy("digest").agg(F.min(F.struct("before", "after")).alias("near")).write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    runs = (runs.join(near.select(F.col("digest").alias("head"), "near.before"), "head", "left")
            .join(near.select(F.col("digest").alias("tail"), "near.after"), "tail", "left")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "before", "after")).alias("runs")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("runs")):
                raw = (text.as_py() or "").encode()
                left, removed, spans = _without(raw, found.as_py() or [], min_run)
                out.append((left.decode() if text.is_valid else None, len(raw), removed, spans))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.string()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(runs, "doc_id", "left")
            .mapInArrow(clean, "doc_id long, text string, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document has already."""
    return remove_repeated_passages(spark, read_table(spark, tables, "documents"))
