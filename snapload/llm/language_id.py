"""Identify languages by cross-parsing.

For each language, a suffix automaton holds a sample of labelled text.  A new
text is parsed into phrases: each is the longest match that the automaton
continues from the current position.  Text in the automaton's own language
needs few, long phrases.  The language with the fewest phrases wins, weighed by
the logarithm of its sample's length, the cost of pointing into the sample.

All texts of a block are parsed side by side, one character at a time, in
segments of fixed length, so that long texts don't hold up the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapload.llm.spans import blocks
from snapload.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents per language, and characters taken of each: the bound of the training sample.
SAMPLE_DOCS, SAMPLE_CHARS = 64, 600
#: Character classes: 0 for all but letters, 1 for rare letters, then the sample's letters; the last is padding.
CLASSES = 64
SEGMENT = 512


def training_sample(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A bounded sample of text per language, from (doc_id, lang, text) rows with a label.

    Documents are drawn by hash of doc_id, so that reruns agree.  Only this
    sample reaches the process that starts the job.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("lang", "doc_id")
           .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs).select("doc_id").distinct())
    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(ids), "doc_id")
            .select("lang", "doc_id", F.substring("text", 1, sample_chars).alias("text")).distinct().collect())
    sample: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        sample.setdefault(r["lang"], []).append(r["text"].lower())
    return {lang: "\n".join(texts) for lang, texts in sample.items()}


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


class CrossParser:
    """Automata of several languages in one table of transitions."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in sample]
        letters, counts = np.unique(np.array([ord(c) for _, text in sample for c in text if c.isalpha()], np.int64), return_counts=True)
        frequent = letters[np.argsort(-counts, kind="stable")][:CLASSES - 3]
        self.code = np.zeros(0x110000, np.uint8)
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        for m in regex.finditer(r"\p{L}+", every):
            self.code[ord(m[0][0]):ord(m[0][-1]) + 1] = 1
        self.code[frequent] = np.arange(2, 2 + len(frequent))
        tables, base, roots, self.cost = [np.zeros(CLASSES, np.int32)], 1, [], []
        for _, text in sample:
            codes = self.code[[ord(c) for c in text]].tolist()
            steps = suffix_automaton(codes)
            table = np.zeros((len(steps), CLASSES), np.int32)
            for s, follow in enumerate(steps):
                table[s, list(follow)] = [(base + t) * CLASSES for t in follow.values()]
            tables.append(table.ravel())
            roots.append(base * CLASSES)
            self.cost.append(np.log2(len(codes) + 2))
            base += len(steps)
        self.next, self.roots = np.concatenate(tables), np.array(roots, np.int32)

    def phrases(self, codes: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each row of a (segments, characters) matrix."""
        root = self.roots[:, None]
        state = np.repeat(root, len(codes), axis=1)
        count = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(codes.T):
            follow = self.next[state + column]
            ended = follow == 0
            count += ended
            again = self.next[root + column]
            state = np.where(ended, np.where(again == 0, root, again), follow)
        return count - (codes == CLASSES - 1).sum(axis=1, dtype=np.int32)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.  The score is 1/2 for a tie and nears 1 for a clear winner."""
        codes = self.code[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
        at = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
        letters = np.concatenate([[0], np.cumsum(codes > 0)])
        has_letter = letters[at[1:]] > letters[at[:-1]]
        segments = -(-np.diff(at) // SEGMENT)
        first = np.cumsum(segments) - segments
        row = np.repeat(np.arange(len(segments)), segments)
        place = np.arange(len(codes)) - np.repeat(at[:-1], np.diff(at))
        matrix = np.full((int(segments.sum()), SEGMENT), CLASSES - 1, np.uint8)
        matrix[np.repeat(first, np.diff(at)) + place // SEGMENT, place % SEGMENT] = codes
        totals = np.zeros((len(self.languages), len(segments)))
        for k, counts in enumerate(self.phrases(matrix)):
            totals[k] = (np.bincount(row, counts, len(segments)) + 1) * self.cost[k]
        best = totals.argmin(axis=0) if len(totals) else np.zeros(len(segments), int)
        ranked = np.sort(totals, axis=0)
        score = ranked[1] / (ranked[0] + ranked[1]) if len(totals) > 1 else np.ones(len(segments))
        known = has_letter & bool(self.languages)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


@lru_cache(2)
def _parser(sample: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(sample)


def identify_languages(docs: DataFrame, sample: dict[str, str]) -> DataFrame:
    """(doc_id, lang_pred, score) from (doc_id, text), each text read whole.

    Null texts, texts without a letter, and all texts if the sample is empty
    are ``und`` with score 0.  Of equal languages the first by name wins.
    """
    learned = tuple(sorted(sample.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(learned)
        for batch in batches:
            for i, data, offsets in blocks(pc.utf8_lower(batch.column(1))):
                langs, score = parser.predict(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(langs)), pa.array(langs, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language; a quarter of the labels is held out of the training sample."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = training_sample(docs.where(~held_out))
    return identify_languages(docs, sample).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
