"""Remove byte strings that an earlier document has already, by a sparse suffix array.

Every string of LENGTH bytes owns one anchor: the position inside it whose next
GRAM bytes hash lowest.  Equal strings have equal anchors, so only suffixes that
start at anchors need sorting, about one in fifteen.

1. Anchors whose next GRAM bytes occur in one document only are dropped.  A
   batch sends each hash once if several of its texts share it, so frequent
   passages are summed up before the exchange.
2. The other suffixes, cut to the strings that own the anchor, are sorted per
   batch and exchanged as front-coded runs: the length of the prefix shared
   with the suffix before, and the rest.
3. A loser tree merges the runs.  It knows how much each run's head shares with
   the last suffix put out, so known prefixes are never compared again.
4. A suffix equal to one of an earlier document goes.  Where suffixes differ but
   share enough for a string of LENGTH bytes, those strings are looked up one
   by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.llm.spans import blocks, span_hashes
from snapload.sources.tables import read_table

LENGTH = 50
GRAM = 22
#: Single strings that a task compares at once; those of larger groups are grouped by hash across tasks.
GROUP = 200_000


def _gram_order(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the GRAM bytes from each position on, from hashes of 1, 2, 4, ... bytes."""
    n, at, size = len(data) - GRAM + 1, 0, 1
    part, out = (data.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1), np.zeros(len(data) - GRAM + 1, np.uint32)
    while size <= GRAM:
        if GRAM & size:
            out = out * np.uint32(0x85EBCA6B) + part[at:at + n]
            at += size
        part = part[:-size] * np.uint32(0xC2B2AE35 + 2 * size) + part[size:]
        part ^= part >> np.uint32(15)
        size *= 2
    out *= np.uint32(0x27D4EB2F)
    return out ^ (out >> np.uint32(15))


def _planes(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of their width, so that high bytes cost nothing."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def _from_planes(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, n).T).view(kind).ravel()


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, first, last): each anchor, and the first and last start of the strings that own it.

    Of equal lowest hashes the leftmost counts.  A running minimum over a power
    of two of positions, taken twice, covers the LENGTH - GRAM + 1 places.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    low = _gram_order(data).astype(np.uint64) << np.uint64(32) | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    low = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(n, bool)  # no string crosses a text's end
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    own = np.flatnonzero(inside)
    if not len(own):
        return (np.zeros(0, np.int64),) * 3
    change = np.flatnonzero((np.diff(low[own]) != 0) | (np.diff(own) != 1)) + 1
    begin, end = np.concatenate([[0], change]), np.concatenate([change, [len(own)]]) - 1
    return low[own[begin]], own[begin], own[end]


def _pack(docs: DataFrame) -> DataFrame:
    """(doc_id, size, packed): texts compressed for the exchange; null texts are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())], ["doc_id", "size", "packed"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, size long, packed binary")


def _unpack(size: int, packed: bytes) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def _hash_lists(docs: DataFrame, ranges: int) -> DataFrame:
    """(part, n, hashes, docs, at, several): per batch and hash range, the anchors by hash.

    A hash that the batch has in several documents is sent once to its range.
    All its anchors are known to be shared, and go into a part of the batch's own, below 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(zero_copy_only=False), []
            for i, data, offsets in blocks(batch.column(1)):
                at, _, _ = anchors(data, offsets)
                row = np.searchsorted(offsets, at, "right") - 1
                found.append((span_hashes(data, at, at + GRAM), ids[row + i], at - offsets[row]))
            if not sum(len(f[0]) for f in found):
                continue
            hashes, owner, at = map(np.concatenate, zip(*found))
            order = np.argsort(hashes, kind="stable")
            hashes, owner, at = hashes[order], owner[order].astype(np.int64), at[order].astype(np.int32)
            group = _groups(hashes)
            several = _spread(owner, group, len(hashes))
            send = ~several
            send[group] = True
            part = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cut = np.searchsorted(part, np.arange(ranges + 1))
            rows = [(p, np.flatnonzero(send[a:b]) + a) for p, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if a < b]
            if several.any():
                rows.append((-1 - int(ids[0]) % (1 << 30), np.flatnonzero(several)))
            yield pa.RecordBatch.from_arrays([
                pa.array([p for p, _ in rows], pa.int32()), pa.array([len(pick) for _, pick in rows], pa.int64()),
                pa.array([_planes(np.diff(hashes[pick], prepend=np.uint64(0))) for _, pick in rows], pa.binary()),
                *[pa.array([_planes(x[pick]) for _, pick in rows], pa.binary()) for x in (owner, at, several)],
            ], ["part", "n", "hashes", "docs", "at", "several"])

    return (docs.where("doc_id IS NOT NULL AND text != ''").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "part int, n long, hashes binary, docs binary, at binary, several binary"))


def _groups(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[len(ordered) > 0], ordered[1:] != ordered[:-1]])[:len(ordered)])


def _spread(docs: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` entries, whether its group has several documents."""
    return np.repeat(np.minimum.reduceat(docs, group) != np.maximum.reduceat(docs, group), np.diff(np.append(group, n)))


def _shared_anchors(table: pa.Table) -> pa.Table:
    """(doc_id, at) of one hash range: the anchors that several documents share."""
    n = table["n"].to_pylist()
    hashes = np.concatenate([np.cumsum(_from_planes(x, k, np.uint64)) for x, k in zip(table["hashes"].to_pylist(), n)])
    docs, at, several = (np.concatenate([_from_planes(x, k, t) for x, k in zip(table[c].to_pylist(), n)])
                         for c, t in (("docs", np.int64), ("at", np.int32), ("several", bool)))
    if table["part"][0].as_py() >= 0:
        order = np.argsort(hashes, kind="stable")
        docs, at, several, group = docs[order], at[order], several[order], _groups(hashes[order])
        known = np.repeat(np.logical_or.reduceat(several, group), np.diff(np.append(group, len(docs))))
        keep = (known | _spread(docs, group, len(docs))) & ~several  # the others go by their batch's own part
        docs, at = docs[keep], at[keep]
    return pa.table({"doc_id": pa.array(docs), "at": pa.array(at)})


def front_code(keys: list[bytes]) -> tuple[bytes, bytes]:
    """Sorted keys of up to 255 bytes as (shared, rest length) pairs and the rests in a row."""
    heads, rests, last = bytearray(), [], b""
    for key in keys:
        shared = common_prefix(last, key, 0)
        heads += bytes((shared, len(key) - shared))
        rests.append(key[shared:])
        last = key
    return bytes(heads), b"".join(rests)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are certain already."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def decoded(heads: bytes, rests: bytes, payload: Iterator) -> Iterator[tuple[int, bytes, tuple]]:
    """(shared with the key before, key, payload) of a front-coded run."""
    last, upto = b"", 0
    for shared, more, extra in zip(heads[::2], heads[1::2], payload):
        if more:
            last = last[:shared] + rests[upto:upto + more]
            upto += more
        elif shared < len(last):
            last = last[:shared]
        yield shared, last, extra


def merge_runs(runs: list[Iterator]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (shared, key, payload) into one; ``shared`` then refers to the merged order.

    Each loser waits in the tree with the length it shares with the winner that
    beat it.  Of two heads, the one that shares more with the last key put out is
    smaller; only at equal lengths are bytes compared, from there on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    runs = runs + [iter(())] * (size - len(runs))
    losers: list = [None] * size

    def play(node: int):
        if node >= size:
            head = next(runs[node - size], None)
            return head and (0, head[1], head[2], node - size)
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = duel(a, b)
        return winner

    def duel(a, b):
        if a is None or b is None:
            return (a, b) if b is None else (b, a)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = a[1], b[1]
        shared = common_prefix(x, y, a[0])
        if (x, a[2]) <= (y, b[2]):
            return a, (shared, y, b[2], b[3])
        return b, (shared, x, a[2], a[3])

    winner = play(1)
    while winner is not None:
        shared, key, extra, run = winner
        yield shared, key, extra
        head = next(runs[run], None)
        winner = head and (head[0], head[1], head[2], run)
        node = (size + run) >> 1
        while node:
            other = losers[node]
            if other is not None:
                if winner is None:
                    winner, losers[node] = other, None
                elif other[0] > winner[0]:
                    winner, losers[node] = other, winner
                elif other[0] == winner[0]:
                    winner, losers[node] = duel(winner, other)
            node >>= 1


def _suffix_runs(texts: DataFrame, ranges: int) -> DataFrame:
    """(part, heads, size, rests, docs, at): front-coded runs of the suffixes at shared anchors.

    A key is the text from the anchor to the end of the last string that owns
    it, then the text before the anchor back to the start of the first, then
    both lengths, so that equal keys mean equal strings around the anchor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            while rows:
                took, room = [], 1 << 22
                while rows and (not took or rows[-1][1] <= room):
                    took.append(rows.pop())
                    room -= took[-1][1]
                yield _runs_of(took, ranges)

    return texts.mapInArrow(run, "part int, heads binary, size long, rests binary, docs binary, at binary")


def _runs_of(rows: list[tuple], ranges: int) -> pa.RecordBatch:
    raw = b"".join(_unpack(size, packed) for _, size, packed, _ in rows)
    data, offsets = np.frombuffer(raw, np.uint8), np.concatenate([[0], np.cumsum([r[1] for r in rows])])
    wanted = np.concatenate([np.array(r[3]) + o for r, o in zip(rows, offsets)])
    at, first, last = anchors(data, offsets)
    pick = np.isin(at, wanted)
    at, first, last = at[pick], first[pick], last[pick]
    part = ((span_hashes(data, at, at + GRAM) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    row = np.searchsorted(offsets, at, "right") - 1
    docs, start = np.array([r[0] for r in rows], np.int64)[row], first - offsets[row]
    keys = [raw[p:b + LENGTH] + raw[a:p][::-1] + bytes((b + LENGTH - p, p - a))
            for p, a, b in zip(at.tolist(), first.tolist(), last.tolist())]
    out = []
    by_part = np.argsort(part, kind="stable")
    for mine in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
        if len(mine):
            mine = np.array(sorted(mine.tolist(), key=lambda i: (keys[i], docs[i], start[i])))
            heads, rests = front_code([keys[i] for i in mine])
            out.append((int(part[mine[0]]), heads, len(rests), pa.compress(rests, "zstd", asbytes=True), docs[mine].tobytes(), start[mine].astype(np.int32).tobytes()))
    columns = list(zip(*out)) or [[]] * 6
    kinds = (pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["part", "heads", "size", "rests", "docs", "at"])


class _Strings:
    """Looks up single strings of suffixes that start with the same GRAM bytes.

    Strings that own one anchor lie in such a group.  Its documents are compared
    here, unless the group is too large; then its strings are handed on.
    """

    def __init__(self):
        self.group: list[tuple[bytes, int, int]] = []
        self.gone: list[tuple[int, int, int]] = []
        self.later: list[tuple[bytes, int, int]] = []
        self.large = False

    def add(self, key: bytes, doc: int, starts: list[int], shared: int) -> None:
        right, left = key[-2], key[-1]
        # A string that starts i bytes after the first one reaches LENGTH - left + i bytes past the anchor.
        most = min(right, shared) - (LENGTH - left)
        if most >= 0:
            whole = key[right - 1 + left:right - 1:-1] + key[:right] if left else key[:right]
            for start in starts:
                self.group += [(whole[i:i + LENGTH], doc, start + i) for i in range(most + 1)]
            if self.large or len(self.group) > GROUP:
                self.later += self.group
                self.group, self.large = [], True

    def close(self) -> None:
        if self.group:
            first: dict[bytes, int] = {}
            for text, doc, _ in self.group:
                if first.setdefault(text, doc) > doc:
                    first[text] = doc
            self.gone += [(doc, start, LENGTH) for text, doc, start in self.group if first[text] < doc]
            self.group = []
        self.large = False


def _repeated_strings(table: pa.Table) -> pa.Table:
    """(doc_id, start, size, string) of one range: parts to remove, and single strings still to look up.

    string is null for parts that an earlier document is known to have.
    """
    runs = [decoded(heads, _unpack(n, rests), zip(np.frombuffer(docs, np.int64).tolist(), np.frombuffer(at, np.int32).tolist()))
            for heads, n, rests, docs, at in zip(*(table[c].to_pylist() for c in ("heads", "size", "rests", "docs", "at")))]
    strings, gone = _Strings(), []
    key, doc, starts, before = b"", None, [], 0
    for shared, suffix, (owner, start) in merge_runs(runs):
        if suffix == key:
            if owner > doc:
                gone.append((owner, start, key[-2] + key[-1]))
            else:
                starts.append(start)
            continue
        if key:
            strings.add(key, doc, starts, max(before, shared))
        if shared < GRAM:
            strings.close()
        key, doc, starts, before = suffix, owner, [start], shared
    if key:
        strings.add(key, doc, starts, before)
    strings.close()
    gone += strings.gone
    ends = LENGTH * np.arange(1, len(strings.later) + 1)
    names = span_hashes(np.frombuffer(b"".join(t for t, _, _ in strings.later), np.uint8), ends - LENGTH, ends).view(np.int64)
    rows = np.array(gone + [(d, s, LENGTH) for _, d, s in strings.later], np.int64).reshape(-1, 3)
    return pa.table({"doc_id": pa.array(rows[:, 0]), "start": pa.array(rows[:, 1]), "size": pa.array(rows[:, 2]),
                     "string": pa.array([None] * len(gone) + names.tolist(), pa.int64())})


def repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, spans): for each document, the [start, start + size) parts that an earlier one has, unmerged."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = (_hash_lists(docs, ranges).groupBy("part").applyInArrow(_shared_anchors, "doc_id long, at int")
              .groupBy("doc_id").agg(F.collect_list("at").alias("at")))
    runs = _suffix_runs(_pack(docs.where("doc_id IS NOT NULL")).join(wanted, "doc_id"), ranges)
    found = stored(runs.groupBy("part").applyInArrow(
        _repeated_strings, "doc_id long, start long, size long, string long"), "found")
    single = found.where("string IS NOT NULL")
    first = single.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    gone = found.where("string IS NULL").select("doc_id", "start", "size").unionByName(
        single.join(first, "string").where("doc_id > first").select("doc_id", "start", "size"))
    return gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def remove_repeated_strings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document's bytes without those found earlier.

    A byte goes if a string of LENGTH bytes that covers it also occurs in a
    document with a smaller doc_id; the input decides, not what is left.  Cuts
    may fall inside a character, so ``kept`` is binary.  Null texts are empty.
    Rows with equal doc_id never remove parts of each other; rows without a
    doc_id are kept whole.
    """
    spans = repeated_spans(spark, docs, run_folder(spark, "suffixes"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for size, packed, found in zip(batch["size"].to_pylist(), batch["packed"].to_pylist(), batch["spans"]):
                text = np.frombuffer(_unpack(size, packed), np.uint8)
                keep = np.ones(size + 1, bool)
                if found.is_valid:
                    parts = found.values.flatten()
                    edges = np.zeros(size + 1, np.int64)
                    start = parts[0].to_numpy(zero_copy_only=False)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + parts[1].to_numpy(zero_copy_only=False), -1)
                    keep = np.cumsum(edges) == 0
                runs = int((keep[1:] & ~keep[:-1]).sum())
                out.append((size, size - int(keep[:size].sum()), runs, text[keep[:size]].tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _pack(docs).join(spans, "doc_id", "left").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what is left."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_strings(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
