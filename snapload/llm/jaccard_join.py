"""Link near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Identical sets of n-grams count once, however many documents have them.  Each
set then publishes signatures, so that two similar sets share at least one:

* n-grams have one global order, by the number of texts that have them.  These
  counts cover all texts: the n-grams are dealt by hash in packed arrays, and
  only those found in several texts come back to their sets.
* A set of size s may lack d n-grams of a similar set, so its first d + 1
  n-grams suffice as signatures, one each.  Those of one text only come first and
  needn't be published, so a text without near duplicates mostly has none.
* A set with too few rare n-grams goes on to frequent ones.  These fall into
  classes, and every pair within a class is a signature.  Each class needs one
  n-gram more before it counts, so the prefix is extended to match.  The number
  of classes depends on the size, so that long sets don't make more pairs per
  n-gram; sets publish for their own size range and the next one, where all
  sets similar to them do too.

While many pairs of a signature are in different components, every set is first
compared with a few others of its largest group.  When that no longer helps, the
remaining pairs between components are compared.  So a group of n close copies costs a few n
comparisons, and no link between different components is lost.  A bound from
parity bitmaps drops most false pairs before the n-grams themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import drop_intermediate, run_folder
from snapload.llm.spans import LOWER, blocks, mix, span_hashes, word_spans
from snapload.operators.graph import edge_components
from snapload.sources.tables import read_table

#: An n-gram in so many texts is frequent.
FREQUENT = 1000
#: N-grams that a task packs at once, and that meet in a task to be counted.
PACKED, COUNTED = 1 << 20, 1 << 21
#: Other sets that each set of a large group is compared with per round.
CENTRES = 16
#: Signatures that a set names beside each of its signatures, so that two sets meet under the first common one.
NAMED = 8
#: N-grams of a set per class of frequent n-grams.
CLASS_SIZE = 8
#: Bits of the parity bitmaps: those of all sets, and those that long sets have besides.
SHORT_BITS, LONG_BITS = 512, 8192


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams of lower-cased words.

    A text with fewer words has its whole sequence as its only n-gram; one
    without words has none.
    """
    starts, ends = word_spans(data, offsets)
    words = span_hashes(LOWER[data], starts, ends)
    upto = np.searchsorted(starts, offsets)
    last = np.repeat(upto[1:], np.diff(upto))  # end of each word's text
    at = np.arange(len(words))
    grams = words.copy()
    for k in range(1, width):
        inside = at + k < last
        grams[inside] = mix(grams[inside] * np.uint64(0x9FB21C651E98DF25) + words[(at + k)[inside]])
    return [np.unique(grams[a:max(a + 1, b - width + 1)]) if b > a else grams[:0] for a, b in zip(upto[:-1], upto[1:])]


def signatures(grams: np.ndarray, texts: np.ndarray, missing: int, size: int, percent: int, frequent: int) -> np.ndarray:
    """Hashes of which two different sets with at least ``percent`` % similarity share one or more.

    ``grams`` are the set's n-grams that other texts have too, in global order,
    ``texts`` their counts, and ``missing`` is how many of them are still needed.
    Those in ``frequent`` texts or more count in pairs.
    """
    common = texts >= frequent
    rare = grams[~common][:missing]
    if len(rare) == missing:
        return rare
    hot, out = grams[common], [rare]
    band = int(np.log(size) / np.log(100 / percent))
    for b in (band, band + 1):
        classes = max(1, int((100 / percent) ** (b - 1)) // CLASS_SIZE)
        kind = (mix(hot) % np.uint64(classes)).astype(np.int64)
        first = np.zeros(len(hot), bool)
        first[np.unique(kind, return_index=True)[1]] = True
        prefix = int(np.searchsorted(np.cumsum(~first), missing - len(rare))) + 1
        order = np.argsort(kind[:prefix], kind="stable")
        tokens, kinds = hot[:prefix][order], kind[:prefix][order]
        for gap in range(1, prefix):
            same = kinds[gap:] == kinds[:-gap]
            if not same.any():
                break
            out.append(mix(tokens[:-gap][same] * np.uint64(3) + mix(tokens[gap:][same] + np.uint64(b))))
    return np.concatenate(out)


def _packed(batches: Iterator[pa.RecordBatch], width: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of many sets, dealt into 2 ** ``bits`` parts by hash.

    A row has the further 32 bits of the hashes, and the places of their sets in
    the pack.  One row more per pack, in a part of its own, has the sets' names and sizes.
    """
    def pack(sets: list[np.ndarray], number: int) -> pa.RecordBatch:
        sizes, names = np.array([len(s) for s in sets], np.int32), np.array([_digest(s)[0] for s in sets], np.int64)
        grams = np.concatenate(sets)
        sets.clear()  # a pack is large, so nothing of it is held twice
        part = (grams >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int32)
        order = np.argsort(part, kind="stable")
        part = part[order]
        grams >>= np.uint64(32 - bits)
        rest = grams.astype(np.uint32)
        del grams
        rest = rest[order]
        owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order]
        del order
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        held, cuts = part[start], [*start.tolist(), len(part)]
        rows = [(p, number, rest[a:b].tobytes(), owner[a:b].tobytes()) for p, a, b in zip(held.tolist(), cuts[:-1], cuts[1:])]
        rows.append((-1 - number % (1 << bits), number, sizes.tobytes(), names.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                          ["part", "pack", "grams", "owners"])

    number, sets, held = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for _, data, offsets in blocks(batch.column(0)):
            for s in shingle_sets(data, offsets, width):
                if len(s):
                    sets.append(s)
                    held += len(s)
                if held >= PACKED or len(sets) == 1 << 16:
                    yield pack(sets, number)
                    number, sets, held = number + 1, [], 0
    if sets:
        yield pack(sets, number)


def _shared_grams(part: pa.Table) -> pa.Table:
    """Those n-grams of a part that several sets have, back in the packs they came from."""
    number, packs = part["part"][0].as_py(), part["pack"].to_pylist()
    grams, owners = part["grams"].to_pylist(), part["owners"].to_pylist()
    if number < 0:
        return pa.table({"pack": pa.array(packs, pa.int64()), "grams": pa.array(grams, pa.binary()),
                         "texts": pa.nulls(len(packs), pa.binary()), "owners": pa.array(owners, pa.binary())})
    rest = np.frombuffer(b"".join(grams), np.uint32)
    owner = np.frombuffer(b"".join(owners), np.uint16)
    row = np.repeat(np.arange(len(packs), dtype=np.int32), [len(o) // 2 for o in owners])
    order = np.argsort(rest, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], rest[order][1:] != rest[order][:-1]]))
    texts = np.empty(len(rest), np.int32)
    runs = np.diff([*new, len(rest)])
    texts[order] = np.repeat(runs, runs)
    at = np.flatnonzero(texts > 1)
    cuts = np.searchsorted(row[at], np.arange(len(packs) + 1))
    whole = (np.uint64(number) << np.uint64(32)) | rest[at].astype(np.uint64)
    rows = [(packs[i], whole[a:b].tobytes(), texts[at[a:b]].tobytes(), owner[at[a:b]].tobytes())
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("pack", "grams", "texts", "owners"), columns, (pa.int64(), *[pa.binary()] * 3))})


def _published(percent: int, frequent: int):
    def run(pack: pa.Table) -> pa.Table:
        """(sig, set) of the sets of one pack."""
        rows = pack.to_pylist()
        names = next(r for r in rows if r["texts"] is None)
        size, name = np.frombuffer(names["grams"], np.int32).astype(np.int64), np.frombuffer(names["owners"], np.int64)
        grams, texts, owner = (np.frombuffer(b"".join(r[c] for r in rows if r["texts"] is not None), t)
                               for c, t in (("grams", np.uint64), ("texts", np.int32), ("owners", np.uint16)))
        order = np.lexsort((grams, texts, owner))
        grams, texts = grams[order], texts[order]
        upto = np.searchsorted(owner[order], np.arange(len(size) + 1))
        # Of the first n-grams that a similar set must share one of, those of this set alone come first.
        missing = size + (-percent * size // 100) + 1 - (size - np.diff(upto))
        found = [(name[i], signatures(grams[upto[i]:upto[i + 1]], texts[upto[i]:upto[i + 1]], int(missing[i]), int(size[i]), percent, frequent))
                 for i in np.flatnonzero(missing > 0)]
        sigs = np.concatenate([np.zeros(0, np.uint64), *(s for _, s in found)]).view(np.int64)
        return pa.table({"sig": sigs, "set": np.repeat(np.array([n for n, _ in found], np.int64), [len(s) for _, s in found])})
    return run


def _bitmap(grams: np.ndarray, size: int) -> np.ndarray:
    """Parity of the number of n-grams per bit: two bitmaps differ in no more bits than the sets in n-grams."""
    bits = np.bincount((mix(grams) % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _batches(docs: DataFrame, width: int, schema: str, rows) -> DataFrame:
    """Run ``rows(doc_ids, sets)`` on the n-gram sets of blocks of texts."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, data, offsets in blocks(batch.column(1)):
                sets += shingle_sets(data, offsets, width)
            if sets:
                yield pa.RecordBatch.from_arrays(rows(batch.column(0), sets), names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def _digest(grams: np.ndarray) -> tuple[int, int]:
    a = int(mix(grams).sum(dtype=np.uint64)) + len(grams)
    return a & (1 << 63) - 1, int(mix(grams + np.uint64(7)).sum(dtype=np.uint64)) & (1 << 63) - 1


def _describe(ids: pa.Array, sets: list[np.ndarray]) -> list[pa.Array]:
    """Size, digests and bitmaps of each set."""
    none = np.zeros(0, np.int64)
    digests = np.array([_digest(s) for s in sets], np.int64).reshape(-1, 2)
    return [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
            _lists([_bitmap(s, SHORT_BITS) for s in sets]),
            _lists([_bitmap(s, LONG_BITS) if len(s) > 2 * SHORT_BITS else none for s in sets])]


def _enough(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def _in_parts(placed: DataFrame, parts: DataFrame) -> DataFrame:
    """(sig, set, part) with the sets' components in ``parts``, each looked up once, not under every signature."""
    sets = placed.groupBy("set").agg(F.collect_list("sig").alias("sigs"))
    return sets.join(parts, sets["set"] == parts["node"], "left").select(
        F.explode("sigs").alias("sig"), "set", F.coalesce("component", "set").alias("part"))


def near_duplicate_components(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80,
                              frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Documents link if their sets' intersection is at least ``percent`` % of the
    union.  component_id is the smallest doc_id reachable by links.  Null texts
    and texts without words have no n-grams and link with nothing.  Rows without
    a doc_id can link others but have no component of their own to name.
    Repeated rows of a doc_id are returned as they come.
    """
    folder = run_folder(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(_batches(docs, width, "doc_id long, n long, set long, check long, bits array<long>, more_bits array<long>",
                                _describe), "described")
    total = described.agg(F.sum("n")).first()[0] or 0
    bits = max(5, (total // COUNTED).bit_length())
    published = stored(
        docs.select("text").mapInArrow(lambda batches: _packed(batches, width, bits), "part long, pack long, grams binary, owners binary")
        .groupBy("part").applyInArrow(_shared_grams, "pack long, grams binary, texts binary, owners binary")
        .groupBy("pack").applyInArrow(_published(percent, frequent), "sig long, set long"), "published")
    shared = published.groupBy("sig").agg(F.min("set").alias("lo"), F.max("set").alias("hi")).where("lo < hi").select("sig")
    placed = stored(published.join(shared, "sig").distinct().withColumn("part", F.col("set")), "members")
    drop_intermediate(spark, folder, "published")
    sets = stored(described.where("n > 0").groupBy("set", "check", "n")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"), F.first("more_bits").alias("more_bits")), "sets")

    def possible(differ: Column) -> Column:
        """Whether sets that differ in so many n-grams at least can be similar: at the threshold, the
        intersection is percent / (100 + percent) of both sizes together."""
        both = F.col("n_a") + F.col("n_b")
        return (100 + percent) * (both - differ) >= 2 * percent * both

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The (a, b) pairs of set names that are similar, after the bounds and then exactly."""
        def side(s: str) -> DataFrame:
            return sets.select(F.col("set").alias(s), F.col("n").alias(f"n_{s}"), F.col("doc_id").alias(f"doc_{s}"), F.col("bits").alias(f"bits_{s}"))

        def more(s: str) -> DataFrame:
            return sets.where(F.size("more_bits") > 0).select(F.col("set").alias(s), F.col("more_bits").alias(f"bits_{s}"))

        differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
        near = stored(
            pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & possible(differ))
            .select("a", "b", "doc_a", "doc_b", "n_a", "n_b"), f"{name}-near")
        close = stored(
            near.join(more("a"), "a", "left").join(more("b"), "b", "left")
            .where(possible(F.coalesce(differ, F.lit(0)))).select("a", "b", "doc_a", "doc_b", "n_a", "n_b"), f"{name}-close")
        needed = stored(close.select(F.explode(F.array(*[F.struct(F.col(x).alias("set"), F.col(f"doc_{x}").alias("doc_id")) for x in "ab"])).alias("s"))
                        .select("s.*").distinct(), f"{name}-needed")

        def grams_of(texts: DataFrame) -> DataFrame:
            return _batches(texts, width, "set long, grams array<long>",
                            lambda _, s: [pa.array([_digest(x)[0] for x in s], pa.int64()), _lists(s)])

        texts = docs.select("doc_id", "text")
        unnamed = (grams_of(texts.where("doc_id IS NULL")).join(needed.where("doc_id IS NULL").select("set"), "set", "left_semi")
                   .dropDuplicates(["set"]))
        grams = stored(grams_of(texts.join(needed, "doc_id", "left_semi")).unionByName(unnamed), f"{name}-grams")
        a, b = (grams.select(F.col("set").alias(s), F.col("grams").alias(f"grams_{s}")) for s in "ab")
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        found = stored(close.join(a, "a").join(b, "b").where(_enough(common, F.col("n_a"), F.col("n_b"), percent))
                       .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), f"{name}-links")
        drop_intermediate(spark, folder, *(f"{name}-{step}" for step in ("near", "close", "needed", "grams")))
        return found

    links = stored(placed.select(F.col("set").alias("src"), F.col("set").alias("dst")).limit(0), "none")
    before = float("inf")
    for i in count():
        # Pairs between components, from the sizes of the groups and of their parts.
        sizes = placed.groupBy("sig", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("sig").agg(
            F.sum("n").alias("size"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"))
        left = sizes.agg(F.sum("open")).first()[0] or 0
        if left <= placed.count() or left > before / 2:
            break
        before = left
        # Each set goes by its largest group, so that it meets the same few others once, not under every signature.
        largest = placed.join(sizes.select("sig", "size"), "sig").groupBy("set", "part").agg(F.max_by("sig", F.struct("size", "sig")).alias("sig"))
        order = F.xxhash64("set", F.lit(i))
        centre = largest.groupBy("sig", F.pmod(order, F.lit(CENTRES)).alias("k")).agg(
            F.min_by("set", order).alias("a"), F.min_by("part", order).alias("part_a"))
        new = linked(largest.join(centre, "sig").where("part != part_a").select("a", F.col("set").alias("b")).distinct(), f"star{i}")
        links = links.unionByName(new)
        parts = stored(edge_components(spark, links), f"parts{i}")
        placed = _in_parts(placed, parts)
        open_ = placed.groupBy("sig").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("sig")
        placed = stored(placed.join(open_, "sig"), f"open{i}")
        drop_intermediate(spark, folder, f"open{i - 1}" if i else "members", f"parts{i}")
    # Sets of one group share many signatures.  Where both name a smaller common one, they meet there.
    # The bitmaps are compared right there, so that pairs too far apart never leave the join.
    named = placed.groupBy("set").agg(F.slice(F.sort_array(F.collect_set("sig")), 1, NAMED).alias("named"))
    placed = placed.join(named, "set").join(sets.groupBy("set").agg(F.first("n").alias("n"), F.first("bits").alias("bits")), "set")
    one, two = (placed.select("sig", *[F.col(c).alias(f"{c}_{x}") for c in ("set", "part", "named", "n", "bits")]) for x in "ab")
    met = F.exists("named_a", lambda t: (t < F.col("sig")) & F.array_contains("named_b", t))
    differ = sum((F.bit_count(F.get("bits_a", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(SHORT_BITS // 64)), F.lit(0))
    across = (one.join(two, "sig").where((F.col("part_a") < F.col("part_b")) & ~met & possible(differ))
              .select(F.col("set_a").alias("a"), F.col("set_b").alias("b")).distinct())
    links = links.unionByName(linked(across, "rest"))

    found = stored(edge_components(spark, links), "components")
    place = (sets.join(found, sets["set"] == found["node"], "left")
             .select("set", "check", "n", "doc_id", F.coalesce("component", "set").alias("component")))
    named = place.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    place = place.join(named, "component").select("set", "check", "n", "component_id")
    return (described.select("doc_id", "n", "set", "check").join(place, ["set", "check", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word n-grams at 85 %."""
    return near_duplicate_components(spark, read_table(spark, tables, "documents").select("doc_id", "text"), 4, 85)
