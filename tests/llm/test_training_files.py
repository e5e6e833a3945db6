"""Resampling, vector codes and token files against brute force; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapload.llm import byte_bpe, importance_resampling, token_files, vector_codes
from snapload.llm.spans import BLOCK, blocks, utf8

rnd = random.Random(11)
DOCS = "doc_id long, text string, score string"


def texts() -> list:
    words = ["Ab", "c1", "dé", "x", "漢字", "it's", "--", "\n", "\x00", "q" * 40]
    return [None, "", "?!", "one", "a" * 3000] + ["".join(w + rnd.choice([" ", "", "  "]) for w in rnd.choices(words, k=rnd.randint(1, 90)))
                                                   for _ in range(150)]


def features(text: str | None) -> tuple[list, int]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [crc32(f.encode()) % 500 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def test_resampling_matches_brute_force(spark):
    rows = texts()
    rows += rows[50:60]
    target = [rows[20], rows[30], None]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(rows)] + [(None, rows[40], "old")], DOCS).repartition(4)
    got = importance_resampling.resample(spark, docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, 500).collect()

    found = [features(t) for t in rows + [rows[40]]]
    s, t = np.zeros(500, int), np.zeros(500, int)
    for counts, lists in ((s, [f for f, _ in found]), (t, [features(x)[0] for x in target])):
        for f in lists:
            np.add.at(counts, f, 1)
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 500) / ((a + 1) * (t.sum() + 500)))) for a, b in zip(s.tolist(), t.tolist())]
    want, fit = {}, []
    for i, (f, n_words) in enumerate(found[:-1]):
        weight = sum(gain[x] for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = [len(f), weight, score, None]
        if n_words >= 20:
            fit.append((-score, i))
    for rank, (_, i) in enumerate(sorted(fit)[:30 * len(fit) // 100]):
        want[i][3] = rank + 1
    assert {r[0]: list(r[1:]) for r in got if r[0] is not None} == want
    assert [r["rank"] for r in got if r["doc_id"] is None] == [None] and len(got) == len(rows) + 1
    assert importance_resampling.resample(spark, docs.limit(0), docs.limit(0)).count() == 0


def test_long_text_has_the_features_of_its_parts():
    text = ("ab cd " * BLOCK)[:3 * BLOCK + 1]
    _, data, offsets = next(blocks(pa.array([text, "ab"])))
    counts = importance_resampling.Features(data, offsets, 1 << 16).counts(1 << 16)
    words = text.split()
    for feature, n in (("ab", words.count("ab")), ("cd", words.count("cd")), ("ab cd", words.count("cd")), ("cd ab", words.count("ab") - 1)):
        assert counts[crc32(feature.encode()) % (1 << 16)] == n


def brute_codes(x: np.ndarray, parts: int, entries: int, rounds: int):
    codes, error, books = [], np.zeros(len(x), np.int64), []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            away = ((part[:, None] - book) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            for e in range(len(book)):
                if not last and (code == e).any():
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        error += away.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], error, np.array(books)


@pytest.mark.parametrize("n", [5, 900])
def test_vector_codes_match_brute_force(spark, monkeypatch, n):
    own = np.random.default_rng(n)
    x = own.normal(size=(n, 16)).round(2) + 3 * own.integers(0, 3, (n, 1))
    x[n // 2:n // 2 + n // 3] = x[1]  # a third of all rows are copies of one
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(x)]
    odd = [(-4, None, 1), (-3, [None] * 16, 1), (-2, [math.nan] * 16, 2), (-1, [math.inf] * 16, 2)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r["vec_id"]: r for r in vector_codes.compress_vectors(spark, vectors).collect()}
    codes, error, books = brute_codes(np.floor(4096 * x).astype(np.int64), 8, 16, 6)
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == dict(enumerate(zip(codes, error)))
    assert got[0]["codebooks_sha256"] == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_vectors_of_odd_lengths_and_none(spark):
    rows = [(3, [1e300, 1.0], "a"), (None, [0.5], None), (3, [], "a")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = vector_codes.compress_vectors(spark, vectors, entries=3).collect()
    assert len(got) == 3 and {r["error"] for r in got} == {0}
    assert vector_codes.compress_vectors(spark, vectors.limit(0)).count() == 0


def test_whole_subtrees_are_assigned_at_once():
    own = np.random.default_rng(3)
    centres = own.integers(-100_000, 100_000, (4, 8))
    tree = vector_codes.CoverTree(centres[own.integers(0, 4, 4000)] + own.integers(-50, 50, (4000, 8)))
    nodes, _, single, _ = tree.assign(centres)
    assert len(nodes) < 20 and len(single) == 0


def test_elias_fano_selects_any_run():
    for values in ([0], [5] * 700, sorted(rnd.choices(range(10**6), k=3000)), [0, 2**63, 2**64 - 1], list(range(1000))):
        coded = token_files.EliasFano.encode(np.array(values, np.uint64))
        coded = token_files.EliasFano.load(*coded.dump())
        for _ in range(50):
            a = rnd.randint(0, len(values) - 1)
            b = rnd.randint(a, len(values))
            assert coded.values(a, b).tolist() == values[a:b]


def test_token_files_give_every_document_back(spark, tmp_path):
    rows = texts()
    names = rnd.sample(range(-10**9, 10**9), len(rows))
    docs = spark.createDataFrame([*zip(names, rows, rows), (None, "no id", None), (names[9], rows[9], None)], DOCS).repartition(3)
    vocabulary = token_files.read_vocabulary()
    token_files.write_token_files(spark, docs, str(tmp_path / "files"), vocabulary)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    plain, at = Tokenizer.from_str(vocabulary), 0
    plain.encode_special_tokens = True
    want = [(None, "no id"), *sorted([*zip(names, rows), (names[9], rows[9])], key=lambda r: r[0])]
    for r, (name, text) in zip(got, want, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(r) == (name, at, ids)
        at += len(ids)
    sums = token_files.token_checksums(spark, str(tmp_path / "files")).collect()
    assert {(r["start"], r["ids_crc32"]) for r in sums} == {(r["start"], crc32(np.array(r["tokens"], "<u4"))) for r in got}
    token_files.write_token_files(spark, docs.limit(0), str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("remembered", [1_000_000, 50])
def test_known_ids_take_little_memory(monkeypatch, remembered):
    # Made-up pre-tokens, most of them different, so that nearly all are merged and remembered.
    some = [" ".join(f"w{rnd.randint(0, 10**6)}xq" for _ in range(200)) for _ in range(20)]
    data, offsets = utf8(pa.array(some))
    plain = Tokenizer.from_str(token_files.read_vocabulary())
    want = [i for text in some for i in plain.encode(text, add_special_tokens=False).ids]
    for module, encoder, known in ((token_files, token_files.Encoder(token_files.read_vocabulary()), "known"),
                                   (byte_bpe, byte_bpe.ByteBpe(byte_bpe.read_ranks()), "merged")):
        monkeypatch.setattr(module, "REMEMBERED", remembered)
        for _ in range(2):
            assert encoder.encode(data, offsets)[0].tolist() == want
        held = getattr(encoder, known)
        assert sum(x.nbytes for x in vars(held).values()) < 60 * len(held.keys)
