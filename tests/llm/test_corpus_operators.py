"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from snapload.llm import (byte_bpe, chunk_dedup, jaccard_join, language_id, line_spread, mixture, preference_format,
                          quality_rules, suffix_dedup, topk_search)
from snapload.llm.spans import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"
rnd = random.Random(7)
VOCABULARY = ["".join(rnd.choices("abcdefgé", k=rnd.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rnd.choices(VOCABULARY, k=n))


def odd_texts() -> list:
    return [None, "", "  \n\t ", "x", "a" * 3000, "ab " * 900, "é ü\x00 b"]


def frame(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)]) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_surface_counts(spark):
    texts = odd_texts() + [prose(60), "a b c d a b c", "x y\nx y\n\nz #*$ <p>", "a a a a"]
    got = {r["doc_id"]: r for r in quality_rules.surface_counts(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i]["n_words"] == len(words) and got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["n_repeat_words"] == len(covered) and got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")


def test_quality_keeps_prose_and_drops_symbol_noise(spark):
    # Few words, so that thirty documents are enough to know their pairs.
    few = lambda end="": " ".join(w + end for w in rnd.choices(VOCABULARY[:12], k=80))
    texts = [few() for _ in range(30)] + [few("%%%") for _ in range(10)] + odd_texts()
    docs = frame(spark, texts).withColumn("score", F.lit("old"))
    got = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(
        docs, docs.where("doc_id < 15").select("doc_id"), buckets=512).collect()}
    assert [i for i, kept in got.items() if kept and i >= 30] == [] and all(got[i] for i in range(30))
    assert quality_rules.quality_verdicts(docs.limit(0), docs.select("doc_id")).count() == 0


def test_boilerplate_lines_leave_all_but_their_first_document(spark):
    texts = [f"{prose(9)}\nshared by many\n{prose(9)}" for _ in range(20)] + ["rare\nshared by many", None, ""]
    rows = line_spread.remove_boilerplate_lines(spark, frame(spark, texts, [f"s{i}" for i in range(10)] + [None])).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(got) == len(texts) and got[0]["text"] == texts[0] and got[21]["text"] is None
    assert got[20]["text"] == "rare" and got[5]["text"] == texts[5].replace("shared by many\n", "")
    assert line_spread.remove_boilerplate_lines(spark, frame(spark, texts).limit(0)).count() == 0


def test_mixture_meets_targets(spark):
    texts = [prose(rnd.randint(1, 40)) for _ in range(600)] + odd_texts()
    docs = frame(spark, texts, ["a", "a", "a", "b", "c", None])
    sized = docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    rows = mixture.with_copies(sized, mixture.source_cuts(spark, sized)).collect()
    assert len(rows) == len(texts)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    # Share the budget by weight, cut at twice the size, and share the rest again.
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight, target, free = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, list(order)
    while free:
        left = 1.5 * sum(n for n, _ in sources.values()) - sum(target.values())
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > 2 * sources[s][0]]
        target |= {s: 2.0 * sources[s][0] for s in full} if full else {s: level * weight[s] for s in free}
        free = [s for s in free if s not in full] if full else []
    for s, (_, t) in sources.items():
        assert math.isclose(t, target[s])
        assert abs(sum(r["size"] * r["copies"] for r in rows if r["source"] == s) - t) <= 900
    assert max(r["copies"] for r in rows) <= 2
    assert mixture.mix_sources(spark, docs).count() == sum(r["copies"] for r in rows)
    assert mixture.mix_sources(spark, docs.limit(0)).count() == 0


def test_format_preferences(spark):
    u, a, b = ("user", "hi"), ("assistant", "yes"), ("assistant", "no")
    pairs = [(1, [u, a], [u, b]), (2, [u, a], [u, a]), (3, None, [u]), (4, [u, a, u, b], [u, a, (None, None)])]
    turns = preference_format.TURNS
    got = {r["pair_id"]: r for r in preference_format.format_preferences(
        spark.createDataFrame(pairs, f"pair_id int, chosen {turns}, rejected {turns}")).collect()}
    assert [got[i]["n_prompt_turns"] for i in (1, 2, 3, 4)] == [1, 2, 0, 2]
    assert got[1]["prompt"] == "<|user|>\nhi\n" and got[2]["chosen"] == got[2]["rejected"] == ""
    for side, said in (("chosen", "yes\n"), ("rejected", "no\n")):
        (start, end), = got[1][f"{side}_mask"]
        assert got[1][side][start:end] == said
    assert len(got[4]["chosen_mask"]) == 1 and got[4]["rejected_mask"] == []


@pytest.mark.parametrize("frequent", [jaccard_join.FREQUENT, 4])
def test_near_duplicates_match_brute_force(spark, frequent):
    base = [prose(n) for n in (3, 12, 60, 60, 200)]
    texts = odd_texts() + base + base
    for text in base * 12:
        words = text.split()
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(VOCABULARY).upper()
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = jaccard_join.near_duplicate_components(spark, frame(spark, texts), 4, 85, frequent).collect()
    assert {tuple(r) for r in got} == {(i, len(s), root[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicate_components(spark, frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("group", [suffix_dedup.GROUP, 3])
def test_repeated_strings_match_brute_force(spark, monkeypatch, group):
    base = [prose(30), "a" * 300, "xyz" * 60, prose(9)]
    texts = odd_texts() + ["".join(t[rnd.randint(0, 40):rnd.randint(50, 220)] for t in rnd.choices(base, k=3)) for _ in range(60)]
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(spark, frame(spark, texts)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(raw) if k not in gone)
        assert got[i]["n_removed"] == len(gone) and got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_merge_of_front_coded_runs():
    keys = sorted(bytes(rnd.choices(b"ab", k=rnd.randint(1, 12))) for _ in range(500))
    runs = []
    for k in range(5):
        heads, rests = suffix_dedup.front_code(keys[k::5])
        runs.append(suffix_dedup.decoded(heads, rests, iter([(0, 0)] * 500)))
    merged = list(suffix_dedup.merge_runs(runs))
    assert [key for _, key, _ in merged] == keys
    assert [s for s, _, _ in merged] == [len(os.path.commonprefix([a, b])) for a, b in zip([b""] + keys, keys)]


def test_bpe_equals_reference_tokenizer():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "é", "1", "!", "　", "\x85", "\x1c", "漢", "<|endoftext|>"]
    texts = odd_texts() + ["".join(rnd.choices(parts, k=rnd.randint(0, 20))) for _ in range(2000)]
    for i, data, offsets in blocks(pa.array(texts), 5000):
        ids, upto = bpe.encode(data, offsets)
        for k in range(len(offsets) - 1):
            own, text = ids[upto[k]:upto[k + 1]], texts[i + k] or ""
            assert own.tolist() == reference.encode_ordinary(text) and bpe.decode(own) == text.encode()


def test_bpe_round_trip_on_spark(spark):
    texts, ranks = odd_texts() + [prose(50)], byte_bpe.read_ranks()
    back = byte_bpe.decode_tokens(byte_bpe.encode_texts(frame(spark, texts), ranks), ranks).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t in enumerate(texts)}


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ter", "un"], "cc": ["eau", "qu", "oi", "ré"]}
    made = lambda lang: " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(60))
    labelled = [(i, made(lang), lang) for i, lang in enumerate(list(sounds) * 10)] + [(90, None, "aa"), (91, "x", None)]
    sample = language_id.training_sample(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = [made(lang) for lang in list(sounds) * 5] + [None, "", "12 !?"]
    got = [r["lang_pred"] for r in language_id.identify_languages(frame(spark, texts), sample).orderBy("doc_id").collect()]
    assert got == list(sounds) * 5 + ["und"] * 3
    assert {r["lang_pred"] for r in language_id.identify_languages(frame(spark, texts), {}).collect()} == {"und"}


def test_top_k_matches_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(300, 12)).round(1)
    x[100:140] = x[0]  # ties
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk_search.top_k(vectors, vectors.where("vec_id % 50 = 0")).where("query_id < 900").collect()
    whole, want = np.floor(256 * x).astype(int), []
    for q in range(0, 300, 50):
        ranked = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == want


def test_repeated_passages_go_from_later_documents(spark):
    passage = prose(120)
    texts = [prose(40) for _ in range(10)] + [f"{prose(n)} {passage} {prose(20)}" for n in (5, 11, 23)] + odd_texts()
    got = {r["doc_id"]: r for r in chunk_dedup.remove_repeated_passages(spark, frame(spark, texts)).collect()}
    assert all(got[i]["text"] == t for i, t in enumerate(texts) if i not in (11, 12))
    for i in (11, 12):
        assert 0.6 * len(passage.encode()) < got[i]["n_removed"] <= len(passage.encode()) + 2


def test_repeats_go_to_their_last_byte_and_short_copies_whole(spark):
    own = random.Random(3)
    made = lambda n: "".join(own.choices("abcdefghijklmnopqrstuvwxyzé ", k=n))
    passages, short = [made(300) for _ in range(20)], ["short copy", "é" * 9, made(70)]
    first = [f"{made(90)}<{p}>{made(90)}" for p in passages] + short
    later = [(made(70) + "[", "]" + made(50)) for _ in passages]
    texts = first + [a + p + b for (a, b), p in zip(later, passages)] + short
    got = {r["doc_id"]: r["text"] for r in chunk_dedup.remove_repeated_passages(spark, frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == first + [a + b for a, b in later] + [""] * 3


def test_line_on_just_enough_sites_is_found(spark):
    # The names are made up so that small approximate counters take these eight sites for five.
    sites = [f"site{i}" for i in range(4680, 4688)]
    texts = [f"own {i}\nshared by eight" for i in range(8)] + [f"own {i}\nshared by seven" for i in range(8, 15)]
    got = {r["doc_id"]: r["text"] for r in line_spread.remove_boilerplate_lines(spark, frame(spark, texts, sites)).collect()}
    assert got == dict(enumerate(texts)) | {i: f"own {i}" for i in range(1, 8)}


def test_row_without_an_id_links_two_documents(spark):
    words = [f"w{i}" for i in range(200)]
    middle = [f"x{i}" if i in (20, 60, 100) else w for i, w in enumerate(words)]
    last = [f"y{i}" if i in (40, 80, 120) else w for i, w in enumerate(middle)]
    rows = [(1, " ".join(words)), (None, " ".join(middle)), (None, " ".join(middle)), (2, " ".join(last))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.near_duplicate_components(spark, docs, 4, 85).where("doc_id IS NOT NULL").collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(1, 1), (2, 1)}


def test_packing_ngrams_holds_no_second_copy(monkeypatch):
    numbers = np.random.default_rng(1)
    monkeypatch.setattr(jaccard_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(jaccard_join, "blocks", lambda column: [(0, None, None)] * 2000)
    # n-grams made up for the test
    monkeypatch.setattr(jaccard_join, "shingle_sets", lambda *_: [np.unique(numbers.integers(0, 1 << 64, 500, np.uint64))])
    tracemalloc.start()
    pack, = jaccard_join._packed(iter([pa.record_batch({"text": ["x"]})]), 4, 6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(r["grams"]) for r in pack.to_pylist() if r["part"] >= 0) == 4 * 1_000_000
    assert peak < 55 * 1_000_000  # bytes per n-gram


def test_ngrams_are_packed_and_counted_in_bounded_memory(monkeypatch):
    numbers = np.random.default_rng(1)
    monkeypatch.setattr(jaccard_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(jaccard_join, "blocks", lambda column: [(0, None, None)] * 1000)
    # n-grams made up for the test
    monkeypatch.setattr(jaccard_join, "shingle_sets", lambda *_: [np.unique(numbers.integers(0, 1 << 64, 5000, np.uint64))])
    tracemalloc.start()
    packs = sum(1 for _ in jaccard_join._packed(iter([pa.record_batch({"text": ["x"]})]), 4, 6))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packs == 5 and peak < 100 * 1_000_000
    assert jaccard_join.COUNTED <= 1 << 21


def test_components_are_looked_up_once_per_set(spark):
    placed = spark.createDataFrame([(s, n, n) for n in (1, 2, 3) for s in range(5)], "sig long, set long, part long")
    parts = spark.createDataFrame([(2, 1)], "node long, component long")
    got = jaccard_join._in_parts(placed, parts)
    assert {tuple(r) for r in got.collect()} == {(s, n, 1 if n == 2 else n) for n in (1, 2, 3) for s in range(5)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join LeftOuter") < plan.index("collect_list")
