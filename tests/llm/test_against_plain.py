"""Operators against their plain versions, on odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import automata, decontaminate, near_copies, passages, quality, suffixes
from ledgerlens.llm.decontaminate import count_benchmark_words, remove_benchmark_words
from ledgerlens.llm.words import span_hashes, split_words, window_hashes
from tests.llm import plain


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r[1:]) for r in rows}


def test_quality_counts(docs, texts):
    got = by_id(quality.judge_quality(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in texts.items():
        expected = plain.statistics(text)
        assert got[i][:5] == expected, i
        assert got[i][5] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (got[i][5] and got[i][6])


def test_quality_rejects_what_stands_out(spark):
    rnd = np.random.default_rng(3)
    clean = [" ".join(f"w{x}" for x in rnd.integers(0, 9000, rnd.integers(60, 900))) for _ in range(600)]
    marked = [x.replace(" ", "$$$ ") for x in clean[:40]]  # deliberately spoiled
    docs = spark.createDataFrame([(i, x, "en", "web") for i, x in enumerate(clean + marked)],
                                 "doc_id long, text string, lang string, source string")
    got = by_id(quality.judge_quality(docs), "kept")
    assert all(got[i][0] for i in range(600))
    assert not any(got[i][0] for i in range(600, 640))


def test_small_groups_lean_on_their_language():
    def estimate(n, centre, spread):
        return {"n": n, "centre": [centre] * 5, "covariance": (np.eye(5) * spread).ravel().tolist()}

    everything = estimate(10_000, 0.0, 1.0)
    centres = [quality.blend([everything, estimate(n, 4.0, 1.0)])[0][0] for n in (1, 149, 150, 151, 10**6)]
    assert centres == sorted(centres) and centres[0] < 0.1 and centres[2] == 2.0 and centres[-1] > 3.9
    centre, covariance = quality.blend([everything, estimate(150, 4.0, 3.0)])
    assert np.allclose(centre, 2) and np.allclose(covariance, 2 * np.eye(5))


def test_spoiled_texts_of_a_small_source_go(spark):
    rnd = np.random.default_rng(4)
    clean = [" ".join(f"w{x}" for x in rnd.integers(0, 9000, rnd.integers(60, 900))) for _ in range(320)]
    marked = [x.replace(" ", "$$$ ") for x in clean[:5]]  # deliberately spoiled
    sources = ["big"] * 300 + [None] * 10 + [""] * 10 + ["bad"] * 5
    docs = spark.createDataFrame([(i, x, None, s) for i, (x, s) in enumerate(zip(clean + marked, sources))],
                                 "doc_id long, text string, lang string, source string")
    got = by_id(quality.judge_quality(docs), "kept")
    assert [got[i][0] for i in range(325)] == [True] * 320 + [False] * 5


def test_near_copy_groups(docs, texts):
    got = by_id(near_copies.near_copy_groups(docs), "fingerprint", "component_id")
    prints = {i: plain.fingerprint(t) for i, t in texts.items()}
    assert {i: f"{x:016x}" for i, x in prints.items()} == {i: x[0] for i, x in got.items()}
    assert plain.components(prints) == {i: x[1] for i, x in got.items()}
    assert len({x[1] for x in got.values()}) < len(texts) - 20


@pytest.mark.parametrize("radius", [1, 2])
def test_fingerprint_links_miss_no_pair(spark, radius):
    rnd = np.random.default_rng(5)
    values = rnd.integers(0, 1 << 63, 60, dtype=np.uint64)
    for _ in range(3):
        flips = np.uint64(1) << rnd.integers(0, 64, len(values), dtype=np.uint64)
        values = np.unique(np.concatenate([values, values ^ flips]))
    table = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fingerprint long")
    linked = near_copies.connected_components(near_copies.fingerprint_links(table, radius))
    got = {r.node: r.component for r in linked.collect()}
    expected = plain.components({int(x): int(x) for x in values.view(np.int64)}, radius)
    # a label is the smallest member either way, except that numbers without a link have no row
    assert {k: v for k, v in expected.items() if k in got} == got
    assert all(expected[k] == k for k in expected if k not in got)


def test_covering_masks_keep_every_close_pair():
    masks = near_copies.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


@pytest.mark.parametrize("remove", [automata.remove_repeated_passages, suffixes.remove_repeated_spans])
def test_repeated_passages(docs, texts, remove):
    cut = remove(docs)
    assert set(docs.columns) | {"n_removed"} == set(cut.columns)
    got = by_id(cut, "n_words", "n_removed", "text")
    for i, (n_words, n_removed, checksum) in plain.repeated_words(texts).items():
        assert got[i][:2] == (n_words, n_removed), i
        left = " ".join(plain.WORD.findall(got[i][2] or ""))
        assert hashlib.sha256(left.encode()).hexdigest() == checksum
        assert n_removed or got[i][2] == texts[i]


def anchor_hash(sentence):
    words = split_words(pa.array([sentence]))
    return int(window_hashes(span_hashes(words.data, words.starts, words.ends), passages.ANCHOR).min())


@pytest.mark.parametrize("compare", [automata.match_earlier, suffixes.match_neighbours])
def test_common_sentence_makes_no_large_group(spark, monkeypatch, compare):
    monkeypatch.setattr(passages, "SEGMENTS_PER_GROUP", 50)
    rnd = np.random.default_rng(8)
    some = lambda count: " ".join(f"w{x}" for x in rnd.integers(0, 10**9, count))
    # windows take the run of words with the smallest hash as their anchor, so this sentence is nearly always it
    sentence = min((some(10) for _ in range(2000)), key=anchor_hash)
    longer = f"{some(30)} {sentence} {some(30)}"
    texts = {i: f"{some(45)} {longer if i % 4 == 0 else sentence} {some(45)}" for i in range(1200)}

    def bounded(segments, window):
        assert len(segments) < 400
        return compare(segments, window)

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    cut = passages.cut_ranges(docs, passages.repeated_ranges(docs, bounded))
    assert by_id(cut, "n_words", "n_removed") == {i: x[:2] for i, x in plain.repeated_words(texts).items()}


def test_repeated_rows_are_no_earlier_document(spark, texts):
    rows = spark.createDataFrame([(5, texts[130])] * 2 + [(None, texts[130]), (None, None)], "doc_id long, text string")
    assert [r.n_removed for r in automata.remove_repeated_passages(rows).collect()] == [0] * 4


def counted(docs, benchmark):
    found = by_id(count_benchmark_words(docs, benchmark), "n_words", "n_hit", "items")
    return {i: (n_words, n_hit, items or []) for i, (n_words, n_hit, items) in found.items()}


def test_benchmark_words(spark, docs, texts):
    words = (texts[130] or "").split()
    items = {1: " ".join(words[100:130]), 2: " ".join(words[125:140]).upper(), 3: "one; TWO", 4: None, 5: "...", 10: texts[20], 11: "same"}
    benchmark = spark.createDataFrame([*items.items(), (None, "x"), (1, items[1])], "item_id long, text string")
    expected = plain.benchmark_hits(texts, items)
    got = counted(docs, benchmark)
    assert got == expected
    cut = remove_benchmark_words(docs, benchmark)
    assert cut.schema == docs.schema
    left = by_id(cut, "text")
    for i, (n_words, n_hit, _) in expected.items():
        assert (left[i][0] == texts[i]) if not n_hit else len(plain.LOWER_WORD.findall(left[i][0].translate(plain.A_TO_Z))) == n_words - n_hit


def test_benchmark_in_several_passes(spark, docs, texts, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.decontaminate.BLOCK", 40)
    items = {1: texts[130][:900], 2: texts[20]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = counted(docs, benchmark)
    assert got == plain.benchmark_hits(texts, items)


def test_shared_prompt_is_sent_once(spark, monkeypatch):
    sent = []
    lookups = decontaminate._lookups
    monkeypatch.setattr(decontaminate, "BLOCK", 200)
    monkeypatch.setattr(decontaminate, "_lookups", lambda rows: sent.append(len(rows)) or lookups(rows))
    prompt = "choose the one best answer to the question that follows"
    items = {i: f"{prompt} q{i}" for i in range(400)}
    texts = {1: f"now {prompt} q7", 2: "nothing of it", 3: f"{prompt} and {prompt}"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = counted(docs, benchmark)
    assert got == plain.benchmark_hits(texts, items)
    assert sum(sent) == 401 and max(sent) < 200


def test_empty_tables(spark, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    for df in (quality.judge_quality(no_docs), near_copies.near_copy_groups(no_docs), automata.remove_repeated_passages(no_docs),
               suffixes.remove_repeated_spans(no_docs), count_benchmark_words(no_docs, none)):
        assert df.count() == 0


def test_smallest_place_in_each_window():
    values = np.random.default_rng(1).integers(0, 9, 200)
    for width in (1, 2, 5, 41, 64):
        expected = [i + int(values[i : i + width].argmin()) for i in range(len(values) - width + 1)]
        assert passages.smallest_at(values, width).tolist() == expected
