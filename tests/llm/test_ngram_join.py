"""Groups by shared word n-grams against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlens.llm.ngram_join import similar_groups
from ledgerlens.llm.signature_trees import links


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def groups(sets, percent=85):
    """The smallest reachable id of each, over all pairs."""
    low = {i: i for i in sets}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(low)
        for a, b in near:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


@pytest.fixture(scope="module")
def near_texts(texts):
    """Made-up texts: chains in which each differs a little from the one before, and many that share a passage or single lines."""
    rnd = random.Random(17)
    rows = dict(texts)
    shared = " ".join(f"s{i}" for i in range(60))
    for chain in range(8):
        words = [f"c{chain}x{rnd.randrange(10**6)}" for _ in range(rnd.choice([5, 30, 90, 200]))]
        for _ in range(45):
            at = rnd.randrange(len(words))
            words[at : at + rnd.choice([0, 1])] = [f"n{rnd.randrange(10**6)}"]
            rows[len(rows) + 1000] = " ".join(words)
    for i in range(60):
        rows[len(rows) + 1000] = shared + " " + " ".join(f"o{rnd.randrange(10**6)}" for _ in range(i // 2))
    return rows


@pytest.mark.parametrize("block", [1 << 22, 12_000])
def test_same_groups_as_all_pairs(spark, near_texts, block):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in near_texts.items()], "doc_id long, text string, part string, n_shingles int").repartition(6)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, block=block).collect()}
    sets = {i: shingles(t) for i, t in near_texts.items()}
    low = groups(sets)
    assert got == {i: (len(sets[i]), low[i]) for i in sets}
    assert len(set(low.values())) < len(low) - 150


def test_signature_trees_find_all_groups():
    rnd = np.random.default_rng(9)
    for size in (1, 3, 40, 400):
        sets = [set(rnd.integers(0, 1 << 63, size).tolist())]
        for _ in range(300):
            near = sets[rnd.integers(len(sets))] if rnd.random() < 0.7 else set(rnd.integers(0, 1 << 63, size).tolist())
            sets.append(near - set(list(near)[: rnd.integers(0, 3 + size // 15)]) | {int(rnd.integers(1 << 63))})
        starts = np.append(0, np.cumsum([len(x) for x in sets]))
        found = links(np.array([t for x in sets for t in x], np.uint64), starts, np.arange(len(sets)), np.full(len(sets), 3), 85)
        low = groups(dict(enumerate(sets)))
        parent = {i: i for i in low}
        for a, b in found.tolist():
            old, new = sorted((parent[a], parent[b]), reverse=True)
            parent = {i: new if p == old else p for i, p in parent.items()}
        assert parent == low and len(found) == len(low) - len(set(low.values()))


def test_odd_rows(spark):
    rows = [(None, "a b c d e"), (5, "A b c d e"), (5, "other words here now"), (3, "a  b\nc d e"), (None, None), (7, None), (8, " "), (8, " "), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_groups(docs).collect()), key=repr)
    assert got == sorted([(None, 2, 3), (5, 2, 3), (5, 1, 5), (3, 2, 3), (None, 0, None), (7, 0, 7), (8, 0, 8), (8, 0, 8), (None, 1, None)], key=repr)
    assert similar_groups(docs.limit(0)).collect() == []
