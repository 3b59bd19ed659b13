"""Filtering stages on documents without an id, or with the id of another."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline


def test_missing_and_repeated_ids(spark, tmp_path):
    rnd = np.random.default_rng(4)
    good = [" ".join(f"w{x}" for x in rnd.integers(0, 9000, 200)) for _ in range(40)]
    rows = [(i, x) for i, x in enumerate(good[:30])]
    rows += [(None, "too short"), (None, good[30]), (None, good[30]), (None, good[31])]
    rows += [(3, good[3]), (3, good[3]), (4, good[32]), (5, "too short")]
    docs = spark.createDataFrame([(i, x, "en", "web", len(x)) for i, x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:2]:
        path = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
    left = docs.collect()
    assert Counter(r.text for r in left) == Counter(good[:33])
    assert len({r.doc_id for r in left} - {None}) == 33
