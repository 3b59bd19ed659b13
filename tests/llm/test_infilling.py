"""Fill-in-the-middle examples against a plain version and an exact way back."""

from __future__ import annotations

import hashlib

import pytest

from ledgerlens.llm.infilling import make_infilling, restore_texts


def plain_example(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def odd_rows(texts):
    """Made-up texts, with halves of markers at places where a cut may fall."""
    tricky = ["<", ">", "<P", "P>", "<<P", "a<M>b", "<S>", "<P<S<M", ">>>", "é", "日本語のテキスト", "🙂🙃🙂", "a\x00b", "<é>", "P><", "M>x<S"]
    rows = dict(texts)
    rows |= {1000 + i: tricky[i % len(tricky)] * (1 + i % 3) for i in range(400)}
    return [*rows.items(), (1000, "repeated id"), (1001, tricky[1] * 2)]


def test_examples_and_way_back(spark, odd_rows):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in odd_rows], "doc_id long, text string, output string, n int").repartition(3)
    got = sorted(map(tuple, restore_texts(make_infilling(docs)).collect()), key=repr)
    expected = sorted(((i, *plain_example(i, t), t or "") for i, t in odd_rows), key=repr)
    assert got == expected
    assert {x[2] for x in got} == {"plain", "psm", "spm"}


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    got = restore_texts(make_infilling(docs)).collect()
    assert sorted(x["text"] for x in got) == ["", "some text"]
    assert make_infilling(docs.limit(0)).collect() == []


def test_damaged_examples_are_an_error(spark):
    broken = spark.createDataFrame([("psm", "<P>made up<S>")], "form string, output string")
    with pytest.raises(Exception, match="exactly one marker"):
        restore_texts(broken).collect()
