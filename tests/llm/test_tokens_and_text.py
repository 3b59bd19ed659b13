"""Token counts and packing against whole-text encoding, language by held-out accuracy, and page text."""

from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm import packing, queries
from ledgerlens.llm.main_text import extract_main_text
from ledgerlens.llm.packing import OpenSequences, pack_documents
from ledgerlens.llm.pieces import tokenizer_file
from ledgerlens.llm.token_counts import count_tokens


def whole_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_token_counts(docs, texts):
    expected = whole_ids("byte_bpe_50k.json", texts)
    got = {r.doc_id: r for r in count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(x) for i, x in expected.items()}
    assert all(r.n_bytes == len((texts[i] or "").encode()) and r.over_limit == (r.n_tokens > 512) for i, r in got.items())


def test_packing_keeps_every_token_once(docs, no_docs, texts):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(docs, vocabulary, 256).collect()
    expected = {i: np.array([*x, 0], "<u4") for i, x in whole_ids("word_bpe_49k.json", texts).items()}
    assert sum(r.length for r in rows) == sum(map(len, expected.values()))
    for r in rows:
        assert r.start == 256 * r.piece
        assert zlib.crc32(expected[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.02 * sum(filled.values()) / 256 + 1
    assert pack_documents(no_docs, vocabulary).count() == 0


def test_marks_and_accents_need_no_full_encoding(monkeypatch):
    characters = [chr(x) for x in [*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x61, 0x7F), 0xC9, 0xDF, 0xE0, 0xFF]]
    words = {i: a + b for i, (a, b) in enumerate((a, b) for a in characters for b in characters if a.isalpha() or not b.isalpha())}
    expected = whole_ids("word_bpe_49k.json", words)
    vocabulary = tokenizer_file("word_bpe_49k.json")
    monkeypatch.setattr(packing, "load_tokenizer", lambda text: SimpleNamespace(model=Tokenizer.from_str(text).model))
    known = packing._word_ids.__wrapped__(vocabulary)
    known.learn(x.encode() for x in words.values())
    assert {i: np.frombuffer(known[x.encode()], "<u4").tolist() for i, x in words.items()} == expected


def test_fullest_sequence_closes_first():
    # The third piece needs a new sequence, so the one with 3 free places closes, not the one with 4.
    sequences = OpenSequences(10, 2, 0)
    assert [sequences.place(n) for n in (6, 7, 8, 3, 2, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8), (3, 0)]


def test_held_out_languages(spark, sf001):
    got = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = got.where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(held_out) > 150
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)


def test_good_documents_are_kept(spark, sf001):
    judged = queries.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("not base_failed")
    rows = judged.collect()
    assert all(r.kept for r in rows if r.quality == 1)
    assert sum(r.kept for r in rows if r.quality == 0) <= 0.1 * sum(r.quality == 0 for r in rows)


def test_main_text(spark):
    say = "Some words of an article, with a <a href='/x'>link</a> &amp; a\n line<br>break. "
    clean = "Some words of an article, with a link & a line break."
    pages = {
        1: f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A title</h1><p>{say}<p>{say}</article>"
           "<footer>&copy; us</footer>",
        2: f"<div class='cookie-notice'>{say}</div><main><p>{say}</p><script>if (a<b) x()</script></main><div id='comments'><p>{say}</p></div>",
        3: None, 4: "", 5: "<br>",
    }
    df = spark.createDataFrame([(i, "u", h) for i, h in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(df).collect()}
    expected = {1: f"A title\n\n{clean}\n\n{clean}", 2: clean, 3: "", 4: "", 5: ""}
    assert got == {i: (t, len(t)) for i, t in expected.items()}


def test_marks_around_the_whole_page_lose_no_article(spark):
    say = "Some words of an article that go on for a while, up to the end of the line."
    page = f"<nav><a href='/'>Home</a></nav><article><h1>A title</h1><p>{say}</p><p>{say}</p></article><div class='sidebar'><p>Read more</p></div>"
    widget = "<div class='elementor-widget elementor-widget-{}'><div class='elementor-widget-container'>{}</div></div>"
    pages = [
        f"<form action='/'>{page}</form>",
        f"<div class='content-sidebar-wrap'>{page}</div>",
        f"<p>A short line about this site and all that it has to offer</p><div class='no-sidebar'>{page}</div>",
        "<main>" + widget.format("heading", "<h1>A title</h1>") + widget.format("text-editor", f"<p>{say}</p><p>{say}</p>")
        + widget.format("share-buttons", "<p>Tell your friends</p>"),
        f"{page}<div class='comments'>{f'<p>{say}</p>' * 9}</div>",
    ]
    df = spark.createDataFrame(list(enumerate(["u"] * 5)), "page_id long, url string").join(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, html string"), "page_id")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    article = f"A title\n\n{say}\n\n{say}"
    assert {i: t.removeprefix("A short line about this site and all that it has to offer\n\n") for i, t in got.items()} == dict.fromkeys(range(5), article)


def test_headers_and_comments_inside_an_article(spark):
    say = "Some words of an article that go on for a while, up to the end of the line."
    page = (f"<div class='site-header'><a href='/'>Home</a></div><article><header class='entry-header'><h1>A title</h1></header><p>{say}</p>"
            f"<h2 class='section-header'>A part</h2><p>It rose by 5<!-- value -->% in a year, which is more than anyone had thought.</p></article>"
            "<div class='footer-menu'><a href='/'>About</a></div>")
    got = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first().text
    assert got == f"A title\n\n{say}\n\nA part\n\nIt rose by 5% in a year, which is more than anyone had thought."


def test_names_of_article_parts(spark):
    say = "Some words of an article that go on for a while, up to the end of the line."
    page = (f"<article><h1>A title</h1><p>{say}</p><p class='share-price'>It closed at 12.</p><div class='related-work'><p>{say}</p></div>"
            "<div class='share-buttons'><p>Tell your friends</p></div><div class='related'><p>Read this too</p></div>"
            f"<p class='ad'>Buy it now</p><p>{say}</p></article>")
    got = extract_main_text(spark.createDataFrame([(1, "u", page)] * 2, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == [f"A title\n\n{say}\n\nIt closed at 12.\n\n{say}\n\n{say}"] * 2


def test_pages_without_rows_and_very_long_ones(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
    say = "Some words of an article that go on for a while, up to the end of the line."
    page = f"<article>{f'<p>{say}</p>' * 30_000}</article><footer>Us</footer>"
    assert extract_main_text(spark.createDataFrame([(1, None, page, "x", "y")], schema)).first().text == "\n\n".join([say] * 30_000)
