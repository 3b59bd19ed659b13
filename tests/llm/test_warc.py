"""Archives: an exact round trip, with pages that contain records themselves."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

from ledgerlens.llm.warc import on_chain, read_archives, write_archives
from tests.helpers import scratch

#: Made up to look like archive records inside a page.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark):
    texts = [None, "", "<p>a</p>", "<p>a</p>", FAKE, f"x{FAKE}{FAKE}y\r\n\r\n", "WARC/1.1\r\n", "\r\n\r\n", "é\x00\n\n" * 9000, "tiny", "tiny"]
    rows = [(i, None if i == 3 else f"http://x/{i} \r\nWARC-Type: z", t) for i, t in enumerate(texts)] + [(None, "u", "lost")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS content").repartition(2)
    for least in (0, 5):
        path = f"{scratch()}/archive"
        write_archives(pages, path, min_revisit_bytes=least)
        got = {r.page_id: r for r in read_archives(spark, path).collect()}
        assert sorted(got) == list(range(len(texts)))
        for i, text in enumerate(texts):
            size = len((text or "").encode())
            first = next(k for k, t in enumerate(texts) if (t or "") == (text or "")) if size >= least else i
            assert (got[i].payload_bytes, got[i].payload_digest) == (size, digest(text))
            assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_no_pages(spark):
    path = f"{scratch()}/archive"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_chain_skips_what_it_does_not_reach():
    starts, successors = np.array([30, 0, 7, 10, 20, 12]), np.array([44, 10, 20, 20, 30, 13])
    assert on_chain(starts, successors).tolist() == [True, True, False, True, True, False]
    assert on_chain(np.array([5]), np.array([9])).tolist() == [False]
