"""Write web pages as WARC archives and read them back by verified record boundaries."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept

#: Starts each record, and ends it.
MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS_PER_FILE = 20_000


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_digests(pages: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [(x.as_py() or "").encode() for x in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), pa.array(map(_payload_digest, payloads), pa.string()),
                                   pa.array(map(len, payloads), pa.int64())], ["page_id", "digest", "size"])

    return pages.select("page_id", "html").mapInArrow(work, "page_id long, digest string, size long")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per page to gzip files in a new folder.

    Args:
        pages: ``page_id``, ``url`` and ``html``; other columns are ignored. A null ``html`` counts as empty.
            ``page_id`` must be distinct; pages without one are left out, since nothing could refer to them.
        path: the folder to make.
        min_revisit_bytes: among pages of equal content and at least this size, the one with the smallest
            ``page_id`` is stored as ``response``. The others become ``revisit`` records without content
            that refer to it.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html").where("page_id is not null")
    digests = kept(_page_digests(pages))
    first = kept(digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("original")))
    targets = digests.join(first, "digest", "left").select(
        "page_id", "digest", F.when(F.col("original") < F.col("page_id"), F.col("original")).alias("original"))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    content = F.when(F.col("original").isNull(), F.concat(F.lit(HTTP_HEAD), F.coalesce("html", F.lit("")))).otherwise(HTTP_HEAD)
    records = pages.join(targets, "page_id").withColumn("content", content).select(F.concat(
        F.lit(MAGIC),
        header("WARC-Type", F.when(F.col("original").isNull(), "response").otherwise("revisit")),
        header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("content").cast("string")),
        F.lit("\r\n"), "content").alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


_FIELDS = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest")


class _Candidate:
    """What looks like a record, while its content is being read."""

    def __init__(self, start: int, head: bytes, length: int):
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
        self.row = [start, start + len(MAGIC) + len(head) + 4 + length + 4, *map(fields.get, _FIELDS)]
        self._missing, self._http = length, b""
        self._in_payload, self._size, self._sha1 = False, 0, hashlib.sha1()

    def feed(self, data: bytes) -> bool:
        """Take the next bytes of the file; say whether the content is complete."""
        data = data[: self._missing]
        self._missing -= len(data)
        if not self._in_payload:
            self._http += data
            head, end, data = self._http.partition(b"\r\n\r\n")
            self._in_payload = bool(end)
        if self._in_payload:
            self._size += len(data)
            self._sha1.update(data)
        return not self._missing

    def result(self) -> tuple:
        return (*self.row, self._size, base64.b32encode(self._sha1.digest()).decode())


def _content_length(head: bytes) -> int | None:
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length" and value.strip().isdigit():
            return int(value)
    return None


def record_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Everything in the archives that looks like a record, magic strings inside payloads included.

    Returns ``file``, the offsets ``start`` and ``successor`` in the unpacked file, the record's headers, and
    size and digest of the payload as read. A task reads a gzip file from start to end, one stretch between
    two magic strings at a time.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, position, pending = None, 0, []
        for batch in batches:
            rows = []
            for name, chunk in zip(batch.column("file").to_pylist(), batch.column("value").cast(pa.binary()).to_pylist()):
                if name != file:  # this chunk is what stands before the first magic string
                    file, position, pending = name, len(chunk), []
                    continue
                complete = [x.feed(MAGIC.encode() + chunk) for x in pending]
                head, end, content = chunk.partition(b"\r\n\r\n")
                length = _content_length(head)
                if end and length is not None:
                    pending.append(_Candidate(position, head, length))
                    complete.append(pending[-1].feed(content))
                rows += [(file, *x.result()) for x, done in zip(pending, complete) if done]
                pending = [x for x, done in zip(pending, complete) if not done]
                position += len(MAGIC) + len(chunk)
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["file", "start", "successor", "type", "record", "refers_to", "url", "stated_digest", "size", "digest"]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string()]
    schema = ", ".join(f"{n} {'long' if t == pa.int64() else 'string'}" for n, t in zip(names, types))
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    return chunks.mapInArrow(work, schema)


def on_chain(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates of a file a chain of successors links to its start.

    Pointer jumping: every round marks what the marked ones point at, then doubles all pointers, so the
    rounds grow with the logarithm of the number of records.
    """
    order = np.argsort(starts)
    place = np.searchsorted(starts[order], successors[order])
    place[(place < len(starts)) & (starts[order][np.minimum(place, len(starts) - 1)] != successors[order])] = len(starts)
    pointers = np.append(place, len(starts))  # the last entry is the end of the file, which points at itself
    marked = np.append(starts[order] == 0, False)
    for _ in range(len(starts).bit_length()):
        marked[pointers[marked]] = True
        pointers = pointers[pointers]
    found = np.zeros(len(starts), bool)
    found[order] = marked[:-1]
    return found


def reachable_records(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that are records: those on the chain from the start of their file. What only
    looks like a record inside a payload is on no such chain.

    A group has the headers of one file's records, which ``RECORDS_PER_FILE`` bounds.
    """
    return candidates.groupBy("file").applyInPandas(
        lambda x: x[on_chain(x["start"].to_numpy(), x["successor"].to_numpy())], candidates.schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages of ``write_archives`` back, one row per record.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of the full payload as read; for
    a revisit, of the record it refers to), ``record_type`` and ``refers_to`` (the ``page_id`` of that record).
    Fails if a payload doesn't have the digest that its record states.
    """
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    records = kept(reachable_records(record_candidates(spark, path)).select(
        number("record").alias("page_id"), "url", F.col("type").alias("record_type"), number("refers_to").alias("refers_to"),
        F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "stated_digest"))
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    whole = records.join(originals, "refers_to", "left").withColumns({
        "payload_bytes": F.coalesce("full_bytes", "payload_bytes"), "payload_digest": F.coalesce("full_digest", "payload_digest")})
    checked = F.when(F.concat(F.lit("sha1:"), "payload_digest") == F.col("stated_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.format_string("record of page %d: the payload is damaged", "page_id")))
    return whole.select("page_id", "url", "payload_bytes", checked.alias("payload_digest"), "record_type", "refers_to")
