"""Near-copy groups from SimHash fingerprints, found by covering locality-sensitive hashing.

A fingerprint has 64 bits. With radius r, each bit position gets one of the 2**(r + 1) - 1 non-zero
vectors of r + 1 bits, dealt in turn. Table v keeps the positions whose vector has an odd product with v
and ignores the others. The vectors of any r positions leave some non-zero v orthogonal to all of them, so
two fingerprints that differ in at most r bits agree in everything that table v keeps. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import kept, scratch_tables

BITS = 64
_SUM_STEP = 8192


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps, as unsigned masks."""
    vectors = range(1, 1 << (radius + 1))
    dealt = [vectors[bit % len(vectors)] for bit in range(BITS)]
    return [sum(1 << bit for bit, x in enumerate(dealt) if (x & v).bit_count() % 2) for v in vectors]


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated shingles count each time.
    A text of fewer words than a shingle is one shingle; a null text or one without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = [i + 1 for i in np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()]
    starts, ends = [0, *gaps], [*gaps, len(joined) + 1]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(joined, 42)]
    bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _SUM_STEP):
        part = np.frombuffer(b"".join(hashes[at : at + _SUM_STEP]), np.uint8)
        bits += np.unpackbits(part).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of each row's whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(x.as_py(), shingle) for x in batch.column("text")), np.uint64, len(batch))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fingerprint long")


def fingerprint_links(distinct: DataFrame, radius: int, store: Callable[[DataFrame], DataFrame] = kept) -> DataFrame:
    """Link distinct fingerprints of at most ``radius`` differing bits, for a radius of 1 or 2.

    The result has the components of all such pairs without listing the pairs: two fingerprints differ in
    at most two bits exactly if some value is at most one flipped bit away from both. Each member
    of a bucket with others therefore names itself and its one-bit neighbours outside the table's bits,
    and those who name the same value are linked. At most 65 fingerprints can name one value. With a
    radius of 1, they name what is left when one such bit is cleared. ``store`` keeps what joins start from.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2")
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key"))
                       for i, m in enumerate(masks)])
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << b)) for b in range(BITS) if not m >> b & 1])
                      for m in masks])
    placed = distinct.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.*")
    shared = store(placed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    named = (placed.join(shared, ["table", "key"])
             .select("table", "fingerprint", F.explode(flips[F.col("table")]).alias("flip"))
             .select("table", "fingerprint", *(
                 (F.lit(0).alias("bit"), F.expr("fingerprint ^ flip").alias("value")) if radius == 2 else
                 (F.col("flip").alias("bit"), F.expr("fingerprint & ~flip").alias("value")))))
    groups = named.groupBy("table", "bit", "value").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
    return groups.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b").distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        shingle: words per shingle.
        radius: the most bits in which linked fingerprints differ.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
        the smallest ``doc_id`` of the group. Null and blank texts share fingerprint 0. Rows with a null
        ``doc_id`` belong to a group but never name it; a group of only such rows has a null name.
    """
    with scratch_tables(docs.sparkSession, "near_copies") as store:
        marked = store(fingerprints(docs, shingle))
        distinct = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
        linked = connected_components(fingerprint_links(distinct, radius, store))
        named = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint"))
        roots = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
        # A stored table, so that Spark can split the join at a fingerprint that very many documents have.
        names = store(named.join(roots, "component").select("fingerprint", "component_id"))
        return kept(marked.join(names, "fingerprint").select(
            "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
