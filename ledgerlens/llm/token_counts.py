"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import BEFORE_SPACE, KnownPieces, load_tokenizer
from ledgerlens.llm.words import runs


@functools.lru_cache(maxsize=2)
def _piece_lengths(vocabulary: str, prefix: str) -> KnownPieces:
    """Token counts of pieces that stand after ``prefix``; a worker keeps them from task to task."""
    tokenizer = load_tokenizer(vocabulary)
    return KnownPieces(lambda pieces: map(len, tokenizer.encode_batch_fast(
        [prefix + x for x in pieces], add_special_tokens=False)))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Count the tokens that a byte-level BPE tokenizer makes of each document.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        vocabulary: the text of a ``tokenizers`` JSON file of the byte-level kind.
        limit: the most tokens that a document may have without being over the limit.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` without added tokens, and
        ``over_limit``. A null text counts as empty.

    Texts are encoded in batches of about equal bytes. Long ones are cut where no token can span the
    cut, and the parts' lengths are summed, so memory doesn't grow with the longest text's tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _piece_lengths(shared.value, "")
        later = _piece_lengths(shared.value, " ")
        for batch in batches:
            for run in runs(batch, "text"):
                texts = pc.fill_null(run.column("text"), "")
                parts = [BEFORE_SPACE.split(x) for x in texts.to_pylist()]
                first.learn(x[0] for x in parts)
                later.learn(chain.from_iterable(x[1:] for x in parts))
                counts = [first[x[0]] + sum(map(later.__getitem__, x[1:])) for x in parts]
                yield pa.record_batch(
                    [run.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
