"""Pack documents into training sequences of a fixed length, by bounded-space best fit."""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import KnownPieces, load_tokenizer
from ledgerlens.llm.storage import kept, scratch_tables
from ledgerlens.llm.words import runs

#: Ends each document.
SEPARATOR = np.uint32(0).tobytes()
#: Pieces that one task packs, about; and the sequences that it may have open at a time.
PIECES_PER_TASK = 20_000
MAX_OPEN = 16_384

#: Letters, then marks, of a word that the tokenizer cuts just there. An apostrophe may be cut otherwise.
_PLAIN_WORD = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [x for x in range(256) if x not in shown]
    return {x: chr(x) for x in shown} | {x: chr(256 + i) for i, x in enumerate(hidden)}


@functools.lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> KnownPieces:
    """The ids of words as little-endian bytes. A worker keeps them from task to task."""
    tokenizer = load_tokenizer(vocabulary)
    merge, byte_letters = tokenizer.model.tokenize, _byte_letters()

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            text = word.decode()
            plain = _PLAIN_WORD(text)
            if plain:  # nothing to normalise but case: the vocabulary's merges are all there is
                letters, marks = plain.groups()
                if not letters.isascii():
                    letters = letters.lower().encode().decode("latin-1").translate(byte_letters)
                ids = [x.id for part in (letters, marks) if part for x in merge(part)]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            yield struct.pack(f"<{len(ids)}I", *ids)

    return KnownPieces(encode)


def token_pieces(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Tokenize whole documents and cut those that don't fit into one sequence.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids_crc32`` of its ids as unsigned little-endian 32-bit numbers.

    The tokenizer must lower-case its input and never join characters across white space, so that a
    document's ids are those of its words in turn.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(shared.value)
        for batch in batches:
            for run in runs(batch, "text"):
                texts = [(x or "").encode().lower().split() for x in run.column("text").to_pylist()]
                known.learn(chain.from_iterable(texts))
                rows = []
                for doc_id, words in zip(run.column("doc_id").to_pylist(), texts):
                    ids = b"".join([*map(known.__getitem__, words), SEPARATOR])
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at : at + 4 * length]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """A bounded number of sequences with room left, found by their free space.

    Bit f of a bitset is set while a sequence with f free places is open. The best fit for a piece is the
    lowest set bit at or above its length. When too many are open, the fullest closes.
    """

    def __init__(self, length: int, most: int, first_id: int):
        self._length, self._most, self._next = length, most, first_id
        self._free, self._open = 0, 0
        self._by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Add a piece; return its sequence and its place there."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self._length, self._next
            self._next += 1
        if free > size:
            if self._open == self._most:
                self._take((self._free & -self._free).bit_length() - 1)
            self._by_free[free - size].append(sequence)
            self._free |= 1 << (free - size)
            self._open += 1
        return sequence, self._length - free

    def _take(self, free: int) -> int:
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free ^= 1 << free
        self._open -= 1
        return sequence


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Pack all documents into few sequences of at most ``length`` tokens.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty and still
            gives its separator.
        vocabulary: the text of a ``tokenizers`` JSON file (see ``token_pieces``).
        length: the tokens of a sequence.

    Returns:
        The pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.
        The pieces of a sequence leave no gap.

    Each task packs its own pieces, long ones first, and keeps ``MAX_OPEN`` sequences open at most.
    """
    with scratch_tables(docs.sparkSession, "packing") as store:
        pieces = store(token_pieces(docs, vocabulary, length))
        tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
        order = [F.desc("length"), "doc_id", "piece", "ids_crc32"]

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sequences = OpenSequences(length, MAX_OPEN, TaskContext.get().partitionId() << 40)
            for batch in batches:
                placed = [sequences.place(size) for size in batch.column("length").to_pylist()]
                columns = [pa.array([x[i] for x in placed], pa.int64()) for i in (0, 1)]
                yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "sequence_id", "offset"])

        dealt = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(*order)
        return kept(dealt.mapInArrow(work, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                           "sequence_id long, offset long"))
