"""Fill-in-the-middle examples: cut each text twice and write the middle part last, behind markers.

All bytes of a run of texts move in one step. A difference array holds how far each part moves, its running
sum gives every byte its shift, and one scatter writes the examples. Reading them back is the same in
reverse: the markers give the parts, and one gather puts every byte where it came from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import runs, text_bytes

MARK = 3  # bytes of a marker
_PREFIX, _SUFFIX, _MIDDLE = (np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<S>", b"<M>"))
_LETTER = np.zeros(256, bool)
_LETTER[[ord(c) for c in "PSM"]] = True


def displacement(starts: np.ndarray, shifts: np.ndarray, total: int) -> np.ndarray:
    """How far each of ``total`` bytes moves, when the part at each of the rising ``starts`` moves by its shift.
    Of parts with the same start, all but the last are empty."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def _as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _markers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers stand, and the text of each. Bytes of two texts never make one."""
    at = np.flatnonzero((data[:-2] == ord("<")) & _LETTER[data[1:-1]] & (data[2:] == ord(">")))
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + MARK <= offsets[text + 1]
    return at[whole], text[whole]


def _draws(ids: list[str | None], seed: int) -> np.ndarray:
    """Four 32-bit numbers per id, the same in every run."""
    digests = (hashlib.sha256(f"{seed}:{x or ''}".encode()).digest()[:16] for x in ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _arrange(texts: pa.Array, draws: np.ndarray, plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    data, offsets = text_bytes(texts)
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(characters, offsets)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    byte_of = np.append(characters, len(data))
    begin, end = offsets[:-1], offsets[1:]
    cut1, cut2 = byte_of[first[:-1] + cuts[:, 0]], byte_of[first[:-1] + cuts[:, 1]]

    plain = (n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
    plain[_markers(data, offsets)[1]] = True
    suffix_first = draws[:, 3] % 100 < suffix_first_percent

    new = np.zeros(len(offsets), np.int64)
    np.cumsum(end - begin + np.where(plain, 0, 3 * MARK), out=new[1:])
    prefix_mark = new[:-1] + np.where(suffix_first, MARK + end - cut2, 0)
    suffix_mark = new[:-1] + np.where(suffix_first, 0, MARK + cut1 - begin)
    middle_mark = new[1:] - (cut2 - cut1) - MARK
    shifts = np.stack([prefix_mark + MARK - begin, middle_mark + MARK - cut1, suffix_mark + MARK - cut2], 1)
    shifts[plain] = (new[:-1] - begin)[plain, None]

    out = np.empty(new[-1], np.uint8)
    out[np.arange(len(data)) + displacement(np.stack([begin, cut1, cut2], 1).ravel(), shifts.ravel(), len(data))] = data
    for mark, at in ((_PREFIX, prefix_mark), (_SUFFIX, suffix_mark), (_MIDDLE, middle_mark)):
        out[at[~plain, None] + np.arange(MARK)] = mark
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(cuts[:, 0], mask=plain),
            pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), _as_strings(out, new)]


def make_infilling(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turn documents into examples that teach a model to fill in a missing middle.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        seed: with the ``doc_id``, it settles the cuts and the form, whatever the order of the rows.
        plain_percent: how many texts stay as they are.
        suffix_first_percent: how many of the others name the suffix before the prefix.

    Returns:
        One row per input row: ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars`` and ``middle_chars``
        (null for plain texts) and ``output``. The form ``psm`` is ``<P>prefix<S>suffix<M>middle``, and ``spm`` is
        ``<S>suffix<P>prefix<M>middle``. Texts that are empty, null or hold a marker themselves stay plain.
        Rows with the same ``doc_id`` draw the same numbers, and a null ``doc_id`` counts as an empty one.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                draws = _draws(run.column("name").to_pylist(), seed)
                yield pa.record_batch([run.column("doc_id"), *_arrange(run.column("text"), draws, plain_percent, suffix_first_percent)],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    columns = docs.select("doc_id", F.col("doc_id").cast("string").alias("name"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(work, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def _rearrange(outputs: pa.Array, moved: np.ndarray) -> pa.Array:
    data, offsets = text_bytes(outputs)
    at, text = _markers(data, offsets)
    at = at[moved[text]]
    if len(at) != 3 * moved.sum():
        raise ValueError("an example doesn't have exactly one marker of each kind")
    at = at.reshape(-1, 3)
    prefix_first = data[at[:, 0] + 1] == _PREFIX[1]
    ends = np.stack([at[:, 1], at[:, 2]], 1)
    prefix = np.where(prefix_first, at[:, 0], at[:, 1]) + MARK
    suffix = np.where(prefix_first, at[:, 1], at[:, 0]) + MARK
    middle = at[:, 2] + MARK
    n_prefix = np.where(prefix_first, ends[:, 0], ends[:, 1]) - prefix
    n_middle = offsets[1:][moved] - middle

    new = np.zeros(len(offsets), np.int64)
    np.cumsum(np.diff(offsets) - np.where(moved, 3 * MARK, 0), out=new[1:])
    starts = np.repeat(new[:-1, None], 3, 1)
    sources = np.repeat(offsets[:-1, None], 3, 1)
    starts[moved] += np.stack([np.zeros_like(n_prefix), n_prefix, n_prefix + n_middle], 1)
    sources[moved] = np.stack([prefix, middle, suffix], 1)
    return _as_strings(data[np.arange(new[-1]) + displacement(starts.ravel(), (sources - starts).ravel(), new[-1])], new)


def restore_texts(examples: DataFrame) -> DataFrame:
    """Rebuild the texts that ``make_infilling`` turned into examples.

    Only ``form`` and ``output`` are used. All columns stay, and ``text`` is added or replaced. A null output counts as empty.
    """
    examples = examples.drop("text")
    schema = T.StructType([*examples.schema.fields, T.StructField("text", T.StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "output"):
                moved = np.array([x not in (None, "plain") for x in run.column("form").to_pylist()], bool)
                yield pa.record_batch([*run.columns, _rearrange(run.column("output"), moved)], [*run.schema.names, "text"])

    return examples.mapInArrow(work, schema)
