"""Remove repeated passages by sorting a sparse set of suffixes.

Only the suffixes that start at a window's anchor are kept (see ``passages``): a content-selected position
that equal windows share. Sorted, those with a long common beginning are neighbours. Each match is then
extended to the left, until it has the length of a window or fails.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerlens.llm.passages import ANCHOR, WINDOW, cut_ranges, repeated_ranges
from ledgerlens.llm.words import mixed


def match_neighbours(segments: pd.DataFrame, window: int) -> list[np.ndarray]:
    """Which windows of each segment are in a segment of a document with a smaller id.

    A window whose anchor has n words before it is repeated if the suffixes agree in ``window - n`` words
    and the n words to the left agree as well.
    """
    texts = [x.split(b" ") for x in segments["words"]]
    numbers = pd.factorize(np.array(list(chain.from_iterable(texts)), object))[0] + 1
    starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    ids, lead, windows = (segments[c].to_numpy() for c in ("doc_id", "lead", "windows"))

    def words_at(steps: np.ndarray) -> np.ndarray:
        """The words that many steps from each segment's anchor; 0 outside the segment."""
        at = (starts[:-1] + lead)[:, None] + steps
        return np.where((at >= starts[:-1, None]) & (at < starts[1:, None]), numbers[np.clip(at, 0, len(numbers) - 1)], 0)

    suffixes = np.ascontiguousarray(words_at(np.arange(window)).astype(">u4"))
    order = np.argsort(suffixes.view(f"S{4 * window}").ravel(), kind="stable")
    same = suffixes[order][1:] == suffixes[order][:-1]
    common = np.where(same.all(1), window, same.argmin(1))

    found = [np.zeros(n, bool) for n in windows]
    left = np.zeros(len(ids), np.uint64)
    for before in range(window - ANCHOR + 1):
        if before:
            left = mixed(left + words_at(np.array([-before]))[:, 0].astype(np.uint64))
        neighbours = np.zeros(len(ids), np.uint64)
        neighbours[order[1:]] = np.cumsum(common < window - before)
        rows = np.flatnonzero((before <= lead) & (before > lead - windows))
        if len(rows):
            own = pd.Series(ids[rows])
            earliest = own.groupby(left[rows] ^ mixed(neighbours[rows])).transform("min")
            for row in rows[(earliest < own).to_numpy()].tolist():
                found[row][lead[row] - before] = True
    return found


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which an earlier document has too.

    Args:
        docs: ``doc_id`` and ``text``, and any other columns. Rows with the same ``doc_id`` must be copies.
        window: the shortest passage that counts as repeated, in words.

    Returns:
        All rows and columns, with what is left in ``text``, and ``n_words`` (before) and ``n_removed``. The document
        with the smallest ``doc_id`` keeps a passage. Texts that are null, short or lose nothing stay as
        they are, and so do rows with a null ``doc_id``.
    """
    return cut_ranges(docs, repeated_ranges(docs, match_neighbours, window))
