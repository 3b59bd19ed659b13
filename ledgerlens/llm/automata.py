"""Remove repeated passages by matching documents against suffix automata of earlier ones.

Automata of the whole corpus would be far larger than a task, and each document would have to pass all of
them. References and documents are therefore dealt out by the anchors that they share (see ``passages``).
Each task builds the automaton of one small group of references and streams just the documents past it that
can match there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerlens.llm.passages import WINDOW, cut_ranges, repeated_ranges


class SuffixAutomaton:
    """Recognises every run of words of the texts added so far.

    State 0 is the start. ``next[s]`` maps a word to the following state, ``link[s]`` leads to the longest
    suffix that occurs in more places, and ``length[s]`` is the longest run that ends in s.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        """Add a text. Its runs don't cross over into other texts."""
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter runs that end in ``known`` a state of their own."""
        shorter = self._state(self.next[known].copy(), self.link[known], self.length[last] + 1)
        self.link[known] = shorter
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = shorter
            last = self.link[last]
        return shorter

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def matching_statistics(self, words: list[bytes]) -> list[int]:
        """For each word, the length of the longest run ending there that some added text has."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            found.append(length)
        return found


def match_earlier(segments: pd.DataFrame, window: int) -> list[np.ndarray]:
    """Which windows of each segment are in a segment of a document with a smaller id.

    Segments come in the order of ``doc_id``. Those of one document are matched before any is added.
    """
    automaton = SuffixAutomaton()
    texts = [x.split(b" ") for x in segments["words"]]
    ids = segments["doc_id"].to_numpy()
    found: list[np.ndarray] = []
    edges = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
    for first, after in zip(edges, edges[1:]):
        found += [np.array(automaton.matching_statistics(x)[window - 1 :]) >= window for x in texts[first:after]]
        for words in texts[first:after]:
            automaton.add(words)
    return found


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which an earlier document has too.

    Args:
        docs: ``doc_id`` and ``text``, and any other columns. Rows with the same ``doc_id`` must be copies.
        window: the shortest passage that counts as repeated, in words.

    Returns:
        All rows and columns, with what is left in ``text``, and ``n_words`` (before) and ``n_removed``. The document
        with the smallest ``doc_id`` keeps a passage. Texts that are null, short or lose nothing stay as
        they are, and so do rows with a null ``doc_id``. Documents are judged by the input, not by what is left.
    """
    return cut_ranges(docs, repeated_ranges(docs, match_earlier, window))
