"""Tokenize text piece by piece, so that a piece which comes back is not encoded again."""

from __future__ import annotations

import functools
import os
import re
import sys
from collections.abc import Callable, Iterable
from itertools import filterfalse

from tokenizers import Tokenizer

#: A byte-level tokenizer never joins what stands before a space that follows a visible character
#: with what comes after, so texts can be cut in front of such spaces.
BEFORE_SPACE = re.compile(r"(?<=\S) ")

#: Bytes of recent pieces and results that a Python worker remembers, about, and as many of earlier ones.
MAX_RECENT = 30_000_000


def tokenizer_file(name: str) -> str:
    """The text of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=1)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary file's text, without padding or truncation."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class KnownPieces(dict):
    """Maps pieces of text to what ``encode`` makes of them, for a list of pieces at a time."""

    def __init__(self, encode: Callable[[list], Iterable]):
        super().__init__()
        self._encode, self._bytes, self._earlier = encode, 0, {}

    def learn(self, pieces: Iterable) -> None:
        """Encode those pieces that aren't known yet, in one batch. What hasn't come back for long is forgotten."""
        if self._bytes > MAX_RECENT:
            self._earlier, self._bytes = dict(self), 0
            self.clear()
        missing = [*filterfalse(self.__contains__, set(pieces))]
        new = [x for x in missing if x not in self._earlier]
        self.update((x, self._earlier[x]) for x in missing if x in self._earlier)
        self.update(zip(new, self._encode(new)))
        self._bytes += sum(map(sys.getsizeof, missing)) + sum(sys.getsizeof(self[x]) + 60 for x in missing)
