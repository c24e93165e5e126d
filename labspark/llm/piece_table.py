"""Ids of texts through a table of their space-separated pieces.

For vocabularies that never join letters across a space: a piece then always has the same ids.
Each Python worker keeps the pieces it has met, and the encoder itself only sees new ones.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

MOST_PIECES = 600_000


class PieceTable:
    """The ids of each piece; emptied when it holds more than ``most`` pieces."""

    def __init__(self, encode: Callable[[str], list[int]], most: int = MOST_PIECES):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def places(self, texts: list[list[str]]) -> np.ndarray:
        """The place in the table of every piece of ``texts``, one text after the other."""
        if len(self.known) > self.most:
            self.clear()
        known, new = self.known, []
        for piece in chain.from_iterable(texts):
            if piece not in known:
                known[piece] = len(known)
                new.append(self.encode(piece))
        if new:
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(lengths) - lengths))
            self.length = np.concatenate((self.length, lengths))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(new), np.uint32, int(lengths.sum()))))
        return np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))

    def gather(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and each text's first (n + 1 offsets)."""
        places = self.places(texts)
        lengths = self.length[places]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(self.start[places] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[at], ends[np.cumsum([0, *map(len, texts)])]
