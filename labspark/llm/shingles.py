"""Word shingle sets of whole texts, computed on the raw bytes of an Arrow batch with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A document's set holds
the 64-bit hashes of its distinct runs of a given number of words; a shorter text has one shingle,
the whole word sequence, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240611)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z read as a-z
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the batch in order, and each text's first word (n + 1 offsets)."""
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    start, end = int(offsets[0]), int(offsets[-1])
    if end == start:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, end - start, start)
    offsets = offsets - start
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    texts_at = offsets[:-1][offsets[:-1] < len(data)]
    first[texts_at] = inside[texts_at]  # a text's first word never continues the text before
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(_BASE, len(data)), out=sums[1:])
    words = mix((sums[ends] - sums[begins]) * _powers(_BASE_INVERSE, len(data))[begins])
    return words, np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, run: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``run`` words; a null text counts as empty."""
    words, at = word_hashes(texts)
    rolled = np.zeros(len(words), np.uint64)
    sizes = np.diff(at)
    sequences = len(words) - run + 1
    if sequences > 0:
        part = words[:sequences].copy()
        for i in range(1, run):
            part = mix(part * np.uint64(_BASE)) + words[i : i + sequences]
        rolled[:sequences] = mix(part)
    sets = []
    for begin, size in zip(at[:-1].tolist(), sizes.tolist(), strict=True):
        if size >= run:
            found = np.sort(rolled[begin : begin + size - run + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif size:
            whole = np.uint64(size)
            for word in words[begin : begin + size]:
                whole = mix(np.array([whole]) * np.uint64(_BASE) + word)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
