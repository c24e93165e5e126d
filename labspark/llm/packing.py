"""Packs token sequences into training windows of a fixed length.

A document longer than a window fills whole windows first. Its rest goes, as it comes, to the fill
level that leaves the smallest sum of squared counts of partly filled windows per level (opening a
new window counts as a level too). Spreading windows over levels keeps one at hand for any length,
so little space is lost, and the state is one count per level however many documents pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.batches import binary_rows, text_chunks
from labspark.llm.byte_tokens import VOCABULARY, encode_texts, vocabulary_path

WINDOW = 2048
END_ID = 1
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class LevelPacker:
    """Windows that are open, by fill level."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.windows = 0

    def new_window(self) -> int:
        self.windows += 1
        return self.windows - 1

    def place(self, length: int) -> tuple[int, int]:
        """The window and the offset in it for a piece shorter than a window."""
        counts, last = self.counts, self.window - length
        # Change of the sum of squares: one window less at level h, one more at h + length.
        change = 2 * (counts[length : self.window + 1] - counts[: last + 1] + 1)
        change[last] = 1 - 2 * counts[last]  # a full window is closed and no longer counts
        change[0] = 2 * counts[length] + 1
        change[1:][counts[1 : last + 1] == 0] = np.iinfo(np.int64).max
        level = last - int(np.argmin(change[::-1]))  # of equal choices, the fullest
        number = self.open[level].pop() if level else self.new_window()
        counts[level] -= level > 0
        if level < last:
            counts[level + length] += 1
            self.open[level + length].append(number)
        return number, level

    def left(self) -> list[tuple[int, int]]:
        """(window, fill) of all that are still open, fullest first."""
        return [(number, level) for level in range(self.window - 1, 0, -1) for number in self.open[level]]


def fill_up(open_windows: list[tuple[int, int]], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Moves (from, offset there, length, to, offset there) that empty the emptiest windows into the fullest.

    Each window gives from its end; at most one stays partly filled.
    """
    fills = [fill for _, fill in open_windows]
    low, high = 0, len(fills) - 1
    while low < high:
        moved = min(window - fills[low], fills[high])
        fills[high] -= moved
        yield open_windows[high][0], fills[high], moved, open_windows[low][0], fills[low]
        fills[low] += moved
        low += fills[low] == window
        high -= fills[high] == 0


def pack_documents(documents: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it begins in its document, and where it lies.

    Every document is followed by ``end_id``; null and empty texts are that id alone. ``ids`` are
    little-endian unsigned 32-bit. Each input partition packs its own rows and ends with at most one window
    that needs padding, so nothing is shuffled and a lost task is simply run again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = LevelPacker(window), TaskContext.get().partitionId() << 40
        held: dict[int, list[tuple]] = {}  # pieces in windows that are still open

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            ids = np.concatenate([p[-1] for p in pieces])
            columns = [pa.array(c, pa.int64()) for c in list(zip(*pieces, strict=True))[:-1]]
            return pa.RecordBatch.from_arrays(
                [*columns[:4], pa.array([base + p[4] for p in pieces], pa.int64()), columns[5], binary_rows(ids, np.array([len(p[-1]) for p in pieces]))],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                ids, offsets = encode_texts(chunk.column("text").to_pylist(), vocabulary, end_id)
                done = []
                for doc, begin, end in zip(chunk.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    size = end - begin
                    whole = size // window * window
                    for start in range(0, whole, window):
                        done.append((doc, start, window, size, packer.new_window(), 0, ids[begin + start : begin + start + window]))
                    if whole < size:
                        number, offset = packer.place(size - whole)
                        held.setdefault(number, []).append((doc, whole, size - whole, size, number, offset, ids[begin + whole : end].copy()))
                        if offset + size - whole == window:
                            done += held.pop(number)
                if done:
                    yield rows(done)
        for source, begin, length, target, offset in fill_up(packer.left(), window):
            kept = []
            for doc, start, size, total, number, at, ids in held.pop(source):
                cut = min(max(begin - at, 0), size)
                if cut:
                    kept.append((doc, start, cut, total, number, at, ids[:cut]))
                if cut < size:
                    held[target].append((doc, start + cut, size - cut, total, target, offset + at + cut - begin, ids[cut:]))
            if kept:
                held[source] = kept
        for pieces in held.values():
            yield rows(pieces)

    narrow = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInArrow(pack, _PIECES)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the ``documents`` table in ``folder``; lists its pieces with a checksum of their ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
