"""Token files with direct access: any id can be read without decoding those before it.

A file row is a block of whole documents. Its ids are cut into chunks of eight bits. Level 0
holds the lowest chunk of every id, and one bit per id tells whether it goes on; level 1 holds the
next chunk of those that do, and so on. For each level, a directory has the number of set bits
before every 512th, so the place of an id in the next level takes one directory entry and the bits
of part of one stretch. Blocks are Parquet rows, so any store that Spark writes to will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm.batches import binary_rows, text_chunks
from labspark.llm.byte_tokens import VOCABULARY, encode_texts, vocabulary_path
from labspark.session import new_work_folder

END_ID = 0
_STRETCH = 512
_BLOCK = (
    "part int, block int, n_tokens long, doc_ids array<long>, ends array<long>, "
    "levels array<binary>, goes_on array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The chunks, continuation bits and rank directory of each level."""
    levels, goes_on, ranks = [], [], []
    rest = np.asarray(ids, np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        levels.append(rest.astype(np.uint8).tobytes())
        goes_on.append(np.packbits(more, bitorder="little").tobytes())
        before = np.concatenate(([0], np.cumsum(more)))[::_STRETCH]
        ranks.append(before.astype("<u4").tobytes())
        rest = rest[more] >> np.uint32(8)
    return levels, goes_on, ranks


def read_ids(levels: list[bytes], goes_on: list[bytes], ranks: list[bytes], start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a block; reads only their own part of each level."""
    out = np.zeros(stop - start, np.uint32)
    at = np.arange(stop - start)
    for depth, level in enumerate(levels):
        if start >= stop:
            break
        out[at] |= np.frombuffer(level, np.uint8, stop - start, start).astype(np.uint32) << np.uint32(8 * depth)
        first = start // _STRETCH * _STRETCH
        bits = np.frombuffer(goes_on[depth], np.uint8, (stop + 7) // 8 - first // 8, first // 8)
        bits = np.unpackbits(bits, bitorder="little")[: stop - first].astype(bool)
        known = int(np.frombuffer(ranks[depth], "<u4", 1, start // _STRETCH * 4)[0])
        start, stop = known + int(bits[: start - first].sum()), known + int(bits.sum())
        at = at[bits[len(bits) - len(at) :]]
    return out


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Writes the ids of every document, each followed by ``end_id``, in ascending doc_id order.

    Null and empty texts are documents of the end id alone; rows without doc_id come first; rows
    of the same doc_id follow each other in the order of their texts.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                ids, offsets = encode_texts(chunk.column("text").to_pylist(), vocabulary, end_id)
                levels, goes_on, ranks = pack(ids)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "n_tokens": len(ids), "doc_ids": chunk.column("doc_id").to_pylist(),
                    "ends": offsets[1:].tolist(), "levels": levels, "goes_on": goes_on, "ranks": ranks,
                }], schema)
                block += 1

    array = lambda kind: pa.list_(kind)
    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", array(pa.int64())), ("ends", array(pa.int64())),
        ("levels", array(pa.binary())), ("goes_on", array(pa.binary())), ("ranks", array(pa.binary())),
    ])
    narrow = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                ids = read_ids(row["levels"], row["goes_on"], row["ranks"], 0, row["n_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), binary_rows(ids.astype("<u4"), ends - starts)],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.schema(_BLOCK).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda of, window: F.coalesce(F.sum(of).over(window), F.lit(0))
    # One row per written partition, then one per block: running sums never hold documents.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", before("n", earlier.orderBy("part")).alias("part_start"))
    blocks = files.select("part", "block", "n_tokens").join(parts, "part").select(
        "part", "block", (F.col("part_start") + before("n_tokens", earlier.partitionBy("part").orderBy("block"))).alias("before")
    )
    return files.join(blocks, ["part", "block"]).select(
        "before", "n_tokens", "doc_ids", "ends", "levels", "goes_on", "ranks"
    ).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ``documents`` table in ``folder`` as token files and lists what they hold."""
    path = new_work_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, vocabulary_path(VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
