"""Links between the tokens of two tokenizers over a corpus, and how common each link is.

Cutting a text where tokens of both end gives groups; the last tokens of a group are linked. A
link's weight is how often the corpus has its pair of ids linked, which no single document knows:

1. Each chunk of documents writes its (pair, document) records, dealt by a radix of the second id into
   compressed runs. A run is sorted by second id, then first id, then document.
2. The runs of a radix are merged through a heap, which counts every pair. A merge reads a bounded number
   of runs, of which each holds a pair once, so a common id costs no more than its partners; where there are more
   runs, merged ones are merged again.
3. In this order all partners of a second id lie together, so the highest of their counts is found in
   passing. Counts then go back over the documents of each run, whose sums are added per document.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.batches import text_chunks
from labspark.llm.byte_tokens import VOCABULARY, _encoding, vocabulary_path
from labspark.llm.piece_codec import MODEL, SPACE, piece_codec
from labspark.session import materialize

RADIX = 16
#: Runs that one merge reads.
FAN_IN = 256
#: Runs whose documents get their counts back in one task.
RETURNED = 64
CHUNK_BYTES = 4 << 20


class Aligner:
    """Aligns texts of a byte-level tokenizer (first) and a piece tokenizer (second), both after a space."""

    def __init__(self, vocabulary: str, model: str):
        self.first, self.second = _encoding(vocabulary), piece_codec(model)
        single = set(self.second.bytes.values())
        size, pieces = self.first.n_vocab, self.second.text
        self.first_bytes = np.array([len(self.first.decode_single_token_bytes(i)) for i in range(size)])
        self.second_bytes = np.array([1 if i in single else len(piece.replace(SPACE, " ").encode()) for i, piece in enumerate(pieces)])
        # Every id as it is written inside and at the end of its side of a group.
        self.written = np.array(
            [f"{i}{sign}" for sign, ids in ((",", size), ("|", size), (",", len(pieces)), (";", len(pieces))) for i in range(ids)], object
        )

    def read(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: the numbers of ids of either side and of links, and the digest of its groups; then all links with their texts.

        A link is second id * 65536 + first id.
        """
        texts = ["" if SPACE in text else text for text in texts]  # its sign for a space would come back as one
        parts = [self.first.encode_to_numpy(f" {text}", disallowed_special=()) if text else np.zeros(0, np.uint32) for text in texts]
        a = np.concatenate([np.zeros(0, np.uint32), *parts]).astype(np.int64)
        b, starts = self.second.encode(texts)
        b = b.astype(np.int64)
        counts = np.array([list(map(len, parts)), np.diff(starts)]).reshape(2, -1)
        of_a, of_b = (np.repeat(np.arange(len(texts)), n) for n in counts)
        size = np.array([len(text.encode()) + 1 if text else 0 for text in texts], np.int64)
        whole = size > 0
        for ids, of, length in ((a, of_a, self.first_bytes), (b, of_b, self.second_bytes)):
            whole &= np.bincount(of, length[ids], len(texts)).astype(np.int64) == size
        counts[:, ~whole] = 0
        a, of_a, b = a[whole[of_a]], of_a[whole[of_a]], b[whole[of_b]]

        # Both sides now cover the same bytes, so tokens end together where their ends are equal.
        ends_a, ends_b = np.cumsum(self.first_bytes[a]), np.cumsum(self.second_bytes[b])
        ended = np.zeros((2, int(size[whole].sum()) + 1), bool)
        ended[0, ends_a] = ended[1, ends_b] = True
        last_a, last_b = ended[1, ends_a], ended[0, ends_b]
        links = np.bincount(of_a[last_a], minlength=len(texts))

        # Ids in the order in which they are written: each group's first side, then its second.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        until_a, until_b = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (last_a, last_b))
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + until_b[group_a]] = a + last_a * len(self.first_bytes)
        order[np.arange(len(b)) + until_a[group_b + 1]] = b + 2 * len(self.first_bytes) + last_b * len(self.second_bytes)
        written, digests = self.written[order].tolist(), []
        ends = np.cumsum([0, *counts.sum(axis=0)]).tolist()
        for start, stop in zip(ends[:-1], ends[1:], strict=True):
            digests.append(hashlib.sha256("".join(written[start:stop])[:-1].encode()).hexdigest() if start < stop else "")
        pairs = (b[last_b] << 16 | a[last_a]).astype(np.uint32)
        return np.stack((*counts, links), axis=1), digests, pairs, of_a[last_a]


@functools.lru_cache(maxsize=2)
def aligner(vocabulary: str, model: str) -> Aligner:
    """The worker's aligner for these files."""
    return Aligner(vocabulary, model)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of unsigned 32-bit or 64-bit numbers of one length as a compressed run."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(b"".join(column.tobytes() for column in columns))


def unpacked(run: bytes, *kinds: str) -> list[np.ndarray]:
    """The columns of a run; ``kinds`` are their numpy types."""
    import zstandard

    data, at, columns = zstandard.ZstdDecompressor().decompress(run), 0, []
    rows = len(data) // sum(np.dtype(kind).itemsize for kind in kinds)
    for kind in kinds:
        columns.append(np.frombuffer(data, kind, rows, at))
        at += columns[-1].nbytes
    return columns


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def write_records(documents: DataFrame, vocabulary: str, model: str, text: str, id_col: str) -> DataFrame:
    """One row per chunk of documents and radix: counted pairs, and (pair, document, times) records.

    The row of radix 0 also lists the chunk's documents.
    """
    listed = ("n_a", "n_b", "n_links")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(vocabulary, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                sizes, digests, pairs, text_of = own.read(chunk.column("text").to_pylist())
                radix = pairs >> np.uint32(16) & np.uint32(RADIX - 1)
                keys, times = np.unique(radix.astype(np.uint64) << np.uint64(48) | pairs.astype(np.uint64) << np.uint64(16) | text_of.astype(np.uint64), return_counts=True)
                cuts = np.searchsorted(keys, np.arange(RADIX + 1, dtype=np.uint64) << np.uint64(48))
                for r in range(RADIX):
                    own_keys, own_times = keys[cuts[r] : cuts[r + 1]], times[cuts[r] : cuts[r + 1]]
                    codes = (own_keys >> np.uint64(16)).astype(np.uint32)
                    starts = _starts(codes)
                    totals = np.add.reduceat(own_times, starts).astype(np.uint64) if len(starts) else np.zeros(0, np.uint64)
                    docs = [chunk.column("id"), *map(pa.array, np.ascontiguousarray(sizes.T)), pa.array(digests, pa.string())] if not r else []
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([number]), pa.array([r], pa.int32()), pa.array([packed(codes[starts], totals)]),
                            pa.array([packed(codes, own_keys.astype(np.uint16), own_times.astype(np.uint32))]),
                            *(pa.ListArray.from_arrays([0, len(x)], x) if docs else pa.nulls(1, pa.list_(kind))
                              for x, kind in zip(docs or [None] * 5, [pa.int64()] * 4 + [pa.string()], strict=True)),
                        ],
                        names=["chunk", "radix", "pairs", "records", "ids", *listed, "digests"],
                    )
                number += 1

    narrow = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = f"chunk long, radix int, pairs binary, records binary, ids array<long>, {', '.join(f'{c} array<long>' for c in listed)}, digests array<string>"
    return materialize(narrow.mapInArrow(write, schema), "records")


def count_pairs(records: DataFrame, chunks: int) -> DataFrame:
    """(radix, pairs): every pair of the corpus with its count, in one run for each radix."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        runs = (zip(*(c.tolist() for c in unpacked(run, "u4", "u8")), strict=True) for run in table.column("pairs").to_pylist())
        codes, totals = [], []
        for code, n in heapq.merge(*runs):
            if codes and codes[-1] == code:
                totals[-1] += n
            else:
                codes.append(code)
                totals.append(n)
        run = packed(np.array(codes, np.uint32), np.array(totals, np.uint64))
        return pa.table({"radix": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()), "pairs": [run]})

    runs, number = records.select("radix", F.col("chunk").alias("run"), "pairs"), chunks
    while True:
        number = -(-number // FAN_IN) or 1
        dealt = runs.select("radix", F.pmod(F.xxhash64("run"), F.lit(number)).alias("run"), "pairs")
        runs = dealt.groupBy("radix", "run").applyInArrow(merge, "radix int, run long, pairs binary")
        if number == 1:
            return runs.select("radix", "pairs")


def return_counts(records: DataFrame, counted: DataFrame, chunks: int) -> DataFrame:
    """(chunk, best, total): sums over the links of each document in the chunk, one row for each radix.

    ``best`` counts links whose pair is the commonest of its second id, ``total`` adds the pairs' counts.
    """
    parts = -(-chunks // RETURNED) or 1

    def give(key: tuple, runs: pa.Table, counts: pa.Table) -> pa.Table:
        codes, totals = unpacked(counts.column("pairs")[0].as_py(), "u4", "u8")
        totals, sides = totals.astype(np.int64), _starts(codes >> np.uint32(16))
        highest = np.repeat(np.maximum.reduceat(totals, sides), np.diff(np.append(sides, len(codes)))) if len(codes) else totals
        out = []
        for chunk, run in zip(runs.column("chunk").to_pylist(), runs.column("records").to_pylist(), strict=True):
            pair, doc, times = unpacked(run, "u4", "u2", "u4")
            at = np.searchsorted(codes, pair)
            sums = np.zeros((2, int(doc.max()) + 1 if len(doc) else 0), np.int64)
            np.add.at(sums[0], doc, times * (totals[at] == highest[at]))
            np.add.at(sums[1], doc, times * totals[at])
            out.append((chunk, sums[0].tobytes(), sums[1].tobytes()))
        chunk, best, total = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"chunk": pa.array(chunk, pa.int64()), "best": pa.array(best, pa.binary()), "total": pa.array(total, pa.binary())})

    dealt = records.select("radix", F.pmod(F.xxhash64("chunk"), F.lit(parts)).alias("part"), "chunk", "records")
    copies = counted.select("radix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "pairs")
    both = dealt.groupBy("radix", "part").cogroup(copies.groupBy("radix", "part"))
    return both.applyInArrow(give, "chunk long, best binary, total binary")


def link_tokens(documents: DataFrame, vocabulary: str, model: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row: id_col, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``vocabulary`` is a file of byte-level ranks, ``model`` one of scored pieces. Null and empty texts, and texts
    that either side doesn't give back byte for byte, have no tokens: all numbers are 0 and the digest is ''.
    Repeated rows count each time they occur. Rows without id keep a null id. Other columns aren't read.
    """
    records = write_records(documents, vocabulary, model, text, id_col)
    chunks = records.where("radix = 0").count()
    returned = return_counts(records, count_pairs(records, chunks), chunks)
    schema = f"`{id_col}` long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

    def gather(_: tuple, docs: pa.Table, parts: pa.Table) -> pa.Table:
        ids, n_a, n_b, n_links, digests = (docs.column(c).combine_chunks().flatten() for c in ("ids", "n_a", "n_b", "n_links", "digests"))
        sums = np.zeros((2, len(ids)), np.int64)
        for name, own in zip(("best", "total"), sums, strict=True):
            for part in parts.column(name).to_pylist():
                values = np.frombuffer(part, np.int64)
                own[: len(values)] += values
        return pa.Table.from_arrays(
            [ids, n_a, n_b, n_links, n_links, pa.array(sums[0]), pa.array(sums[1]), digests],
            names=[id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
        )

    listed = records.where("radix = 0").select("chunk", "ids", "n_a", "n_b", "n_links", "digests")
    return listed.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInArrow(gather, schema)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of the ``documents`` table in ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return link_tokens(documents, vocabulary_path(VOCABULARY), vocabulary_path(MODEL))
