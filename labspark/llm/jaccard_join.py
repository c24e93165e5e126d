"""Near-duplicate documents: an exact Jaccard join on word shingles, and the groups it links.

Two documents link when their sets of distinct five-word shingles overlap by at least
``threshold`` percent of their union. The join is a grouped prefix join:

1. Every shingle of the corpus is counted once per distinct set. Shingles of one set alone can
   link nothing, but they come first in the order by frequency and so use up a set's prefix;
   a set whose prefix holds only such shingles drops out here.
2. Sets of one size whose prefixes are identical form a group. Groups that share a prefix shingle
   are paired if their sizes and the places of that shingle allow enough overlap.
3. Pairs of groups are expanded to their members and verified on the whole sets.

A large group of near copies would make a number of pairs that grows with its square. As only
the linked groups are wanted, every member is first verified against the least edited sets of
its shingles' lists; then only pairs are left whose members aren't connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.batches import binary_rows, text_chunks
from labspark.llm.components import connected_components
from labspark.llm.shingles import mix, shingle_sets
from labspark.session import materialize

THRESHOLD = 80
_BITS = 48  # of a shingle's hash that are kept where sets are compared

_PART_SCHEMA = "part int, sets binary, sizes binary, counts binary, shingles binary, seen binary"


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles; 0 for the empty set."""
    if not len(shingles):
        return 0
    spread = mix(shingles)
    total = mix(mix(np.bitwise_xor.reduce(spread, keepdims=True)) + spread.sum(keepdims=True))
    return int((total | np.uint64(1)).view(np.int64)[0])


def _short(values: np.ndarray) -> np.ndarray:
    """The low 48 bits of each value as six bytes."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).view("V6").ravel()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _parts(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, seen: np.ndarray | None) -> pa.RecordBatch:
    """One row per part: its sets, how many of the shingles each owns, and the shingles.

    ``part`` and, within a part, ``owner`` (an index into ``keys``) must ascend.
    """
    starts = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))))
    owners, counts = owner[starts], np.diff(np.append(starts, len(part))).astype(np.uint32)
    numbers, first = np.unique(part[starts], return_index=True)
    rows = np.diff(np.append(first, len(starts)))
    tokens = np.add.reduceat(counts, first).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(numbers.astype(np.int32)),
            binary_rows(keys[owners], rows), binary_rows(sizes[owners], rows), binary_rows(counts, rows),
            binary_rows(_short(shingles), tokens),
            pa.nulls(len(numbers), pa.binary()) if seen is None else binary_rows(seen, tokens),
        ],
        names=["part", "sets", "sizes", "counts", "shingles", "seen"],
    )


def _joined(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The set, set size, shingle and count of every entry of a part."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    counts = read("counts", np.uint32)
    return (
        np.repeat(read("sets", np.int64), counts),
        np.repeat(read("sizes", np.uint32), counts),
        _long(b"".join(table.column("shingles").to_pylist())),
    )


def set_summaries(documents: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc, n_shingles, set_key) of every row; a null text counts as empty."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                sets = shingle_sets(chunk.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.int64())],
                    names=["doc", "n_shingles", "set_key"],
                )

    narrow = documents.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return narrow.mapInArrow(summarize, "doc long, n_shingles long, set_key long")


def prefix_sets(documents: DataFrame, text: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """The sets that may link: set_key, size, shingles seen elsewhere too (rarest first), prefix length.

    ``prefix`` is how many of these shingles lie in the set's prefix, and ``at`` the place in the
    whole set of the first of them.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                sets = {set_key(s): s for s in shingle_sets(chunk.column("text")) if len(s)}
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets.values()], np.uint32)
                shingles = np.concatenate(list(sets.values())) & np.uint64((1 << _BITS) - 1)
                part = ((shingles >> np.uint64(_BITS - 16)) * np.uint64(parts) >> np.uint64(16)).astype(np.uint16)
                order = np.argsort(part, kind="stable")
                owner = np.repeat(np.arange(len(sizes)), sizes)[order]
                yield _parts(part[order], owner, np.array(list(sets), np.int64), sizes, shingles[order], None)

    def shared(_: tuple, table: pa.Table) -> pa.Table:
        keys, sizes, shingles = _joined(table)
        order = np.argsort(shingles, kind="stable")
        ordered = shingles[order]
        twice = ordered[1:] == ordered[:-1]
        order = order[np.concatenate((twice, [False])) | np.concatenate(([False], twice))]
        order = order[np.lexsort((keys[order], shingles[order]))]
        keys, sizes, shingles = keys[order], sizes[order], shingles[order]
        if len(keys):  # copies of a set count once
            new = np.concatenate(([True], (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])))
            keys, sizes, shingles = keys[new], sizes[new], shingles[new]
            _, index, seen = np.unique(shingles, return_inverse=True, return_counts=True)
            seen = seen[index]
            keep = seen > 1
            keys, sizes, shingles, seen = keys[keep], sizes[keep], shingles[keep], seen[keep]
        if not len(keys):
            return pa.RecordBatch.from_pylist([], table.schema).schema.empty_table()
        order = np.argsort(keys, kind="stable")
        keys, first, owner = np.unique(keys[order], return_index=True, return_inverse=True)
        sizes = sizes[order][first]
        part = ((keys.view(np.uint64) >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16)).astype(np.int64)
        by_part = np.argsort(part[owner], kind="stable")
        return pa.Table.from_batches([
            _parts(part[owner][by_part], owner[by_part], keys, sizes, shingles[order][by_part], np.minimum(seen[order][by_part], 2**32 - 1).astype(np.uint32))
        ])

    def ordered(_: tuple, table: pa.Table) -> pa.Table:
        keys, sizes, shingles = _joined(table)
        seen = np.frombuffer(b"".join(table.column("seen").to_pylist()), np.uint32)
        order = np.lexsort((shingles, seen, keys))
        keys, first, counts = np.unique(keys[order], return_index=True, return_counts=True)
        sizes = sizes[order][first].astype(np.int64)
        prefix = sizes + (-sizes * threshold) // 100 + 1 - (sizes - counts)
        keep = prefix > 0
        held = np.repeat(keep, counts)
        return pa.table({
            "set_key": keys[keep], "size": sizes[keep],
            "shingles": binary_rows(shingles[order][held].astype(np.int64), counts[keep]),
            "prefix": np.minimum(prefix, counts)[keep], "at": (sizes - counts)[keep],
        })

    narrow = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = narrow.mapInArrow(by_shingle, _PART_SCHEMA).groupBy("part").applyInArrow(shared, _PART_SCHEMA)
    return found.groupBy("part").applyInArrow(ordered, "set_key long, size long, shingles binary, prefix long, at long")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m, left, right = (c.to_pylist() for c in batch.columns)
            keep = []
            for i in range(len(a)):
                x, y = np.frombuffer(left[i], np.int64), np.frombuffer(right[i], np.int64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= threshold * (n[i] + m[i] - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set_key").alias("a"), F.col("size").alias("n"), F.col("shingles").alias("left"))
    two = sets.select(F.col("set_key").alias("b"), F.col("size").alias("m"), F.col("shingles").alias("right"))
    both = pairs.join(one, "a").join(two, "b").where(100 * F.least("n", "m") >= threshold * F.greatest("n", "m"))
    return both.select("a", "b", "n", "m", "left", "right").mapInArrow(verify, "a long, b long")


def linked_sets(sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(set_key, component) of every set of ``prefix_sets`` that links with another."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            lists = [np.frombuffer(s, np.int64)[:p] for s, p in zip(rows["shingles"], rows["prefix"], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), batch.column("size"), batch.column("at"), pa.array([x.tolist() for x in lists], pa.list_(pa.int64()))],
                names=["set_key", "size", "at", "prefix"],
            )

    # 1. Sets of one size with identical prefixes are one group, named by its smallest set.
    short = sets.mapInArrow(prefixes, "set_key long, size long, at long, prefix array<long>")
    same = ["size", "at", "prefix"]
    groups = short.groupBy(*same).agg(F.min("set_key").alias("group_key"))
    members = materialize(short.join(groups, same).select("group_key", "set_key"), "groups")
    lists = materialize(
        groups.select("group_key", "size", "at", F.posexplode("prefix").alias("place", "shingle"))
        .select("shingle", "group_key", "size", "at", (F.col("at") + F.col("place")).alias("place")),
        "prefixes",
    )

    # 2. Every member meets the pivots of its group's shingles and the group's first set. A list has
    # one pivot for each range of sizes that can link, the set with the fewest shingles of its own:
    # of near copies, that is the least edited. The ranges of the second pass straddle those of the first.
    met = groups.select("group_key", F.col("group_key").alias("pivot"))
    width = log(max(100 / threshold, 1.01))
    for shift in (0.0, 0.5):
        span = F.floor(F.log(F.col("size").cast("double")) / width + shift)
        spans = lists.withColumn("span", span)
        pivot = spans.groupBy("shingle", "span").agg(F.min(F.struct("at", "group_key"))["group_key"].alias("pivot"))
        met = met.unionByName(spans.join(pivot, ["shingle", "span"]).select("group_key", "pivot"))
    near = met.distinct().join(members, "group_key").where("pivot <> set_key").select(
        F.least("pivot", "set_key").alias("a"), F.greatest("pivot", "set_key").alias("b")
    )
    links = materialize(_verified(near.distinct(), sets, threshold), "links")
    labels = connected_components(links)

    # 3. What is left: pairs of groups that share a shingle and aren't connected as a whole.
    labelled = materialize(
        members.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
        .select("group_key", "set_key", F.coalesce("component", "set_key").alias("component")),
        "groups",
    )
    whole = labelled.groupBy("group_key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_lists = lists.join(whole, "group_key")
    usual = (
        open_lists.groupBy("shingle", "low", "high").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle").agg(F.max(F.struct("n", "low", "high")).alias("most"), F.count(F.lit(1)).alias("kinds"))
        .where("kinds > 1 or most.low <> most.high")
    )
    open_lists = open_lists.join(usual, "shingle").withColumn(
        "odd", (F.col("low") != F.col("most.low")) | (F.col("high") != F.col("most.high")) | (F.col("low") != F.col("high"))
    ).select("shingle", "group_key", "size", "place", "low", "high", "odd")
    # Members of a list's largest component need no check among themselves, so one side is always odd.
    x, y = open_lists.where("odd").alias("x"), open_lists.alias("y")
    overlap = F.ceil((F.col("x.size") + F.col("y.size")) * threshold / F.lit(100.0 + threshold) - 1e-6)
    pairs = x.join(y, "shingle").where(
        (F.col("x.group_key") != F.col("y.group_key"))
        & (~F.col("y.odd") | (F.col("x.group_key") < F.col("y.group_key")))
        & ((F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high")) | (F.col("x.low") != F.col("x.high")))
        & (100 * F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size"))
        & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= overlap)
    ).select(F.least("x.group_key", "y.group_key").alias("g"), F.greatest("x.group_key", "y.group_key").alias("h")).distinct()
    split = whole.where("low <> high").select(F.col("group_key").alias("g"), F.col("group_key").alias("h"))
    left = labelled.select(F.col("group_key").alias("g"), F.col("set_key").alias("a"), F.col("component").alias("c"))
    right = labelled.select(F.col("group_key").alias("h"), F.col("set_key").alias("b"), F.col("component").alias("d"))
    rest = pairs.unionByName(split).join(left, "g").join(right, "h").where("c <> d").select("a", "b")
    more = materialize(_verified(rest, sets, threshold), "links")
    return connected_components(links.unionByName(more)).withColumnRenamed("node", "set_key")


def near_duplicate_groups(documents: DataFrame, text: str = "text", id_col: str = "doc_id", threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the smallest id reachable by links.

    Null and empty texts and texts of white space have no shingles and form components of their
    own. Repeated rows stay repeated. A row without id keeps a null id and links as any other; a
    component without any id has none. Other columns aren't read, so their names can't clash.
    """
    summaries = materialize(set_summaries(documents, text, id_col), "sets")
    sets = materialize(prefix_sets(documents, text, threshold), "sets")
    linked = linked_sets(sets, threshold)
    first = summaries.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc").alias("doc"))
    first = first.join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = first.groupBy("component").agg(F.min("doc").alias("component_id"))
    ids = first.join(smallest, "component").select("set_key", "component_id")
    return summaries.join(ids, "set_key", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
