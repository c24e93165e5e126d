"""Near-duplicate documents by banded signatures, pruned by posterior similarity and then verified exactly.

A document's signature is the smallest value of each of many hash functions over its word shingles; two
signatures agree in a place with a chance equal to the similarity of the sets. Sets that agree in a whole
band are candidates. Their signatures are compared batch by batch: once the agreements so far leave
a similarity of ``THRESHOLD`` or more less likely than ``MISS``, a pair is dropped. What is left is
verified on the whole sets.

Within a large group of near copies, all pairs would be far too many. So the members of a band first meet only
its hub, the set that shares its bands with most others: of near copies, the least edited one. After
that, only members that aren't connected yet are compared with the others, and only where both have one of
their rarest shingles in common, and enough others after it, as sets that are similar enough must.

At the threshold, banding misses a pair once in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm.batches import binary_rows, text_chunks
from labspark.llm.components import connected_components
from labspark.llm.jaccard_join import set_key
from labspark.llm.shingles import mix, shingle_sets
from labspark.session import materialize

THRESHOLD = 80
SHINGLE_WORDS = 4
BANDS, BAND_ROWS = 40, 5
#: Hashes compared at a time, and the chance of a true pair that is given up at each step.
BATCH, MISS = 40, 1e-6
HASHES = BANDS * BAND_ROWS
#: Bits of the filter that keeps sets without any candidate from being moved: 8 MB, whatever the corpus.
_FILTER_BITS = 1 << 26
_draw = np.random.default_rng(20250117)
_FACTORS = _draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``HASHES`` smallest values for each set; none may be empty."""
    if not sets:
        return np.zeros((0, HASHES), np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One signed 64-bit number for each band of each signature."""
    bands = signed.reshape(len(signed), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def fewest_matches(compared: int, threshold: int = THRESHOLD, miss: float = MISS) -> int:
    """Agreements among ``compared`` hashes from which a similarity of ``threshold`` percent is likelier than ``miss``.

    With any similarity as likely beforehand, the posterior's upper tail is a sum of binomial terms.
    """
    t, likely = threshold / 100, 0.0
    for matches in range(compared + 1):
        likely += comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
        if likely >= miss:
            return matches
    return compared


def sign_documents(documents: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc, n_shingles, set_key, bands, signature) of every row; of copies in one batch, the first alone is signed."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                sets = shingle_sets(chunk.column("text"), SHINGLE_WORDS)
                keys = np.array(list(map(set_key, sets)), np.int64)
                _, first = np.unique(keys, return_index=True)
                first = np.sort(first[keys[first] != 0])
                signed = signatures([sets[i] for i in first])
                has = np.zeros(len(sets), np.int64)
                has[first] = 1
                ends = np.concatenate(([0], np.cumsum(has * BANDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys),
                        pa.ListArray.from_arrays(ends, band_keys(signed).ravel()), binary_rows(signed.astype(np.uint16).ravel(), has * HASHES),
                    ],
                    names=["doc", "n_shingles", "set_key", "bands", "signature"],
                )

    narrow = documents.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return narrow.mapInArrow(sign, "doc long, n_shingles long, set_key long, bands array<long>, signature binary")


def full_sets(documents: DataFrame, wanted: DataFrame, text: str = "text") -> DataFrame:
    """(set_key, shingles) of at least the sets in ``wanted``, each once."""
    bit = F.pmod("set_key", F.lit(_FILTER_BITS)) + 1
    built = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    found = np.zeros(_FILTER_BITS // 8, np.uint8)
    for row in built.collect():  # at most 2048 rows of 4 KB
        start = (row["n"] - 1) * len(row["bits"])
        found[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    kept = documents.sparkSession.sparkContext.broadcast(found)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                sets = {set_key(s): s for s in shingle_sets(chunk.column("text"), SHINGLE_WORDS) if len(s)}
                keys = np.array(list(sets), np.int64)
                at = keys & (_FILTER_BITS - 1)
                keys = keys[kept.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
                own = [sets[k] for k in keys.tolist()]
                shingles = np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64)
                ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.ListArray.from_arrays(ends, shingles)], names=["set_key", "shingles"])

    narrow = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    return narrow.mapInArrow(read, "set_key long, shingles array<long>").dropDuplicates(["set_key"])


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b, ...) with ``column`` of either set as left and right."""
    left = sets.select(F.col("set_key").alias("a"), F.col(column).alias("left"))
    return pairs.join(left, "a").join(sets.select(F.col("set_key").alias("b"), F.col(column).alias("right")), "b")


def likely_pairs(pairs: DataFrame, signed: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(a, b, matches) of the pairs whose signatures leave enough similarity possible."""
    steps = [(start, start + BATCH, fewest_matches(start + BATCH, threshold)) for start in range(0, HASHES, BATCH)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES) for c in ("left", "right"))
            matches, open_ = np.zeros(len(left), np.int64), np.arange(len(left))
            for start, stop, fewest in steps:
                matches[open_] += (left[open_, start:stop] == right[open_, start:stop]).sum(axis=1)
                open_ = open_[matches[open_] >= fewest]
            kept = pa.array(open_)
            yield pa.RecordBatch.from_arrays([batch.column("a").take(kept), batch.column("b").take(kept), pa.array(matches[open_])], names=["a", "b", "matches"])

    return _with_both(pairs, signed, "signature").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, matches long")


def linked_pairs(pairs: DataFrame, sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap by ``threshold`` percent of their union."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = left.values.to_numpy(), right.values.to_numpy()
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= threshold * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, sets, "shingles").select("a", "b", "left", "right").mapInArrow(verify, "a long, b long")


def hub_pairs(members: DataFrame) -> DataFrame:
    """(a, b): every set of a shared band (``members``: bucket, set_key) with the band's hub, each pair once."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    shared = members.join(sizes, "bucket").groupBy("set_key").agg(F.sum("n").alias("met"))
    hubs = members.join(shared, "set_key").groupBy("bucket").agg(F.max(F.struct("met", "set_key"))["set_key"].alias("a"))
    return members.join(hubs, "bucket").where("a <> set_key").select("a", F.col("set_key").alias("b")).distinct()


def open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` (bucket, set_key, ...) of buckets whose sets aren't all connected, with component and most, the largest one there."""
    labelled = members.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    counted = labelled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    most = counted.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("most"), F.count(F.lit(1)).alias("kinds"))
    return labelled.join(most.where("kinds > 1").drop("kinds"), "bucket")


def rare_shingles(sets: DataFrame, wanted: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(bucket, set_key, size, rest): each wanted set's rarest shingles, so many that a set similar enough must have one of them.

    ``rest`` counts the set's shingles from this one on. Shingles that no other wanted set has are the rarest; they
    use up places but are left out.
    """
    own = sets.join(wanted, "set_key", "left_semi").select("set_key", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket"))
    seen = own.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_set = Window.partitionBy("set_key")
    placed = own.join(seen, "bucket").withColumns({
        "place": F.row_number().over(of_set.orderBy("n", "bucket")), "shared": F.count(F.lit(1)).over(of_set),
    })
    rest = F.col("shared") - F.col("place") + 1
    return placed.withColumn("rest", rest).where(100 * F.col("rest") >= threshold * F.col("size")).select("bucket", "set_key", "size", "rest")


def open_pairs(members: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(a, b) of ``rare_shingles`` that share one and enough after it but aren't connected.

    The largest component of a shingle meets only the others.
    """
    x, y = members.where("component <> most").alias("x"), members.alias("y")
    met = x.join(y, "bucket").where(
        (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.most")) | (F.col("x.set_key") < F.col("y.set_key")))
        & ((100 + threshold) * F.least("x.rest", "y.rest") >= threshold * (F.col("x.size") + F.col("y.size")))
    )
    return met.select(F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct()


def linked_sets(documents: DataFrame, signed: DataFrame, text: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """(node, component) of every set that links with another, from the rows of ``sign_documents``."""
    in_bands = signed.select("set_key", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    members = materialize(in_bands.join(shared.select("bucket"), "bucket").distinct(), "bands")
    wanted = members.select("set_key").distinct()
    own = materialize(
        signed.where("size(bands) > 0").select("set_key", "signature").join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"]), "signatures"
    )
    sets = materialize(full_sets(documents, wanted, text), "sets")
    # Each set is first verified against the hub that its signature agrees with most.
    likely = likely_pairs(hub_pairs(members), own, threshold).groupBy("b").agg(F.max(F.struct("matches", "a"))["a"].alias("a"))
    links = materialize(linked_pairs(likely.select("a", "b"), sets, threshold), "links")
    components = connected_components(links)
    rest = rare_shingles(sets, open_members(members, components).select("set_key").distinct(), threshold)
    rest = open_pairs(materialize(open_members(rest, components), "shingles"), threshold)
    rest = likely_pairs(rest, own, threshold).select("a", "b")
    return connected_components(links.unionByName(materialize(linked_pairs(rest, sets, threshold), "links")))


def distinct_documents(documents: DataFrame, text: str = "text", id_col: str = "doc_id", threshold: int = THRESHOLD) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) of every row: the smallest id reachable by links, and whether it is the row's own.

    Null and empty texts and texts of white space have no shingles and are kept. Repeated rows stay
    repeated. A row without id links as any other; it is kept only where its component has no id at all.
    Other columns aren't read.
    """
    signed = materialize(sign_documents(documents, text, id_col), "signed")
    linked = linked_sets(documents, signed, text, threshold).withColumnRenamed("node", "set_key")
    first = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc").alias("doc"))
    first = first.join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = first.groupBy("component").agg(F.min("doc").alias("component_id"))
    ids = first.join(smallest, "component").select("set_key", "component_id")
    found = signed.select("doc", "n_shingles", "set_key").join(ids, "set_key", "left")
    component = F.coalesce("component_id", "doc")
    return found.select(F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc")).alias("kept"))


def distinct_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return distinct_documents(spark.read.parquet(f"{folder}/documents.parquet"))
