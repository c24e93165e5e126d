"""Exact k-means over embeddings, with the components dealt over shards.

Vectors are cut into blocks of columns, and each block is stored as a shard of its own. A task holds a
few rows of one shard and the slice of the centroids that belongs to it, and computes partial distances.
These are added over the shards of a vector, and the smallest sum names its centroid. Each shard then
moves its own slice of the centroids. All numbers are integers, so neither the order of sums nor the
number of shards changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.session import materialize, new_work_folder

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
SHARDS = 4
SEED = "1"
#: Vectors whose columns are kept in one row of a shard.
CHUNK = 4096
#: Components beyond this could give distances that don't fit 64 bits.
LARGEST = 2**27


def whole_vectors(vectors: DataFrame, vector: str = "embedding", id_col: str = "vec_id", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(id, x) of the vectors with all their components finite; x holds floor(scale * component)."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    kept = vectors.where((F.size(vector) == components) & finite)
    return kept.select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("x")
    )


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: str = SEED) -> np.ndarray:
    """The vectors with the smallest hash of seed and id, in that order; fewer if there aren't as many.

    Rows of one id are taken in the order of their components.
    """
    drawn = whole.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("drawn"), "x")
    return np.array([row["x"] for row in drawn.orderBy("drawn", "x").limit(clusters).collect()], np.int64)


def write_shards(whole: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The columns of all vectors by shard: (chunk, ids, columns, shard), with ids in the first shard only."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                values = part.column("x").flatten().to_numpy().reshape(len(part), -1)
                if max(values.max(), -values.min() - 1) >= LARGEST:
                    raise ValueError(f"a scaled component lies outside -{LARGEST} to {LARGEST - 1}")
                columns = np.array_split(values, shards, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([chunk] * shards), pa.array([part.column("id").to_pylist()] + [None] * (shards - 1), pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in columns]), pa.array(range(shards), pa.int32()),
                    ],
                    names=["chunk", "ids", "columns", "shard"],
                )
                chunk += 1

    path = new_work_folder(whole.sparkSession, "vectors")
    stored = "chunk long, ids array<long>, columns binary, shard int"
    whole.mapInArrow(cut, stored).write.partitionBy("shard").parquet(path)
    return whole.sparkSession.read.schema(stored).parquet(path)


def nearest_centroids(shards: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """Per chunk, the number of each vector's nearest centroid (the smallest on ties) and the squared distance."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, shard, columns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = slices[shard]
                x = np.frombuffer(columns, np.int64).reshape(-1, own.shape[1])
                partial = np.stack([((x - centroid) ** 2).sum(axis=1) for centroid in own], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([partial.tobytes()])], names=["chunk", "partial"])

    def nearest(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(partial, np.int64) for partial in table.column("partial").to_pylist())
        total = total.reshape(-1, len(slices[0]))
        best = total.argmin(axis=1)
        distance = np.take_along_axis(total, best[:, None], axis=1)
        return pa.table({"chunk": [key[0].as_py()], "clusters": [best.astype(np.int32).tobytes()], "distances": [distance.tobytes()]})

    partial = shards.select("chunk", "shard", "columns").mapInArrow(measure, "chunk long, partial binary")
    return partial.groupBy("chunk").applyInArrow(nearest, "chunk long, clusters binary, distances binary")


def moved_slices(shards: DataFrame, nearest: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """The slice of each shard after its centroids have moved to the means of their vectors, rounded down."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}  # by shard: sums of the columns and, last, the number of vectors
        for batch in batches:
            for shard, columns, clusters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x = np.frombuffer(columns, np.int64).reshape(-1, slices[shard].shape[1])
                own = sums.setdefault(shard, np.zeros((len(slices[shard]), x.shape[1] + 1), np.int64))
                np.add.at(own, np.frombuffer(clusters, np.int32), np.pad(x, ((0, 0), (0, 1)), constant_values=1))
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()])], names=["shard", "sums"]
            )

    def move(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        total = sum(np.frombuffer(x, np.int64) for x in table.column("sums").to_pylist()).reshape(len(slices[shard]), -1)
        count = total[:, -1:]
        moved = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), slices[shard])
        return pa.table({"shard": pa.array([shard], pa.int32()), "slice": [moved.tobytes()]})

    joined = shards.select("chunk", "shard", "columns").join(nearest.select("chunk", "clusters"), "chunk")
    summed = joined.select("shard", "columns", "clusters").mapInArrow(add, "shard int, sums binary")
    found = summed.groupBy("shard").applyInArrow(move, "shard int, slice binary").orderBy("shard").collect()
    return [np.frombuffer(row["slice"], np.int64).reshape(slices[row["shard"]].shape) for row in found]


def cluster_vectors(
    vectors: DataFrame, vector: str = "embedding", id_col: str = "vec_id", clusters: int = CLUSTERS, rounds: int = ROUNDS,
    components: int = COMPONENTS, scale: int = SCALE, shards: int = SHARDS,
) -> tuple[DataFrame, np.ndarray]:
    """(id_col, cluster, distance) of every whole vector, and the final centroids.

    Vectors that are null, of another length, or with null or non-finite components are left out.
    Repeated rows and rows without id count as any other. Other columns aren't read. With fewer vectors
    than ``clusters`` there are as many centroids as vectors; an empty table has none and gives no rows.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vector, id_col, components, scale)
    result = f"`{id_col}` long, cluster int, distance long"
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return spark.createDataFrame([], result), centroids.reshape(0, components)
    stored = write_shards(whole, shards)
    slices = np.array_split(centroids, shards, axis=1)
    for _ in range(rounds):
        slices = moved_slices(stored, nearest_centroids(stored, slices), slices)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, distances in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(np.frombuffer(clusters, np.int32)), pa.array(np.frombuffer(distances, np.int64))],
                    names=[id_col, "cluster", "distance"],
                )

    names = stored.where("shard = 0").select("chunk", "ids")
    found = names.join(nearest_centroids(stored, slices), "chunk").select("ids", "clusters", "distances")
    return found.mapInArrow(listed, result), np.concatenate(slices, axis=1)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the ``embeddings`` table in ``folder``, each with its inertia and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = materialize(found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    rows = [(cluster, own, sum(inertia.values()), digest[cluster]) for cluster, own in inertia.items()]
    sums = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
