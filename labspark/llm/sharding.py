"""Spreads documents over shards of nearly equal bytes by a histogram sort.

Documents are ordered by a 64-bit key: the hash of their text, and below it one of their id, so
equal texts lie side by side. Shards are ranges of that key, cut between texts, so copies stay together. A
text whose copies outweigh an even share has a shard of its own, and the others share out the rest. To find where one range ends, the exact
bytes below evenly spaced probes are counted, first over the whole key space, then only in the
intervals that hold a boundary, until each interval is small enough. Rows move once, at the end.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.session import materialize

SHARDS = 40
ROW_BYTES = 16
TOLERANCE = 0.005
_TEXT_BITS, _KEY_BITS, _PROBE_BITS = 40, 63, 8
_SPREAD = 64  # parts of a shard that are numbered side by side


def sort_key(text: Column, doc_id: Column) -> Column:
    """63 bits: 40 of the text's hash, then 23 of the id's."""
    low = _KEY_BITS - _TEXT_BITS
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - _TEXT_BITS)
    return F.shiftleft(high, low) + F.shiftrightunsigned(F.xxhash64(text, doc_id), 64 - low)


def find_splitters(sized: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """Upper key bounds of all shards but the last, for rows of (key, size).

    Each round sends at most 256 sums per open boundary to the driver. An empty table puts all
    bounds at 0.
    """
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    known = {i: (0, 0.0) for i in targets}  # by boundary: its interval and the bytes before it
    bits = 0
    while known:
        step = min(_PROBE_BITS, _KEY_BITS - bits)
        at = F.shiftright("key", _KEY_BITS - bits)
        rows = sized if not bits else sized.where(at.isin(sorted({interval for interval, _ in known.values()})))
        bits += step
        counted = rows.groupBy(F.shiftright("key", _KEY_BITS - bits).alias("at")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")
        )
        sums = {row["at"]: (int(row["bytes"]), row["n"]) for row in counted.collect()}
        for i, (interval, before) in list(known.items()):
            inside = sorted(x for x in sums if x >> step == interval)
            ends = list(accumulate((sums[x][0] for x in inside), initial=before))
            # The interval of the boundary: the first that ends at or above its target.
            n = next((n for n in range(len(inside)) if ends[n + 1] >= targets[i]), None)
            if n is None:
                found[i] = min((interval + 1) << (_KEY_BITS - bits + step), 2**_KEY_BITS - 1)
            else:
                own, rows_there = sums[inside[n]]
                if own > tolerance * total / shards and rows_there > 1 and bits < _TEXT_BITS:
                    known[i] = (inside[n], ends[n])
                    continue
                after = ends[n + 1] - targets[i] <= targets[i] - ends[n]
                found[i] = (inside[n] + after) << (_KEY_BITS - bits)
            del known[i]
    return [found[i] for i in sorted(found)]


def _text_part(key: Column) -> Column:
    return F.shiftright(key, _KEY_BITS - _TEXT_BITS)


def heavy_texts(sized: DataFrame, shards: int = SHARDS) -> list[int]:
    """The texts (by the upper part of their key) whose copies outweigh an even share of what heavier ones leave."""
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    largest = sized.groupBy(_text_part(F.col("key")).alias("text")).agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "text").limit(shards)
    found: list[int] = []
    for text, size in largest.collect():
        if len(found) == shards - 1 or size * (shards - len(found)) <= total:
            break
        found.append(text)
        total -= size
    return found


def assign_shards(sized: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Adds shard and slot (gapless from 0 in each shard) to rows of (key, size, ...).

    Rows with equal keys (repeated rows) stay in one shard. Columns named shard or slot are replaced.
    """
    heavy, text = heavy_texts(sized, shards), _text_part(F.col("key"))
    splitters = find_splitters(sized.where(~text.isin(heavy)), shards - len(heavy), tolerance)
    shard = sum(((F.col("key") >= F.lit(s)).cast("int") for s in splitters), F.lit(0))
    for number, own in enumerate(heavy, shards - len(heavy)):
        shard = F.when(text == own, number).otherwise(shard)
    placed = sized.withColumn("shard", shard).withColumn("_part", F.pmod(F.hash("key"), F.lit(_SPREAD)))
    # One row per shard and part, whatever the number of documents.
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    counts = counts.select("shard", "_part", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("key"))
    return placed.join(F.broadcast(counts), ["shard", "_part"]).withColumn("slot", F.col("_before") + place - 1).drop("_part", "_before")


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: its size, a checksum of its text, its shard and its slot there.

    A null text has no bytes besides the row's own ``ROW_BYTES``, and shares the place of empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(
        documents.select(
            F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), sort_key(text, F.col("doc_id")).alias("key"),
        ),
        "sizes",
    )
    return assign_shards(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the ``documents`` table in ``folder``."""
    return document_shards(spark.read.parquet(f"{folder}/documents.parquet"))
