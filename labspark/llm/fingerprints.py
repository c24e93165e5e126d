"""Fingerprints of texts by closed syncmers.

A run of ``RUN`` words is an anchor if the smallest of its words' hashes is its first or its last. Whether
it is depends on nothing around it, so texts that share a passage share its anchors, in order, wherever it
stands. An edit only touches anchors that overlap it. Both ends of a text are padded, so short
texts have anchors too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labspark.llm.arrays import bound, words

RUN = 8
_LARGEST = 2**63 - 1
_BUCKET = 2048  # documents handled side by side
_SEGMENTS = 64


def anchors(text: Column, run: int = RUN) -> Column:
    """The distinct anchors of a text in order, as 31-bit hashes; none for a text without words."""
    pad = F.array_repeat(F.lit(_LARGEST), run - 1)
    hashes = F.concat(pad, F.transform(words(text), lambda word: F.xxhash64(word)), pad)

    def chosen(h: Column) -> Column:
        value = lambda x, i: F.when(
            F.array_min(F.slice(h, i + 1, run)) == F.least(x, h[i + run - 1]),
            F.shiftrightunsigned(F.xxhash64(F.slice(h, i + 1, run)), 33).cast("int"),
        )
        firsts = F.slice(h, 1, F.size(h) - run + 1)
        return F.array_distinct(F.array_compact(F.transform(firsts, value)))

    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), bound(hashes, chosen)).otherwise(F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Twice the anchors that both have in the same position, over all anchors of both; 1 if neither has any.

    Of the anchors in common, those count that follow the same one in both texts. So a passage that moved as a whole
    loses an anchor or two, and the same sentences in another order lose most of theirs.
    """
    total = F.size(a) + F.size(b)
    # Both hold the common anchors, each in its own order; a pair packs an anchor and the one before it.
    follows = lambda common: F.transform(common, lambda x, i: x.cast("long") * F.lit(2**32) + F.coalesce(F.get(common, i - 1), F.lit(-1)))
    in_order = F.array_intersect(bound(F.array_intersect(a, b), follows), bound(F.array_intersect(b, a), follows))
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(in_order) / total)


def printed(found: Column) -> Column:
    """Anchors as one string of hexadecimal numbers."""
    return F.array_join(F.transform(found, lambda x: F.hex(x)), " ")


def _bucket(documents: DataFrame, id_col: str) -> Column:
    """A number that grows with the id, shared by about ``_BUCKET`` rows; -1 for a null id.

    Ids are cut at their quantiles and evenly in between, so a few far ids don't put the others into one range.
    """
    steps = [i / _SEGMENTS for i in range(1, _SEGMENTS)]
    low, high, n, cuts = documents.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1)), F.percentile_approx(id_col, steps, 10_000)).first()
    edges = F.array(*(F.lit(edge) for edge in sorted({float(e or 0) for e in (low, high, *(cuts or []))})))
    finer = -(-n // (_BUCKET * _SEGMENTS)) or 1
    value = F.col(id_col).cast("double")

    def inside(segment: Column) -> Column:
        start, end = F.get(edges, segment - 1), F.get(edges, segment)
        return segment * F.lit(finer) + F.coalesce(F.floor((value - start) / (end - start) * finer), F.lit(0))

    return F.when(value.isNull(), F.lit(-1)).otherwise(bound(F.size(F.filter(edges, lambda edge: edge <= value)), inside)).cast("long")


def with_next(documents: DataFrame, derived: dict[str, Callable[[Column], Column]], id_col: str = "doc_id") -> DataFrame:
    """Adds next_text and, for each of ``derived`` (name: function of a text), the value of this and of the next row.

    The next row is that of the next smaller id; the last row is followed by the first. Rows are
    dealt by ranges of ids, so no window spans the table; each range gets the first text of the one
    below. Rows with a null id come last, rows of the same id in descending order of their texts.
    """
    dealt = documents.withColumn("_bucket", _bucket(documents, id_col))
    # One row per range, the largest; combined before the shuffle.
    tops = dealt.groupBy("_bucket").agg(F.max(F.struct(id_col, "text"))["text"].alias("text"))
    around = Window.orderBy(F.desc("_bucket"))
    places = dealt.groupBy("_bucket").agg(F.lit(1)).select(
        "_bucket", F.lead("_bucket").over(around).alias("_next"), F.first("_bucket").over(around).alias("_start")
    ).select("_bucket", F.coalesce("_next", "_start").alias("_next"))
    values = lambda text: F.struct(text.alias("text"), *(make(text).alias(name) for name, make in derived.items()))
    firsts = tops.select(F.col("_bucket").alias("_next"), values(F.col("text")).alias("_first"))
    below = places.join(firsts, "_next").select("_bucket", "_first")
    own = dealt.withColumns({name: make(F.col("text")) for name, make in derived.items()})
    after = Window.partitionBy("_bucket").orderBy(F.desc_nulls_last(id_col), F.desc("text"))
    found = own.withColumn("_after", F.lead(F.struct("text", *derived)).over(after)).join(below, "_bucket", "left")
    following = F.coalesce("_after", "_first")
    return found.withColumns({f"next_{c}": following[c] for c in ("text", *derived)}).drop("_bucket", "_after", "_first")


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text, and of the text with its last third taken from the next document.

    A null text counts as empty.
    """
    own = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = with_next(own, {"anchors": anchors})
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third))
    found = found.withColumn("edited", edited).withColumn("edited_anchors", anchors(F.col("edited")))
    return found.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("anchors")).alias("fingerprint"), printed(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table in ``folder``."""
    return compared_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
