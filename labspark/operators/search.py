"""Substring search of many terms over a large text column without testing every pair.

A text containing a term contains every piece of it. Pieces are pairs of characters, single
characters, and the empty text, which every text contains. Each term is joined on one piece: its
rarest pair, or a character if it has no pair without wildcards, or the empty piece if it has no
literal character at all. The real predicate is then checked. Only pieces that occur in some term leave the
texts' side, so a handful of terms moves little of a large table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(folded: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(folded), F.lit(1)))
    of = lambda size: F.transform(places, lambda i: F.substring(folded, i, size))
    return F.array_distinct(F.concat(of(2), of(1), F.array(F.lit(""))))


def contains_pairs(
    texts: DataFrame,
    id_col: str,
    text_col: str,
    terms: DataFrame,
    fold: Callable[[Column], Column],
    matches: Callable[[Column, Column], Column],
    wildcards: str = "",
) -> DataFrame:
    """(term, text row) pairs where ``matches(text, term)`` holds; all text columns kept.

    ``fold`` is the case folding both sides are compared under and ``wildcards`` the
    characters that are not literal in a term. ``id_col`` must be unique in ``texts``.
    """
    named = texts.filter(F.col(text_col).isNotNull())
    terms = terms.select("term").filter(F.col("term").isNotNull()).distinct()

    def literal(piece: Column) -> Column:
        return reduce(lambda all_, sign: all_ & ~piece.contains(sign), wildcards, F.lit(True))

    # Only a term's longest kind: else every text would keep the pieces that all texts share.
    own = terms.select("term", F.filter(_pieces(fold(F.col("term"))), literal).alias("_own"))
    longest = F.array_max(F.transform("_own", lambda piece: F.length(piece)))
    own = own.withColumn("_longest", longest)
    of_terms = own.select("term", F.explode(F.filter("_own", lambda piece: F.length(piece) == F.col("_longest"))).alias("_piece"))
    of_texts = named.select(F.col(id_col).alias("_gid"), F.explode(_pieces(fold(F.col(text_col)))).alias("_piece"))
    counts = of_texts.join(of_terms.select("_piece").distinct(), "_piece").groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    rarest = F.min_by("_piece", F.coalesce("_n", F.lit(0)))
    chosen = of_terms.join(counts, "_piece", "left").groupBy("term").agg(rarest.alias("_piece"))
    met = chosen.join(of_texts, "_piece").select("term", "_gid")
    return met.join(named, F.col("_gid") == F.col(id_col)).filter(
        matches(F.col(text_col), F.col("term"))
    ).select("term", *named.columns)
