"""Finds credentials in texts, and removes them.

Some forms give themselves away: assigned passwords and tokens, cloud access ids, long hexadecimal
runs. Other parts of a credential look harmless alone: a user name, a short key, a server address.
Those are only reported where they complete each other: a part's scope reaches ``SCOPE`` characters to either
side, and one without both an identifier and a secret that begin in its scope is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.arrays import bound

_VALUE = """["']?\\x20*[:=]\\x20*["']?"""
_ASSIGN = rf"(?i:(?:password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)"
SHORTEST_VALUE = 6
#: Certain forms, in the order in which they are listed.
STRONG = {"assign": _ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: Names may follow an underscore, as in ``DB_USER``.
_NAME = "(?<![A-Za-z0-9])"
#: Parts that count only together.
WEAK = {
    "id": rf"{_NAME}(?i:user(?:_?name|_?id)?|login|client_?id|account_?id|access_?key_?id){_VALUE}[A-Za-z0-9_.@+-]{{3,}}",
    "key": rf"{_NAME}(?i:pwd|pass|passphrase|auth|credentials?|private_?key|secret_?(?:access_?)?key|client_?secret){_VALUE}[A-Za-z0-9+/_.=!@%-]{{4,}}"
    r"|(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": rf"{_NAME}(?i:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|s3|ftp)://[^\s\"'<>]+|{_NAME}(?i:host(?:name)?|server|endpoint){_VALUE}[A-Za-z0-9.-]{{4,}}",
}
IDENTIFIERS, SECRETS = ("access", "id"), ("assign", "hex", "key")
KINDS = (*STRONG, *WEAK)
SCOPE = 256
MASK = "[SECRET]"


def matches(text: Column, kind: str) -> Column:
    """Array of (start, rank, end) of a kind's leftmost non-overlapping matches, in code points."""
    pattern = F.lit(STRONG.get(kind) or WEAK[kind])
    keep = F.regexp_extract_all(text, pattern, F.lit(1)) if kind == "assign" else None
    found = F.arrays_zip(
        F.transform(F.split(text, STRONG.get(kind) or WEAK[kind]), lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m)).alias("size"),
        (F.transform(keep, lambda v: F.length(v) >= SHORTEST_VALUE) if keep is not None else F.array().cast("array<boolean>")).alias("keep"),
    )
    spans = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    rank = F.lit(KINDS.index(kind))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        kept = m["size"].isNotNull() & F.coalesce(m["keep"], F.lit(True))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), spans.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(STRONG.get(kind) or WEAK[kind]), placed).otherwise(spans)


def _starts(spans: Column) -> Column:
    """Where spans begin, in order; of those in one stretch of ``SCOPE`` characters, the first and last suffice."""
    stretch = lambda x: F.floor(x / SCOPE)
    among = lambda x, i, all_: ~F.coalesce((stretch(F.get(all_, i - 1)) == stretch(x)) & (stretch(F.get(all_, i + 1)) == stretch(x)), F.lit(False))
    return bound(F.array_sort(F.transform(spans, lambda s: s["start"])), lambda all_: F.filter(all_, lambda x, i: among(x, i, all_)))


def with_secret_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets``: an array of (start, rank, end), in order of start, then of kind (KINDS[rank]).

    Null and empty texts have none, repeated rows have the same. A column named secrets is replaced.
    """
    own = F.coalesce(text, F.lit(""))
    weak_hint = "|".join(f"(?:{p})" for p in (WEAK["id"], WEAK["key"]))
    strong = documents.withColumn("_strong", F.concat(*(matches(own, kind) for kind in STRONG)))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    among = lambda kinds: lambda s: s["rank"].isin([KINDS.index(k) for k in kinds])
    # Without a weak identifier or secret, the certain spans must hold both for anything to be completed.
    certain = F.exists("_strong", among(IDENTIFIERS)) & F.exists("_strong", among(SECRETS))
    weak = strong.withColumn("_weak", F.when(certain | own.rlike(weak_hint), F.concat(*(matches(own, kind) for kind in WEAK))).otherwise(nothing))
    parts = F.concat("_strong", "_weak")
    starts = F.struct(*(_starts(F.filter(parts, among(kinds))).alias(name) for name, kinds in (("ids", IDENTIFIERS), ("secrets", SECRETS))))
    near = lambda s, others: F.exists(others, lambda x: F.abs(x - s["start"]) <= SCOPE)
    linked = bound(starts, lambda of: F.filter("_weak", lambda s: near(s, of["ids"]) & near(s, of["secrets"])))
    found = F.when(F.size("_weak") > 0, F.concat("_strong", linked)).otherwise(F.col("_strong"))
    return weak.withColumn("secrets", F.sort_array(found)).drop("_strong", "_weak")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``MASK``."""
    def cut(state: Column, s: Column) -> Column:
        new = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.when(s["start"] >= state["at"], new).otherwise(state["out"]).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table in ``folder``."""
    found = with_secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    of = lambda rank: F.filter("secrets", lambda s: s["rank"] == rank)
    strong = F.filter("secrets", lambda s: s["rank"] < len(STRONG))
    counts = (F.size(of(KINDS.index(kind))).cast("long").alias(f"n_{kind}") for kind in STRONG)
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
