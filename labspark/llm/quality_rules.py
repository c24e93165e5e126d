"""Quality statistics of documents, and a learned decision list that rejects the poor ones.

The list is an ordered set of rules, each a conjunction of thresholds on the statistics. Rules are
learned one after the other on labelled documents that earlier rules leave: a rule grows by the
threshold that raises its precision most on two thirds of them, and is pruned from its end as
long as that helps on the rest. Rules become one conditional expression, so applying them is a projection.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.arrays import bound, words
from labspark.session import materialize

FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What rules may look at: shares, which don't depend on a text's length.
FEATURES = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "mark_share")
SAMPLE_DOCUMENTS = 20_000
QUANTILES = [0.005, 0.01, 0.02, *(i / 32 for i in range(1, 32)), 0.98, 0.99, 0.995]
LEAST_PRECISION = 0.9
LEAST_COVERED = 5


class Condition(NamedTuple):
    """A statistic that is at least (``above``) or below a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) < self.threshold


def _repeated_words(own: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    window = lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2])
    )
    # Sorted windows with their places; equal neighbours are repeats.
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    repeats = lambda s: F.array_sort(
        F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"]
        )
    )
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x
    )
    any_repeat = lambda h: F.size(F.array_distinct(h)) < F.size(h)
    return bound(
        bound(own, window),
        lambda h: F.when(any_repeat(h), bound(bound(placed(h), repeats), covered)).otherwise(F.lit(0)),
    )


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds word, symbol, line and repetition statistics, and the shares that rules look at.

    A null text counts as empty, with 0 in every column. Columns of the same names are replaced.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    per_word = bound(words(whole), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words"),
    ))
    counted = documents.withColumn("_words", per_word).withColumn("_lines", bound(lines, lambda x: F.struct(
        F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"),
    )))
    symbols = F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))
    counted = counted.withColumns({
        "n_words": F.col("_words.n_words").cast("long"), "word_chars": F.col("_words.word_chars").cast("long"),
        "n_symbols": symbols.cast("long"), "n_dup_lines": F.col("_lines.repeated").cast("long"),
        "n_repeat_words": F.col("_words.n_repeat_words").cast("long"),
        "_upper": F.regexp_count(whole, F.lit("[A-ZÀ-ÖØ-Þ]")), "_marks": F.regexp_count(whole, F.lit("[!?]")),
    })
    share = lambda part, of: F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0)).cast("double")
    return counted.withColumns({
        "word_length": share("word_chars", "n_words"), "symbol_share": share("n_symbols", "n_words"),
        "dup_line_share": share("n_dup_lines", "_lines.all"), "repeat_share": share("n_repeat_words", "n_words"),
        "upper_share": share("_upper", "word_chars"), "mark_share": share("_marks", "n_words"),
    }).drop("_words", "_lines", "_upper", "_marks")


def fails_base() -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _precision(poor: int, good: int) -> float:
    return (poor + 0.5) / (poor + good + 1)


def _all(conditions: Iterable[Condition]) -> Column:
    found = F.lit(True)
    for condition in conditions:
        found = found & condition.column()
    return found


def learn_rules(labelled: DataFrame, key: str = "doc_id") -> list[list[Condition]]:
    """Rules that reject poor documents, from rows of FEATURES and ``poor`` (boolean), by sequential covering.

    Each step counts labels per feature and bin in one aggregate; only these counts reach the driver.
    Without labels, or without a rule that is precise enough, the list is empty.
    """
    grow = F.pmod(F.xxhash64(key), F.lit(3)) < 2
    left, rules = labelled, []
    while True:  # each rule takes rows out of ``left``
        # Thresholds are quantiles of what earlier rules leave, closer together at both ends.
        found = left.agg(*(F.percentile_approx(f, QUANTILES, 1000).alias(f) for f in FEATURES)).first().asDict()
        cuts = {f: sorted(set(values or [])) for f, values in found.items()}
        rule: list[Condition] = []
        best = 0.0
        while True:
            bins = F.array(*(
                F.struct(F.lit(f).alias("feature"), sum(((F.col(f) >= c).cast("int") for c in cuts[f]), F.lit(0)).alias("bin"))
                for f in FEATURES
            ))
            counted = (
                left.where(grow & _all(rule)).select("poor", F.explode(bins).alias("at")).groupBy("at.feature", "at.bin")
                .agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect()
            )
            choices = []
            for feature, values in cuts.items():
                for i, value in enumerate(values):
                    for above in (True, False):
                        inside = [r for r in counted if r["feature"] == feature and (r["bin"] > i) == above]
                        poor, good = sum(r["poor"] for r in inside), sum(r["good"] for r in inside)
                        if poor + good >= LEAST_COVERED:
                            choices.append((_precision(poor, good), poor, Condition(feature, above, value)))
            choice = max(choices, default=None)
            if choice is None or choice[0] <= best + 1e-3:
                break
            best = choice[0]
            rule.append(choice[2])
        if not rule:
            break
        lengths = range(1, len(rule) + 1)
        held = left.where(~grow).agg(*(F.count_if(_all(rule[:n]) & (F.col("poor") == p)) for n in lengths for p in (True, False))).first()
        scores = [(_precision(held[2 * n - 2], held[2 * n - 1]), -n) for n in lengths]
        precision, length = max(scores)
        rule = rule[:-length]
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents to keep: the first rule that holds rejects, none keeps."""
    found = None
    for rule in rules:
        found = F.when(_all(rule), F.lit(False)) if found is None else found.when(_all(rule), F.lit(False))
    return F.lit(True) if found is None else found.otherwise(F.lit(True))


def learn_from_labels(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[list[Condition]]:
    """Rules from labelled documents (quality 0 is poor); above ``sample_documents``, from about so many.

    Documents that fail the base test are left out, as no rule is needed for them.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
    share = min(1.0, sample_documents / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About sample_documents rows at most, so texts without a sampled label stay where they are.
    found = with_statistics(documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    # Written before it is filtered: a filter would compute the statistics a second time.
    measured = materialize(found.select("doc_id", "poor", "n_words", "n_repeat_words", *FEATURES), "labelled")
    return learn_rules(measured.where(~fails_base()))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every row of the ``documents`` table in ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rules = learn_from_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_statistics(documents.select("doc_id", "text")).select(
        "doc_id", *STATISTICS, fails_base().alias("base_failed"), (~fails_base() & verdict(rules)).alias("kept")
    )
