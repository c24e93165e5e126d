"""Language identification by known words, with character n-grams for the others.

A word seen in training counts with its log frequency in each language. An unseen word is judged
by its longest character n-grams that are known, and by shorter ones only if none is. Words and n-grams
are counted by Spark; the model holds a hash and a few numbers for each, never the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labspark.llm.batches import text_chunks
from labspark.session import materialize

UNKNOWN = "und"
#: Bound of the training sample for each language, whatever the size of the table.
SAMPLE_DOCUMENTS = 10_000
LONGEST_GRAM = 5
_SEED = 42  # of Spark's xxhash64
_MOST_CACHED = 400_000
_WORD = re.compile(r"[^\W\d_]+")


class Weights(NamedTuple):
    """Sorted hashes of texts, and for each how much it speaks for every language."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``texts`` are known, and the values of those."""
        import xxhash

        hashes = np.array([xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), _SEED) for text in texts], np.uint64).view(np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), max(0, len(self.keys) - 1))
        known = self.keys[at] == hashes if len(self.keys) else np.zeros(len(texts), bool)
        return known, self.values[at[known]]


class LanguageModel:
    """Per-language log likelihoods of words and of character n-grams."""

    def __init__(self, languages: list[str], words: Weights, grams: Weights):
        self.languages, self.words, self.grams = languages, words, grams
        self.clear()

    def clear(self) -> None:
        """Forget the words met so far."""
        self.met: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.languages) + 2))  # by language; then 1 if it is known, and 1 if it has a letter

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of ``scores`` for each word; all zeros for a language part of which nothing is known."""
        out, languages = np.zeros((len(words), len(self.languages) + 2)), len(self.languages)
        known, values = self.words.find(words)
        out[known, :languages], out[known, languages] = values, 1
        rest = np.flatnonzero(~known)
        for n in range(LONGEST_GRAM, 0, -1):
            marked = [(i, f"^{words[i]}$") for i in rest.tolist()]
            grams = [(i, word[at : at + n]) for i, word in marked for at in range(len(word) - n + 1)]
            known, values = self.grams.find([gram for _, gram in grams])
            owner = np.array([i for i, _ in grams], np.int64)[known]
            hits = np.bincount(owner, minlength=len(words))
            found = np.flatnonzero(hits)
            for column in range(languages):
                out[found, column] = np.bincount(owner, values[:, column], len(words))[found] / hits[found]
            out[found, languages] = 1
            rest = rest[hits[rest] == 0]
        out[:, -1] = [any(map(str.isalpha, word)) for word in words]
        return out

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its share, and whether any word or n-gram of the text is known.

        Texts without letters are ``und`` with 0. Of languages that are equally likely, the first by name is taken.
        """
        if len(self.met) > _MOST_CACHED:
            self.clear()
        found = [_WORD.findall(text.lower()) for text in texts]
        new = list(dict.fromkeys(word for word in chain.from_iterable(found) if word not in self.met))
        if new:
            self.met |= zip(new, range(len(self.met), len(self.met) + len(new)))
            self.scores = np.concatenate((self.scores, self.word_scores(new)))
        places = np.fromiter(map(self.met.__getitem__, chain.from_iterable(found)), np.int64)
        sizes = np.array(list(map(len, found)), np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        *total, known, letters = (np.bincount(owner, column[places], len(texts)) for column in self.scores.T)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        # Words of one text aren't independent, so their evidence is damped.
        total = np.stack(total, axis=1)
        scaled = total / np.sqrt(np.maximum(sizes, 1))[:, None]
        share = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        best, named = total.argmax(axis=1), letters > 0
        score = share[np.arange(len(texts)), best] / share.sum(axis=1) * named
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best.tolist(), named.tolist(), strict=True)], score, (known > 0) & named

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language of one text and its share."""
        languages, scores, _ = self.judge([text])
        return languages[0], float(scores[0])


def _weights(counts: DataFrame, languages: list[str]) -> Weights:
    """Log frequency in each language, less the mean over languages, from rows of (key, lang, n)."""
    sums = (F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).cast("float").alias(f"n{i}") for i, lang in enumerate(languages))
    found = counts.groupBy(F.xxhash64("key").alias("key")).agg(*sums).toArrow()
    keys = found.column("key").to_numpy()
    values = np.stack([found.column(f"n{i}").to_numpy() for i in range(len(languages))], axis=1) + np.float32(0.5)
    values = np.log(values / values.sum(axis=0, dtype=np.float64).astype(np.float32))
    order = np.argsort(keys)
    return Weights(keys[order], (values - values.mean(axis=1, keepdims=True))[order])


def train_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learns from (text, lang, key) every word of the sampled documents and its n-grams.

    Of a language with more than ``sample_documents`` rows, about so many are read, chosen by the hash of ``key``.
    Repeated rows count each time.
    """
    labelled = labelled.where("text is not null and lang is not null")
    rows = dict(labelled.groupBy("lang").count().collect())
    if not rows:
        nothing = Weights(np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
        return LanguageModel([], nothing, nothing)
    # The hash must be below the language's share of this range.
    fine = 2**40
    limits = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, fine * min(n, sample_documents) // n)))
    sample = labelled.where(F.pmod(F.xxhash64("key"), F.lit(fine)) < limits[F.col("lang")])
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("key")).where("key <> ''")
    words = materialize(words.groupBy("lang", "key").agg(F.count(F.lit(1)).alias("n")), "words")
    marked = F.concat(F.lit("^"), "key", F.lit("$"))
    parts = F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))), lambda at, n=n: F.substring(marked, at, F.lit(n)))
        for n in range(1, LONGEST_GRAM + 1)
    )))
    grams = words.select("lang", "n", F.explode(parts).alias("key")).where(~F.col("key").isin("^", "$"))
    languages = sorted(rows)
    return LanguageModel(languages, _weights(words, languages), _weights(grams, languages))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with lang_pred and score; null texts and those without letters are ``und`` with 0.

    ``lang_known`` says whether any word or n-gram of the text is known; without, lang_pred is a mere guess.
    Columns of those names are replaced.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*broadcast.value)
        for batch in batches:
            for chunk in text_chunks(batch, text):
                judged = map(pa.array, own.judge([x or "" for x in chunk.column(text).to_pylist()]))
                yield pa.RecordBatch.from_arrays([*chunk.columns, *judged], names=[*chunk.schema.names, *added.names])

    added = StructType().add("lang_pred", "string").add("score", "double").add("lang_known", "boolean")
    kept = documents.drop(*added.names)
    return kept.mapInArrow(identify, StructType([*kept.schema.fields, *added.fields]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on_documents(documents: DataFrame) -> LanguageModel:
    """A model of the documents that aren't held out."""
    return train_language_model(documents.where(~held_out()).select("text", "lang", F.col("doc_id").alias("key")))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every row of the ``documents`` table in ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(documents.select("doc_id", "text"), train_on_documents(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
