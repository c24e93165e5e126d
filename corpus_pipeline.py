"""Turns the ``documents`` table into packed training windows.

Poor documents and those without a language go, one document of each near-duplicate group stays,
secrets are masked, and what is left is packed. Each stage takes (spark, docs, folder) and works on
all documents that the stage before it kept; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm import jaccard_join, language_id, packing, quality_rules, secret_scan
from labspark.llm.byte_tokens import VOCABULARY, vocabulary_path
from labspark.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base test and the rules learned from the ``labels`` table."""
    rules = quality_rules.learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = quality_rules.with_statistics(docs)
    return judged.where(~quality_rules.fails_base() & quality_rules.verdict(rules)).select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without any letter, known word or known n-gram go."""
    found = language_id.identify_languages(docs, language_id.train_on_documents(docs))
    return found.where("lang_known").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; those without an id come last.

    Ids may be missing or used twice, so rows are told apart by id and text together.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.near_duplicate_groups(keyed, id_col="_row").select("_row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    rows = keyed.select("_row", "doc_id").distinct().join(groups, "_row")
    first = rows.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = secret_scan.with_secret_spans(docs)
    clean = found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token windows of all documents."""
    return packing.pack_documents(docs, vocabulary_path(VOCABULARY))


STAGES = [
    ("quality_rules", keep_good),
    ("language_id", keep_languages),
    ("near_duplicates", keep_distinct),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``folder``; each is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
