"""The whole pipeline over a small table: what each stage takes out, and what stays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_of_unknown_scripts_go(spark):
    words = ["the sea and the land", "der See und das Land"]
    rows = [(i, words[i % 2], ("en", "de")[i % 2]) for i in range(40)] + [(50, "日本語", None), (51, "日本語 land", None), (52, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40), 51}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(200)) for x in "abcd")
    rows = [(None, a), (None, a + " end"), (5, b), (3, b + " end"), (None, b), (7, c), (7, d), (7, d)]
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    got = sorted((r.doc_id or 0, r.text[0]) for r in kept.collect())
    assert got == [(0, "a"), (3, "b"), (7, "c"), (7, "d")]


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    copy = docs.where(F.length("text") > 1000).orderBy("doc_id").limit(1)
    # Made-up additions: a copy with a higher id, one with a credential, one without letters.
    more = copy.withColumn("doc_id", F.lit(10**9)).unionByName(
        copy.withColumns({"doc_id": F.lit(10**9 + 1), "text": F.concat(F.reverse("text"), F.lit(" password=abc123def"))})
    ).unionByName(copy.withColumns({"doc_id": F.lit(10**9 + 2), "text": F.concat_ws(" ", F.sequence(F.lit(1), F.lit(99)).cast("array<string>"))}))
    docs, left = docs.unionByName(more.select(*docs.columns)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 10**9 + 2 in left["quality_rules"] and 10**9 + 2 not in left["language_id"]
    assert 10**9 in left["language_id"] and 10**9 not in left["near_duplicates"]
    assert left["secret_scan"] == left["near_duplicates"]
    assert docs.where(F.col("text").endswith(" [SECRET]")).count() == 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left["secret_scan"]
