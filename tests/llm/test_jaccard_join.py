"""The near-duplicate join against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from labspark.llm.components import connected_components
from labspark.llm.jaccard_join import near_duplicate_groups


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=4))
    shared = [word() for _ in range(30)]  # a passage that many texts hold
    base = [word() for _ in range(90)]
    texts = [None, "", " \t\n", "One two", "one  TWO\n", "one two three", "É a b c d", "é a b c d"]
    for _ in range(40):  # near copies: some link only through others
        edited = list(base)
        for _ in range(draw.randint(0, 4)):
            edited[draw.randrange(90)] = word()
        texts.append(" ".join(edited))
    texts += [" ".join([word() for _ in range(60)] + shared) for _ in range(25)]
    texts += [texts[-1]] * 3 + [" ".join(shared * 200)]
    rows = [(i * 7 % 101, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_key", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents.repartition(5)).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g"
    documents = spark.createDataFrame([(4, text), (4, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(documents).collect()), key=str)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(100, 99), (7, 7)], "a long, b long")))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(1, 61), 1), 99: 99, 100: 99}


def test_edits_at_the_front_and_other_thresholds(spark):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)]
    for i in range(30):  # each links with the base text, few with each other
        edited = list(base)
        for at in draw.sample(range(190), 4):
            edited[at] = f"x{i}y{at}"
        texts.append(" ".join(edited))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(documents).collect()} == {0}
    alone = near_duplicate_groups(documents.union(documents.limit(1)), threshold=100).collect()
    assert all(r.doc_id == r.component_id for r in alone)
