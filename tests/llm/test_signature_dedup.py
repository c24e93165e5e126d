"""Banded near-duplicate search against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from labspark.llm.signature_dedup import HASHES, distinct_documents, fewest_matches, signatures


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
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
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def test_groups_equal_brute_force(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdeé", k=4))
    shared = [word() for _ in range(30)]  # a passage that many texts hold
    texts = [None, "", " \t\n", "One two", "one  TWO\n", "one two three", "É a b c", "é a b c"]
    for size in (40, 90, 150):
        base = [word() for _ in range(size)]
        for _ in range(40):  # near copies: some link only through others
            edited = list(base)
            for _ in range(draw.randint(0, size // 20)):
                edited[draw.randrange(size)] = word()
            texts.append(" ".join(edited))
    texts += [" ".join([word() for _ in range(60)] + shared) for _ in range(25)]
    texts += [texts[-1]] * 3 + [" ".join(shared * 200)]
    rows = [(i * 7 % 401, text) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bands", F.lit("clash"))
    got = {r.doc_id: tuple(r)[1:] for r in distinct_documents(documents.repartition(5)).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g"
    documents = spark.createDataFrame([(4, text), (4, text), (None, text), (None, None), (None, "x")], "doc_id long, text string")
    got = sorted((tuple(r) for r in distinct_documents(documents).collect()), key=str)
    assert got == [(4, 4, 4, True), (4, 4, 4, True), (None, 0, None, True), (None, 1, None, True), (None, 4, 4, False)]
    assert distinct_documents(documents.limit(0)).count() == 0


def test_agreements_follow_similarity():
    draw = np.random.default_rng(2)
    shares = []
    for _ in range(60):
        common, own = draw.integers(0, 2**64, 160, dtype=np.uint64), draw.integers(0, 2**64, (2, 20), dtype=np.uint64)
        a, b = signatures([np.concatenate((common, own[0])), np.concatenate((common, own[1]))])
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 0.8) < 0.01
    assert np.std(shares) < 1.5 * (0.8 * 0.2 / HASHES) ** 0.5


def test_pruning_bound_is_the_posterior_tail():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for compared in (40, 200):
        tail = lambda m, n=compared: (lambda p: p[grid >= 0.8].sum() / p.sum())(grid**m * (1 - grid) ** (n - m))
        fewest = fewest_matches(compared)
        assert tail(fewest) >= 1e-6 > tail(fewest - 1)
