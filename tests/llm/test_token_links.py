"""Token links against a plain version built on the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from labspark.llm import token_links
from labspark.llm.byte_tokens import VOCABULARY, vocabulary_path
from labspark.llm.piece_codec import MODEL


def byte_alphabet():
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=vocabulary_path(MODEL)), byte_alphabet()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        groups, links = [], []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            left = [bytes(letters[c] for c in first.id_to_token(x)) for x in a]
            right = list(map(piece_bytes, b))
            if b"".join(left) == b"".join(right) == (" " + text).encode():
                ends_a, ends_b = list(accumulate(map(len, left))), list(accumulate(map(len, right)))
                i = j = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
                    groups.append((a[i:k], b[j:m]))
                    links.append((a[k - 1], b[m - 1]))
                    i, j = k, m
        found.append((groups, links))
    counts = Counter(link for _, links in found for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    rows = []
    for groups, links in found:
        listed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(listed.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    odd = [None, "", " ", "  a", "a  b   ", "a \n b\n\nc\n", "x ", "▁a", "日本 語", "🙂 x́", "<s> <0x41> <|endoftext|>", "\x00 \x1c!\x1ca\x85b", "a" * 300, "don't  we'll", "a　b\tc"]
    odd += ["".join(draw.choices(" \n\tab.'s1é日\x00", k=draw.randint(1, 40))) for _ in range(400)]
    words = ["the", "The", "sampling", "unverifiable", "café,", "3.14", "naïve", "(x)"]
    return odd + [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(200)] + ["the the sampling " * 3000] * 3


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_a_plain_version(spark, texts, monkeypatch, small):
    if small:  # many chunks, so that merged runs are merged again
        for name, value in (("CHUNK_BYTES", 300), ("FAN_IN", 3), ("RETURNED", 2)):
            monkeypatch.setattr(token_links, name, value)
        texts = texts[:60]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("chunk", F.lit("clash")).repartition(3)
    found = token_links.link_tokens(documents, vocabulary_path(VOCABULARY), vocabulary_path(MODEL))
    assert [tuple(r)[1:] for r in sorted(found.collect())] == brute_force(texts)


def test_repeated_rows_null_ids_and_empty_table(spark):
    documents = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a"), (5, None)], "doc_id long, text string")
    link = lambda table: token_links.link_tokens(table, vocabulary_path(VOCABULARY), vocabulary_path(MODEL))
    assert sorted(((r.doc_id, r.n_links, r.count_sum) for r in link(documents).collect()), key=str) == [(4, 2, 5), (4, 2, 5), (5, 0, 0), (None, 1, 3)]
    assert link(documents.limit(0)).count() == 0


def test_runs_hold_their_columns():
    columns = np.arange(5, dtype=np.uint32), np.arange(5, dtype=np.uint64) << np.uint64(40)
    assert all(np.array_equal(a, b) for a, b in zip(token_links.unpacked(token_links.packed(*columns), "u4", "u8"), columns, strict=True))
    assert [len(x) for x in token_links.unpacked(token_links.packed(columns[0][:0]), "u4")] == [0]
