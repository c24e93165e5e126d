"""Token codecs, token files and packing: equal to the tokenizers' own libraries, and nothing lost."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest

from labspark.llm.byte_tokens import VOCABULARY, encode_texts, vocabulary_path
from labspark.llm.packing import LevelPacker, pack_documents
from labspark.llm.piece_codec import MODEL, PieceCodec, encode_column, round_trip
from labspark.llm.token_files import pack, read_ids, read_token_files, write_token_files

ODD = ["", " ", "  a", "a  b   ", "\n \n x", "▁a▁▁b", "日本 語", "🙂 x́", "<s> <0x41> <|endoftext|>", "\x00", "a" * 300, "don't  we'll", "a　b"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return ODD + ["".join(draw.choices(" \n\tab.'s1é日▁\x00", k=draw.randint(1, 30))) for _ in range(2000)] + ["lorem ipsum dolor " * 900]


def test_pieces_equal_the_library(texts):
    codec = PieceCodec(vocabulary_path(MODEL))
    ids, offsets = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == codec.library.encode(texts)


def test_byte_tokens_equal_the_library(texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    own.encode_special_tokens = True
    ids, offsets = encode_texts(texts, vocabulary_path(VOCABULARY), 7)
    want = [[*x.ids, 7] for x in own.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == want


def test_any_range_of_a_token_block_is_readable():
    draw = np.random.default_rng(1)
    for size in (0, 1, 511, 512, 513, 5000):
        ids = (draw.integers(0, 2**32, size, dtype=np.uint64) >> draw.integers(0, 32, size).astype(np.uint64)).astype(np.uint32)
        block = pack(ids)
        for start, stop in [(0, size), *(sorted(draw.integers(0, size + 1, 2)) for _ in range(50))]:
            assert np.array_equal(read_ids(*block, int(start), int(stop)), ids[start:stop])


def _documents(spark, texts):
    rows = [(i * 31 % 4001, text) for i, text in enumerate(texts)] + [(9999, None), (None, "no id"), (5000, "twice"), (5000, "twice")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4), rows


def test_token_files_hold_all_documents_in_order(spark, texts):
    documents, rows = _documents(spark, texts)
    path, vocabulary = f"{tempfile.mkdtemp()}/tokens", vocabulary_path(VOCABULARY)
    write_token_files(documents, path, vocabulary)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids, _ = encode_texts([text or ""], vocabulary, 0)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc, start, len(ids), ids.tobytes())
        start += len(ids)
    write_token_files(documents.limit(0), f"{path}-empty", vocabulary)
    assert read_token_files(spark, f"{path}-empty").count() == 0


def test_packing_keeps_every_id_once_and_pads_little(spark, texts):
    documents, rows = _documents(spark, texts)
    vocabulary, window = vocabulary_path(VOCABULARY), 64
    pieces = pack_documents(documents, vocabulary, window).collect()
    want = sorted(encode_texts([text or ""], vocabulary, 1)[0].tobytes() for doc, text in rows if doc != 5000)
    documents_found, windows = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        documents_found.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(b"".join(x for _, x in sorted(v)) for doc, v in documents_found.items() if doc != 5000) == want
    fills = []
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        fills.append(end)
    assert max(fills) <= window and sum(f < window for f in fills) <= 4
    assert pack_documents(documents.limit(0), vocabulary).count() == 0


def test_levels_choose_the_smallest_sum_of_squares():
    draw, packer, window = random.Random(2), LevelPacker(20), 20
    fills: dict[int, int] = {}
    for _ in range(500):
        length = draw.randint(1, window - 1)
        counts = [sum(f == level for f in fills.values()) for level in range(window)]

        def squares(level, counts=counts, length=length):
            after = list(counts)
            after[level] -= level > 0
            if level + length < window:
                after[level + length] += 1
            return sum(n * n for n in after[1:])

        number, level = packer.place(length)
        assert fills.get(number, 0) == level
        assert squares(level) == min(squares(h) for h in range(window - length + 1) if h == 0 or counts[h])
        fills[number] = level + length
        if fills[number] == window:
            del fills[number]


def test_round_trip_of_null_repeated_and_no_rows(spark):
    documents = spark.createDataFrame([(1, None), (2, "a b"), (2, "a b"), (3, "")], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_tokens) for r in round_trip(documents, vocabulary_path(MODEL)).collect())
    assert got == [(1, 0), (2, 2), (2, 2), (3, 0)]
    assert {r.doc_id: len(r.ids) for r in encode_column(documents, vocabulary_path(MODEL)).collect()} == {1: 0, 2: 2, 3: 0}
    assert round_trip(documents.limit(0), vocabulary_path(MODEL)).count() == 0
