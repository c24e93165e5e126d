"""SentencePiece BPE encoding and decoding.

A sequence of pieces is what merging by score gives exactly if every two neighbours are: merging
their joined letters again must give the same two. So a word is encoded from the left with the
longest piece that fits its left neighbour, going back where no piece fits; a bit field
remembers places from which the rest can't be encoded. One pass of an Aho-Corasick automaton over
the reversed word finds all pieces that begin at each letter.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.batches import text_chunks
from labspark.llm.byte_tokens import vocabulary_path
from labspark.llm.piece_table import PieceTable

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
_MOST_PAIRS = 2_000_000
_SPACED = re.compile(r" *[^ ]+| +$")


class PieceCodec:
    """Encodes and decodes with a BPE model that keeps white space and falls back to bytes."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules, kind = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or model.trainer_spec.model_type != 2:
            raise ValueError(f"{path} isn't a BPE model that keeps texts as they are")
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError(f"{path} has pieces that reach over a space")
        self.score = [p.score for p in model.pieces]
        self.text = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self.unknown = self.library.unk_id()
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.automaton.add_word(piece[::-1], (len(piece), i))
        self.automaton.make_automaton()
        self.table = PieceTable(lambda piece: self.encode_word(SPACE + piece.replace(" ", SPACE)))

    def merged(self, letters: str) -> list[str]:
        """Pieces of a short string by merging the best-scored neighbours until none are left."""
        parts = list(letters)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or self.score[found] > best):
                    best, at = self.score[found], i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces beside each other."""
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) > _MOST_PAIRS:
                self.fits.clear()
            a, b = (self.text[left] if left >= 0 else ""), self.text[right]
            found = self.fits[left, right] = self.merged(a + b) == ([a, b] if a else [b])
        return found

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word with its leading space signs; letters outside the vocabulary become bytes."""
        size = len(word)
        begins: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, found in self.automaton.iter(word[::-1]):
            begins[size - 1 - end].append(found)
        out: list[int] = []
        start = 0
        while start < size:
            if word[start] not in self.pieces:
                data = word[start].encode("utf-8", "replace")
                out += [self.bytes[b] for b in data] if self.bytes else [self.unknown]
                start += 1
                continue
            stop = start + 1
            while stop < size and word[stop] in self.pieces:
                stop += 1
            out += self._backtrack(begins, start, stop)
            start = stop
        return out

    def _backtrack(self, begins: list[list[tuple[int, int]]], start: int, stop: int) -> list[int]:
        place, left, tried = start, -1, 0
        path: list[tuple[int, int, int]] = []  # where a piece began, its id, and how many were tried there
        failed = 0
        while place < stop:
            for n in range(tried, len(begins[place])):
                length, piece = begins[place][n]
                if not failed >> (place + length) & 1 and self.fit(left, piece):
                    path.append((place, piece, n + 1))
                    place, left, tried = place + length, piece, 0
                    break
            else:
                failed |= 1 << place
                place, _, tried = path.pop()
                left = path[-1][1] if path else -1
        return [piece for _, piece, _ in path]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` and each text's first (n + 1 offsets)."""
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                split.append([])
            elif text[0] == " " or text[-1] == " " or "  " in text:
                split.append([word[1:] for word in _SPACED.findall(" " + text)])
            else:
                split.append(text.split(" "))
        return self.table.gather(split)

    def decode(self, ids: list[int]) -> str:
        """The text of these ids; byte pieces are put together as UTF-8."""
        return self.library.decode(ids)


@functools.lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The worker's codec for this model file."""
    return PieceCodec(path)


def encode_column(documents: DataFrame, path: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id_col, ids array<int>) of every row; null and empty texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                ids, offsets = piece_codec(path).encode(chunk.column("text").to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([chunk.column("id"), ids], names=[id_col, "ids"])

    narrow = documents.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return narrow.mapInArrow(encode, f"`{id_col}` {narrow.schema['id'].dataType.simpleString()}, ids array<int>")


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """Per document: how many ids it has, and digests of the ids and of the text decoded from them.

    Null and empty texts have no ids and decode to the empty text. Repeated rows stay repeated.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(path)
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                ids, offsets = codec.encode(chunk.column("text").to_pylist())
                listed, counts, digests, decoded = ids.tolist(), np.diff(offsets), [], []
                for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    own = listed[start:stop]
                    digests.append(hashlib.sha256(str(own)[1:-1].replace(" ", "").encode()).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(own).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    narrow = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes the ``documents`` table in ``folder``."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(MODEL))
