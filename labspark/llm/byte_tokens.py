"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How texts are split before merging: the published rule of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_texts(texts: list[str], path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``texts``, each followed by ``end_id``, and each text's first (n + 1 offsets)."""
    encode = _encoding(path).encode_to_numpy
    end = np.array([end_id], "<u4")
    parts = [part for text in texts for part in (encode(text, disallowed_special=()), end)]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)).reshape(-1, 2).sum(axis=1)
    return np.concatenate(parts or [end[:0]]).astype("<u4"), np.concatenate(([0], np.cumsum(sizes)))
