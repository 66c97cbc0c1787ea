"""Byte-level BPE token ids for whole columns of text, from a public tokenizer's JSON file.

Each text is encoded in one call, and nothing of it is kept: a large corpus has so many rare words that looking up
remembered pieces takes longer than merging their bytes again.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable ones stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextTokenizer:
    """Ids of texts, equal to those of the file's own tokenizer without special tokens."""

    def __init__(self, tokenizer_json: str):
        with open(tokenizer_json, encoding="utf-8") as f:
            file = json.load(f)
        to_byte = byte_characters()
        special = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text as int32."""
        return np.array(self.encoding.encode_ordinary(text), np.int32)


_tokenizers: dict[str, TextTokenizer] = {}


def tokenizer(path: str) -> TextTokenizer:
    """One tokenizer per worker process and file."""
    if path not in _tokenizers:
        _tokenizers[path] = TextTokenizer(path)
    return _tokenizers[path]
