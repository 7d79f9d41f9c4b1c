"""Token ids of whole texts by the vocabulary file of a byte-level tokenizer."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

# Contractions, words, numbers and symbols with one leading blank, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Bytes with a visible Latin-1 character stand for themselves, the others for
    the characters from U+0100 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelEncoder:
    """Ids of a byte-level BPE ``tokenizer.json``, its special tokens included.

    Such a vocabulary numbers its entries in merge order, so the ids serve as
    merge ranks and the much faster rank-based encoder gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = _printable_bytes()
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(to_byte.__getitem__, token)): i
                 for token, i in spec["model"]["vocab"].items() if token not in self._special}
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=self._special)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(map(text.__contains__, self._special)):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per file and Python worker."""
    return ByteLevelEncoder(path)
