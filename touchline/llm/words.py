"""Token ids by a tokenizer that lower-cases, drops white space and marks word ends."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

from touchline.llm.tokens import _printable_bytes

_END = "\0"
# What such a tokenizer encodes on its own: contractions, words, single digits, runs of symbols.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Outside these characters normalisation may do more than lower-casing.
_OTHER = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xff]")
# Texts free of these are letters, white space and single full stops and commas.
_SYMBOLS = re.compile(r"[^A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff .,\n]|[.,][.,]")


class WordEndEncoder:
    """Ids by a ``tokenizer.json`` with the word-end suffix ``</w>``, as ``dtype`` integers.

    The file numbers its entries in merge order. With a zero byte for the
    suffix they are ranks, so the rank-based encoder, several times faster than
    the file's own library, gives the same ids. Texts with characters that
    normalisation may change go through that library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = _printable_bytes()
        self._special = [t["content"] for t in spec["added_tokens"]]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self._special:
                word = token.removesuffix("</w>")
                ranks[bytes(map(to_byte.__getitem__, word)) + b"\0" * (word != token)] = i
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        ranks[b"\0"] = self.size  # never left alone: it merges with any byte before all else
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._ordinary = tiktoken.Encoding("file", pat_str=r"[^\x00\s]+\x00", mergeable_ranks=ranks,
                                           special_tokens={}).encode_ordinary
        self._pieces = regex.compile(PIECE_PATTERN)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if _OTHER.search(text) or any(map(text.__contains__, self._special)):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif _SYMBOLS.search(text):
            ids = self._ordinary(self._pieces.sub(rf"\g<0>{_END}", text.lower()))
        else:
            marked = text.lower().replace(".", " . ").replace(",", " , ").replace("\n", " ")
            ids = self._ordinary(marked.replace(" ", _END + " ") + _END)
        return array(self._code, ids).tobytes()


@lru_cache(maxsize=2)
def word_end_encoder(path: str) -> WordEndEncoder:
    """One encoder per file and Python worker."""
    return WordEndEncoder(path)
