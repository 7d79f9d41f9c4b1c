"""Byte-level BPE by replaying the merges over a corpus' vocabulary, and decoding."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.frames import map_batches, slices
from touchline.llm.tokens import SPLIT_PATTERN, tokenizer_path

# Distinct words a worker remembers with their ids; the table is emptied when full.
CACHED_WORDS = 700_000
# Text split into words at once. The more text, the more positions share a merge.
REPLAY_BYTES = 1 << 21


class MergeReplay:
    """Encodes words by the ranks of a rank file (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._pairs: dict[int, int] = {}
        self.words: dict[str, bytes] = {}

    def _rank(self, left: int, right: int) -> int:
        """Rank of the token that two neighbours would merge into, -1 if there is none."""
        key = left << 32 | right
        rank = self._pairs.get(key)
        if rank is None:
            if len(self._pairs) >= 2 * CACHED_WORDS:
                self._pairs.clear()
            rank = self._pairs[key] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word, all words at once.

        ``where`` is the inverted index: the merge of two neighbours, by rank,
        to the positions of the left one over all words. The lowest rank is
        applied at all its positions, leftmost first, and only the pairs on
        both sides of a merged position are looked up and indexed again.
        """
        single = [self.ranks[bytes([b])] for b in range(256)]
        ids: list[int] = []  # one entry per byte, -1 behind each word
        for word in words:
            ids += map(single.__getitem__, word)
            ids.append(-1)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merge = [-1] * len(ids)  # rank of the pair that starts here
        where: defaultdict[int, list[int]] = defaultdict(list)
        rank_of = self._rank
        for i in range(len(ids) - 1):
            if ids[i] >= 0 and ids[i + 1] >= 0 and (rank := rank_of(ids[i], ids[i + 1])) >= 0:
                merge[i] = rank
                where[rank].append(i)
        queue = list(where)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            positions = where.pop(rank, [])
            positions.sort()
            for done, i in enumerate(positions, 1):
                if merge[i] != rank:
                    continue  # a neighbour was merged away meanwhile
                gone = after[i]
                following, left = after[gone], before[i]
                ids[i], merge[gone], after[i], before[following] = rank, -1, following, i
                lowest = rank
                merge[i] = new = rank_of(rank, ids[following]) if ids[following] >= 0 else -1
                if new >= 0:
                    if new not in where:
                        heapq.heappush(queue, new)
                    where[new].append(i)
                    lowest = min(lowest, new)
                if left >= 0 and ids[left] >= 0:
                    merge[left] = new = rank_of(ids[left], rank)
                    if new >= 0:
                        if new not in where:
                            heapq.heappush(queue, new)
                        where[new].append(left)
                        lowest = min(lowest, new)
                if lowest < rank and done < len(positions):  # a lower merge arose: it goes first
                    where[rank] += positions[done:]
                    heapq.heappush(queue, rank)
                    break
        out, start = [], 0
        for word in words:
            i, end, own = start, start + len(word), []
            while i < end:
                own.append(ids[i])
                i = after[i]
            out.append(own)
            start = end + 1
        return out

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of texts that are already split into words."""
        known = self.words
        if len(known) >= CACHED_WORDS:
            known.clear()
        new = [w for w in set().union(*texts) if w not in known]
        for word, ids in zip(new, self.replay([w.encode() for w in new])):
            known[word] = array("I", ids).tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in texts]


@lru_cache(maxsize=2)
def merge_replay(path: str) -> MergeReplay:
    """One encoder per file and Python worker."""
    return MergeReplay(path)


def encode_documents(docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN,
                     folder: str | None = None) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): doc_id, token_ids array<int>.

    Each match of ``pattern`` is encoded separately. No special tokens: their
    strings are ordinary text. A null or empty text gives an empty array.
    Repeated rows give repeated rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(pattern).findall
        encoder = merge_replay(tokenizer_path(ranks, folder))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for i, j in slices(texts, REPLAY_BYTES):
                ids = encoder.encode([split(t) for t in texts[i:j]])
                offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(offsets, values)],
                    ["doc_id", "token_ids"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str = "byte_bpe_50k.tiktoken",
                     folder: str | None = None) -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes that ``token_ids`` stand for, to doc_id and token_ids.

    Null ids decode to no bytes; an id outside the file is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = merge_replay(tokenizer_path(ranks, folder)).tokens.__getitem__
        for batch in batches:
            decoded = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                       for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])

    return map_batches(encoded.select("doc_id", "token_ids"), run,
                       "doc_id long, token_ids array<int>, decoded binary")
