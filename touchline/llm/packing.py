"""Pack documents into fixed-length training sequences with almost no padding."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from touchline.llm.frames import map_batches
from touchline.llm.tokens import byte_level_encoder, tokenizer_path

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Window of each piece by Karmarkar-Karp multiway differencing.

    Each piece starts as a partial partition that fills one of ``windows``
    windows. The two partial partitions with the largest spread merge, the
    fullest windows of one with the emptiest of the other, until one is left.
    """
    n = len(lengths)
    sums = np.zeros((n, windows), np.int64)
    sums[:, 0] = lengths
    parts = list(sums)
    heap = [(-int(x), i) for i, x in enumerate(lengths)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = parts[a] + parts[b][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        merges.append((a, b, order))
        parts[a] = parts[b] = None
        parts.append(both)
        heapq.heappush(heap, (int(both[-1] - both[0]), len(parts) - 1))
    # Walk back from the last partition: which final window each slot became.
    slots: dict[int, np.ndarray] = {len(parts) - 1: np.arange(windows)}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order = merges[k]
        final = np.empty(windows, np.int64)
        final[order] = slots.pop(n + k)
        slots[a], slots[b] = final, final[::-1]
    return np.array([slots[i][0] for i in range(n)], np.int64)


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Near-equal windows of at most ``capacity``: their number rises while one is too full."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = difference(lengths, windows)
        if np.bincount(window, lengths, windows).max() <= capacity:
            return window, windows
        windows += 1


def bundle(lengths: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Bundle of each piece and length of each bundle.

    Pieces shorter than ``least`` are joined in order until they reach it, the
    others stay alone. Differencing then needs bounded memory however short the texts are.
    """
    place, bundles, current = [], [], None
    for length in lengths:
        short = length < least
        if short and current is not None and bundles[current] < least:
            here = current
        else:
            bundles.append(0)
            here = len(bundles) - 1
            current = here if short else current
        bundles[here] += length
        place.append(here)
    return np.array(place, np.int64), np.array(bundles, np.int64)


def _cut(total: int, capacity: int, grain: int) -> list[int]:
    """Piece lengths of one document: whole sequences, then grains, then the rest."""
    full, rest = divmod(total, capacity)
    grains, tail = divmod(rest, grain)
    return [capacity] * full + [grain] * grains + [tail] * (tail > 0)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, grain: int = 256,
                   windows: int = 256, tokenizer: str = "byte_bpe_50k.json",
                   folder: str | None = None) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``. Whole sequences are cut off it
    first. What is left is cut into pieces of at most ``grain`` tokens, and the
    pieces of about ``windows`` sequences at a time are spread over them by
    multiway differencing, very short ones in bundles. Nothing is shuffled: each
    task packs the rows it reads, so only the last group of a task is small.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, tokens (little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id (unique over the corpus) and offset within the sequence.

    A null text counts as empty and gives one piece with the end id. Repeated
    rows are packed each, a null doc_id stays null, an empty table gives no
    rows, other columns are ignored.
    """
    if end_id < 0 or not 0 < grain <= capacity:
        raise ValueError("end_id must be 0 or more and grain between 1 and capacity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_path(tokenizer, folder))
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        loose: list[tuple] = []  # pieces that wait for their group
        waiting = 0
        done: list[tuple] = []

        def close() -> None:
            nonlocal loose, waiting, sequence
            if loose:
                place, bundles = bundle([x[2] for x in loose], max(1, grain // 8))
                window, used = fill_windows(bundles, capacity)
                filled = [0] * used
                for piece, w in zip(loose, window[place].tolist()):
                    done.append((*piece, sequence + w, filled[w]))
                    filled[w] += piece[2]
                sequence += used
            loose, waiting = [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total, start = len(ids) // 4, 0
                for length in _cut(total, capacity, grain):
                    piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], total)
                    start += length
                    if length == capacity:
                        done.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        loose.append(piece)
                        waiting += length
                if waiting >= windows * capacity:
                    close()
                if len(done) > 10_000:
                    yield _pieces(done)
                    done.clear()
        close()
        if done:
            yield _pieces(done)

    return map_batches(docs.select("doc_id", "text"), run, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "tokens" else pa.int64()) for n, c in zip(names, zip(*rows))], names)
