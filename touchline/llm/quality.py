"""Keep documents that read more like trusted text than like the corpus at large."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches, slices

# Characters per n-gram and hash buckets of the two multinomials.
NGRAM = 5
BUCKETS = 1 << 17
# Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_DOCUMENTS = 20_000

_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"

SCORED = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, score double, kept boolean")


def ngram_buckets(data: bytes) -> np.ndarray:
    """Hash bucket of each run of NGRAM bytes."""
    b = np.frombuffer(data, np.uint8)
    if len(b) < NGRAM:
        return np.zeros(0, np.int64)
    key = b[:len(b) - NGRAM + 1].astype(np.uint64)
    for k in range(1, NGRAM):
        key |= b[k:len(b) - NGRAM + 1 + k].astype(np.uint64) << np.uint64(8 * k)
    key *= np.uint64(0x9E3779B97F4A7C15)
    return (key >> np.uint64(64 - (BUCKETS.bit_length() - 1))).astype(np.int64)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    if len(words) <= width:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    mixed = codes[:len(words) - width + 1].copy()
    for k in range(1, width):
        mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + codes[k:len(words) - width + 1 + k]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0
    windows = list(zip(*(words[k:] for k in range(width))))
    seen = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero([seen[w] > 1 for w in windows])
    covered[again] += 1
    np.subtract.at(covered, again + width, 1)
    return int((covered.cumsum() > 0).sum())


def base_counts(text: str, data: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def fit_ratios(docs: DataFrame, trusted: DataFrame, limit: int = TRUSTED_DOCUMENTS,
               smoothing: float = 1.0) -> np.ndarray:
    """Log-likelihood ratio of every bucket: trusted documents against all of ``docs``.

    The corpus multinomial counts every document. The target multinomial counts
    those named in ``trusted`` (doc_id), at most ``limit`` of them, chosen by a
    hash of their id; their ids are all that is sent to the tasks.
    """
    chosen = (trusted.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    ids = {r["doc_id"] for r in chosen.collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            good = [i in ids for i in batch.column(0).to_pylist()]
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            for i, j in slices(texts):
                buckets = [ngram_buckets(t) for t in texts[i:j]]
                corpus += np.bincount(np.concatenate(buckets), minlength=BUCKETS)
                if own := [b for b, is_good in zip(buckets, good[i:j]) if is_good]:
                    target += np.bincount(np.concatenate(own), minlength=BUCKETS)
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(corpus[used]), pa.array(target[used])],
                                         ["bucket", "corpus", "target"])

    counts = (map_batches(docs.select("doc_id", "text"), count, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
              .toPandas())  # at most BUCKETS rows
    corpus, target = np.full(BUCKETS, smoothing), np.full(BUCKETS, smoothing)
    at = counts["bucket"].to_numpy(np.int64)
    corpus[at] += counts["corpus"].to_numpy(float)
    target[at] += counts["target"].to_numpy(float)
    return np.log(target / target.sum()) - np.log(corpus / corpus.sum())


def score_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = -0.3) -> DataFrame:
    """Basic counts, mean log-likelihood ratio and verdict of every whole text of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 50 words, or more than half of them inside
    three-word windows that the text repeats. ``score`` is the ratio per n-gram,
    so length does not matter. ``kept`` holds for documents that pass the base
    rules and score at least ``threshold``.

    A null, empty or very short text has score 0 and fails the base rules.
    Repeated rows get equal verdicts; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for i, j in slices(texts, 1 << 24):
                rows = []
                for text in texts[i:j]:
                    data = text.encode()
                    counts = base_counts(text, data)
                    buckets = ngram_buckets(data)
                    mean = float(weights[buckets].mean()) if len(buckets) else 0.0
                    failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
                    rows.append((*counts, failed, mean, not failed and mean >= threshold))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), *map(pa.array, zip(*rows))],
                    [field.split()[0] for field in SCORED.split(", ")])

    return map_batches(docs.select("doc_id", "text"), score, SCORED)
