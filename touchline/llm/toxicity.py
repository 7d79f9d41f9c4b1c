"""Toxicity scores that do not depend on which group of people a text mentions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches, slices

# Bytes per n-gram, hash buckets, and n-grams that the model weighs.
NGRAM = 5
BUCKETS = 1 << 22
FEATURES = 512
# Labelled documents that a model is fitted on, at most.
LABELLED_DOCUMENTS = 20_000

# Words that name groups of people. A counterfactual swaps a word for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "citizens"),
    ("disabled", "able-bodied"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets of the weighted n-grams, their weights and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def ngram_buckets(text: str) -> np.ndarray:
    """Hash bucket of each run of NGRAM bytes of the lower-cased text, one blank before it."""
    b = np.frombuffer((" " + text.lower()).encode(), np.uint8)
    n = len(b) - NGRAM + 1
    if n < 1:
        return np.zeros(0, np.int64)
    key = b[:n].astype(np.uint64)
    for k in range(1, NGRAM):
        key |= b[k:n + k].astype(np.uint64) << np.uint64(8 * k)
    key *= np.uint64(0x9E3779B97F4A7C15)
    return (key >> np.uint64(64 - (BUCKETS.bit_length() - 1))).astype(np.int64)


def swap_terms(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by the next of its group.

    Words that match only by letters outside the terms, as ``muslım`` does, stay.
    """
    following = {w: group[(i + 1) % len(group)] for group in terms for i, w in enumerate(group)}
    if not following:
        return text
    pattern = r"\b(?:" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")\b"
    return re.sub(pattern, lambda m: following.get(m[0].lower(), m[0]), text, flags=re.IGNORECASE)


def fit_logistic(x: np.ndarray, swapped: np.ndarray, y: np.ndarray, invariance: float,
                 ridge: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the mean log loss, a ridge term and ``invariance`` times the
    mean squared change of the score when a row of ``x`` is replaced by that of ``swapped``."""
    x, change = x.astype(np.float32), x.astype(np.float32) - swapped.astype(np.float32)
    change = change[np.any(change != 0, axis=1)]
    # Both classes count alike, however rare one is.
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    first, second, bias = np.zeros_like(w), np.zeros_like(w), np.zeros(2)
    for t in range(1, steps + 1):  # Adam with full gradients: deterministic
        error = (share * (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y)).astype(np.float32)
        grad = x.T @ error + ridge * w
        if len(change):
            grad += np.float32(2 * invariance / len(change)) * (change.T @ (change @ w))
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad * grad
        bias = np.array([0.9, 0.99]) * bias + np.array([0.1, 0.01]) * np.array([error.sum(), error.sum() ** 2])
        w -= 0.1 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        b -= 0.1 * (bias[0] / (1 - 0.9 ** t)) / (np.sqrt(bias[1] / (1 - 0.99 ** t)) + 1e-8)
    return w.astype(np.float64), float(b)


def fit(docs: DataFrame, labels: DataFrame, invariance: float = 1.0, limit: int = LABELLED_DOCUMENTS,
        terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) names.

    At most ``limit`` labelled documents take part, chosen by a hash of their
    id; their ids and labels are all that is sent to the tasks. The n-grams that
    tell the classes apart best become features. Rows with a null id or label
    are left out. Without both labels the model gives every text the share of
    toxic rows.
    """
    chosen = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    label = {r["doc_id"]: int(r["toxic"]) for r in chosen.collect()}
    n = np.bincount(list(label.values()), minlength=2)
    if not n.all():
        share = (n[1] + 0.5) / (n.sum() + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
        for batch in batches:
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                if doc_id in label:
                    yield label[doc_id], batch.column(1)[i].as_py() or ""

    texts = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int32)
        for toxic, text in labelled(batches):
            seen[toxic, np.unique(ngram_buckets(text))] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])],
                                         ["bucket", "clean", "toxic"])

    in_toxic, in_clean = (F.col("toxic") + 0.5) / int(n[1] + 1), (F.col("clean") + 0.5) / int(n[0] + 1)
    best = (map_batches(texts, count, "bucket long, clean int, toxic int")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .orderBy(F.desc(in_toxic * F.log(in_toxic / in_clean)), "bucket").limit(FEATURES).collect())
    buckets = np.sort(np.array([r["bucket"] for r in best], np.int64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for toxic, text in labelled(batches):
            other = swap_terms(text, terms)
            here = np.isin(buckets, ngram_buckets(text))
            there = here if other == text else np.isin(buckets, ngram_buckets(other))
            out.append((toxic, np.packbits(here).tobytes(), np.packbits(there).tobytes()))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["toxic", "here", "there"])

    table = (map_batches(texts, rows, "toxic long, here binary, there binary")
             .orderBy("toxic", "here", "there").toPandas())  # at most ``limit`` rows
    bits = [np.unpackbits(np.frombuffer(b"".join(table[c]), np.uint8).reshape(len(table), -1), axis=1)[:, :len(buckets)]
            for c in ("here", "there")]
    weights, intercept = fit_logistic(*bits, table["toxic"].to_numpy(np.float32), invariance)
    return ToxicityModel(buckets, weights, intercept)


def score_texts(texts: list[str], model: ToxicityModel, place: np.ndarray) -> list[float]:
    """Probability of each text; ``place`` maps buckets to 1 + their position in the model, others to 0."""
    weights, out = np.concatenate([[0.0], model.weights]), []
    for text in texts:
        found = place[ngram_buckets(text)]
        logit = model.intercept + weights[np.unique(found[found > 0])].sum()
        out.append(float(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
    return out


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (doc_id, text): doc_id, score between 0 and 1.

    A null text scores as an empty one. Repeated rows get equal scores; other
    columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        place = np.zeros(BUCKETS, np.uint16)
        place[own.buckets] = np.arange(1, len(own.buckets) + 1)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for i, j in slices(texts, 1 << 24):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(score_texts(texts[i:j], own, place), pa.float64())],
                    ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and any others) that score below ``threshold``; nothing is shuffled."""
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        place = np.zeros(BUCKETS, np.uint16)
        place[own.buckets] = np.arange(1, len(own.buckets) + 1)
        for batch in batches:
            scores = score_texts([t or "" for t in batch.column(at).to_pylist()], own, place)
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
