"""Rank documents for many search texts at once, scoring equal bags of words only once."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches, work_table

# Search texts that are ranked in one pass over the documents: their number and their distinct terms together.
BLOCK_ITEMS = 1 << 12
BLOCK_TERMS = 1 << 18
# Classes of documents scored at once inside a task.
SLICE_ROWS = 256

# ASCII letters and digits and all other characters make up terms; only A-Z is lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text, with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[dict[int | None, set[bytes]]]:
    """Terms of each item, in blocks that fit a task's memory. Rows with equal item_id are one item."""
    block, seen = {}, set()
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    for item_id, group in groupby(rows, key=lambda r: r["item_id"]):
        terms = {t for r in group for t in terms_of(r["text"])}
        if block and (len(block) >= BLOCK_ITEMS or len(seen | terms) > BLOCK_TERMS):
            yield block
            block, seen = {}, set()
        block[item_id] = terms
        seen |= terms
    if block:
        yield block


def bags_of(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Each document's number of terms ``n`` and its counts of the given ``terms``, by their position there.

    Documents without any term are left out.
    """
    place = {t: i for i, t in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    found = Counter(words)
                    bag = sorted((place[t], found[t]) for t in found.keys() & place.keys())
                    rows.append((doc_id, len(words), [t for t, _ in bag], [c for _, c in bag]))
            if rows:
                kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "n", "terms", "counts"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, n long, terms array<int>, counts array<int>")


def bag_classes(bags: DataFrame, k: int) -> DataFrame:
    """Classes of documents with equal ``m``, ``terms`` and ``counts``, each with its ``k`` smallest doc_ids.

    A hash brings candidates together; the columns themselves decide. Members
    of a class score alike, so no other member can be among an item's best.
    Each task passes on ``k`` members at most, however many copies there are.
    """
    same = ["hash", "m", "terms", "counts"]
    order = Window.partitionBy(*same).orderBy("doc_id")
    return (bags.filter("size(terms) > 0 and doc_id is not null")
            .select(F.xxhash64("m", "terms", "counts").alias("hash"), "m", "terms", "counts", "doc_id")
            .withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= k)
            .groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("members")))


def _best_classes(classes: DataFrame, item_ids: list, item_terms: list[np.ndarray], weights: np.ndarray,
                  k: int) -> DataFrame:
    """The ``k`` best classes of every item within each task: item_id, score, members."""
    # Items that hold each term, one term after the other.
    holder = np.repeat(np.arange(len(item_terms)), [len(t) for t in item_terms])
    order = np.argsort(np.concatenate(item_terms), kind="stable")
    holder, n_holders = holder[order], np.bincount(np.concatenate(item_terms), minlength=len(weights))
    first = n_holders.cumsum() - n_holders

    def scores(m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score of every class (row) for every item (column), in whole numbers."""
        row = np.repeat(np.arange(len(m)), sizes)
        part = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * m[row]))
        times = n_holders[terms]
        at = np.arange(times.sum()) + np.repeat(first[terms] - (times.cumsum() - times), times)
        total = np.zeros(len(m) * len(item_terms), np.int64)
        np.add.at(total, np.repeat(row * len(item_terms), times) + holder[at], np.repeat(part, times))
        return total.reshape(len(m), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in item_terms]
        least = np.ones(len(item_terms), np.int64)  # a score below this cannot be among the item's best
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                m, terms, counts, members = batch.slice(start, SLICE_ROWS).columns
                found = scores(m.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy().astype(np.int64),
                               counts.flatten().to_numpy().astype(np.int64))
                members = members.to_pylist()
                for row, item in zip(*np.nonzero(found >= least)):
                    best[item].append((-int(found[row, item]), members[row]))
                for item, own in enumerate(best):
                    if len(own) > k:
                        own.sort()
                        del own[k:]
                        least[item] = -own[-1][0]
        rows = [(item_ids[item], -score, members) for item, own in enumerate(best) for score, members in own]
        if rows:
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             ["item_id", "score", "members"])

    return map_batches(classes.select("m", "terms", "counts", "members"), run,
                       "item_id long, score long, members array<long>")


def _rank_block(docs: DataFrame, block: dict[int | None, set[bytes]], k: int) -> DataFrame:
    vocabulary = sorted(set().union(*block.values()))
    bags = work_table(bags_of(docs, vocabulary), "search", "bags")
    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    place = {t: i for i, t in enumerate(vocabulary)}
    item_terms = [np.array(sorted(map(place.__getitem__, terms)), np.int64) for terms in block.values()]
    classes = bag_classes(bags.withColumn("m", F.expr(f"10 + (90 * n * {n_docs}L) div {n_terms}L")), k)
    return _best_classes(classes, list(block), item_terms, weights, k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every item (item_id, text): item_id, rank, doc_id, score.

    The score adds up, over the item's distinct terms, the term's weight (rarer
    terms weigh more) times its saturating share of the document, which counts
    less in documents longer than the mean. Scores are whole numbers, equal ones
    are ranked by ascending doc_id, and documents that score 0 are left out.

    Documents are first reduced to their counts of the items' terms. Documents
    that then look alike form one class, which is scored once. Null and empty
    texts have no terms. Rows with equal item_id count as one item. A document
    with a null doc_id counts in the statistics but is never returned; repeated
    documents are ranked one by one. Other columns are ignored.
    """
    blocks = [_rank_block(docs, block, k) for block in item_blocks(items) if any(block.values())]
    if not blocks:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionAll, blocks).select("item_id", F.explode("members").alias("doc_id"), "score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
