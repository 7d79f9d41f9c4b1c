"""Exact top-k by inner product: a KD-tree per shard, searched best box first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches

# Vectors per tree and leaf. About 1 MB a tree at 64 components.
SHARD, LEAF = 8192, 128
# Queries that walk the trees together: at most the first number, and fewer, down to the second, while cores are free.
MOST, LEAST = 4096, 512

_TREE = "dim int, shard int, ids binary, vectors binary, nodes binary, boxes binary"
_BLOCK = "dim int, block int, query_ids binary, queries binary"


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, list[tuple]]:
    """Order of the vectors and nodes (start, end, least, most, left, right); a leaf has left = -1.

    A node is split at the median of its widest component. ``least`` and
    ``most`` bound what it really holds, which is tighter than the cuts.
    """
    order, nodes = np.arange(len(vectors)), []

    def add(start: int, end: int) -> int:
        own = vectors[order[start:end]]
        least, most, at = own.min(axis=0), own.max(axis=0), len(nodes)
        nodes.append((start, end, least, most, -1, -1))
        if end - start > leaf and (most > least).any():
            axis, middle = int(np.argmax(most - least)), (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own[:, axis], middle)]
            nodes[at] = (start, end, least, most, add(start, start + middle), add(start + middle, end))
        return at

    add(0, len(vectors))
    return order, nodes


def _bytes(matrix: np.ndarray) -> bytes:
    small = matrix.size and np.abs(matrix).max() < 1 << 15
    return matrix.astype("<i2" if small else "<i8").tobytes()


def _matrix(data: bytes, rows: int, dim: int) -> np.ndarray:
    """Components as doubles, whose products are exact and much faster than those of integers."""
    return np.frombuffer(data, "<i2" if len(data) == 2 * rows * dim else "<i8").reshape(rows, dim).astype(np.float64)


def _pack(frame: DataFrame, group: str, schema: str, tree: bool) -> DataFrame:
    """One row per group with its ids and its vectors as one matrix, in order of id or, with its nodes, of their tree."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        dim, number = (k.as_py() for k in key)
        ids = table.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, matrix = ids[order], table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), dim)[order]
        row = [dim, number]
        if tree:
            order, nodes = build_tree(matrix)
            ids, matrix = ids[order], matrix[order]
            places = np.array([(start, end, left, right) for start, end, _, _, left, right in nodes], "<i4")
            boxes = np.array([box for node in nodes for box in node[2:4]])
            row += [ids.tobytes(), _bytes(matrix), places.tobytes(), _bytes(boxes)]
        else:
            row += [ids.tobytes(), _bytes(matrix)]
        types = [pa.int32(), pa.int32()] + [pa.binary()] * (len(row) - 2)
        return pa.table([pa.array([value], kind) for value, kind in zip(row, types)],
                        [column.split()[0] for column in schema.split(", ")])

    return frame.groupBy("dim", group).applyInArrow(run, schema)


class Best:
    """The ``k`` highest scores of each query so far, highest first, ties by smaller id; free places score -inf."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Enter one (query, score, id) per place of the arrays."""
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[order], touched)
        kept = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[kept], ids[kept]


def search(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray,
           boxes: np.ndarray, best: Best) -> None:
    """Improve ``best`` with the vectors of one tree.

    The queries walk the tree together. Boxes are visited in order of the highest
    score that they can hold for any query, and only by the queries whose k-th
    score they can reach. Earlier trees have already raised that score.
    """
    least, most = boxes[::2], boxes[1::2]
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    heap = [(0.0, 0)]
    while heap:
        node = heapq.heappop(heap)[1]
        asking = np.flatnonzero(bounds[:, node] >= best.scores[:, -1])
        if not len(asking):
            continue
        start, end, left, right = nodes[node]
        if left >= 0:
            for child in (left, right):
                heapq.heappush(heap, (-bounds[asking, child].max(), child))
            continue
        scores = queries[asking] @ vectors[start:end].T
        row, column = np.nonzero(scores >= best.scores[asking, -1][:, None])
        other = ids[start + column] != query_ids[asking[row]]
        row, column = row[other], column[other]
        if len(row):
            best.add(asking[row], scores[row, column], ids[start + column])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold vec_id and embedding. A component x counts as floor(``scale`` * x),
    so scores are whole numbers and exact. Ties go to the smaller vec_id, and a
    query never finds its own vec_id. Returns query_id, rank from 1, vec_id and score.

    Each tree is built once. Queries are taken in blocks, and each block walks the
    trees of all shards one after the other. Null ids and vectors that are null,
    empty or hold null or non-finite components take no part; vectors of
    different length never meet. Repeated rows are found, and ask, once each.
    """

    def whole(frame: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
        fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
        return (frame.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)
                .select("vec_id", x.alias("v"), F.size("embedding").alias("dim")))

    data, asked = whole(vectors), whole(queries)
    shards, asking = max(1, -(-data.count() // SHARD)), asked.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-asking // MOST), min(-(-asking // LEAST), cores))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    trees = _pack(data.withColumn("shard", part(shards)), "shard", _TREE, tree=True)
    groups = _pack(asked.withColumn("block", part(blocks)), "block", _BLOCK, tree=False)
    walks = (groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .join(trees, ["dim", "shard"]).repartition("dim", "block").sortWithinPartitions("dim", "block", "shard")
             .select("dim", "block", "query_ids", "queries", "ids", "vectors", "nodes", "boxes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, ids, matrix, best = None, None, None, None

        def close() -> Iterator[pa.RecordBatch]:
            query, place = np.nonzero(best.scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query]), pa.array((place + 1).astype(np.int32)), pa.array(best.ids[query, place]),
                 pa.array(best.scores[query, place].astype(np.int64))], ["query_id", "rank", "vec_id", "score"])

        for batch in batches:
            for i in range(len(batch)):
                dim, block, query_ids, queries, *tree = (c[i].as_py() for c in batch.columns)
                if (dim, block) != here:
                    if here is not None:
                        yield from close()
                    here, ids = (dim, block), np.frombuffer(query_ids, np.int64)
                    matrix, best = _matrix(queries, len(ids), dim), Best(len(ids), k)
                own, nodes = np.frombuffer(tree[0], np.int64), np.frombuffer(tree[2], "<i4").reshape(-1, 4)
                search(matrix, ids, own, _matrix(tree[1], len(own), dim), nodes, _matrix(tree[3], 2 * len(nodes), dim), best)
        if here is not None:
            yield from close()

    return map_batches(walks, run, "query_id long, rank int, vec_id long, score long")
