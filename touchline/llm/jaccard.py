"""Join documents whose word n-grams overlap: MinHash LSH forest, then exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches, row_key, work_table
from touchline.operators.elo import connected_components

WORDS = 5
SIMILARITY = 0.8
# The forest: hash values per tree (a tree's greatest depth), trees, and the share of similar pairs to find.
DEPTH, TREES, RECALL = 8, 16, 0.998
# Documents compared at once; larger families are compared block by block.
BLOCK = 1024
_CACHED_WORDS = 700_000
# Texts whose connections a task remembers at a time.
_KNOWN_TEXTS = 1_000_000


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """Longest prefix at which a pair of ``similarity`` agrees in some tree with probability ``recall``.

    Long prefixes keep chance matches out, so matching starts at the full depth
    and the prefix is shortened until enough similar pairs share one.
    """
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


class Shingler:
    """Distinct hashed runs of ``words`` words; a text with fewer words is one run."""

    def __init__(self, words: int = WORDS):
        from xxhash import xxh3_64_intdigest

        self._words, self._hash, self._known = words, xxh3_64_intdigest, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self._known
        if len(known) > _CACHED_WORDS:
            known.clear()
        try:
            codes = np.array([known[w] for w in words], np.uint64)
        except KeyError:
            known.update((w, self._hash(w)) for w in words if w not in known)
            codes = np.array([known[w] for w in words], np.uint64)
        n = max(1, len(codes) - self._words + 1)
        mixed = codes[:n].copy()
        for k in range(1, min(self._words, len(codes))):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k:n + k]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row: key, doc_id, a 128-bit digest of its set of n-grams, and the MinHash values."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, DEPTH * TREES, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        shingles = Shingler(words)
        for batch in batches:
            digests, values = [], []
            for text in batch.column(2):
                own = shingles(text.as_py())
                digests.append(xxh3_128_digest(own.tobytes()) if len(own) else None)
                least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(own), 4096):
                    np.minimum(least, (own[i:i + 4096, None] * factors).min(axis=0), out=least)
                values.append((least >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(values, pa.binary())],
                ["key", "doc_id", "digest", "signature"])

    return map_batches(docs.select(row_key("doc_id", "text").alias("key"), "doc_id", "text"), run,
                       "key long, doc_id long, digest binary, signature binary")


def _tree_rows(texts: DataFrame, prefix: int) -> DataFrame:
    """One row per text and tree: the tree's prefix, and one byte of every hash value as a sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, TREES, DEPTH)
            place = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), (n, TREES)).copy()
            for k in range(prefix):
                place = (place ^ values[:, :, k]) * np.uint64(0xD6E8FEB86659FD93)
                place ^= place >> np.uint64(31)
            sketch = values.reshape(n, -1).astype(np.uint8)
            rows = [s.tobytes() for s in sketch]
            yield pa.RecordBatch.from_arrays(
                [pa.array(place.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), TREES)),
                 pa.array([s for s in rows for _ in range(TREES)], pa.binary())],
                ["place", "key", "sketch"])

    return map_batches(texts.select("key", "signature"), run, "place long, key long, sketch binary")


class Forest:
    """Passes on only the edges that connect what the ones before did not, so a cluster's many links become few."""

    def __init__(self, limit: int = _KNOWN_TEXTS):
        self._limit, self._parent = limit, {}

    def _root(self, node: int) -> int:
        parent = self._parent
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    def connects(self, a: int, b: int) -> bool:
        """Whether the edge is needed. Beyond the limit all is forgotten, which only lets more edges pass."""
        if len(self._parent) > self._limit:
            self._parent.clear()
        a, b = self._root(a), self._root(b)
        self._parent[b] = a
        return a != b


def _links_by_leaders(rows: DataFrame, similarity: float) -> DataFrame:
    """Edges that connect, within each prefix, all texts that may be similar.

    Rows arrive sorted by prefix. The first text of a prefix leads; a text much
    like a leader follows it, any other becomes a leader too. Similarity obeys
    the triangle inequality, so if two texts are similar, each is at least
    loosely similar to the leader of the other; a text is therefore linked to
    every leader it is loosely similar to. Only leaders are kept in memory, and
    a task gives about one edge per text, not one per pair or prefix.
    """
    close = 1 - (1 - similarity) * 0.75
    loose = 1 - (1 - similarity) - (1 - close) - 0.2  # less what estimates from 128 values may be off by

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, leaders, keys, forest = None, None, [], Forest()
        for batch in batches:
            places, own = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            same = places[1:] == places[:-1]
            # A row matters if its prefix occurs before or after it.
            needed = np.concatenate([[places[0] == place], same]) | np.concatenate([same, [True]])
            out = []
            for i in np.flatnonzero(needed).tolist():
                sketch = np.frombuffer(batch.column(2)[i].as_py(), np.uint8)
                if places[i] != place:
                    place, leaders, keys = places[i], sketch[None, :].copy(), [own[i]]
                    continue
                alike = (leaders[:len(keys)] == sketch).mean(axis=1)
                out += [(own[i], keys[k]) for k in np.flatnonzero(alike >= loose) if forest.connects(own[i], keys[k])]
                if alike.max() < close:
                    if len(keys) == len(leaders):
                        leaders = np.concatenate([leaders, np.zeros_like(leaders)])
                    leaders[len(keys)] = sketch
                    keys.append(own[i])
            if out:
                a, b = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return map_batches(rows.repartition("place").sortWithinPartitions("place", "key"), run, "a long, b long")


def compare(sets: list[np.ndarray], copies: np.ndarray, similarity: float,
            split: int | None = None) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked documents of each set, and links that connect all similar ones.

    With ``split``, only pairs of a set before it with one from it on count.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    posting = owner[order]
    starts = np.searchsorted(place[order], np.arange(len(flat) + 1))
    ends = np.cumsum(sizes)
    links, edges, seen = np.zeros(len(sets), np.int64), [], np.zeros(len(sets), bool)
    side = np.arange(len(sets)) >= (split or 0)
    for root in range(len(sets)):
        queue = [] if seen[root] else [root]
        seen[root] = True
        while queue:
            i = queue.pop()
            own = place[ends[i] - sizes[i]:ends[i]]
            shared = np.bincount(np.concatenate([posting[starts[p]:starts[p + 1]] for p in own.tolist()]),
                                 minlength=len(sets))
            similar = shared >= similarity * (sizes + sizes[i] - shared) - 1e-9
            similar[i] = False
            if split is not None:
                similar &= side != side[i]
            near = np.flatnonzero(similar)
            links[i] = copies[near].sum()
            for j in near[~seen[near]].tolist():
                seen[j] = True
                edges.append((i, j))
                queue.append(j)
    return links, edges


def _verify(docs: DataFrame, members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Exact comparison within families: ``linked`` documents per text, and edges between similar texts."""
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod("key", "blocks").cast("int")
    placed = (members.join(sizes, "family").withColumn("blocks", blocks).withColumn("own", own)
              .select("key", "copies", "family", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("key", "copies", "family", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "own"))
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text").dropDuplicates(["key"])
    rows = (texts.join(placed, "key").repartition("family", "low", "high")
            .sortWithinPartitions("family", "low", "high", "own", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, group, waiting = Shingler(words), None, []

        def close() -> Iterator[pa.RecordBatch]:
            if len(waiting) > 1:
                keys, copies, sides, sets = zip(*waiting)
                split = None if group[1] == group[2] else sides.count(group[1])
                links, edges = compare(list(sets), np.array(copies), similarity, split)
                out = [(keys[i], None, n) for i, n in enumerate(links.tolist()) if n]
                out += [(keys[i], keys[j], 0) for i, j in edges]
                if out:
                    a, b, n = zip(*out)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                                      pa.array(n, pa.int64())], ["a", "b", "linked"])
            waiting.clear()

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "copies", "family", "low", "high", "own")]
            for i, (key, copies, *here, side) in enumerate(zip(*columns)):
                if here != group:
                    yield from close()
                    group = here
                waiting.append((key, copies, side, shingles(batch.column("text")[i].as_py())))
        yield from close()

    return map_batches(rows.select("key", "text", "copies", "family", "low", "high", "own"), run,
                       "a long, b long, linked long")


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Class and links of every document of ``docs`` (doc_id, text).

    Two documents are linked if the sets of their ``words``-word runs (lower
    case, split at white space) have a Jaccard similarity of at least
    ``similarity``. Returns doc_id, class_id (the smallest doc_id that can be
    reached over links) and n_links (other documents linked to it).

    Documents with equal sets are collapsed first. A LSH forest of MinHash
    values groups the rest into families, and every pair of a family is then
    compared exactly, in blocks, counted but not written out.

    A text without words is linked to nothing. Repeated rows count as linked
    copies. A null doc_id never names a class unless all of the class are null.
    """
    return _classes(docs, words, similarity).drop("key")


def _classes(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    prefix = prefix_length(similarity, TREES, DEPTH, RECALL)
    signed = work_table(_signatures(docs, words), "near_duplicates", "signatures")
    texts = (signed.filter("digest is not null").groupBy("digest")
             .agg(F.min(F.struct("key", "signature")).alias("first"), F.count(F.lit(1)).alias("copies"))
             .select("digest", "first.key", "first.signature", "copies"))
    texts = work_table(texts, "near_duplicates", "texts")
    maybe = work_table(_links_by_leaders(_tree_rows(texts, prefix), similarity), "near_duplicates", "maybe")
    families = connected_components(maybe.select(F.lit(0).alias("grp"), "a", "b"))
    members = texts.join(families.select(F.col("node").alias("key"), F.col("component").alias("family")), "key")
    found = work_table(_verify(docs, members.select("key", "copies", "family"), words, similarity),
                       "near_duplicates", "links")
    classes = connected_components(found.filter("b is not null").select(F.lit(0).alias("grp"), "a", "b"))
    linked = found.filter("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("linked").alias("linked"))
    by_text = (texts.select("digest", "key", "copies")
               .join(classes.select(F.col("node").alias("key"), "component"), "key", "left")
               .join(linked, "key", "left")
               .select("digest", F.coalesce("component", "key").alias("component"),
                       (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    rows = signed.select("key", "doc_id", "digest").join(by_text, "digest", "left")
    names = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return (rows.join(names, "component", "left")
            .select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that represent their class of near duplicates.

    The row with the smallest doc_id stays. Of repeated rows one stays; a text
    without words stays as it is.
    """
    firsts = _classes(docs, words, similarity).filter("doc_id <=> class_id").select(F.col("key").alias("_key"))
    return (docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("_key"))
            .join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*"))
