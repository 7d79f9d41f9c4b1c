"""Remove long byte strings that occur more than once in a corpus, exactly.

A full suffix array of a corpus is out of reach, but long repeats need only a
sparse one. Of every ``length`` consecutive bytes, the position with the least
n-gram hash is their anchor. Equal strings have equal anchors, so it is enough
to compare the texts around anchors that recur. Per anchor its occurrences are
indexed like a run-length compressed Burrows-Wheeler transform: sorted by the
text that follows, with the text before as the symbol, and equal surroundings
kept once. Walking the index gives the matching statistics of every occurrence:
how far back and ahead it agrees with any other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches, row_key, slices, work_table

LENGTH = 400
_GRAM = 16
_PIECE = 1 << 19  # bytes of one text looked at together
_PLACE_BITS = 20
# Distinct surroundings of one anchor that a single task indexes. Anchors with more are compared window by window.
INDEXED = 20_000
# Bits of the filter that names the occurrences whose text is needed; its size never changes.
_FILTER_BITS = 26
_CHUNK = 1 << 12  # words of the filter that travel together

_PLACES = "anchor long, context long, key long, at int, first int, last int"


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, its position, and the first and last window start that it stands for.

    ``ends`` are the ends of the texts in ``data``; no window crosses one.
    """
    gram = min(_GRAM, length)
    h, done = data.astype(np.uint64) + np.uint64(1), 1
    while done < gram:
        step = min(done, gram - done)
        h = h[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64)) + h[step:]
        done += step
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64(_PLACE_BITS)
    values = (h >> low << low) | np.arange(len(h), dtype=np.uint64)
    width, n = length - gram + 1, len(data) - length + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    inside = np.ones(n, bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - length + 1):end] = False
    start = np.flatnonzero(inside)
    least = least[start]
    if not len(start):
        return (np.zeros(0, np.int64),) * 4
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)]))
    last = np.concatenate([new[1:], [len(start)]]) - 1
    least = least[new]
    return ((least >> low).astype(np.int64), (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64),
            start[new], start[last])


def _occurrences(batches: Iterator[pa.RecordBatch], length: int):
    """Per slice of texts: keys, texts, and arrays of text number, anchor, position, first and last window start."""
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(), [t.encode() for t in batch.column(1).to_pylist()]
        for i, j in slices(texts):
            own = texts[i:j]
            pieces = [(k, s, t[s:s + _PIECE + length - 1]) for k, t in enumerate(own)
                      for s in range(0, max(1, len(t) - length + 1), _PIECE)]
            for a, b in slices([p[2] for p in pieces]):
                number, offset, parts = zip(*pieces[a:b])
                ends = np.cumsum([len(p) for p in parts])
                if ends[-1] < length:
                    continue
                anchor, at, first, last = anchors(np.frombuffer(b"".join(parts), np.uint8), ends, length)
                piece = np.searchsorted(ends, at, side="right")
                shift = np.array(offset)[piece] - np.concatenate([[0], ends[:-1]])[piece]
                yield keys[i:j], own, np.array(number)[piece], anchor, at + shift, first + shift, last + shift


def _mix(key, at):
    """Filter position of an occurrence, or of an anchor (``at`` 0)."""
    mixed = (np.asarray(key).astype(np.uint64) ^ np.asarray(at).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(64 - _FILTER_BITS)


def _filter_of(rows: DataFrame, key: str, at: str | None) -> np.ndarray:
    """Bitmap of fixed size that holds all of ``rows``; a few others may seem to be in it, which does no harm."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _mix(batch.column(0).to_numpy(), batch.column(1).to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bit >> 6), pa.array((np.uint64(1) << (bit & 63).astype(np.uint64)).view(np.int64))],
                ["word", "bits"])

    def join(key: tuple, table: pa.Table) -> pa.Table:
        own = np.zeros(_CHUNK, np.uint64)
        own[table.column("word").to_numpy() % _CHUNK] = table.column("bits").to_numpy().view(np.uint64)
        return pa.table([pa.array([key[0].as_py()], pa.int64()), pa.array([own.tobytes()])], ["chunk", "bits"])

    chunks = (map_batches(rows.select(F.col(key), (F.col(at) if at else F.lit(0)).cast("long")), words,
                          "word long, bits long")
              .groupBy("word").agg(F.bit_or("bits").alias("bits"))
              .groupBy(F.floor(F.col("word") / _CHUNK).alias("chunk")).applyInArrow(join, "chunk long, bits binary"))
    bitmap = np.zeros((1 << (_FILTER_BITS - 6)) // _CHUNK * _CHUNK, np.uint64)
    for row in chunks.toLocalIterator():  # a few hundred chunks at most
        bitmap[row["chunk"] * _CHUNK:(row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["bits"], np.uint64)
    return bitmap


def _in_filter(bitmap: np.ndarray, key, at) -> np.ndarray:
    bit = _mix(key, at)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _places(texts: DataFrame, length: int, only: np.ndarray | None = None) -> DataFrame:
    """Every anchor with a hash of the text that its windows cover; of anchors in ``only``, every single window."""
    sent = None if only is None else texts.sparkSession.sparkContext.broadcast(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for keys, own, number, anchor, at, first, last in _occurrences(batches, length):
            if sent is not None:
                hot = np.flatnonzero(_in_filter(sent.value, anchor, 0))
                windows = last[hot] - first[hot] + 1
                hot = np.repeat(hot, windows)
                first = first[hot] + np.arange(len(hot)) - np.repeat(np.cumsum(windows) - windows, windows)
                number, anchor, at, last = number[hot], anchor[hot], at[hot], first
            context = np.fromiter((xxh3_64_intdigest(own[k][a:b]) for k, a, b in
                                   zip(number.tolist(), first.tolist(), (last + length).tolist())),
                                  np.uint64, len(number)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(context), pa.array(keys[number]),
                 *(pa.array(x.astype(np.int32)) for x in (at, first, last))],
                ["anchor", "context", "key", "at", "first", "last"])

    return map_batches(texts, run, _PLACES)


def _agree(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def matching_windows(before: list[bytes], after: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each occurrence the ranges (least, most) of bytes before the anchor at which a window of
    ``length`` bytes also occurs around another one. ``before`` is reversed: nearest byte first.

    Occurrences that agree longest before the anchor are merged first. Within a
    merged set, sorted by what follows, the neighbours of a newcomer agree with
    it longest ahead, so only they need a look.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in before]
    order = sorted(range(len(after)), key=after.__getitem__)
    rank = [0] * len(order)
    for r, i in enumerate(order):
        rank[i] = r
    by_before = sorted(range(len(before)), key=before.__getitem__)
    joints = sorted(((_agree(before[a], before[b]), k) for k, (a, b) in enumerate(zip(by_before, by_before[1:]))),
                    reverse=True)
    part = list(range(len(by_before)))  # set of the k-th text by what stands before
    members = {k: [rank[i]] for k, i in enumerate(by_before)}

    def root(k: int) -> int:
        while part[k] != k:
            part[k] = k = part[part[k]]
        return k

    for back, k in joints:
        small, large = sorted((root(k), root(k + 1)), key=lambda s: len(members[s]))
        into = members[large]
        for r in members.pop(small):
            at = bisect_left(into, r)
            for other in into[max(0, at - 1):at + 1]:
                i, j = order[r], order[other]
                least = max(0, length - _agree(after[i], after[j]))
                if least <= back:
                    found[i].append((least, back))
                    found[j].append((least, back))
            into.insert(at, r)
        part[small] = large
    return found


def _compared(texts: DataFrame, wanted: np.ndarray, length: int) -> DataFrame:
    """Repeated stretches (key, start, end) around the anchors whose surroundings differ."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, own, number, anchor, at, first, last in _occurrences(batches, length):
            here = np.flatnonzero(_in_filter(sent.value, keys[number], at))
            around = [own[k][a:b] for k, a, b in zip(number[here].tolist(), first[here].tolist(),
                                                     (last[here] + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[here]), pa.array(keys[number[here]]), pa.array(at[here].astype(np.int32)),
                 pa.array(first[here].astype(np.int32)), pa.array(around, pa.binary())],
                ["anchor", "key", "at", "first", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, group = None, []

        def close() -> list[tuple[int, int, int]]:
            if len(group) < 2:
                return []
            before = [text[:at - first][::-1] for _, at, first, text in group]
            after = [text[at - first:] for _, at, first, text in group]
            out = []
            for (key, at, first, text), ranges in zip(group, matching_windows(before, after, length)):
                least_before = at - (first + len(text) - length)  # of the last window
                out += {(key, at - most, at - max(least, least_before) + length)
                        for least, most in ranges if max(least, least_before) <= most}
            return out

        for batch in batches:
            out = []
            for here, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if here != anchor:
                    out += close()
                    anchor, group = here, []
                group.append(row)
            if out:
                yield _spans(out)
        if out := close():
            yield _spans(out)

    rows = map_batches(texts, cut, "anchor long, key long, at int, first int, around binary")
    return map_batches(rows.repartition("anchor").sortWithinPartitions("anchor"), compare,
                       "key long, start int, end int")


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    key, start, end = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(start, pa.int32()),
                                       pa.array(end, pa.int32())], ["key", "start", "end"])


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of the texts of ``docs`` (doc_id, text) made of strings of ``length`` bytes that also start
    elsewhere: key (see ``row_key``) and ``spans``, an array of (start, end) that may overlap."""
    texts = (docs.filter(F.octet_length("text") >= length)
             .select(row_key("doc_id", "text").alias("key"), "text"))
    places = work_table(_places(texts, length), "repeats", "places")
    same = places.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at")).alias("one"))
    same = work_table(same.withColumn("many", F.col("n") > 1), "repeats", "contexts")
    # Surroundings that recur as a whole are repeated; the others are compared if their anchor recurs.
    whole = places.join(same.filter("many").select("anchor", "context"), ["anchor", "context"])
    kinds = same.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    kinds = kinds.filter("kinds > 1 and least = 1")
    wanted = same.join(kinds.filter(F.col("kinds") <= INDEXED), "anchor").select("one.key", "one.at")
    spans = (whole.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
             .unionByName(_compared(texts, _filter_of(wanted, "key", "at"), length)))
    crowded = _filter_of(kinds.filter(F.col("kinds") > INDEXED), "anchor", None)
    if crowded.any():
        windows = _places(texts, length, crowded)
        again = windows.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        spans = spans.unionByName(windows.join(again, ["anchor", "context"])
                                  .select("key", F.col("first").alias("start"), (F.col("first") + length).alias("end")))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _merge(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Separate, sorted stretches of an array of (start, end) that may overlap."""
    merged: list[tuple[int, int]] = []
    if spans.is_valid:
        fields = spans.values
        for start, end in sorted(zip(fields.field(0).to_pylist(), fields.field(1).to_pylist())):
            if merged and start <= merged[-1][1]:
                start, end = merged[-1][0], max(merged.pop()[1], end)
            merged.append((start, end))
    return merged


def _rest(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in removed for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without the bytes of repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the corpus, the same text included; every copy goes, not
    only the later ones. Texts are UTF-8 bytes, and no string crosses documents.

    Returns doc_id, n_bytes, removed (array of separate (start, end)), kept (the
    remaining bytes) and text (the same as a string, without what is left of
    characters that a cut splits). A null text counts as empty. Repeated rows are
    copies of each other like any others; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            removed = [_merge(spans) for spans in batch.column(2)]
            kept = [_rest(text, spans) for text, spans in zip(texts, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for spans in removed],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary()), pa.array([k.decode(errors="ignore") for k in kept], pa.string())],
                ["doc_id", "n_bytes", "removed", "kept", "text"])

    joined = rows.join(repeated_spans(docs, length), "key", "left").select("doc_id", "text", "spans")
    return map_batches(joined, run, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary, "
                                    "text string")


def clean_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text and any others) with the repeated strings cut out of every text.

    Bytes of a character that a cut splits go too. Null texts stay null, and no row goes.
    """
    at, names = docs.columns.index("text"), docs.columns
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    rows = rows.join(repeated_spans(docs, length), "key", "left").select("row.*", F.col("spans").alias("_spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            columns[at] = pa.array([text if not own.is_valid else _rest(text.encode(), _merge(own)).decode(errors="ignore")
                                    for text, own in zip(columns[at].to_pylist(), spans)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, docs.schema)
