"""Token ids in compact files: canonical Huffman codes, one independent block per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import map_batches, slices, work_table
from touchline.llm.tokens import tokenizer_path
from touchline.llm.words import word_end_encoder
from touchline.session import new_output_path

# Longest code. The decoding table has 2**MAX_BITS entries.
MAX_BITS = 18
# Ids between two checkpoints of a block.
CHECKPOINT = 256

BLOCKS = "doc_id long, n_tokens long, checkpoints binary, bits binary, shard int, shard_start long"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol, at most ``limit`` bits; 0 for symbols that never occur.

    Package-merge: the cheapest symbols and pairs of the level below are merged
    ``limit`` times; each time a symbol is among the chosen ones it gets a bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    level, is_symbol = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        is_symbol.append(order < len(used))
    chosen, bits = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for symbols in reversed(is_symbol):
        n = int(symbols[:chosen].sum())
        bits[:n] += 1
        chosen = 2 * (chosen - n)
    lengths[used] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length and symbol, so that the lengths alone describe them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) >> (MAX_BITS - lengths[order].astype(np.int64))
    return codes


def encode_blocks(ids: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Per document the bit offset of every CHECKPOINT-th id and the bits, padded to whole bytes."""
    counts = np.array([len(x) for x in ids])
    flat = np.concatenate(ids)
    if not len(flat):
        return [(b"", b"")] * len(ids)
    size = lengths[flat].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    stops = np.cumsum(counts)
    first, last = ends[stops - counts], ends[stops]
    n_bytes = (last - first + 7) // 8
    byte_start = np.cumsum(n_bytes) - n_bytes
    at = ends[:-1] + np.repeat(8 * byte_start - first, counts)
    # A code lies in one or two 32-bit words; no bit is set twice, so sums act as "or" and stay exact.
    word = at >> 5
    value = codes[flat] << (64 - (at & 31) - size).astype(np.uint64)
    n_words = int(word[-1]) + 2
    total = np.bincount(word, value >> np.uint64(32), n_words)
    total += np.bincount(word + 1, value & np.uint64(0xFFFFFFFF), n_words)
    data = total.astype(np.uint64).astype(">u4").tobytes()
    out = []
    for start, stop, b, n in zip((stops - counts).tolist(), stops.tolist(), byte_start.tolist(), n_bytes.tolist()):
        out.append(((at[start:stop:CHECKPOINT] - 8 * b).astype("<u4").tobytes(), data[b:b + n]))
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and code length for every value of the next MAX_BITS bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeat = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.uint8)
    n = int(repeat.sum())
    symbols[:n], sizes[:n] = np.repeat(order, repeat), np.repeat(lengths[order], repeat)
    return symbols, sizes


def decode_blocks(counts: np.ndarray, checkpoints: list[bytes], bits: list[bytes],
                  table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of several blocks, one after the other. All stretches between checkpoints decode side by side."""
    symbols, sizes = table
    data = np.frombuffer(b"".join(bits) + bytes(8), np.uint8).astype(np.uint32)
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    n_bytes = np.array([len(b) for b in bits], np.int64)
    lanes = np.array([len(c) // 4 for c in checkpoints])
    at = np.frombuffer(b"".join(checkpoints), "<u4").astype(np.int64)
    at += np.repeat(8 * (np.cumsum(n_bytes) - n_bytes), lanes)
    left = np.full(len(at), CHECKPOINT)
    last = np.cumsum(lanes)[lanes > 0] - 1
    left[last] = counts[lanes > 0] - (lanes[lanes > 0] - 1) * CHECKPOINT
    out = np.empty((CHECKPOINT, len(at)), np.uint32)
    end = len(ahead) - 1
    for i in range(CHECKPOINT):
        value = (ahead[np.minimum(at >> 3, end)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
        out[i] = symbols[value]
        at += sizes[value]
    return out.T[np.arange(CHECKPOINT) < left[:, None]]


def write_token_files(docs: DataFrame, end_id: int = 2, tokenizer: str = "word_bpe_49k.json",
                      folder: str | None = None) -> str:
    """Write the token ids of ``docs`` (doc_id, text) as compact files; returns their folder.

    ``codes`` holds the code length of each id, from counts over all documents.
    ``blocks`` holds one independent block per document in ascending order of
    doc_id: the number of ids, the bit offset of every 256th id, the bits, the
    file's number and the ids before the block in that file. Both are Parquet
    datasets, so any store that Spark reaches will do and a lost task is
    written again.

    A null text is a document with the end id only. Repeated rows give repeated
    blocks, a null doc_id sorts first, an empty table gives no blocks.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_end_encoder(tokenizer_path(tokenizer, folder))
        end = np.array([end_id], encoder.dtype).tobytes()
        counts = np.zeros(max(encoder.size, end_id + 1), np.int64)
        width = pa.scalar(encoder.dtype.itemsize, pa.int32())
        for batch in batches:
            ids = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
            for i, j in slices(ids):
                counts += np.bincount(np.frombuffer(b"".join(ids[i:j]), encoder.dtype), minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.repeat(width, len(ids))], ["doc_id", "ids", "width"])
        # One more row per task: how often each id occurred in it.
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.array([counts.tobytes()], pa.binary()), pa.array([0], pa.int32())],
            ["doc_id", "ids", "width"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                own = np.frombuffer(counts, np.int64)
                total = own.copy() if total is None else total + own
        if total is not None:
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    ids = work_table(map_batches(docs.select("doc_id", "text"), tokenize, "doc_id long, ids binary, width int"),
                     "token_files", "ids")
    counted = (map_batches(ids.filter("width = 0").select("ids"), spread, "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # at most one row per vocabulary entry
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dtypes = [f"<u{w}" for w in batch.column(2).to_pylist()]
            raw = batch.column(1).to_pylist()
            for i, j in slices(raw):
                own = [np.frombuffer(b, d) for b, d in zip(raw[i:j], dtypes[i:j])]
                checkpoints, bits = zip(*encode_blocks(own, lengths, codes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array([len(x) for x in own], pa.int64()),
                     pa.array(checkpoints, pa.binary()), pa.array(bits, pa.binary())],
                    ["doc_id", "n_tokens", "checkpoints", "bits"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            n = batch.column(1).to_numpy()
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.int64())],
                                             [*batch.schema.names, "shard_start"])

    blocks = map_batches(ids.filter("width > 0"), encode, "doc_id long, n_tokens long, checkpoints binary, bits binary")
    blocks = (blocks.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "bits")
              .withColumn("shard", F.spark_partition_id()))
    path = new_output_path(spark, "token_files", "files")
    map_batches(blocks, number, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    (spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes"))
    return path


def read_token_files(spark, path: str) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").head()["lengths"], np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").toPandas()  # a row per file
    before = dict(zip(shards["shard"].tolist(), (shards["n"].cumsum() - shards["n"]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            bits = batch.column("bits").to_pylist()
            for i, j in slices(bits):
                own = batch.slice(i, j - i)
                counts = own.column("n_tokens").to_numpy()
                ids = decode_blocks(counts, own.column("checkpoints").to_pylist(), bits[i:j], table)
                offsets = np.concatenate([[0], np.cumsum(4 * counts)]).astype(np.int32)
                starts = own.column("shard_start").to_numpy() + [before[s] for s in own.column("shard").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array(starts, pa.int64()), own.column("n_tokens"),
                     pa.BinaryArray.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(offsets),
                                                                        pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    return map_batches(blocks, decode, "doc_id long, start long, n_tokens long, token_ids binary")
