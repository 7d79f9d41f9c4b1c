"""Find phrases whose words occur together more often than apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.automata import CountTransducer, count_equal_rows, packed, union, unpacked
from touchline.llm.frames import DENSE, map_batches, shuffles_freed, work_table

LONGEST = 4
# Words of text that are counted at once inside a task.
SHARD_WORDS = 1 << 20
# Places of a text that are looked up in the filter at once.
PLACES = 1 << 17
# Largest filter of frequent phrases, as a power of two of bits. Beyond it more rare phrases get counted; results stay.
FILTER_POWER = 28

# A-Z is lower-cased, a tab parts words like a blank, and marks and line ends part pieces.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


class _Ids(dict):
    """Numbers for words in order of appearance, 0 for the mark between pieces."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({b".": 0})
        self._numbers = numbers

    def __missing__(self, word: bytes) -> int:
        number = self[word] = next(self._numbers)
        return number


def text_shards(docs: DataFrame) -> DataFrame:
    """Texts (lang, text) as shards of word numbers, so that they are split only once.

    ``words`` (packed) are in ascending order, each with its language and a tab
    before it; ``tokens`` are their positions plus 1, with 0 between pieces.
    ``langs`` and ``sizes`` tell how many words each language has.
    """

    def shard(ids: dict[str, _Ids], parts: list[np.ndarray], sizes: dict[str, int]) -> pa.RecordBatch:
        named = [(f"{lang}\t{word.decode()}", i) for lang, own in ids.items() for word, i in own.items() if i]
        named.sort()
        rank = np.zeros(len(named) + 1, np.int32)
        rank[np.fromiter((i for _, i in named), np.int64, len(named))] = np.arange(1, len(named) + 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([packed([w for w, _ in named])]), pa.array([rank[np.concatenate(parts)].tobytes()]),
             pa.array([list(sizes)], pa.list_(pa.string())), pa.array([list(sizes.values())], pa.list_(pa.int64()))],
            ["words", "tokens", "langs", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, sizes, held, numbers = {}, [], {}, 0, count(1)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = ((text.as_py() or "").encode().translate(_BYTES) + b".").replace(b".", b" . ").split()
                own = ids.setdefault(lang, _Ids(numbers))
                parts.append(np.fromiter(map(own.__getitem__, words), np.int32, len(words)))
                sizes[lang] = sizes.get(lang, 0) + int(np.count_nonzero(parts[-1]))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield shard(ids, parts, sizes)
                    ids, parts, sizes, held, numbers = {}, [], {}, 0, count(1)
        if parts:
            yield shard(ids, parts, sizes)

    return map_batches(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), run,
                       "words binary, tokens binary, langs array<string>, sizes array<long>")


def _word_hashes(words: list[str]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _phrase_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of each row of word hashes."""
    mixed = columns[0] * np.uint64(0x9E3779B97F4A7C15)
    for c in columns[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ c) * np.uint64(0x9E3779B97F4A7C15)
    return mixed


def _prefix_range(columns: list[np.ndarray], ranges: int) -> np.ndarray:
    """Range of the hashed first two words. Hashing spreads phrases that begin with a common word."""
    return ((_phrase_hashes(columns[:2]) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def _is_known(tokens: np.ndarray, hashes: np.ndarray, size: int, known: np.ndarray) -> np.ndarray:
    """Whether the phrase of ``size`` words at each place is in the filter ``known``."""
    found = np.zeros(max(0, len(tokens) - size + 1), bool)
    power = (64 * len(known)).bit_length() - 1
    for start in range(0, len(found), PLACES):
        stop = min(start + PLACES, len(found))
        slot = _phrase_hashes([hashes[tokens[start + k:stop + k]] for k in range(size)]) >> np.uint64(64 - power)
        found[start:stop] = known[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
    return found


def _shard_transducers(shards: DataFrame, size: int, ranges: int, known: np.ndarray | None) -> DataFrame:
    """Counts of each shard's phrases of ``size`` words: one automaton per prefix range.

    A phrase can only be frequent if both parts one word shorter are; ``known``
    is the filter of these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, tokens in zip(*batch.columns):
                words, tokens = unpacked(words.as_py()), np.frombuffer(tokens.as_py(), np.int32)
                n = max(0, len(tokens) - size + 1)
                hashes = np.concatenate([np.zeros(1, np.uint64), _word_hashes(words)])
                fits = np.logical_and.reduce([tokens[k:n + k] > 0 for k in range(size)])
                if known is not None:
                    shorter = _is_known(tokens, hashes, size - 1, known)
                    fits &= shorter[:n] & shorter[1:n + 1]
                at = np.flatnonzero(fits)
                columns, counts = count_equal_rows([tokens[at + k] for k in range(size)])
                place = _prefix_range([hashes[c] for c in columns], ranges)
                order = np.argsort(place, kind="stable")
                found, first = np.unique(place[order], return_index=True)
                rows = []
                for place_, own in zip(found, np.split(order, first[1:])):
                    automaton = CountTransducer.build(words, [c[own] - 1 for c in columns], counts[own])
                    rows.append((size, int(place_), packed(automaton)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["size", "range", "automaton"])

    return map_batches(shards.select("words", "tokens"), run, "size long, range long, automaton binary")


def _united(parts: DataFrame, least: int) -> DataFrame:
    """One automaton per prefix range, with the summed counts of all shards, of phrases that occur ``least`` times."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
        for batch in batches:
            yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (x.as_py() for x in batch.column(2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (size, place), group in groupby(rows(batches), key=lambda r: r[:2]):
            whole = union((unpacked(r[2]) for r in group), least)
            if whole.words:
                yield pa.RecordBatch.from_pydict({"size": [size], "range": [place], "phrases": [len(whole.phrases()[1])],
                                                  "automaton": [packed(whole)]})

    return map_batches(parts.repartition("size", "range").sortWithinPartitions("size", "range"), run,
                       "size long, range long, phrases long, automaton binary")


def _filter_of(united: DataFrame) -> np.ndarray:
    """Bit set of the hashes of all phrases. It has room for 16 times as many, up to 2 ** FILTER_POWER bits."""
    n = united.agg(F.sum("phrases")).first()[0] or 0
    power = min(FILTER_POWER, max(10, (16 * n).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                automaton = unpacked(data.as_py())
                hashes = _word_hashes(automaton.words)
                slot = _phrase_hashes([hashes[c] for c in automaton.phrases()[0]]) >> np.uint64(64 - power)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((slot >> np.uint64(6)).astype(np.int64)),
                     pa.array((np.uint64(1) << (slot & np.uint64(63))).view(np.int64))], ["at", "bits"])

    found = (map_batches(united.select("automaton"), run, "at long, bits long")
             .groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas())  # at most 2 ** (FILTER_POWER - 6) rows
    known = np.zeros(1 << power - 6, np.uint64)
    known[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return known


def frequent_phrases(shards: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """Automata of all phrases of 1 to ``longest`` words that occur ``least`` times: size, range, phrases, automaton."""
    ranges = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known, tables = None, []
    for size in range(1, longest + 1):
        parts = _shard_transducers(shards, size, ranges, known)
        tables.append(work_table(_united(parts, least), "phrases", f"words_{size}"))
        if size < longest:
            known = _filter_of(tables[-1])
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionAll(table)
    return whole


def _part_requests(united: DataFrame, ranges: int) -> DataFrame:
    """Every way to cut every phrase in two: the phrase, its count, the cut, and where each part's count is found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                automaton = unpacked(data.as_py())
                columns, counts = automaton.phrases()
                hashes, words = _word_hashes(automaton.words), np.array(automaton.words, object)
                phrases = pa.array(list(map(list, zip(*[words[c] for c in columns]))), pa.list_(pa.string()))
                for cut in range(1, size):
                    for first, stop in ((0, cut), (cut, size)):
                        n, part = len(counts), columns[first:stop]
                        yield pa.RecordBatch.from_arrays(
                            [phrases, pa.array(counts), pa.array(np.full(n, cut)), pa.array(np.full(n, first > 0)),
                             pa.array(list(map(list, zip(*[words[c] for c in part]))), pa.list_(pa.string())),
                             pa.array(np.full(n, stop - first)),
                             pa.array(_prefix_range([hashes[c] for c in part], ranges).astype(np.int64))],
                            ["phrase", "a", "cut", "is_rest", "part", "size", "range"])

    return map_batches(united.filter("size > 1").select("size", "automaton"), run,
                       "phrase array<string>, a long, cut long, is_rest boolean, part array<string>, size long, range long")


def _look_up(requests: pa.Table, automata: pa.Table) -> pa.Table:
    """Compose the requested parts of one prefix range with its automaton."""
    found = np.zeros(requests.num_rows, np.int64)
    for data in automata["automaton"]:
        found = unpacked(data.as_py()).counts_of(requests["part"].to_pylist())
    return requests.select(["phrase", "a", "cut", "is_rest"]).append_column("found", pa.array(found))


def _best_cuts(united: DataFrame, ranges: int) -> DataFrame:
    """Each phrase with the cut that gives the lowest score: phrase, a, l, r, score."""
    answers = (_part_requests(united, ranges).groupBy("size", "range")
               .cogroup(united.select("size", "range", "automaton").groupBy("size", "range"))
               .applyInArrow(_look_up, "phrase array<string>, a long, cut long, is_rest boolean, found long"))
    # Decimals: the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    cuts = (answers.repartition("phrase").groupBy("phrase", "a", "cut")
            .agg(F.max(F.when(~F.col("is_rest"), F.col("found"))).alias("l"),
                 F.max(F.when(F.col("is_rest"), F.col("found"))).alias("r")))
    return (cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("phrase", "a", "best.l", "best.r", "best.score"))


def _inner_phrases(phrase: Column, longest: int) -> Column:
    """All shorter phrases of two words or more inside a phrase."""
    def of_size(n: int) -> Column:
        starts = F.when(F.size(phrase) > n, F.sequence(F.lit(1), F.size(phrase) - n + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(phrase, i, n))

    return F.flatten(F.array(*[of_size(n) for n in range(2, longest)]))


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, longest: int = LONGEST,
                 contained_percent: int = 80) -> DataFrame:
    """The ``top`` phrases per language of ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    Candidates are phrases of 2 to ``longest`` words that occur ``a`` times,
    ``least`` at least, within one piece of a text; punctuation and line ends
    part pieces. A candidate is cut in two where that gives the lowest score,
    2,000,000 times a over l + r, the counts of both parts. A candidate goes if
    a longer one that holds it occurs at least ``contained_percent`` percent as
    often. ``n`` counts the language's words.

    Every shard's phrases are counted in automata, which are united and summed
    by ranges of their first words; the parts' counts are looked up there.

    A null lang is ``und``, a null text is empty, repeated rows count again and
    other columns are ignored.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_freed(docs.sparkSession):
        shards = work_table(text_shards(docs), "phrases", "shards", **DENSE)
        cuts = work_table(_best_cuts(frequent_phrases(shards, least, longest), ranges), "phrases", "cuts")
    holders = (cuts.filter("size(phrase) > 2").select(F.explode(_inner_phrases(F.col("phrase"), longest)).alias("phrase"), "a")
               .groupBy("phrase").agg(F.max("a").alias("within")))
    kept = (cuts.join(holders, "phrase", "left")
            .filter(F.col("within").isNull() | (100 * F.col("within") < contained_percent * F.col("a")))
            .select(F.regexp_replace(F.get("phrase", 0), r"\t[^\t]*$", "").alias("lang"),
                    F.array_join(F.transform("phrase", lambda w: F.substring_index(w, "\t", -1)), " ").alias("phrase"),
                    "a", "l", "r", "score"))
    best = F.desc("score"), F.desc("a"), "phrase"
    totals = (shards.select(F.explode(F.arrays_zip("langs", "sizes")).alias("s"))
              .groupBy(F.col("s.langs").alias("lang")).agg(F.sum("s.sizes").alias("n")))
    # First the best of each part of a language, so that no task sorts all its phrases.
    return (kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(ranges)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best))).filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
