"""Acyclic automata that map word sequences of one length to counts."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


def packed(value: object) -> bytes:
    """A value as compressed bytes, to pass it between tasks."""
    return zlib.compress(pickle.dumps(value), 1)


def unpacked(data: bytes) -> object:
    return pickle.loads(zlib.decompress(data))


def sum_equal_rows(columns: list[np.ndarray], weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows in ascending order, with the summed weights of each."""
    if not len(weights):
        return columns, weights
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.add.reduceat(weights[order], starts)


def count_equal_rows(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of 32-bit numbers (none negative) in ascending order, and how often each occurs."""
    if len(columns) != 2:
        return sum_equal_rows(columns, np.ones(len(columns[0]), np.int64))
    # Both numbers fit one, which sorts much faster.
    pairs, counts = np.unique(columns[0].astype(np.int64) << 32 | columns[1], return_counts=True)
    return [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)], counts


def _compact(values: np.ndarray) -> np.ndarray:
    """The same numbers (none negative) in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _by_bytes(values: np.ndarray) -> tuple[str, bytes]:
    """Numbers with their lowest bytes first, then the next ones, and so on: equal high bytes compress well."""
    return values.dtype.str, values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_bytes(kind: str, data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


@dataclass(frozen=True)
class CountTransducer:
    """Minimal automaton whose paths spell phrases; the last arc of a path carries the phrase's count.

    ``words`` are in ascending order and arcs name them by position. Level d
    holds the states that are reached after d words: the arcs of its state s
    are ``labels[d][starts[d][s]:starts[d][s + 1]]``, in ascending order, and
    ``targets[d]`` holds the states they lead to, or the counts on the last level.
    """

    words: list[str]
    starts: list[np.ndarray]
    labels: list[np.ndarray]
    targets: list[np.ndarray]

    def __getstate__(self) -> tuple:
        """Much smaller than the fields once compressed, as it holds the arcs per state in place of ``starts``."""
        return self.words, [_by_bytes(n) for n in [*[_compact(np.diff(s)) for s in self.starts], *self.labels, *self.targets]]

    def __setstate__(self, state: tuple) -> None:
        numbers = [_from_bytes(*n) for n in state[1]]
        depth = len(numbers) // 3
        starts = [_compact(np.cumsum(np.concatenate([[0], n]), dtype=np.int64)) for n in numbers[:depth]]
        self.__dict__.update(words=state[0], starts=starts, labels=numbers[depth:2 * depth], targets=numbers[2 * depth:])

    @classmethod
    def build(cls, words: list[str], columns: list[np.ndarray], counts: np.ndarray) -> CountTransducer:
        """From distinct phrases in ascending order, column d holding the position of each one's word d in ``words``.

        A state is finished as soon as its prefix ends in the sorted phrases,
        and is stored only if no finished state has the same arcs.
        """
        used = np.unique(np.concatenate(columns))
        columns = [np.searchsorted(used, c).astype(np.int32) for c in columns]
        starts, labels, targets = [], [], []
        values = counts.astype(np.int64)
        for depth in reversed(range(len(columns))):
            # Phrases were merged up to this level, so each row is one arc.
            new = np.zeros(len(values), bool)
            new[:1] = True
            for c in columns[:depth]:
                new[1:] |= c[1:] != c[:-1]
            bounds = [*np.flatnonzero(new).tolist(), len(values)]
            arcs = np.zeros(len(values), [("label", "<i4"), ("target", "<i8")])
            arcs["label"], arcs["target"] = columns[depth], values
            data, width = arcs.tobytes(), arcs.itemsize
            finished: dict[bytes, int] = {}
            reached = [finished.setdefault(data[i * width:j * width], len(finished)) for i, j in pairwise(bounds)]
            stored = np.frombuffer(b"".join(finished), arcs.dtype)
            starts.append(_compact(np.cumsum([0, *map(len, finished)], dtype=np.int64) // width))
            labels.append(_compact(stored["label"]))
            targets.append(_compact(stored["target"]))
            columns, values = [c[bounds[:-1]] for c in columns[:depth]], np.array(reached, np.int64)
        return cls([words[i] for i in used], starts[::-1], labels[::-1], targets[::-1])

    def phrases(self) -> tuple[list[np.ndarray], np.ndarray]:
        """All phrases in ascending order, as word positions, and their counts."""
        columns, state = [], np.zeros(min(1, len(self.words)), np.int64)
        for starts, labels, targets in zip(self.starts, self.labels, self.targets):
            starts = starts.astype(np.int64)
            n = starts[state + 1] - starts[state]
            arc = np.arange(n.sum()) + np.repeat(starts[state] - (n.cumsum() - n), n)
            columns = [np.repeat(c, n) for c in columns] + [labels[arc].astype(np.int32)]
            state = targets[arc].astype(np.int64)
        return columns, state

    def counts_of(self, phrases: list[list[str]]) -> np.ndarray:
        """Count of each phrase, 0 where no path spells it: all phrases walk the automaton together."""
        place = {w: i for i, w in enumerate(self.words)}
        state = np.zeros(len(phrases), np.int64)
        for depth, (starts, labels, targets) in enumerate(zip(self.starts, self.labels, self.targets)):
            arcs = np.repeat(np.arange(len(starts) - 1) << 32, np.diff(starts.astype(np.int64))) | labels.astype(np.int64)
            wanted = state << 32 | np.array([place.get(p[depth], 0xFFFFFFFF) for p in phrases], np.int64)
            at = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            state = np.where((state >= 0) & (arcs[at] == wanted), targets[at].astype(np.int64), -1)
        return np.maximum(state, 0)


def union(transducers: Iterable[CountTransducer], least: int = 1, arcs_at_once: int = 1 << 19) -> CountTransducer:
    """One automaton with the summed counts of all, without phrases below ``least``.

    Automata are merged a few at a time, to bound memory.
    """
    held, size = [], 0
    for t in transducers:
        held.append(t)
        size += len(t.targets[-1])
        if size > arcs_at_once and len(held) > 1:
            held = [_merge(held, 1)]
            size = len(held[0].targets[-1])
            arcs_at_once = max(arcs_at_once, 2 * size)
    return _merge(held, least)


def _merge(transducers: list[CountTransducer], least: int) -> CountTransducer:
    words = sorted(set().union(*[t.words for t in transducers]))
    place = {w: i for i, w in enumerate(words)}
    columns, counts = [], []
    for t in transducers:
        own, n = t.phrases()
        to_all = np.fromiter(map(place.__getitem__, t.words), np.int32, len(t.words))
        columns.append([to_all[c] for c in own])
        counts.append(n)
    rows, totals = sum_equal_rows([np.concatenate(c) for c in zip(*columns)], np.concatenate(counts))
    kept = totals >= least
    return CountTransducer.build(words, [c[kept] for c in rows], totals[kept])
