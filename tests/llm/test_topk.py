"""Exact search equals a comparison with every vector, ties and odd vectors included."""

import math
import random

from touchline.llm import topk
from touchline.llm.topk import top_k


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD", 150)
    monkeypatch.setattr(topk, "MOST", 7)
    rng = random.Random(9)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, 1.5]) for _ in range(4)]) for i in range(600)]
    # Made up for the test: vectors that take no part, and one of another length.
    odd = [(1000, None), (1020, [1.0, None, 0.0, 0.0]), (1040, [math.nan] * 4), (1060, [math.inf, 0.0, 0.0, 0.0]),
           (1080, []), (1100, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, score int")
    got = {}
    for r in top_k(table, table.filter("vec_id % 20 = 0"), 20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    want = {}
    for q in range(0, 600, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want[q] = [(r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    assert {q: sorted(found) for q, found in got.items()} == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (20, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(table, table).collect())) == [(0, 1, 20, 6144), (20, 1, 0, 6144)]
    assert top_k(table.limit(0), table).count() == 0
