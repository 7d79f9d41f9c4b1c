"""Near duplicates: links and classes equal those of a comparison of all pairs."""

import random

import numpy as np

from touchline.llm import jaccard
from touchline.llm.jaccard import keep_one_of_each, near_duplicates, prefix_length


def _corpus():
    """Made-up texts: unrelated ones, copies, and copies with some words changed."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rng.randint(30, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4, 9])):
            other = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6])):
                other[rng.randrange(len(other))] = word()
            texts.append(" ".join(other))
    return texts + [None, "", "  ", "one two", "one two", "One  TWO", "long " * 6000]


def _brute(rows):
    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [runs(t) for _, t in rows]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9]
            for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    while True:
        new = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(rows))]
        if new == label:
            return [(rows[i][0], rows[label[i]][0], len(near[i])) for i in range(len(rows))]
        label = new


def test_equals_all_pairs(spark, monkeypatch):
    rows = list(enumerate(_corpus()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, class_id int").repartition(5)
    want = sorted(_brute(rows))
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    monkeypatch.setattr(jaccard, "BLOCK", 3)  # families larger than a block are compared piecewise
    assert sorted(map(tuple, near_duplicates(docs).collect())) == want
    kept = {r.doc_id for r in keep_one_of_each(docs).collect()}
    assert kept == {c for _, c, _ in want}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "x y")], "doc_id long, text string")
    assert sorted(map(str, map(tuple, near_duplicates(docs).collect()))) == ["(1, 1, 1)", "(1, 1, 1)", "(None, None, 0)"]
    assert keep_one_of_each(docs).count() == 2
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prefix_is_shortened_until_the_recall_is_reached():
    length = prefix_length(0.8, 16, 8, 0.998)
    assert 1 - (1 - 0.8 ** length) ** 16 >= 0.998 > 1 - (1 - 0.8 ** (length + 1)) ** 16
    assert prefix_length(0.99, 16, 8, 0.9) == 8 and np.isclose(0.8 ** 5, 0.32768)


def test_forest_keeps_components_and_drops_needless_edges():
    edges = [(1, 2), (2, 3), (1, 3), (4, 5), (3, 3), (5, 4), (3, 5)]
    forest, small = jaccard.Forest(), jaccard.Forest(limit=2)
    assert [e for e in edges if forest.connects(*e)] == [(1, 2), (2, 3), (4, 5), (3, 5)]
    assert {(1, 2), (2, 3), (4, 5), (3, 5)} <= {e for e in edges if small.connects(*e)}
