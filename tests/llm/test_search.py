"""Search: the same ranking as a plain loop over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from touchline.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, k):
    bags = [(i, _terms(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    df = Counter(t for _, b in bags for t in set(b))
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        terms = {t for i, text in items if i == item for t in _terms(text)}
        scores = []
        for doc_id, bag in bags:
            tf, m = Counter(bag), 10 + 90 * len(bag) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms if tf[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def _tables():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x9", "İs"]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randint(1, 40))) for i in range(300)]
    docs += [(1000 - i, docs[5][1]) for i in range(40)]  # many copies, larger ids first
    docs += [(2000, None), (2001, ""), (2002, "... --- \n"), (None, "w1 w2 w3"), (2003, text(50_000)), (7, docs[7][1])]
    items = [(i, text(8)) for i in range(12)] + [(20, None), (21, ""), (22, "unseen"), (3, "w59 w58"), (None, "w5"), (1, docs[5][1])]
    return docs, items


@pytest.mark.parametrize("block_items", [4096, 5])
def test_ranking_equals_brute_force(spark, monkeypatch, block_items):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block_items)
    docs, items = _tables()
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    got = search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == _brute(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.rank_documents(docs, items).count() == 0
    assert search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
