"""Phrases: the same result as counting all phrases of all texts in one place."""

import pickle
import random
import re
import zlib
from collections import Counter

import numpy as np

from touchline.llm import phrases
from touchline.llm.automata import CountTransducer, packed, sum_equal_rows, union, unpacked


def _brute(docs, least, top):
    count, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang if lang is not None else "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    rows = {}
    for (lang, *words), a in found.items():
        cuts = [(2000000 * a // (count[lang, *words[:k]] + count[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        held = any(q[0] == lang and len(q) > len(words) + 1 and 100 * b >= 80 * a
                   and any(list(q[i:i + len(words)]) == words for i in range(1, len(q))) for q, b in found.items())
        if not held:
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, *words[:k]], count[lang, *words[k:]]))
    return sorted((lang, rank, p.decode(), -a, l, r, total[lang], -score) for lang, own in rows.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(own)[:top], 1))


def _docs():
    rng = random.Random(8)
    words = ["the", "The", "of", "Été", "new york", "à la carte", "x\x00y", "a", "b", "c", "d e f g", "🎈"] + [f"r{i}" for i in range(40)]
    marks = [" "] * 12 + ["\t", ". ", ",", "\n", "\r", "  "]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    docs = [(rng.choice(["en", "de", None, "x\ty"]), text(rng.randint(0, 60))) for _ in range(400)]
    return docs + [("en", None), (None, ""), ("und", "new york " * 30), ("fr", "one two three four " * 5000)] + docs[:50]


def test_phrases_equal_brute_force(spark, monkeypatch):
    docs = _docs()
    table = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, score int").repartition(4)
    monkeypatch.setattr(phrases, "SHARD_WORDS", 3000)
    for top in (2000, 5):
        got = phrases.mine_phrases(table, least=12, top=top)
        assert sorted(map(tuple, got.collect())) == _brute(docs, 12, top)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_union_and_look_up():
    rng, words = random.Random(2), [f"w{i:02}" for i in range(30)]
    total, parts = Counter(), []
    for _ in range(7):
        own = Counter(tuple(rng.choices(range(30), weights=range(1, 31), k=3)) for _ in range(500))
        columns, counts = sum_equal_rows([np.array(c) for c in zip(*own)], np.array(list(own.values())))
        parts.append(CountTransducer.build(words, columns, counts))
        total.update(own)
    whole = union(parts, arcs_at_once=700)
    columns, counts = whole.phrases()
    assert {p: n for *p, n in zip(*columns, counts) for p in [tuple(p)]} == total
    asked = [list(map(words.__getitem__, p)) for p in total] + [["w00", "none", "w01"]]
    assert whole.counts_of(asked).tolist() == [*total.values(), 0]
    # Equal endings are stored once.
    same = CountTransducer.build(["a", "b", "c"], [np.array([0, 1]), np.array([2, 2])], np.array([4, 4]))
    assert len(same.targets[1]) == 1


def test_packed_automata_are_small_and_complete():
    rng, words = np.random.default_rng(4), [f"en\tword{i:04}é" for i in range(3000)]
    columns, counts = sum_equal_rows(list(rng.zipf(1.3, (3, 40_000)) % 3000), np.ones(40_000, np.int64))
    built = CountTransducer.build(words, columns, counts)
    fields = built.words, built.starts, built.labels, built.targets
    data = packed(built)
    assert len(data) < 0.8 * len(zlib.compress(pickle.dumps(fields), 1))
    again = unpacked(data)
    assert again.words == built.words
    for level, same in zip(built.starts + built.labels + built.targets, again.starts + again.labels + again.targets, strict=True):
        assert level.dtype == same.dtype and np.array_equal(level, same)
    assert unpacked(packed(CountTransducer.build([], [np.zeros(0, np.int32)], np.zeros(0, np.int64)))).words == []


def test_shuffles_give_back_their_disk_at_once(spark, monkeypatch):
    name, seen, write = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], phrases.work_table
    monkeypatch.setattr(phrases, "work_table", lambda *a, **kw: seen.append(spark.conf.get(name)) or write(*a, **kw))
    before = spark.conf.get(name)
    phrases.mine_phrases(spark.createDataFrame([("en", "a b a b")], "lang string, text string"), least=2)
    assert set(seen) == {"true"} and spark.conf.get(name) == before
