"""Repeated strings: equal to a count of every window of the corpus."""

import random
from collections import Counter

from touchline.llm import repeats
from touchline.llm.jobs import documents_without_repeats
from touchline.llm.repeats import remove_repeats


def _brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = set()
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((len(b), bytes(x for i, x in enumerate(b) if i not in gone), len(gone),
                    sum(i - 1 not in gone for i in gone)))
    return out


def _corpus():
    """Made-up texts: shared passages with changed ends and middles, periodic text, copies."""
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé", k=n))
    shared = [letters(90) for _ in range(4)]
    texts = [None, "", "a", "x" * 70, "ab" * 60, letters(3000)]
    for _ in range(80):
        passage = rng.choice(shared)
        a, b = sorted(rng.sample(range(91), 2))
        part = passage[a:b]
        if rng.random() < 0.3 and part:
            k = rng.randrange(len(part))
            part = part[:k] + rng.choice("abcdé") + part[k + 1:]
        texts.append(letters(rng.randint(0, 40)) + part + letters(rng.randint(0, 40)))
    return texts + texts[6:12]


def _check(spark, texts, length):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    rows = {r.doc_id: r for r in remove_repeats(docs.repartition(4), length).collect()}
    for i, want in enumerate(_brute(texts, length)):
        r = rows[i]
        assert (r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed), len(r.removed)) == want, i


def test_equals_a_count_of_all_windows(spark, monkeypatch):
    _check(spark, _corpus(), 30)
    monkeypatch.setattr(repeats, "INDEXED", 3)  # crowded anchors are compared window by window
    _check(spark, _corpus(), 30)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 5), (1, "abcdefgh" * 5), (None, "z" * 9)], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in remove_repeats(docs, 20).collect()) == [b"", b"", b"z" * 9]
    assert remove_repeats(docs.limit(0), 20).count() == 0


def test_remaining_text_has_no_broken_characters(spark):
    """The repeated bytes start inside a character: "é" and "ĩ" end in the same byte (texts made up for the test)."""
    docs = spark.createDataFrame([(1, "one é" + "abcdefgh" * 3), (2, "two ĩ" + "abcdefgh" * 3)], "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_repeats(docs, 25).collect()}
    assert bytes(rows[1].kept) == b"one \xc3" and bytes(rows[2].kept) == b"two \xc4"
    assert (rows[1].text, rows[2].text) == ("one ", "two ")


def test_job_returns_the_remaining_text(spark, tmp_path):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=500))
    docs = spark.createDataFrame([(1, "first" + passage), (2, "second" + passage), (3, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.text for r in documents_without_repeats(spark, str(tmp_path)).collect()} == {1: "first", 2: "second", 3: ""}
