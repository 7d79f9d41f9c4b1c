"""Quality: exact base counts, and a ratio that keeps text like the trusted one."""

import random
import re
from collections import Counter

from touchline.llm.quality import fit_ratios, score_documents


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    syllables = "an ter ion est ver lo mi ra".split()
    prose = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(80)) for _ in range(60)]
    junk = [" ".join(w + "###" for w in p.upper().split()) for p in prose[:15]]
    # Made up for the test: nulls, blanks of other kinds, repeated lines and windows, a long text.
    odd = [None, "", " \n\t ", "a b \x0bc\x1cd", "x y z x y z x", "l 1\nl 1\n\nl 1 \n \n", "<b>|é|</b>\r\n" * 3,
           "a b c d " * 4000, "a a a"]
    texts = prose + junk + odd
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(None, prose[0], "k")],
                                 "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 40)] + [(None,)], "doc_id long")
    rows = score_documents(docs, fit_ratios(docs, trusted)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = prose[0] if r.doc_id is None else texts[r.doc_id]
        want = _brute(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (text in prose)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, fit_ratios(docs, docs)).count() == 0
