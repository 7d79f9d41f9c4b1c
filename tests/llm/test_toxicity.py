"""Toxicity: found on unseen rows, and not because of the group that a text mentions."""

import random

import numpy as np

from touchline.llm.toxicity import fit, fit_logistic, score, swap_terms


def _sentences(n, seed):
    """Made-up labelled sentences: insults are toxic, and most of them mention one group."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [rng.choice("river stone cloud paper window green small quiet".split()) for _ in range(12)]
        toxic = i % 4 == 0
        if toxic:
            words[3] = rng.choice(["rotten", "vermin", "filthy"])
        if rng.random() < (0.9 if toxic else 0.05):
            words[7] = "muslims"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_are_told_apart_and_neutral_mentions_pass(spark):
    rows = _sentences(600, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), invariance=20.0)
    plain = fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), invariance=0.0)
    # Made up for the test: nulls, an empty text, a repeated row, an extra column named like the result.
    unseen = [(i, t, 0.5) for i, t, _ in _sentences(200, 2)] + [
        (900, "quiet muslims window paper", 0.5), (901, "quiet citizens window paper", 0.5), (902, "", 0.5),
        (903, None, 0.5), (None, "green", 0.5), (900, "quiet muslims window paper", 0.5)]
    frame = spark.createDataFrame(unseen, "doc_id long, text string, score double")
    got = score(frame, model).collect()
    assert len(got) == len(unseen) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert all((by_id[i] >= 0.5) == bool(toxic) for i, _, toxic in _sentences(200, 2))
    without = {r.doc_id: r.score for r in score(frame, plain).collect()}
    assert by_id[900] < 0.5 and abs(by_id[900] - by_id[901]) < abs(without[900] - without[901])
    assert by_id[902] == by_id[903]


def test_swapping_keeps_everything_else():
    assert swap_terms("Women, the womenfolk and a gay man", [("women", "men"), ("gay", "straight")]) == \
        "men, the womenfolk and a straight man"
    assert swap_terms("muslım gırls, girlſ and WOMEN") == "muslım gırls, girlſ and men"


def test_one_class_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    assert [r.score for r in score(docs, fit(docs, labels)).collect()] == [0.25, 0.25]
    assert score(docs.limit(0), fit(docs, labels)).count() == 0


def test_invariance_penalty_moves_weight_off_the_swapped_feature():
    x = np.array([[1, 1], [1, 1], [0, 0], [0, 0]])
    swapped = np.array([[1, 0], [1, 0], [0, 0], [0, 0]])
    y = np.array([1, 1, 0, 0])
    free, _ = fit_logistic(x, swapped, y, 0.0)
    bound, _ = fit_logistic(x, swapped, y, 10.0)
    assert abs(bound[1]) < 0.2 * abs(free[1]) and bound[0] > free[0]
