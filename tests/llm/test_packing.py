"""Packing: every token lands in exactly one piece, sequences are gapless and nearly full."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm.packing import bundle, difference, fill_windows, pack_documents

# Made up for the test: blanks in odd places, a special token, other scripts, a long text.
TEXTS = ["", None, "a  b", " a b ", "x \n y\t z", "don't  it's <|endoftext|> b<|endoftext|>  c",
         "é漢字   1234 !!??  ", "word " * 3000, "same text", "same text"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_rebuild_each_document(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    pieces = pack_documents(docs, capacity=64, grain=16, windows=8).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, _ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == want
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(want)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= 64


def test_empty_table_gives_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_differencing_balances_windows():
    lengths = np.array([8, 7, 6, 5, 4])
    loads = np.bincount(difference(lengths, 2), lengths, 2)
    assert sorted(loads.tolist()) == [14, 16]
    lengths = np.random.default_rng(1).integers(1, 257, 2000)
    window, used = fill_windows(lengths, 1024)
    loads = np.bincount(window, lengths, used)
    assert loads.max() <= 1024 and lengths.sum() / (used * 1024) > 0.98


def test_window_count_rises_when_one_is_too_full():
    window, used = fill_windows(np.array([6, 6, 6]), 10)  # two windows would hold 18 in sum, but not these pieces
    assert used == 3 and sorted(window.tolist()) == [0, 1, 2]


def test_very_short_pieces_are_bundled():
    place, bundles = bundle([1, 40, 20, 15, 3, 32, 2], 32)
    assert place.tolist() == [0, 1, 0, 0, 2, 3, 2] and bundles.tolist() == [36, 40, 5, 32]
    # A full group of empty texts, one token each, is packed without any padding and as few bundles.
    place, bundles = bundle([1] * 256 * 1024, 32)
    assert len(bundles) == 8192 and bundles.sum() == len(place)
    window, used = fill_windows(bundles, 1024)
    assert used == 256 and set(np.bincount(window[place]).tolist()) == {1024}
