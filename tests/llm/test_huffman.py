"""Token files: optimal bounded codes, exact round trip, places in the order of doc_id."""

import os

import numpy as np
from tokenizers import Tokenizer

from touchline.llm.huffman import (MAX_BITS, canonical_codes, code_lengths, decode_blocks, decoding_table,
                                   encode_blocks, read_token_files, write_token_files)


def test_code_lengths_are_optimal_and_bounded():
    assert code_lengths(np.array([5, 0, 9, 12, 13, 16, 45])).tolist() == [4, 0, 4, 3, 3, 3, 1]
    doubling = 2 ** np.arange(30)  # unbounded codes would need 29 bits
    lengths = code_lengths(doubling)
    assert lengths.max() == MAX_BITS and sum(2.0 ** -lengths.astype(float)) == 1
    assert code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_blocks_round_trip():
    rng = np.random.default_rng(3)
    ids = [rng.zipf(1.3, n) % 5000 for n in (1, 255, 256, 257, 0, 3000)]
    lengths = code_lengths(np.bincount(np.concatenate(ids), minlength=5000))
    checkpoints, bits = zip(*encode_blocks(ids, lengths, canonical_codes(lengths)))
    got = decode_blocks(np.array([len(x) for x in ids]), list(checkpoints), list(bits), decoding_table(lengths))
    assert got.tolist() == np.concatenate(ids).tolist()


def test_files_give_back_the_library_ids(spark):
    # Made up for the test: other scripts, combining marks, special tokens, symbols, a long text.
    texts = ["", None, "Of the. And, so.it a  b\n", "don't 12 !!?? <|endoftext|>", "İstanbul Σίσυφος é́ 漢字",
             "word " * 5000, "same", "same", "NaÏve ß\x00 x", "a\t1 ½²\r\n«b»"]
    docs = spark.createDataFrame([(90 - i, t, 1) for i, t in enumerate(texts)] + [(7, "twice", 1), (7, "twice", 1)],
                                 "doc_id long, text string, start int").repartition(3)
    rows = read_token_files(spark, write_token_files(docs)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [7, 7] + [90 - i for i in range(len(texts) - 1, -1, -1)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    before = 0
    for row in rows:
        text = "twice" if row.doc_id == 7 else texts[90 - row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert (row.start, row.n_tokens) == (before, len(want))
        before += len(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(spark, write_token_files(empty)).count() == 0
