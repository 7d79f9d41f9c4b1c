"""The corpus pipeline: every stage acts on what it gets and keeps clean documents."""

import os

import numpy as np

import corpus_pipeline


def test_stages_act_and_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = {r.doc_id: r for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    before, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf001).cache()
        assert after.columns == docs.columns
        kept[name] = {r.doc_id for r in after.select("doc_id").collect()}
        before = after
    clean = [i for i, r in labels.items() if not r.toxic]
    assert np.mean([i in kept["toxicity"] for i in clean]) > 0.99
    assert np.mean([i in kept["toxicity"] for i, r in labels.items() if r.toxic]) < 0.1
    assert kept["line_dedup"] == kept["toxicity"] > kept["near_duplicates"]
    assert kept["repeated_passages"] == kept["near_duplicates"]
    packed = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["repeated_passages"]


def test_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
