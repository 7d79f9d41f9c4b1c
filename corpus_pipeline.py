"""Prepare a text corpus for training: drop toxic documents, delete repeated lines, near copies and
repeated passages, and pack what is left into sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import jaccard, lines, packing, repeats, toxicity
from touchline.llm.frames import work_table
from touchline.llm.jobs import held_out

# Shortest passage that counts as repeated: about 50 short words.
PASSAGE_BYTES = 250


def _count_characters(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return toxicity.remove_toxic(docs, toxicity.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds."""
    return _count_characters(lines.remove_repeated_runs(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once in the corpus."""
    return _count_characters(repeats.clean_texts(docs, PASSAGE_BYTES))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, folder), "corpus_pipeline", name)
    return docs
