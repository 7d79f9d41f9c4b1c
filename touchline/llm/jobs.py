"""Corpus jobs: each reads a table of a corpus folder whole and applies one operator to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, chat, huffman, jaccard, lines, packing, phrases, quality, repeats, search, topk, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces of 1024-token training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the bytes they decode to."""
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as compact files, read them back, and report place and checksum of each."""
    files = huffman.write_token_files(_table(spark, folder, "documents"))
    return huffman.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def held_out():
    """A fifth of the documents, by a checksum of their id, that no label is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model fitted on the labels that are not held out."""
    return toxicity.fit(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scores = toxicity.score(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts and the verdict of the likelihood ratio for every document."""
    docs = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").filter("quality = 1")
    return quality.score_documents(docs, quality.fit_ratios(docs, trusted)).drop("score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return lines.remove_repeated_runs(_table(spark, folder, "documents")).select("doc_id", "text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats strings of 400 bytes found elsewhere, with a digest of the rest and its text."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest whole-number inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.filter("vec_id % 20 = 0"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words occur together most, against how often they occur apart."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best, to find benchmark texts that leaked into the corpus."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back, and report digests of their turns and of the learned texts."""
    back = chat.read_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.col("chars").alias("formatted_chars"))
