"""Jobs over a folder of tables: each reads ``<folder>/<table>.parquet`` and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import interpolation, main_text, near_copies, near_lines, neighbours, phrases, pieces, repeats, secrets, shards, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(fold: int) -> Column:
    """Whether a document is kept from training: one fold of five by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a classifier trained on labels of four fifths of them."""
    scored = toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~_held_out(0))
    return scored.select("doc_id", _held_out(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under an n-gram model that four fifths of them trained."""
    scored = interpolation.score_texts(_table(spark, folder, "documents"), ~_held_out(1))
    return scored.select("doc_id", _held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after cutting passages that appear earlier in the corpus."""
    return repeats.digest(repeats.remove_repeats(_table(spark, folder, "documents")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and whether that spoils it."""
    return phrases.digest(phrases.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20, relax=3.0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, weak candidates only beside their complementary parts."""
    return secrets.digest(secrets.scan_secrets(_table(spark, folder, "documents")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 16 shards of near equal bytes, equal texts together."""
    return shards.digest(shards.balanced_shards(_table(spark, folder, "documents")))


def repeated_line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document nearly repeat an earlier line of the corpus."""
    return near_lines.line_counts(_table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with whether they decode to its text."""
    return pieces.encode_texts(_table(spark, folder, "documents"), piece_model())
