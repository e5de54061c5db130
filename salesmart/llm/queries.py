"""The corpus operators over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_pairs import round_trip_digests
from salesmart.llm.decontamination import benchmark_overlap
from salesmart.llm.language import fit_language_model, language_of
from salesmart.llm.licenses import licenses_in
from salesmart.llm.near_duplicates import near_duplicate_classes
from salesmart.llm.neighbours import nearest_neighbours
from salesmart.llm.quality import fit_quality_model, quality_of, training_labels
from salesmart.llm.secrets import find_secrets
from salesmart.llm.sentence_pieces import piece_digests
from salesmart.llm.token_store import read_token_digests, write_token_store
from salesmart.llm.whitening import grid_vectors, whiten
from salesmart.session import new_scratch_path
from salesmart.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def piece_model_path(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in every document."""
    return find_secrets(read_table(spark, folder, "documents"))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states."""
    found = read_table(spark, folder, "documents").select("doc_id", licenses_in(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def document_token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    text = round_trip_digests(F.col("text"), vocabulary_path())
    return read_table(spark, folder, "documents").select("doc_id", text.alias("found")).select("doc_id", "found.*")


def benchmark_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Places and digests of every document's tokens, read back from a token store in the scratch folder."""
    path = new_scratch_path(spark, "tokens")
    write_token_store(read_table(spark, folder, "documents"), path, vocabulary_path())
    return read_token_digests(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out third."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "quality")
    model = fit_quality_model(documents.select("doc_id", "text").join(F.broadcast(training_labels(labels)), "doc_id"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of the text decoded from them."""
    found = piece_digests(F.col("text"), piece_model_path())
    return read_table(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first sixteen principal components, all with the same spread."""
    return whiten(grid_vectors(read_table(spark, folder, "embeddings"), steps=64, shift=1_000_000))
