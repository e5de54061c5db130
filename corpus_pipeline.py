"""Prepare a corpus for training: five stages over a table of documents.

Each stage reads what the one before it kept, and its result is written as
Parquet before the next begins, so a lost executor never costs more than the
running stage.  Run it with a session and the folder of the tables; what comes
out are the token ids to train on.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_pairs import round_trip_digests
from salesmart.llm.decontamination import benchmark_overlap
from salesmart.llm.language import UNDETERMINED, fit_language_model, language_of
from salesmart.llm.near_duplicates import without_near_duplicates
from salesmart.llm.queries import vocabulary_path
from salesmart.llm.secrets import mask_secrets
from salesmart.session import materialize
from salesmart.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Drop documents without any letter, in which no language can be told, and name the language of the others.

    A missing ``lang`` becomes the predicted language unless that is ambiguous.
    Given ``languages``, only texts predicted to be in one of them stay.  Where
    no document names its language, nothing can be learned: every text with
    letters is ambiguous and stays.
    """
    model = fit_language_model(docs)
    # As the output of explode, the prediction is made once for both the filter and the column.
    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.explode(F.array(language_of(F.col("text"), model))).alias("found"))
    known = F.col("found.lang_pred") != UNDETERMINED
    if languages is not None and model.languages:
        known = F.col("found.lang_pred").isin(*languages)
    named = F.coalesce("row.lang", F.when(~F.col("found.ambiguous"), F.col("found.lang_pred")))
    return (read.filter(known | F.lit(not model.languages) & F.col("found.ambiguous"))
            .select(*[(named if c == "lang" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(overlap.filter("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential and key by a mask; all documents stay."""
    return mask_secrets(docs, text_length="n_chars" if "n_chars" in docs.columns else None)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, four little-endian bytes each, with their count and digests."""
    tokens = round_trip_digests(F.col("text"), vocabulary_path(), keep_ids=True)
    return docs.select("doc_id", "lang", "source", tokens.alias("found")).select("doc_id", "lang", "source", "found.*")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Apply all stages to the folder's documents, keeping those in ``languages`` or, by default, in any."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        chosen = {"languages": languages} if stage is keep_known_languages else {}
        docs = materialize(stage(spark, docs, sf_dir, **chosen), name)
    return docs
