"""Stages of the corpus pipeline on small, made-up documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import (
    drop_benchmark_passages, encode_texts, hide_secrets, keep_known_languages, keep_one_of_near_duplicates, run,
)
from salesmart.llm.queries import vocabulary_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat sat on the mat while it was raining and the dog slept near the door of this old house"
GERMAN = "der hund und die katze schlafen vor der alten haustür während es draußen regnet und der wind weht"
ITEM = "which of these seven rivers flows north through four countries before it reaches the sea"


def ids(frame):
    return sorted(r.doc_id for r in frame.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # The credential is made up for the test.
    texts = [(ENGLISH, "en"), (GERMAN, "de"), (ENGLISH.upper(), "en"), (f"{GERMAN} {ITEM}", "de"), (None, "en"), ("12 + 3", None),
             ("the old house near the door and token=abcdefgh1 of the cat", None)]
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate(texts)], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_only_texts_without_letters_go_when_no_document_names_its_language(spark):
    texts = ["the cat sat on the mat", "der hund und die katze", None, "", "12 + 3"]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert ids(keep_known_languages(spark, documents, "")) == [0, 1]
    assert ids(keep_known_languages(spark, documents, "", ["en"])) == [0, 1]


def test_languages_are_named_and_can_be_chosen(spark, documents):
    found = keep_known_languages(spark, documents, "")
    assert found.columns == documents.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {0: "en", 1: "de", 2: "en", 3: "de", 6: "en"}
    assert ids(keep_known_languages(spark, documents, "", ["de"])) == [1, 3]


def test_each_filter_keeps_clean_documents(spark, folder, documents):
    assert ids(keep_one_of_near_duplicates(spark, documents, folder)) == [0, 1, 3, 4, 5, 6]
    assert ids(drop_benchmark_passages(spark, documents, folder)) == [0, 1, 2, 4, 5, 6]
    hidden = {r.doc_id: r for r in hide_secrets(spark, documents, folder).collect()}
    assert hidden[6].text == "the old house near the door and [secret] of the cat" and hidden[6].n_chars == len(hidden[6].text)
    assert all(tuple(hidden[r.doc_id]) == tuple(r) for r in documents.collect() if r.doc_id != 6)
    assert ids(hide_secrets(spark, documents.drop("n_chars"), folder)) == list(range(7))


def test_the_pipeline_returns_ids_to_train_on(spark, folder, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in run(spark, folder).collect()}
    assert sorted(found) == [0, 1, 6]
    assert found[1] == tokenizer.encode(GERMAN, add_special_tokens=False).ids
    assert {r.doc_id: r.n_tokens for r in encode_texts(spark, documents, folder).collect()}[4] == 0
    assert ids(run(spark, folder, ["en"])) == [0, 6]
