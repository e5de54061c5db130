"""Piece ids against the sentencepiece library, and exact round trips."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm import sentence_pieces as P
from salesmart.llm.queries import piece_model_path

ODD = ["", " ", "   ", "a", " a ", "a  b ", "▁a▁b▁", "a\n b\t\tc \n", "</s> <s><unk>", "\x00a", "日本語 텍스트 🙂🙂",
       "x" * 3000, " " * 900 + "y" + " " * 40, "ﬁ ½\xa0 　é", "the same words " * 300]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def pieces():
    return P.SentencePieces(piece_model_path())


def test_odd_texts(library, pieces):
    assert pieces.by_word
    assert list(pieces.encode_all(ODD)) == library.encode(ODD, add_eos=True)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("  ▁\n\tsabé1.</>"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(library, pieces, text):
    assert next(pieces.encode_all([text])) == library.encode(text, add_eos=True)


def test_a_full_table_is_emptied(library, monkeypatch):
    monkeypatch.setattr(P, "KEPT_CHARACTERS", 20)
    monkeypatch.setattr(P, "CHARACTERS_AT_ONCE", 30)
    pieces = P.SentencePieces(piece_model_path())
    texts = [f"words{i} of {i % 3} texts" for i in range(40)]
    assert list(pieces.encode_all(texts)) == library.encode(texts, add_eos=True)
    assert len(pieces.table) < 20


def test_other_models_encode_whole_texts(library):
    pieces = P.SentencePieces(piece_model_path())
    pieces.by_word = False
    assert list(pieces.encode_all(ODD)) == library.encode(ODD, add_eos=True)


def test_columns(spark, library):
    documents = spark.createDataFrame([(t, 7) for t in [*ODD, None]], "text string, n_tokens int").repartition(3)
    path = piece_model_path()
    rows = documents.select("text", P.piece_ids(F.col("text"), path).alias("ids"),
                            P.piece_text(P.piece_ids(F.col("text"), path), path).alias("back"),
                            P.piece_digests(F.col("text"), path).alias("found")).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        expected = library.encode(row.text or "", add_eos=True)
        assert row.ids == expected and row.back == library.decode(expected)
        assert tuple(row.found) == (len(expected), sha256(" ".join(map(str, expected)).encode()).hexdigest(),
                                    sha256(library.decode(expected).encode()).hexdigest())
    assert documents.limit(0).select(P.piece_digests(F.col("text"), path)).count() == 0
