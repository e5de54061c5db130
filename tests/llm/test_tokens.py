"""Token ids against the tokenizers library, and exact round trips."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.byte_pairs import BytePairs, decoded, encoded, round_trip_digests
from salesmart.llm.queries import vocabulary_path
from salesmart.llm.token_store import LibraryEncoder, compress, expand, read_documents, read_token_digests, write_token_store
from salesmart.session import new_scratch_path

ODD = ["", " ", "a  b", "a \n b\n\n c ", "\t\ty  ", "it's we'll 12 3,4", "<|endoftext|>hi<|endoftext|> there", "a\x1c b\x1d",
       "日本語 텍스트 🙂🙂", "x" * 1000, "ab" * 900 + " 7", "²³ ½", "a\x85b \x0b c", "a b\n c", " <|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(vocabulary_path())


def test_odd_texts(library, pairs):
    for text in ODD:
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert pairs.decode(ids) == text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'sabé1.|"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(library, pairs, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(pairs.encode(text), "<u4").tolist() == ids
    assert pairs.decode(np.array(ids[1:], "<u4").tobytes()) == library.decode(ids[1:], skip_special_tokens=False)


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(vocabulary_path())


WORDS = st.sampled_from([" ", "\n", "word", "été", "日本", ".", "'s", "7", "\x1c", "\x85", "\u0301", "Ā", "\x7f", "a.\nB", " it'\n"])


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(WORDS, max_size=12).map("".join), max_size=4))
def test_words_beside_marks_and_line_breaks(library, pairs, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for known in (pairs, encoder):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in known.encode_all(texts)] == expected


def test_columns(spark):
    documents = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    path = vocabulary_path()
    back = documents.select("text", decoded(encoded(F.col("text"), path), path).alias("back"),
                            round_trip_digests(F.col("text"), path).alias("found"),
                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).collect()
    assert all(r.back == (r.text or "") and r.found.decoded_sha256 == r.digest for r in back)


def test_compressed_ids_expand_to_themselves():
    choice = random.Random(3)
    ids = np.array([choice.choice([1, 2, 3, 3, 3, 4]) for _ in range(20_000)] + [7] * 3000, dtype=np.uint32)
    ends = np.array([0, 1, 1, 9000, 20_000, len(ids)])
    rules, lengths, symbols, starts = compress(ids, ends, 100)
    assert len(symbols) < len(ids) / 3 and len(rules) > 3
    assert (expand(symbols, rules, lengths, 100) == ids).all()
    part = symbols[starts[3]:starts[4]]
    assert (expand(part, rules, lengths, 100) == ids[1:9000]).all()


def test_token_store(spark, library):
    texts = [*ODD, None, "the same words " * 400]
    ids = [i * 7 - 20 for i in range(len(texts))]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    documents = spark.createDataFrame([(ids[i], texts[i]) for i in order], "doc_id long, text string").repartition(5)
    path = new_scratch_path(spark, "tokens")
    write_token_store(documents, path, vocabulary_path())
    found = {r.doc_id: r for r in read_token_digests(spark, path).collect()}
    start = 0
    for doc_id, text in zip(ids, texts):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[doc_id]) == (doc_id, start, len(expected), crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    picked = read_documents(spark, path, [ids[-1]]).collect()
    assert picked[0].ids == [*library.encode(texts[-1], add_special_tokens=False).ids, 2]
    empty = new_scratch_path(spark, "tokens")
    write_token_store(documents.limit(0), empty, vocabulary_path())
    assert read_token_digests(spark, empty).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary_path("/somewhere") == os.path.join("/somewhere", "byte_bpe_50k.json")
