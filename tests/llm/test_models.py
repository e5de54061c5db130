"""Classifiers by held-out accuracy, and neighbours by recall against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.language import codewords, fit_language_model, language_of
from salesmart.llm.neighbours import nearest_neighbours
from salesmart.llm.quality import fit_quality_model, quality_of
from salesmart.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    found = queries.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id").filter("held_out")
    right, total = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_language_of_odd_texts(spark):
    rows = [("the cat sat on the mat", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(t,) for t in (None, "", "12 !?", "the mat", "die katze " * 20_000)], "text string")
    found = [r.found for r in texts.select(language_of(F.col("text"), model).alias("found")).collect()]
    assert [f.lang_pred for f in found] == ["und", "und", "und", "en", "de"]
    assert all(0 <= f.score <= 1 for f in found)
    empty = fit_language_model(texts.limit(0).withColumn("lang", F.lit("en")))
    assert empty.predict("words")[0] == "und"


@pytest.mark.parametrize("languages", [1, 2, 4, 6, 7, 40])
def test_codewords_differ(languages):
    codes = codewords(languages)
    assert len({tuple(c) for c in codes}) == languages
    assert languages == 1 or (np.abs(codes.sum(axis=0)) < languages).all()


def test_quality_of_held_out_documents(spark, folder):
    found = queries.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter("held_out")
    right, total = found.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert total > 80 and right / total > 0.95


def test_quality_of_odd_texts(spark):
    labelled = spark.createDataFrame([(1, None, 1), (2, "a b", 0), (3, "c", None)], "doc_id long, text string, quality int")
    for rows in (labelled, labelled.limit(0)):
        model = fit_quality_model(rows)
        texts = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string")
        assert all(0 <= r[0] <= 1 for r in texts.select(quality_of(F.col("text"), model)).collect())


def test_neighbours_of_shared_vectors(spark, folder):
    found = queries.nearest_embeddings(spark, folder).collect()
    rows = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, folder, "embeddings").collect()}
    hits = total = 0
    for query in (i for i in rows if i % 100 == 0):
        near = sorted((float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query)[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(abs(s - np.sqrt(((rows[i] - rows[query]) ** 2).sum())) < 1e-12 for _, i, s in mine)
        hits += len({i for _, i in near} & {i for _, i, _ in mine})
        total += 10
    assert hits / total >= 0.9


def test_neighbours_with_copies_and_unusable_vectors(spark):
    same = [(i, [1.0, 0.0]) for i in range(0, 3000, 100)]
    odd = [(5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [float("inf"), 1.0]), (1, [0.0, 1.0])]
    vectors = spark.createDataFrame(same + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, "vec_id % 100 = 0").collect()
    of_first = [r.vec_id for r in sorted(found) if r.query_id == 0]
    assert of_first == [i * 100 for i in range(1, 11)]
    assert [r.vec_id for r in sorted(found) if r.query_id == 500] == [0, 100, 200, 300, 400, 600, 700, 800, 900, 1000]
    few = nearest_neighbours(vectors.filter("vec_id in (0, 1, 6)"), "vec_id = 0").collect()
    assert [(r.rank, r.vec_id) for r in few] == [(1, 1)]
    assert nearest_neighbours(vectors.limit(0), "vec_id = 0").count() == 0
