"""Near duplicates by order min-hash and banded alignment.

A text is read as its runs of five words, each labelled with how often it has
occurred before, so that repetitions count.  A sketch takes the six labelled
runs with the smallest hashes and keeps them in text order; texts share it
only if those runs are common to both and in the same order.  Short texts have
too few runs for that and meet on single runs.  Texts that share any of the
sketches are aligned, and linked if at least 0.8 of their runs match.
Linked texts form a class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import md5
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import mix, shingle_hashes, split_words, word_hashes
from salesmart.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
RUNS_PER_SKETCH = 6
# Texts of up to so many runs meet on single runs too.
SHORT_RUNS = 50
# The centres meet every pair among fewer texts.
CROWDED = 3
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]


def labelled_runs(words: list[bytes]) -> np.ndarray:
    """32-bit hashes of the text's word runs in order; a repeated run differs by its number."""
    runs = shingle_hashes(word_hashes(words), SHINGLE_WORDS)
    order = np.argsort(runs, kind="stable")
    new = np.ones(len(runs), dtype=bool)
    new[1:] = runs[order][1:] != runs[order][:-1]
    places = np.arange(len(runs))
    before = np.empty(len(runs), dtype=np.uint64)
    before[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return (mix(runs + before * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One number per sketch: a hash of the smallest runs in text order."""
    least = min(RUNS_PER_SKETCH, len(runs))
    found = np.empty(SKETCHES, dtype=np.uint64)
    step = max(1, (1 << 20) // len(runs))  # bounds the memory that a long text takes
    for first in range(0, SKETCHES, step):
        hashes = (runs.astype(np.uint64) ^ _SEEDS[first:first + step]) * np.uint64(0xFF51AFD7ED558CCD)
        hashes ^= hashes >> np.uint64(32)
        chosen = np.sort(np.argpartition(hashes, least - 1, axis=1)[:, :least], axis=1)
        total = np.broadcast_to(_SEEDS[first:first + step, 0], len(chosen)).copy()
        for column in runs[chosen].T.astype(np.uint64):
            total = mix(total * np.uint64(31) + column)
        found[first:first + step] = total
    return found


def text_sketches(runs: np.ndarray) -> np.ndarray:
    """The order sketches, and for a short text the single runs on which it meets every near duplicate."""
    sketches = order_sketches(runs)
    if len(runs) > SHORT_RUNS:
        return sketches
    # Of runs in one order for all texts, near duplicates share one of the first fifth.
    first = len(runs) - ceil(SIMILARITY * len(runs) - 1e-9) + 1
    return np.union1d(sketches, np.sort(mix(runs.astype(np.uint64)))[:first])


def alignment_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of two texts' runs that match in order; 0 where it must be under ``least``.

    Runs can only be aligned within a band about the diagonal: texts that
    are similar enough have few runs of their own to shift the others.
    """
    short, long = sorted((len(left), len(right)))
    if short < least * long:
        return 0.0
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    band = (1 - least) * (short + long) / (1 + least)
    near = np.abs(at_left - at_right) <= band
    places = at_right[near][np.argsort(at_left[near])]
    matched = len(places)
    if matched < least * (short + long - matched):
        return 0.0
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    return matched / (short + long - matched)


def text_key(words: list[bytes]) -> int | None:
    """A 64-bit number that stands for all texts with these words; none for a text without words."""
    return int.from_bytes(md5(b" ".join(words)).digest()[:8], "little", signed=True) if words else None


def sketched_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, node, sketches) of every row; ``node`` is the key of its text."""
    @F.pandas_udf("node long, sketches array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            rows.append((text_key(words), text_sketches(labelled_runs(words)).astype(np.int64) if words else None))
        return pd.DataFrame(rows, columns=["node", "sketches"], dtype=object)

    return documents.select("doc_id", sketch("text").alias("found")).select("doc_id", "found.*")


def runs_of_texts(documents: DataFrame, nodes: DataFrame, runs_of: Callable = labelled_runs) -> DataFrame:
    """(node, runs): the runs, as ``runs_of`` reads them, of the texts in ``nodes`` (node, doc_id), one row each."""
    @F.pandas_udf("node long, runs binary")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            rows.append((text_key(words), runs_of(words).tobytes() if words else b""))
        return pd.DataFrame(rows, columns=["node", "runs"], dtype=object)

    wanted = nodes.select(F.col("doc_id").alias("_doc_id"), F.col("node").alias("_node"))
    found = (documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
             .select("_node", read("text").alias("found")).select("_node", "found.*").filter("node = _node"))
    return found.groupBy("node").agg(F.first("runs").alias("runs"))


def runs_of_nodes(nodes: DataFrame, documents: DataFrame, texts: DataFrame, runs_of: Callable = labelled_runs) -> DataFrame:
    """(node, runs) of the texts in ``nodes`` (node), written out; ``texts`` (node, doc_id) tells where a text stands."""
    return materialize(runs_of_texts(documents, texts.join(nodes.select("node").distinct(), "node"), runs_of), "runs_of_texts")


def with_runs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """``pairs`` (left, right) with ``left_runs`` and ``right_runs`` from ``runs`` (node, runs)."""
    return (pairs.join(runs.select(F.col("node").alias("left"), F.col("runs").alias("left_runs")), "left")
            .join(runs.select(F.col("node").alias("right"), F.col("runs").alias("right_runs")), "right"))


def similar_pairs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Those ``pairs`` (left, right) whose texts are near duplicates, written out so that each is aligned once."""
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [alignment_similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) >= SIMILARITY
                     for a, b in zip(batch["left_runs"], batch["right_runs"])]
            yield batch.loc[np.array(alike, dtype=bool), ["left", "right"]]

    return materialize(with_runs(pairs, runs).mapInPandas(similar, "left long, right long"), "similar_texts")


def with_centres(sketched: DataFrame) -> DataFrame:
    """(node, copies, sketch, texts, centres) of every text that shares a ``sketch`` with others.

    ``texts`` counts those that share it and ``centres`` names two of them.
    One is the text with the most copies, which near copies usually stem from;
    the other differs from sketch to sketch.
    """
    centres = (sketched.groupBy("sketch").agg(
        F.count("*").alias("texts"),
        F.min(F.struct(-F.col("copies"), F.xxhash64("node"), "node"))["node"].alias("copied"),
        F.min(F.struct(F.xxhash64("node", "sketch"), "node"))["node"].alias("other"))
        .filter("texts > 1").select("sketch", "texts", F.array("copied", "other").alias("centres")))
    return sketched.join(centres, "sketch")


def pairs_with_centres(shared: DataFrame) -> DataFrame:
    """(left, right): every text of ``shared`` with the centres of those that share its sketches."""
    met = shared.select("node", F.explode("centres").alias("centre")).filter("node != centre")
    return met.select(F.least("node", "centre").alias("left"), F.greatest("node", "centre").alias("right")).distinct()


def texts_between_classes(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, class) of the texts in crowded sketches whose texts are in different ``classes`` (node, class)."""
    crowded = (shared.filter(F.col("texts") >= CROWDED).select("node", "sketch").join(classes, "node", "left")
               .withColumn("class", F.coalesce("class", "node")))
    mixed = crowded.groupBy("sketch").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least < most")
    return crowded.join(mixed, "sketch").select("node", "class").distinct()


def pairs_on_rare_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """(left, right): pairs of ``texts`` (node, class) of different classes, with all near duplicates among them.

    Near copies that have drifted apart may resemble neither centre of a
    crowded sketch.  With every text's runs in one order, the rarest first,
    near duplicates share one of their first runs; where the first shared one
    stands tells how many more they can share.
    """
    @F.pandas_udf("array<long>")
    def different(found: pd.Series) -> pd.Series:
        return found.map(lambda packed: np.unique(np.frombuffer(packed, np.uint32)).astype(np.int64))

    each = materialize(texts.join(runs, "node").select("node", "class", different("runs").alias("runs"))
                       .select("node", "class", F.size("runs").alias("n"), F.explode("runs").alias("run")), "runs_between_classes")
    counts = each.groupBy("run").agg(F.count("*").alias("texts")).filter("texts > 1")
    ordered = (each.join(counts, "run").groupBy("node", "class", "n")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "run"))).alias("runs")))
    # The runs of no other text come first; none of them can be shared.
    first = (ordered.select("node", "class", "n", F.size("runs").alias("common"), F.posexplode("runs").alias("at", "found"))
             .select("node", "class", "n", F.col("found.run").alias("run"), (F.col("n") - F.col("common") + F.col("at")).alias("at"))
             .filter(F.col("at") <= F.col("n") - F.ceil(SIMILARITY * F.col("n") - 1e-9)))
    first = materialize(first, "rare_runs")
    left, right = (first.select("run", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "class", "n", "at"))) for side in ("left", "right"))
    most = F.least(F.col("left_n") - F.col("left_at"), F.col("right_n") - F.col("right_at"))
    enough = most * (1 + SIMILARITY) >= SIMILARITY * (F.col("left_n") + F.col("right_n")) - 1e-6
    return (left.join(right, (left["run"] == right["run"]) & (F.col("left_class") < F.col("right_class")) & enough)
            .select(F.col("left_node").alias("left"), F.col("right_node").alias("right")).distinct())


def connected_classes(links: DataFrame) -> DataFrame:
    """(node, class): the smallest node that each node of ``links`` (left, right) is joined to.

    Every round takes the smallest class among a node's neighbours and then
    that class's own class, until nothing changes.
    """
    both = materialize(links.select("left", "right").union(links.select("right", "left")).distinct(), "links")
    classes = materialize(both.groupBy(F.col("left").alias("node")).agg(
        F.least("left", F.min("right")).alias("class")).withColumn("changed", F.lit(True)), "classes")
    while not classes.filter("changed").isEmpty():
        near = (both.join(classes.select(F.col("node").alias("right"), "class"), "right")
                .groupBy(F.col("left").alias("node")).agg(F.min("class").alias("near")))
        further = classes.select(F.col("node").alias("class"), F.col("class").alias("jumped"))
        classes = materialize(
            classes.join(near, "node").join(further, "class")
            .select("node", F.least("near", "jumped").alias("next"), "class")
            .select("node", F.least("next", "class").alias("class"), (F.col("next") < F.col("class")).alias("changed")), "classes")
    return classes.drop("changed")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, copies, texts): one row per row of ``documents`` (doc_id, text) with its class.

    ``class_id`` is the smallest doc_id of the class, ``copies`` the number of
    rows with the same words, and ``texts`` the number of different texts in
    the class.  A null text, or one without words, is in a class of its own.
    """
    sketched = materialize(sketched_texts(documents), "sketched_texts")
    texts = materialize(sketched.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches")), "texts")

    shared = materialize(with_centres(texts.select("node", "copies", F.explode("sketches").alias("sketch"))), "shared_sketches")
    runs = runs_of_nodes(shared, documents, texts)
    near = connected_classes(similar_pairs(pairs_with_centres(shared), runs))
    between = similar_pairs(materialize(pairs_on_rare_runs(texts_between_classes(shared, near), runs), "pairs_between_classes"), runs)
    in_near = [near.select(F.col("node").alias(side), F.col("class").alias(f"{side}_class")) for side in ("left", "right")]
    joined = connected_classes(between.join(in_near[0], "left", "left").join(in_near[1], "right", "left").select(
        F.coalesce("left_class", "left").alias("left"), F.coalesce("right_class", "right").alias("right")))
    members = (texts.join(near, "node", "left").withColumn("near", F.coalesce("class", "node")).drop("class")
               .join(joined.withColumnRenamed("node", "near"), "near", "left")
               .select("node", "copies", "doc_id", F.coalesce("class", "near").alias("class")))
    names = members.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("texts"))
    named = members.join(names, "class").select("node", "class_id", "copies", "texts")
    alone = F.col("node").isNull()
    return sketched.join(named, "node", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"), F.coalesce("texts", F.lit(1)).cast("long").alias("texts"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each class, the one with the smallest doc_id; all columns stay.

    Documents go by their ids: rows that share an id stay or go together.
    """
    repeated = near_duplicate_classes(documents.select("doc_id", "text")).filter("doc_id != class_id").select("doc_id").distinct()
    return documents.join(repeated, "doc_id", "left_anti")
