"""Nearest neighbours by a forest of random-projection trees.

Each tree halves a sample of the vectors again and again at the middle of a
random direction.  All vectors are then sent down every tree to their leaves.
A query walks all trees at once: one priority queue holds the branches not yet
taken, nearest boundary first, until enough leaves are found.  The vectors of
those leaves are ranked by their exact distances.

Equal vectors take one place in the index and share their answers, so many
copies of one vector are no heavier than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 4
# Vectors that shape the trees; all others only pass through.
SAMPLE_VECTORS = 20_000
LEAVES_PER_TREE = 64
# Fewer vectors make smaller trees: a leaf holds at least so many of the sample.
LEAF_VECTORS = 100
# Share of the forest's leaves that each query looks into.
SEARCHED_SHARE = 0.3
# A leaf with more vectors than this, on average, is dealt into parts that different tasks rank.
PART_VECTORS = 20_000


@dataclass
class Forest:
    """Split directions and thresholds of all trees, each a full binary tree in level order."""

    directions: np.ndarray
    middles: np.ndarray

    @property
    def inner(self) -> int:
        return self.middles.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number in every tree, for each vector."""
        found = np.zeros((len(vectors), len(self.middles)), dtype=np.int64)
        for tree, middles in enumerate(self.middles):
            sides = vectors @ self.directions[tree].T > middles
            node = np.zeros(len(vectors), dtype=np.int64)
            while node.size and node[0] < self.inner:
                node = 2 * node + 1 + sides[np.arange(len(node)), node]
            found[:, tree] = node - self.inner
        return found

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to look into, by one queue over all trees."""
        margins = np.einsum("tnd,d->tn", self.directions, vector) - self.middles
        waiting = [(0.0, tree, 0) for tree in range(len(self.middles))]
        found: list[tuple[int, int]] = []
        while waiting and len(found) < leaves:
            distance, tree, node = heappop(waiting)
            while node < self.inner:
                margin = margins[tree, node]
                heappush(waiting, (max(distance, abs(margin)), tree, 2 * node + 1 + (margin <= 0)))
                node = 2 * node + 1 + (margin > 0)
            found.append((tree, node - self.inner))
        return found


def grow_forest(sample: np.ndarray, trees: int = TREES, leaves: int = LEAVES_PER_TREE) -> Forest:
    """Trees with ``leaves`` leaves each (a power of two), halving the sample at every node."""
    random = np.random.default_rng(0)
    width = sample.shape[1]
    directions = random.normal(size=(trees, leaves - 1, width))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    middles = np.zeros((trees, leaves - 1))
    for tree in range(trees):
        members = {0: sample}
        for node in range(leaves - 1):
            here = members.pop(node)
            along = here @ directions[tree, node]
            middles[tree, node] = np.median(along) if len(here) else 0.0
            right = along > middles[tree, node]
            members[2 * node + 1], members[2 * node + 2] = here[~right], here[right]
    return Forest(directions, middles)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector in double precision) that can be compared.

    Null and zero vectors and those with null, infinite or NaN components are left out.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, searched: float = SEARCHED_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every query row.

    ``vectors`` has vec_id and embedding; ``is_query`` is an SQL condition on
    vec_id.  The score is the Euclidean distance in double precision and ties
    go to the smaller vec_id; a row is no neighbour of itself, but of its
    copies.  Vectors of another length than the query's are not compared.
    The trees are shaped by at most SAMPLE_VECTORS vectors; every row is indexed.
    """
    rows = usable_vectors(vectors)
    # Of equal vectors only the k + 1 smallest ids can ever be among the nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (rows.withColumn("place", place).filter(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = rows.filter(is_query).groupBy("vector").agg(F.min("vec_id").alias("search"))
    sample = rows.select("vector", F.xxhash64("vec_id").alias("at")).orderBy("at").limit(SAMPLE_VECTORS).toPandas()
    forests = {}
    for width, group in sample.groupby(sample["vector"].map(len)):
        leaves = min(LEAVES_PER_TREE, 1 << max(0, (len(group) // LEAF_VECTORS).bit_length() - 1))
        forests[width] = grow_forest(np.stack(group["vector"].to_numpy()), leaves=leaves)
    parts = 1 + rows.count() // (LEAVES_PER_TREE * PART_VECTORS)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                leaves = forests[width].leaves(np.stack(part["vector"].to_numpy())) if width in forests else np.zeros((len(part), TREES))
                for tree in range(TREES):
                    yield part.assign(tree=tree, leaf=leaves[:, tree].astype(np.int64), width=width)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for search, vector in zip(batch["search"], batch["vector"]):
                forest = forests.get(len(vector))
                found = forest.search(vector, math.ceil(searched * TREES * (forest.inner + 1))) if forest else [(0, 0)]
                yield pd.DataFrame({"search": search, "vector": [vector] * len(found), "width": len(vector),
                                    "tree": [t for t, _ in found], "leaf": [leaf for _, leaf in found]})

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"search": [], "ids": [], "distance": []}, dtype=object)
        corpus, found = np.stack(right["vector"].to_numpy()), []
        ids = right["ids"].to_numpy()
        for search, vector in zip(left["search"], left["vector"]):
            distances = np.sqrt(((corpus - vector) ** 2).sum(axis=1))
            # Every distinct vector has an id of its own, and one may be the query's.
            near = distances <= np.partition(distances, min(k, len(distances) - 1))[min(k, len(distances) - 1)]
            found.append(pd.DataFrame({"search": search, "ids": ids[near], "distance": distances[near]}))
        return pd.concat(found)

    parted = (distinct.mapInPandas(index, "vector array<double>, ids array<long>, tree int, leaf long, width int")
              .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts))))
    routed = (queries.mapInPandas(route, "search long, vector array<double>, width int, tree int, leaf long")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))))
    keys = ["width", "tree", "leaf", "part"]
    near = (routed.groupBy(*keys).cogroup(parted.groupBy(*keys))
            .applyInPandas(rank, "search long, ids array<long>, distance double")
            .select("search", F.explode("ids").alias("vec_id"), "distance").distinct())
    # Copies of a query share its answers; each leaves out itself alone.
    best = near.withColumn("place", F.row_number().over(Window.partitionBy("search").orderBy("distance", "vec_id")))
    shared = rows.filter(is_query).select("vector", F.col("vec_id").alias("query_id")).join(queries, "vector").drop("vector")
    answers = shared.join(best.filter(F.col("place") <= k + 1), "search").filter("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", F.col("distance").alias("score")))
