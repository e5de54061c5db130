"""Hard negatives for contrastive training: like an anchor, but of another label.

Scores are inner products of whole-number vectors and have to be exact, so that
ties and the edges of the window fall alike on every machine.  Both matrices are
taken modulo several small primes.  Products of such remainders stay below 2^24,
so single precision multiplies them without loss, and the signed score is put
together again from its remainders.

Anchors and rows meet in blocks of bounded size.  A first pass finds every
anchor's positives among the rows of its label, a second one the best rows of
other labels in the window that each positive opens.  Each block returns only
its best few, so a frequent vector or label adds nothing to what is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 10
# Negatives score between these shares of the positive's score.
WINDOW = (Fraction(30, 100), Fraction(90, 100))
# Steps to a unit when components become whole numbers.
STEPS = 256
# Rows and anchors of a block.
BLOCK_ROWS = 100_000
BLOCK_ANCHORS = 2_000
# Columns multiplied at once: so many products of remainders up to 510 stay below 2^24.
COLUMNS = 64
PRIMES = [1021, 1019, 1013, 1009, 997, 991]
# Squared lengths from here on, for which the primes would not do, are left out.
LONGEST = 2.0 ** 56
# Anchors and rows whose scores are held at once while a block is searched.
TILE = (128, 16_384)


def nearest_remainder(x: np.ndarray, p: int) -> np.ndarray:
    """Single-precision whole numbers below 2^24 without their nearest multiple of p."""
    return x - p * np.rint(x * np.float32(1 / p))


def needed_primes(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Enough primes for every signed product of the rows of both matrices."""
    longest = [float((rows.astype(float) ** 2).sum(axis=1).max(initial=0)) for rows in (left, right)]
    largest, product = 4 * np.sqrt(longest[0] * longest[1]) + 4, 1
    for count, p in enumerate(PRIMES, 1):
        product *= p
        if product > largest:
            break
    return PRIMES[:count]


def remainders(rows: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo every prime, with remainders around zero."""
    return [((rows + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """``left @ right.T`` in whole numbers, from the remainders of both.

    Each prime adds one digit of the score: what its remainder still asks for
    after the digits before.  Digits lie around zero, and so does the score.
    """
    digits: list[np.ndarray] = []
    for p, a, b in zip(primes, left, right):
        rest = sum(nearest_remainder(a[:, k:k + COLUMNS] @ b[:, k:k + COLUMNS].T, p) for k in range(0, a.shape[1], COLUMNS))
        weight = 1
        for q, digit in zip(primes, digits):
            rest = rest - digit * np.float32((weight + p // 2) % p - p // 2)
            weight *= q
        inverse = (pow(weight, -1, p) + p // 2) % p - p // 2
        digits.append(nearest_remainder(nearest_remainder(rest, p) * np.float32(inverse), p))
    score = np.zeros(digits[0].shape, dtype=np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        score = score * p + digit.astype(np.int64)
    return score


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first and the earlier of equal ones first."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.argsort(-scores[places], kind="stable")][:k]


def scored_tiles(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """(anchor, ids, labels, scores) for every anchor and every tile of the rows, which are in the order of their ids."""
    if anchors.empty or rows.empty:
        return
    anchors, rows = (part.sort_values("vec_id", kind="stable").drop_duplicates("vec_id") for part in (anchors, rows))
    left, right = np.stack(anchors["x"].to_numpy()), np.stack(rows["x"].to_numpy())
    primes = needed_primes(left, right)
    left, right = remainders(left, primes), remainders(right, primes)
    for start in range(0, len(rows), TILE[1]):
        across = slice(start, start + TILE[1])
        ids, labels = rows["vec_id"].to_numpy()[across], rows["label"].to_numpy()[across]
        for first in range(0, len(anchors), TILE[0]):
            down = slice(first, first + TILE[0])
            scores = exact_products([m[down] for m in left], [m[across] for m in right], primes)
            for anchor, line in zip(anchors[down].itertuples(), scores):
                yield anchor, ids, labels, line


def as_rows(found: list[tuple], columns: list[str]) -> pd.DataFrame:
    """One table of results whose last two values are arrays and whose others belong to all of their places."""
    if not found:
        return pd.DataFrame({c: [] for c in columns}, dtype=np.int64)
    sizes = [len(result[-1]) for result in found]
    values = [np.repeat(np.array(column, dtype=np.int64), sizes) for column in list(zip(*found))[:-2]]
    return pd.DataFrame(dict(zip(columns, [*values, *(np.concatenate([result[k] for result in found]) for k in (-2, -1))])))


def usable_rows(vectors: DataFrame, steps: int) -> DataFrame:
    """(vec_id, label, x, width): labelled rows with whole-number vectors.

    Rows with a null label, a null or empty vector, null, infinite or NaN
    components, or a length that exact scores do not allow are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    length = F.aggregate(v, F.lit(0.0), lambda total, c: total + (c * steps) * (c * steps))
    return (vectors.filter(F.col("label").isNotNull() & (F.size(v) > 0) & finite & (length < LONGEST))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.size(v).alias("width"),
                    F.transform(v, lambda c: F.floor(c * steps).try_cast("int")).alias("x")))


def _dealt(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[Fraction, Fraction] = WINDOW, steps: int = STEPS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is an SQL
    condition on vec_id.  An anchor's positives are the best other rows of
    its label.  For each, the best rows of other labels are returned whose
    scores lie between the two shares of the positive's, edges included.
    Higher scores come first and ties go to the smaller vec_id.  Rows with
    the same vec_id count once and should be equal; vectors of another length
    than the anchor's are not compared.  An anchor without positives, or a
    positive without negatives in its window, has no rows.
    """
    low, high = window
    rows = usable_rows(vectors, steps)
    # New names keep Spark from confusing anchors with the rows that they come from.
    anchors = rows.filter(is_anchor).toDF(*rows.columns)
    row_parts, anchor_parts = 1 + rows.count() // BLOCK_ROWS, 1 + anchors.count() // BLOCK_ANCHORS
    dealt_anchors = anchors.withColumns({"block": _dealt("vec_id", anchor_parts), "part": _every(row_parts)})
    dealt_rows = rows.withColumns({"part": _dealt("vec_id", row_parts), "block": _every(anchor_parts)})

    def find_positives(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, ids, _, scores in scored_tiles(left, right):
            others = np.flatnonzero(ids != anchor.vec_id)
            at = others[best(scores[others], positives)]
            found.append((anchor.vec_id, ids[at], scores[at]))
        return as_rows(found, ["vec_id", "positive_id", "positive_score"])

    def find_negatives(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, ids, labels, scores in scored_tiles(left, right):
            strangers = np.flatnonzero(labels != anchor.label)
            for positive, score in zip(anchor.positives, map(int, anchor.positive_scores)):
                least, most = -(-low * score // 1), high * score // 1
                inside = strangers[(scores[strangers] >= least) & (scores[strangers] <= most)]
                at = inside[best(scores[inside], negatives)]
                found.append((anchor.vec_id, positive, score, ids[at], scores[at]))
        return as_rows(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    keys = ["width", "block", "part"]
    near = (dealt_anchors.groupBy("label", *keys).cogroup(dealt_rows.groupBy("label", *keys))
            .applyInPandas(find_positives, "vec_id long, positive_id long, positive_score long"))
    order = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
              .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
              .select("vec_id", F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("positive_scores")))
    searching = anchors.join(chosen.toDF(*chosen.columns), "vec_id").withColumns({"block": _dealt("vec_id", anchor_parts), "part": _every(row_parts)})
    found = (searching.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys))
             .applyInPandas(find_negatives, "anchor_id long, positive_id long, positive_score long, "
                                            "negative_id long, negative_score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
