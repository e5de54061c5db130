"""Whitening of integer vectors by exact principal components.

The scatter matrix is summed in whole numbers on the executors, so nothing is
lost however large the table or far its mean from zero.  Its characteristic
polynomial is found modulo many primes, each by reduction to Hessenberg form,
and put together by Chinese remaindering.  All of its roots are real, so the
sign changes of the shifted polynomial count the roots above any bound
exactly: halving intervals isolates them.  Inverse iteration in long fixed-point
numbers then gives the component of every root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize

COMPONENTS = 16
# Eigenvalues are found to so many binary digits after the point.
FRACTION_BITS = 64
# Digits after the point of the numbers in elimination.
WORKING_BITS = 160
PRIMES_PER_TASK = 16
LARGEST_LONG = 2 ** 63 - 1


@dataclass
class Whitening:
    """Components as rows, with what a vector needs to be projected on them.

    ``sums`` holds the sums of the fitted vectors' distances from ``origin``.
    """

    origin: np.ndarray
    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """Deviation from the mean and whitened coordinates of every row.

        The deviation is the squared length of n times the distance from the
        mean; it is None where a long cannot hold it.
        """
        rough = self.n * (vectors.astype(float) - self.origin) - self.sums
        fits = (rough ** 2).sum(axis=1) < LARGEST_LONG * 0.999
        exact = self.n * (vectors - self.origin) - self.sums
        deviations = [int(d) if fit else None for d, fit in zip((exact ** 2).sum(axis=1), fits)]
        away = np.where(fits[:, None], exact, rough) / self.n
        return deviations, away @ self.components.T / np.sqrt(self.eigenvalues)


# ---- the scatter matrix ---------------------------------------------------

def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors of equal length, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def exact_scatter(rows: np.ndarray) -> np.ndarray:
    """Sum of the outer products of integer rows, as Python integers."""
    largest = int(np.abs(rows).max(initial=0))
    if largest ** 2 * len(rows) < 2 ** 53:
        narrow = rows.astype(float)
        return (narrow.T @ narrow).astype(np.int64).astype(object)
    wide = rows.astype(object)
    return wide.T @ wide


def summed(partial: DataFrame) -> list:
    """Sums of equally long arrays (column ``cells``), place by place."""
    cells = partial.select(F.posexplode("cells").alias("at", "value"))
    return [row.total for row in cells.groupBy("at").agg(F.sum("value").alias("total")).orderBy("at").collect()]


def scatter_matrix(fit: DataFrame, origin: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, n * scatter - sums * sums) of vectors taken relative to ``origin``, all exact.

    The matrix is n^2 times the covariance with divisor n.
    """
    width = len(origin)
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, scatter = 0, np.zeros(width, dtype=object), np.zeros((width, width), dtype=object)
        for batch in batches:
            rows = matrix_of(batch.column(0), width) - origin
            n, sums, scatter = n + len(rows), sums + rows.sum(axis=0).astype(object), scatter + exact_scatter(rows)
        cells = [Decimal(int(value)) for value in [n, *sums, *scatter[upper]]]
        yield pa.record_batch({"cells": pa.array([cells], pa.list_(pa.decimal128(38, 0)))})

    n, *cells = map(int, summed(fit.mapInArrow(add, "cells array<decimal(38,0)>")))
    sums, scatter = np.array(cells[:width], dtype=object), np.zeros((width, width), dtype=object)
    scatter[upper] = scatter.T[upper] = cells[width:]
    return n, sums, n * scatter - np.outer(sums, sums)


# ---- the characteristic polynomial ----------------------------------------

def primes_below(limit: int) -> Iterator[int]:
    """Primes in falling order; four bases decide all numbers below 2^31."""
    for number in range(limit - 1 | 1, 7, -2):
        odd, halvings = number - 1, 0
        while odd % 2 == 0:
            odd, halvings = odd // 2, halvings + 1
        for base in (2, 3, 5, 7):
            power = pow(base, odd, number)
            if power != 1 and all(pow(power, 2 ** k, number) != number - 1 for k in range(halvings)):
                break
        else:
            yield number


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime below 2^31, lowest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not below.size:
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from the ones before it.
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        product = 1
        for row in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - int(h[row, k]) * product % p * leading[row]) % p
            product = product * int(h[row, row - 1]) % p if row else 0
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a matrix of integers without negative eigenvalues, lowest power first.

    Executors work on different primes; as many are used as the largest
    possible coefficient needs.
    """
    size = len(matrix)
    largest = (1 + sum(matrix.diagonal()) // size + 1) ** size
    primes, product = [], 1
    for p in primes_below(2 ** 31):
        primes.append(p)
        product *= p
        if product > 2 * largest:
            break

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(residues=[polynomial_modulo(matrix, int(p)).tolist() for p in batch["p"]])

    listed = spark.createDataFrame([(p,) for p in primes], "p long").repartition(math.ceil(len(primes) / PRIMES_PER_TASK))
    total = [0] * (size + 1)
    for p, residues in listed.mapInPandas(reduce, "p long, residues array<long>").collect():
        others = product // p
        share = others * pow(others, -1, p)
        total = [t + share * r for t, r in zip(total, residues)]
    return [(t + product // 2) % product - product // 2 for t in total]


# ---- its roots ------------------------------------------------------------

def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots are greater than ``bound``, repeated ones counted as often as they occur.

    Exact for polynomials with real roots alone: the sign changes of the
    polynomial shifted by the bound.
    """
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += bound * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots of a polynomial with real, non-negative roots, rounded up to whole numbers."""
    top = -polynomial[-2] + 1
    # The lowest powers are missing once for every root that is zero.
    above = {0: len(polynomial) - 1 - next(k for k, c in enumerate(polynomial) if c), top: 0}
    found = []
    for place in range(1, min(count, above[0]) + 1):
        low = max(b for b, n in above.items() if n >= place)
        high = min(b for b, n in above.items() if n < place)
        while high - low > 1 and above[low] - above[high] > 1:
            middle = (low + high) // 2
            above[middle] = roots_above(polynomial, middle)
            low, high = (middle, high) if above[middle] >= place else (low, middle)
        # A single root is left, or several within one unit: the sign tells on which side it lies.
        over = above[high] % 2
        while high - low > 1:
            middle, value = (low + high) // 2, 0
            for c in reversed(polynomial):
                value = value * middle + c
            # Above an even number of roots the value is positive.
            low, high = (low, middle) if value == 0 or (value < 0) == over else (middle, high)
        found.append(high)
    return found


# ---- its components -------------------------------------------------------

def null_vectors(matrix: np.ndarray, count: int) -> np.ndarray:
    """``count`` orthonormal vectors that a nearly singular symmetric matrix of integers all but removes."""
    size, unit = len(matrix), 1 << WORKING_BITS
    upper, order, factors = matrix * unit, np.arange(size), np.zeros((size, size), dtype=object)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(upper[k:, k])))
        for rows in (upper, factors, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        if upper[k, k] == 0:
            upper[k, k] = 1
        factors[k + 1:, k] = (upper[k + 1:, k] * unit) // upper[k, k]
        upper[k + 1:, k:] -= np.outer(factors[k + 1:, k], upper[k, k:]) // unit
    random, found = np.random.default_rng(0), np.zeros((0, size))
    while len(found) < count:
        vector = random.normal(size=size)
        for _ in range(3):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
            x = np.array([int(v * 2 ** 60) for v in vector], dtype=object)[order] * unit
            for k in range(size):
                x[k + 1:] -= factors[k + 1:, k] * x[k] // unit
            for k in range(size - 1, -1, -1):
                x[k] = (x[k] * unit) // upper[k, k]
                x[:k] -= upper[:k, k] * x[k] // unit
            longest = max(map(abs, x))
            vector = np.array([float(v * 2 ** 80 // longest) for v in x])
            vector /= np.linalg.norm(vector)
        vector -= found.T @ (found @ vector)
        found = np.vstack([found, vector / np.linalg.norm(vector)])
    return found


def principal_components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, list[int]]:
    """Unit eigenvectors of the largest positive eigenvalues, and these times 2^FRACTION_BITS."""
    size = len(matrix)
    coefficients = characteristic_polynomial(spark, matrix)
    roots = largest_roots([c << FRACTION_BITS * (size - k) for k, c in enumerate(coefficients)], count)
    scaled, found = matrix * (1 << FRACTION_BITS), np.zeros((0, size))
    for root in dict.fromkeys(roots):
        vectors = null_vectors(scaled - root * np.eye(size, dtype=object), roots.count(root))
        found = np.vstack([found, vectors])
    return found, roots


# ---- the operator ---------------------------------------------------------

def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in the column ``x`` (array of longs); None where there are none.

    Every different vector counts once.  Vectors of another length than most
    take no part.  Directions in which the vectors do not vary have no
    component, so there may be fewer than asked for.
    """
    fit = materialize(vectors.select("x").distinct(), "distinct_vectors")
    widths = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    if not widths or widths[0].width < 1:
        return None
    fit = fit.filter(F.size("x") == widths[0].width)
    # Numbers stay small when taken relative to any of the vectors.
    origin = np.array(fit.head().x, dtype=np.int64)
    n, sums, matrix = scatter_matrix(fit, origin)
    trace = sum(matrix.diagonal())
    if trace == 0:
        return None
    directions, roots = principal_components(fit.sparkSession, matrix, components)
    one = 1 << FRACTION_BITS
    model = Whitening(origin, n, sums.astype(np.int64), directions, np.array([root / (one * n * n) for root in roots]),
                      [root / (one * trace) for root in roots])
    model.identity_error = identity_error(fit, model)
    return model


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.components),) * 2)
        for batch in batches:
            _, whitened = model.project(matrix_of(batch.column(0), len(model.origin)))
            total += whitened.T @ whitened
        yield pa.record_batch({"cells": pa.array([total.ravel()], pa.list_(pa.float64()))})

    covariance = np.array(summed(fit.mapInArrow(add, "cells array<double>"))).reshape((len(model.components),) * 2) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error), a row per vector and component.

    ``vectors`` has vec_id and x, an array of longs; repeated rows are
    answered each.  The result is empty where no vector differs from another.
    """
    model = fit_whitening(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                                    "whitened double, explained double, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, whitened = model.project(matrix_of(batch.column(1), len(model.origin)))
            yield pa.record_batch({"vec_id": batch.column(0), "deviation": pa.array(deviations, pa.int64()),
                                   "whitened": pa.array(list(whitened), pa.list_(pa.float64()))})

    rows = (vectors.filter(F.size("x") == len(model.origin)).select(F.col("vec_id").cast("long"), "x")
            .mapInArrow(project, "vec_id long, deviation long, whitened array<double>"))
    explained = F.array(*map(F.lit, model.explained))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def grid_vectors(vectors: DataFrame, steps: int, shift: int = 0) -> DataFrame:
    """(vec_id, x): every component of ``embedding`` as the number of the grid step that it lies in.

    There are ``steps`` steps to a unit, counted from ``shift``.  Null vectors
    and those with null, infinite or NaN components are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (vectors.filter(v.isNotNull() & finite)
            .select("vec_id", F.transform(v, lambda c: F.floor(c * steps) + shift).alias("x")))
