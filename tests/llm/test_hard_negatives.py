"""Mined negatives against brute force in Python's whole numbers."""

import math

import numpy as np
import pytest

from salesmart.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, width string"
ODD = [(1000, None, 1), (1100, [None, 1.0], 1), (1200, [float("nan")] * 8, 2), (1300, [0.5] * 8, None), (1400, [], 1),
       (1500, [float("inf")] * 8, 0), (1600, [0.5, 0.5], 1), (1601, [0.5, 0.4], 1), (1602, [0.5, 0.1], 2), (1700, [0.1], 3)]


def brute_force(rows, is_anchor):
    rows = [(i, [math.floor(256 * float(np.float32(c))) for c in v], label) for i, v, label in rows
            if v and label is not None and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for anchor, x, label in rows:
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, y, other in rows if i != anchor and len(x) == len(y))
        for s, positive, _ in [r for r in scores if r[2] == label][:5]:
            inside = [r for r in scores if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            found += [(anchor, positive, k, r[1], -s, -r[0]) for k, r in enumerate(inside, 1)]
    return sorted(found)


def rows_of_two_kinds():
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=8) * 0.3).round(1).tolist(), int(random.integers(3))) for i in range(300)]
    # Many equal vectors, with ties between and within labels.
    rows += [(i, [0.5, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.1], i % 3) for i in range(300, 500)]
    return rows


@pytest.mark.parametrize("blocks", [(100_000, 2_000, (128, 16_384)), (90, 7, (2, 20))])
def test_against_brute_force(spark, monkeypatch, blocks):
    for name, value in zip(("BLOCK_ROWS", "BLOCK_ANCHORS", "TILE"), blocks):
        monkeypatch.setattr(H, name, value)
    rows = rows_of_two_kinds() + ODD
    table = spark.createDataFrame([(*row, "x") for row in rows] + [(*rows[0], "x")] * 3, SCHEMA).repartition(6)
    found = H.hard_negatives(table, "vec_id % 20 = 0").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 20 == 0)
    assert len(found) > 500


def test_no_rows(spark):
    empty = H.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0")
    assert empty.count() == 0 and empty.columns[0] == "anchor_id"
    alone = [(0, [1.0], 1, "x"), (1, [1.0], 2, "x")]
    assert H.hard_negatives(spark.createDataFrame(alone, SCHEMA), "vec_id = 0").count() == 0


@pytest.mark.parametrize("size, width", [(3, 5), (500, 64), (5_000_000, 200), (20_000_000, 64)])
def test_products_are_exact(size, width):
    random = np.random.default_rng(size)
    left, right = (random.integers(-size, size + 1, (k, width)) for k in (30, 40))
    left[0], right[0], right[1] = size, size, -size
    primes = H.needed_primes(left, right)
    found = H.exact_products(H.remainders(left, primes), H.remainders(right, primes), primes)
    assert (found == left.astype(object) @ right.astype(object).T).all()
