"""Reports over a star built from the golden report."""

from __future__ import annotations

import pytest
from salesmart.plans import raw_totals as RT


def rows(df):
    return [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()]


def test_raw_totals(golden):
    assert rows(RT.raw_amount_total(golden)) == [(2080.25, 9)]
    assert rows(RT.raw_top_units(golden)) == [("A", 5), (" A ", 2), ("B", 2), ("D", 2), ("E", 2)]
