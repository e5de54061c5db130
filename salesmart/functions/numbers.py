"""Lenient number parsing and the rounding rules of the pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import strip_space

# ASCII decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  'inf', 'nan', thousands separators and
# non-ASCII digits do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def number_text(col: Column | str) -> Column:
    """The trimmed text when it is an ASCII decimal number, else null; one regex pass.

    Null, because a cast of text that is no number raises and catches an
    exception for every value, which takes longer than all the rest.
    """
    return F.nullif(F.regexp_extract(strip_space(col), "(" + NUMBER_PATTERN[:-1] + ")$", 1), F.lit(""))


def finite(value: Column | str) -> Column:
    """Null for infinite values (text such as '1e999' overflows to infinity)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(v) < F.lit(_INF), v)


def is_number(col: Column | str) -> Column:
    """True when the trimmed text is a finite ASCII decimal number; null input is false."""
    return F.coalesce(parse_number(col).isNotNull(), F.lit(False))


def parse_number(col: Column | str) -> Column:
    """The trimmed text as a finite double, else null."""
    return finite(number_text(col).try_cast("double"))


def parse_whole_number(col: Column | str) -> Column:
    """The number as a long when it has no fractional part and fits, else null."""
    value = parse_number(col)
    return F.when(value == F.floor(value), value.try_cast("long"))


def parse_quantity(col: Column | str) -> Column:
    """The number truncated toward zero; anything that is not a number gives 0."""
    return F.coalesce(parse_number(col).try_cast("long"), F.lit(0).cast("long"))


def round_half_even(col: Column, scale: int = 2) -> Column:
    """Round a double half to even at ``scale`` places, as binary floats do."""
    factor = float(10 ** scale)
    return F.rint(col * F.lit(factor)) / F.lit(factor)
