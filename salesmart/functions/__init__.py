"""Column expressions: text trimming, lenient numbers, two-digit-year dates, keys."""

from salesmart.functions.dates import calendar_columns, parse_mdy_date
from salesmart.functions.numbers import is_number, parse_number, round_half_even
from salesmart.functions.text import normalize_text, null_if_in, strip_space

__all__ = [
    "calendar_columns", "parse_mdy_date", "is_number", "parse_number",
    "round_half_even", "normalize_text", "null_if_in", "strip_space",
]
