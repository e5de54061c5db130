"""Text expressions that stay inside Spark's code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import TEXT_NULL_TOKENS

# Characters that count as surrounding white space: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space and the Unicode space separators, line and
# paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def null_if_in(col: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def normalize_text(col: Column | str) -> Column:
    """Trim, then turn '', 'nan' and 'None' into null; case is kept."""
    return null_if_in(strip_space(col), TEXT_NULL_TOKENS)
