"""Order dates written month-day-two-digit-year, and their calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month (1-2 digits), day (1-2 digits) and a two-digit year, separated by '-'.
MDY_PATTERN = r"^(1[0-2]|0?[1-9])-(3[01]|[12][0-9]|0?[1-9])-([0-9]{2})\z"

# Two-digit years up to this value belong to the 2000s, the rest to the 1900s.
PIVOT_YEAR = 68


def parse_mdy_date(col: Column | str) -> Column:
    """Parse 'MM-DD-YY' text (one- or two-digit month and day) into a date.

    Years 00-68 are 2000-2068 and 69-99 are 1969-1999.  Any other form, and
    days that do not exist such as 02-30-22, give null.  The text is not
    trimmed.
    """
    return date_from_parts(mdy_parts(col))


def mdy_parts(col: Column | str) -> Column:
    """[month, day, two-digit year] as text when the form matches, else null."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(MDY_PATTERN), F.split(text, "-"))


def date_from_parts(parts: Column | str) -> Column:
    """The calendar date of ``mdy_parts`` output; null for days that do not exist."""
    p = F.col(parts) if isinstance(parts, str) else parts
    yy = p[2].cast("int")
    year = yy + F.when(yy <= PIVOT_YEAR, F.lit(2000)).otherwise(F.lit(1900))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, p[0].cast("int"), p[1].cast("int"), zero, zero, zero).cast("date")


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Day, month, English month name, quarter, year and ISO week of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "week_of_year": F.weekofyear(d),
    }


def year_month(date: Column | str) -> Column:
    """'YYYY-MM' text of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")
