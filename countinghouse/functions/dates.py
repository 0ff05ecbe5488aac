"""Calendar arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def in_year_range(date_col: str, first_year: int, last_year: int) -> Column:
    """Check whether a date falls within an inclusive range of years.

    Unlike a filter on `year(date_col)`, a date range supports predicate pushdown to the file scan.
    """
    return F.col(date_col).between(date(first_year, 1, 1), date(last_year, 12, 31))
