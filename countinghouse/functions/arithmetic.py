"""Division and percentage expressions.

Reported figures are rounded from the exact quotient. Floating point can round ties incorrectly:
23 / 160 * 100 is exactly 14.375, but evaluates to slightly less and would round to 14.37.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from countinghouse.schemas import MONEY_TOTAL


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def divide_and_round(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide counts or monetary amounts, rounding half away from zero. A zero divisor yields null.

    The quotient is first truncated to `places + 1` decimal places, which is all that rounding
    needs. Subtracting the remainder makes the division exact and avoids double rounding.
    """
    scale_factor = 10 ** (places + 1)
    scaled_dividend = dividend.cast(MONEY_TOTAL) * scale_factor
    divisor = divisor.cast(MONEY_TOTAL)
    truncated = (scaled_dividend - scaled_dividend % divisor) / divisor / scale_factor
    return F.when(
        divisor != 0, F.round(truncated, places).cast(DecimalType(38, places))
    )


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return divide_and_round(part.cast(MONEY_TOTAL) * 100, whole, places=2).cast(
        "double"
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`, rounded to two decimal places."""
    return percent(current - previous, previous)
