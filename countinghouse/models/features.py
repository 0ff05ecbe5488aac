"""Column helpers for building non-null model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from countinghouse.functions.arithmetic import safe_divide


def log_scale(amount: Column, unit: int = 1000) -> Column:
    """Scale an amount with asinh, a log-like transform defined for zero and negative values."""
    scaled = F.zeroifnull(amount.cast("double")) / unit
    # Spark's asinh loses all precision for large negative values, so apply the sign separately.
    return F.signum(scaled) * F.asinh(F.abs(scaled))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the ratio is null or undefined."""
    return F.zeroifnull(safe_divide(numerator, denominator))


def fraction_of_rows(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows where `condition` is true."""
    return ratio_or_zero(F.count_if(condition), F.count("*"))


def as_double(column: str) -> Column:
    """Cast a column to double for fast sums without overflow. Features do not need exact sums."""
    return F.col(column).cast("double")
