"""Strict parsers from strings to typed values. Each returns null for invalid input.

Spark's built-in casts are too lenient for ingestion: they trim spaces, accept exponents, and parse
'2021' as a date. These parsers validate the format before casting.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
)

ColumnParser = Callable[[Column], Column]

# Regular expressions for the accepted input formats.
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SHORT_DATE_PATTERN = r"[0-9]{6}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def read_plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting values with a fractional part."""
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("long")


def read_rounded_integer(text: Column) -> Column:
    """Parse a number, rounding half away from zero to a 64-bit integer."""
    return read_decimal(text, DecimalType(19, 0)).try_cast("long")


def read_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero to the scale of `data_type`."""
    return _null_unless_matches(text, NUMBER_PATTERN).try_cast(data_type)


def read_double(text: Column) -> Column:
    """Parse a finite double."""
    value = _null_unless_matches(text, NUMBER_PATTERN).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def read_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _null_unless_matches(text, ISO_DATE_PATTERN).try_cast("date")


def read_short_date(text: Column) -> Column:
    """Parse a valid date in yyMMdd format, assuming a year from 1900 to 1999."""
    iso_date = F.regexp_replace(
        _null_unless_matches(text, SHORT_DATE_PATTERN), "(..)(..)(..)", "19$1-$2-$3"
    )
    return iso_date.try_cast("date")


def read_short_timestamp(text: Column) -> Column:
    """Parse the date from a valid yyMMdd HH:mm:ss timestamp, assuming a year from 1900 to 1999."""
    timestamp_text = _null_unless_matches(text, f"{SHORT_DATE_PATTERN} {TIME_PATTERN}")
    return read_short_date(F.substring_index(timestamp_text, " ", 1))


def get_column_parser(data_type: DataType) -> ColumnParser:
    """Return the parser for columns of `data_type` in load-ready files."""
    match data_type:
        case StringType():
            return lambda text: text
        case LongType():
            return read_rounded_integer
        case DecimalType():
            return partial(read_decimal, data_type=data_type)
        case DoubleType():
            return read_double
        case DateType():
            return read_iso_date
    raise TypeError(f"files cannot hold a column of type {data_type.simpleString()}")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
