"""Conform raw source system extracts to the base table schemas.

Each parser takes a DataFrame of raw lines and returns it in the `delimited.parse_lines` format,
with the columns of the base table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countinghouse.functions.text_values import (
    read_plain_integer,
    read_short_date,
    read_short_timestamp,
)
from countinghouse.schemas import CARDS, DISTRICTS, LOANS, TEXT, columns
from countinghouse.sources.delimited import FileLayout, parse_lines

# In the extracts, only an empty field is null.
EXTRACT_NULL_VALUES = ("",)

# Maps source system card types to the bank's names for them.
CARD_TYPE_MAPPING = {"junior": "Silver", "classic": "Gold", "gold": "Diamond"}
# Card dates in the source system are offset this many years into the past.
CARD_DATE_SHIFT_YEARS = 24

CARD_LAYOUT = FileLayout(
    CARDS.schema,
    delimiter=";",
    null_spellings=EXTRACT_NULL_VALUES,
    readers={
        "card_id": read_plain_integer,
        "disp_id": read_plain_integer,
        "issued": read_short_timestamp,
    },
)

LOAN_LAYOUT = FileLayout(
    LOANS.schema,
    delimiter=";",
    null_spellings=EXTRACT_NULL_VALUES,
    readers={"date": read_short_date},
)

# Fields 12 and 13 are unused rates. They are read as text so that any value is accepted.
_UNUSED_RATES = columns(A12=TEXT, A13=TEXT)
DISTRICT_LAYOUT = FileLayout(
    StructType([*DISTRICTS.schema[:11], *_UNUSED_RATES, *DISTRICTS.schema[11:]]),
    null_spellings=EXTRACT_NULL_VALUES,
)


def recode_card_types(
    cards: DataFrame, mapping: Mapping[str, str] = CARD_TYPE_MAPPING
) -> DataFrame:
    """Map card types in a single case-sensitive pass, leaving unmapped types unchanged."""
    return cards.replace(dict(mapping), subset="type")


def rebase_card_dates(
    cards: DataFrame, years: int = CARD_DATE_SHIFT_YEARS
) -> DataFrame:
    """Shift issue dates forward by whole years."""
    return cards.withColumn("issued", F.add_months("issued", 12 * years))


def parse_cards(lines: DataFrame) -> DataFrame:
    """Parse card lines, recode their types and rebase issue dates to the present day."""
    return rebase_card_dates(recode_card_types(parse_lines(lines, CARD_LAYOUT)))


def parse_loans(lines: DataFrame) -> DataFrame:
    """Parse loan lines with integer amounts, without shifting dates or recoding statuses."""
    return parse_lines(lines, LOAN_LAYOUT)


def parse_districts(lines: DataFrame) -> DataFrame:
    """Parse district lines and drop the unused rate columns."""
    return parse_lines(lines, DISTRICT_LAYOUT).drop(*_UNUSED_RATES.fieldNames())
