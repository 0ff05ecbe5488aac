"""Parse delimited text into typed rows, with a reject reason for each invalid line.

Spark's CSV reader silently repairs malformed quoting and drops blank lines. Every delivered line
must be accounted for, so files are read as text and validated here using only built-in functions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countinghouse.functions.text_values import ColumnParser, get_column_parser
from countinghouse.schemas import INTEGER, TEXT, columns

# Strings treated as null in load-ready files.
NULL_VALUES = ("NULL", "null", "")

REASON_BAD_SHAPE = "shape"
REASON_BAD_VALUE = "value"
REJECTS_SCHEMA = columns(file_path=TEXT, line_no=INTEGER, reason=TEXT, line_text=TEXT)


@dataclass(frozen=True)
class FileLayout:
    """A delimited file format with one header line and fields mapped to `schema` by position.

    A field either has no double quotes or is enclosed in them, with embedded quotes doubled.
    Whitespace is not trimmed. `readers` overrides the parser for individual columns.
    """

    schema: StructType
    delimiter: str = ","
    null_spellings: tuple[str, ...] = NULL_VALUES
    readers: Mapping[str, ColumnParser] = field(default_factory=dict)

    def read_value(self, name: str, raw_value: Column) -> Column:
        return (
            self.readers.get(name) or get_column_parser(self.schema[name].dataType)
        )(raw_value)


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse `line_text` into the layout's columns and add a reject `reason` column.

    The reason is 'shape' for malformed quoting or a wrong field count, 'value' for an unparseable
    or out-of-range field, and null for a valid line. Supports batch and streaming DataFrames.
    """
    column_names = layout.schema.fieldNames()
    raw_columns = {
        f"_text_{name}": _decode_field(F.get("_fields", index), layout)
        for index, name in enumerate(column_names)
    }
    typed_columns = {
        name: layout.read_value(name, F.col(f"_text_{name}")) for name in column_names
    }
    reason = F.when(
        ~F.array_size("_fields").eqNullSafe(len(column_names)), REASON_BAD_SHAPE
    )
    for name in column_names:
        reason = reason.when(
            F.col(f"_text_{name}").isNotNull() & F.col(name).isNull(), REASON_BAD_VALUE
        )
    # The generator blocks predicate pushdown. Without it, a filter on these columns would be
    # pushed to the scan and would split each line again for every field it references.
    parsed_columns = F.inline(F.array(F.struct(*column_names, reason.alias("reason"))))
    return (
        lines.withColumn("_fields", _split_fields(F.col("line_text"), layout.delimiter))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .select(*lines.columns, parsed_columns)
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines, excluding headers."""
    valid_df = parsed_df.filter(F.col("reason").isNull() & ~_is_header())
    return valid_df.drop("reason", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines as `REJECTS_SCHEMA` rows, excluding headers and empty lines."""
    is_rejected = (
        F.col("reason").isNotNull() & ~_is_header() & (F.col("line_text") != "")
    )
    return parsed_df.filter(is_rejected).select(REJECTS_SCHEMA.fieldNames())


def _is_header() -> Column:
    return F.col("line_no") == 1


def _split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed."""
    separator = re.escape(delimiter)
    # Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
    quoted_pattern = '[^"]*+(?:""[^"]*+)*+'
    unquoted_pattern = f'[^"{separator}]*+'
    terminated = F.concat(line, F.lit(delimiter))
    has_valid_quoting = terminated.rlike(
        rf'\A(?:(?:"{quoted_pattern}"|{unquoted_pattern}){separator})*+\z'
    )
    fields = F.regexp_extract_all(
        terminated,
        F.lit(f'"?+((?<="){quoted_pattern}|{unquoted_pattern})"?{separator}'),
    )
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        has_valid_quoting, fields
    )


def _decode_field(raw_field: Column, layout: FileLayout) -> Column:
    return F.when(
        ~raw_field.isin(*layout.null_spellings),
        F.replace(raw_field, F.lit('""'), F.lit('"')),
    )
