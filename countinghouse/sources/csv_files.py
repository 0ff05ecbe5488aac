"""Load-ready CSV I/O: comma-delimited, one header, ISO dates, nulls as empty, minimal quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from countinghouse.sources.delimited import NULL_VALUES
from countinghouse.sources.storage import escape_glob
from countinghouse.sources.warehouse import Table

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because each file is read back by a single task.
ROWS_PER_FILE = 2_000_000


def export_csv(df: DataFrame, target: Table) -> str:
    """Overwrite `target` with `df` as CSV files and return the output directory."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    formatted_df = df.withColumns(
        {name: _format_plain_decimal(F.col(name)) for name in double_columns}
    )
    return target.replace_files(
        formatted_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_values: tuple[str, ...] = NULL_VALUES,
) -> DataFrame:
    """Read exported CSV files, mapping columns by position. A malformed line fails the read.

    For files from other systems, use `delimited.parse_lines`, which flags invalid lines instead.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return reader.csv(escape_glob(path)).withColumns(
        {
            name: F.when(~F.col(name).isin(*null_values), F.col(name))
            for name in string_columns
        }
    )


def _format_plain_decimal(number: Column) -> Column:
    # 340 decimal places are enough for any double.
    padded = F.format_string("%.340f", number)
    return F.when(number.isNotNull(), F.regexp_replace(padded, r"\.?0*$", ""))
