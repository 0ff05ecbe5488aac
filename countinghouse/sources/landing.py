"""List text files under a landing root and read their lines with file paths and line numbers.

A file too large for one writer can land as part files. The directory `a.csv.parts` represents the
file `a.csv` and stores each part as `arrived=<epoch microseconds>/first_line=<number>/<any>`.

Spark skips files and directories whose names start with a dot or an underscore. These hidden files
are included in listings, and readers report any that exist at startup.
"""

import warnings
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from countinghouse.operators.joins import broadcast_if_small, union_by_name
from countinghouse.schemas import INTEGER, TEXT, BaseTable, columns
from countinghouse.sources.scratch import materialize
from countinghouse.sources.storage import Folder, escape_glob

# One row per line. Paths are relative to the landing root, and line 1 is the header.
LINES_SCHEMA = columns(file_path=TEXT, line_no=INTEGER, line_text=TEXT)
LANDED_LINES_SCHEMA = columns(
    file_path=TEXT, line_no=INTEGER, arrived_at=TimestampNTZType(), line_text=TEXT
)

# By default, a file stream ignores files over a week older than the latest file it has seen.
MAX_FILE_AGE = "365000d"
# Materialize hidden file listings in batches of this size to bound driver memory usage.
FILES_PER_PORTION = 100_000

_PART_PATH_PATTERN = r"\.parts/arrived=(-?\d+)/first_line=(\d+)/[^/]+$"


def require_root(spark: SparkSession, root: str) -> None:
    """Raise if `root` does not exist, so a mistyped path is not treated as an empty directory."""
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"there is no folder {root}")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under `root` with their top-level folder, size and UTC modification time.

    Only metadata is read. Empty files are skipped, as with every Spark reader.
    """
    require_root(spark, root)
    uri = F.col("_metadata.file_path")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(escape_glob(root)).select(
        _relative_path(spark, uri, root).alias("file_path"), "length", _arrival_time()
    )
    if (hidden_files := list_hidden_files(spark, root)) is not None:
        files = files.union(hidden_files)
    return files.groupBy("file_path").agg(
        top_folder().alias("folder"),
        F.sum("length").alias("size_bytes"),
        F.max("arrived_at").alias("last_modified"),
    )


def list_hidden_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Return `file_path`, `length` and `arrived_at` for hidden files, or None if there are none."""
    schema = "file_path string, length long, millis long"
    batches = [
        materialize(spark.createDataFrame(list(files), schema), "hidden-files")
        for files in batched(Folder(spark, root).hidden_files(), FILES_PER_PORTION)
    ]
    if not batches:
        return None
    return (
        union_by_name(batches)
        .withColumn("arrived_at", _micros_to_utc(F.col("millis") * 1000))
        .drop("millis")
    )


def top_folder() -> Column:
    """Return the top-level folder of `file_path`, or null if the path has no slash."""
    return F.when(
        F.col("file_path").contains("/"), F.substring_index("file_path", "/", 1)
    )


def filter_lines_for_table(lines: DataFrame, table: BaseTable) -> DataFrame:
    """Filter to lines from files in the table's landing folder and its subfolders."""
    return lines.filter(F.col("file_path").startswith(f"{table.landing_folder}/"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Scan all files under `root` once into scratch storage; return `LANDED_LINES_SCHEMA` rows."""
    require_root(spark, root)
    for hidden_file in Folder(spark, root).hidden_files():
        warnings.warn(
            f"{hidden_file.file_path} has a hidden name and is not read", stacklevel=2
        )
    raw_df = spark.read.text(escape_glob(root), recursiveFileLookup=True)
    positioned_df = materialize(
        with_positions(raw_df.select(*_line_columns(), _arrival_time())), "lines"
    )
    return number_lines(positioned_df, index_blocks(positioned_df, root)).select(
        LANDED_LINES_SCHEMA.fieldNames()
    )


def stream_lines(
    spark: SparkSession, root: str, folder: str, batch_bytes: int
) -> DataFrame:
    """Stream `line_text` from files landing in `folder`, in micro-batches of about `batch_bytes`.

    Each micro-batch can be passed to `with_positions` and then to `number_lines`.
    """
    require_root(spark, root)
    # Use a glob pattern so that the folder does not have to exist yet.
    pattern = f"{escape_glob(root)}/{{{escape_glob(folder)}}}"
    reader = spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
    return reader.text(pattern, recursiveFileLookup=True).select(*_line_columns())


def with_positions(lines: DataFrame) -> DataFrame:
    """Record scan order in `_position`. `lines` must not have been filtered or shuffled."""
    return lines.withColumn("_position", F.monotonically_increasing_id())


def index_blocks(positioned_df: DataFrame, root: str) -> DataFrame:
    """Return one row per file block, with the offset that converts positions to line numbers.

    Large files are read in blocks by multiple tasks, and only per-block aggregates are shuffled.
    Positions are nondeterministic across scans, so `positioned_df` must be cached or materialized.
    """
    preceding_window = (
        Window.partitionBy("_file")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.zeroifnull(F.sum("lines").over(preceding_window))
    first_line = F.coalesce(
        F.regexp_extract("_file", _PART_PATH_PATTERN, 2).try_cast("long"), F.lit(1)
    )
    return (
        positioned_df.groupBy("_file", "_block")
        .agg(F.count("*").alias("lines"), F.min("_position").alias("first_position"))
        .select(
            "_file",
            "_block",
            _relative_path(positioned_df.sparkSession, F.col("_file"), root).alias(
                "file_path"
            ),
            (first_line + preceding_line_count - F.col("first_position")).alias(
                "_offset"
            ),
        )
    )


def number_lines(positioned_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Convert positions to `file_path` and `line_no` using the output of `index_blocks`."""
    return (
        positioned_df.join(
            broadcast_if_small(blocks, blocks.count()), ["_file", "_block"]
        )
        .withColumn("line_no", F.col("_position") + F.col("_offset"))
        .drop("_file", "_block", "_position", "_offset")
    )


def _line_columns() -> list[Column]:
    return [
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    ]


def _relative_path(spark: SparkSession, uri: Column, root: str) -> Column:
    encoded_path = F.regexp_replace(uri, f"^[^/]*:(//[^/]*)?|{_PART_PATH_PATTERN}", "")
    # Escape plus signs, which are literal in a URI but decoded as spaces by `url_decode`.
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    prefix = Folder(spark, root).absolute_path.rstrip("/") + "/"
    return F.substr(absolute_path, F.lit(len(prefix) + 1))


def _arrival_time() -> Column:
    """Return the arrival time from a part file's path, falling back to the modification time."""
    path_micros = F.regexp_extract(
        "_metadata.file_path", _PART_PATH_PATTERN, 1
    ).try_cast("long")
    micros = F.coalesce(path_micros, F.unix_micros("_metadata.file_modification_time"))
    return _micros_to_utc(micros).alias("arrived_at")


def _micros_to_utc(micros: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast(TimestampNTZType())
    )
