"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.expressions import nested_literal
from countinghouse.sources.scratch import discard, materialize

# `monotonically_increasing_id` stores the row number within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_BITS = 33


def add_row_index(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, zero-based `position` column, ordered by `order`.

    Rows are range-partitioned, sorted and materialized to keep partition boundaries and tie order
    stable. Only one row count per shuffle partition is collected to the driver.
    """
    return _with_global_positions(_materialize_range_partitions(rows, order))


@contextmanager
def numbered(rows: DataFrame, order: Sequence[Column | str]) -> Iterator[DataFrame]:
    """Index rows like `add_row_index` for one loop iteration, deleting scratch files on exit."""
    partitioned_df = _materialize_range_partitions(rows, order)
    try:
        yield _with_global_positions(partitioned_df)
    finally:
        discard(partitioned_df)


def _materialize_range_partitions(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    partitioned_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        partitioned_df.withColumn("position", F.monotonically_increasing_id()), "ranges"
    )


def _with_global_positions(partitioned_df: DataFrame) -> DataFrame:
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = nested_literal(
        list(accumulate(preceding_sizes, initial=0)), "array<bigint>"
    )
    return partitioned_df.withColumn(
        "position", offsets[partition_id] + F.col("position") % (1 << _ROW_BITS)
    )
