"""Scale shuffle partition counts with row counts to keep per-task memory bounded.

Adaptive query execution (AQE) sizes partitions by compressed bytes. One such partition can hold
millions of narrow rows, which need many times that memory when sorted or held in a hash table.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators.joins import (
    INITIAL_PARTITIONS_SETTING,
    find_hot_key_hashes,
)
from countinghouse.session import default_settings

ROWS_PER_TASK = 400_000
# Approximate compressed size of `ROWS_PER_TASK` narrow rows.
BYTES_PER_TASK = "8m"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for about `ROWS_PER_TASK` narrow rows each, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def scoped_shuffle_sizing(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes all shuffles for `row_count` narrow rows.

    Applies to jobs run inside the context, not to DataFrames evaluated after it exits. AQE still
    splits skewed partitions and coalesces those of smaller shuffles, but with a small target size.
    AQE settings already set on the session take precedence.
    """
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK}
    tasks = estimate_task_count(spark, row_count)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings[INITIAL_PARTITIONS_SETTING] = str(tasks)
    return default_settings(spark, settings)


def repartition_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    tasks: int,
) -> DataFrame:
    """Repartition by `keys`, then apply an aggregation that barely reduces the row count.

    Map-side aggregation would hold a whole input split in memory for little gain, so only hot keys
    are pre-aggregated. `aggregate_fn` must group by at least `keys` and accept its own output.
    """
    key_hash = F.xxhash64(*keys)
    if hot_key_hashes := find_hot_key_hashes(df, key_hash):
        is_hot_key = key_hash.isin(hot_key_hashes)
        df = df.filter(~is_hot_key).unionByName(aggregate_fn(df.filter(is_hot_key)))
    return aggregate_fn(df.repartition(tasks, *keys))
