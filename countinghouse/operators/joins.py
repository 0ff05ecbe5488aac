"""Join helpers that handle data skew.

Most operators aggregate both sides before joining, which eliminates hot keys. When one side cannot
be pre-aggregated, use `lookup_join` for distinct rows and `skew_aware_salted_join` for raw rows
that may contain duplicates.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too small to cause a straggler task.
MIN_SAMPLED_ROWS = 20
SALTS_PER_TASK = 8
# About 30 MB of narrow rows, such as keys or counts.
BROADCAST_ROWS = 1_000_000
REPEATS_PER_TASK = 100_000
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, supports predicate pushdown."""
    return rows.filter(
        reduce(operator.and_, (F.col(column).isNotNull() for column in columns))
    )


def count_copies(rows: DataFrame, *columns: str, name: str = "copies") -> DataFrame:
    """Count the rows for each distinct combination of `columns`.

    Weighting by this count gives the same aggregates as joining the duplicate rows themselves.
    """
    return rows.groupBy(*columns).agg(F.count("*").alias(name))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Invert `count_copies`, spreading the expansion of heavily duplicated rows across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col("copies"), F.lit(REPEATS_PER_TASK))
    chunks = rows.withColumn("_first", F.explode(chunk_starts))
    chunk_end = F.least(F.col("copies"), F.col("_first") + (REPEATS_PER_TASK - 1))
    return (
        chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence("_first", chunk_end)))
        .drop("copies", "_first", "_copy")
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small. Otherwise its join shuffles."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def fits_broadcast(row_count: int) -> bool:
    return row_count <= BROADCAST_ROWS


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split skewed partitions. `lookup` should have few rows per key.

    Spark splits a skewed join only if both sides come directly from a shuffle. A plain join reuses
    the partitioning of an aggregation on the same key, which sends a hot key to a single task.
    Null-safe keys hash differently and force a new shuffle. Null keys still never match, because
    they are filtered out of the lookup.
    """
    return null_safe_join(
        _filter_joinable_rows(rows, keys, how),
        filter_not_null(lookup, *keys),
        keys,
        how,
    )


def skew_aware_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join`, salting hot keys to distribute their rows across tasks.

    AQE detects skew from compressed size, so it misses hot keys whose rows are duplicates. This
    join counts rows instead, in an extra job over the key columns, so `rows` should be cheap to
    compute. Only the lookup rows for hot keys are replicated, once per salt.
    """
    rows = _filter_joinable_rows(rows, keys, how)
    key_hash = F.xxhash64(*keys)
    hot_keys = _group_hot_keys_by_salt_count(rows, key_hash)
    if not hot_keys:
        return lookup_join(rows, lookup, keys, how)
    salt_count = F.lit(1)
    for count, hashes in hot_keys.items():
        salt_count = F.when(key_hash.isin(hashes), count).otherwise(salt_count)
    # Hashing the input partition ID distributes even exact duplicates. Unlike a random number, it
    # keeps salts deterministic across task retries.
    row_hash = F.hash(F.spark_partition_id(), *rows.columns)
    salted_rows = rows.withColumn("_salt", F.pmod(row_hash, salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def find_hot_key_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the `key_hash` values that exceed one task's share of the sampled rows."""
    return list(
        chain.from_iterable(_group_hot_keys_by_salt_count(rows, key_hash).values())
    )


def _filter_joinable_rows(rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    return filter_not_null(rows, *keys) if how in ("inner", "left_semi") else rows


def _group_hot_keys_by_salt_count(
    rows: DataFrame, key_hash: Column
) -> dict[int, list[int]]:
    """Return the hashes of keys that exceed one task's share of the rows, grouped by salt count.

    Sampling affects only the partitioning, never the join result. There are fewer hot keys than
    tasks. Salt counts are powers of two, which keeps the expression that assigns them short.
    """
    # The hash is never null, so the null group is the rollup's grand total and sorts first.
    key_counts = (
        rows.select(key_hash.alias("hash"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup("hash")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("rows"), F.asc_nulls_first("hash"))
        .take(get_shuffle_partitions(rows) + 1)
    )
    hot_keys = defaultdict(list)
    for key_count in key_counts[1:]:
        tasks_needed = (
            key_count.rows / key_counts[0].rows * get_shuffle_partitions(rows)
        )
        if tasks_needed > 1:
            hot_keys[SALTS_PER_TASK << math.ceil(math.log2(tasks_needed))].append(
                key_count.hash
            )
    return hot_keys
