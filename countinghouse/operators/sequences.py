"""Compare each row with its predecessor when a skewed key may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.operators.joins import get_shuffle_partitions
from countinghouse.sources.scratch import (
    discard,
    materialize_and_count,
    materialize_and_measure,
)

CUT_SAMPLE = 0.01
# Sampled bounds produce uneven ranges. Assigning several to each task balances the load.
RANGES_PER_TASK = 8


def filter_by_predecessor(
    df: DataFrame, key: str, order: Sequence[str], predicate: Column
) -> DataFrame:
    """Filter rows by a `predicate` that can reference the previous row with the same key.

    Rows are sorted by the `order` columns, nulls last. The previous row's `order` columns are
    exposed to `predicate` and returned as the `previous` struct, which is null for a key's first row.

    A window partitioned only by key would put all of a key's rows in one task. Instead, rows are
    bucketed into ranges, shuffled once, and compared within each range. Only a key's first and last
    row in each range are then compared across range boundaries.
    """
    sort_exprs = [F.asc_nulls_last(column) for column in order]
    predecessor = F.lag(F.struct(*order))
    bucketed_df = _with_range_ids(df, [key, *order])
    range_window = Window.partitionBy(key, "_range").orderBy(*sort_exprs)
    is_first = F.col("previous").isNull()
    is_boundary = is_first | F.col("_is_last")
    candidates = bucketed_df.withColumns(
        {
            "previous": predecessor.over(range_window),
            "_is_last": F.lead("_range").over(range_window).isNull(),
        }
    ).filter(is_boundary | predicate)
    # Matching interior rows pass through in their own window partitions, apart from boundary rows.
    boundary_window = Window.partitionBy(
        key, F.when(~is_boundary, F.col("_range"))
    ).orderBy("_range", ~is_first)
    return (
        candidates.withColumn(
            "previous", F.coalesce("previous", predecessor.over(boundary_window))
        )
        .filter(predicate)
        .select(*df.columns, "previous")
    )


def _with_range_ids(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a `_range` ID increasing with `order` (nulls last) by binary search of sampled bounds."""
    sort_fields = [
        field for column in order for field in (F.isnull(column), F.col(column))
    ]
    # Use the input partition ID as a tiebreaker so long runs of equal rows can span several ranges.
    sort_fields.append(F.spark_partition_id())
    sort_key = F.struct(
        *(field.alias(f"_{index}") for index, field in enumerate(sort_fields))
    )
    bucketed_df = df.withColumns({"_place": sort_key, "_range": F.lit(0)})
    bounds, num_bounds = _sample_range_bounds(
        bucketed_df.select("_place"), RANGES_PER_TASK * get_shuffle_partitions(df)
    )
    for power in reversed(range(num_bounds.bit_length())):
        candidate_range = F.col("_range") + 2**power
        at_or_above_bound = F.get(bounds.scalar(), candidate_range - 1) <= F.col(
            "_place"
        )
        bucketed_df = bucketed_df.withColumn(
            "_range",
            F.when(at_or_above_bound, candidate_range).otherwise(F.col("_range")),
        )
    return bucketed_df.drop("_place")


def _sample_range_bounds(
    sort_keys: DataFrame, target_count: int
) -> tuple[DataFrame, int]:
    """Sample about `target_count` range bounds and return them as one sorted array, with its size.

    The bounds affect only how work is distributed, not the result.
    """
    sample, sample_size = materialize_and_count(
        sort_keys.sample(CUT_SAMPLE, seed=0), "range-sample"
    )
    subsample = sample.sample(target_count / max(sample_size, target_count), seed=1)
    bounds = subsample.agg(F.sort_array(F.collect_list("_place")).alias("cuts"))
    bounds_and_count = materialize_and_measure(
        bounds, "range-cuts", F.sum(F.size("cuts"))
    )
    discard(sample)
    return bounds_and_count
