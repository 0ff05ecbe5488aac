"""Prune a large history table before comparing it with a much smaller delivery."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.joins import fits_broadcast

# Epoch day that represents a null date. It sorts before any real date.
_NULL_DATE_SENTINEL = -(10**9)


def prune_history(
    history: DataFrame,
    delivery: DataFrame,
    columns: Sequence[str],
    within_days: int = 0,
) -> DataFrame:
    """Prefilter `history`, without shuffling it, before joining it with a delivery.

    Returns a superset of the rows that match a delivered row on `columns`, where the two dates are
    at most `within_days` apart or both null.

    A delivery has a few high-volume days and a long tail of late-arriving rows. All history near
    the high-volume days is kept. The rest is matched against the hashes of the tail, which covers
    as many of the lowest-volume days as fit in a broadcast. Only daily counts are collected.
    """
    epoch_day = F.coalesce(F.unix_date("date"), F.lit(_NULL_DATE_SENTINEL))
    daily_counts = dict(delivery.groupBy(epoch_day).count().collect())
    days_by_volume = sorted(daily_counts, key=daily_counts.get)
    cumulative_counts = accumulate(daily_counts[day] for day in days_by_volume)
    high_volume_days = days_by_volume[sum(map(fits_broadcast, cumulative_counts)) :]
    offsets = range(-within_days, within_days + 1)
    retained_days = sorted(
        {day + offset for day in high_volume_days for offset in offsets}
    )
    tail_hashes = delivery.filter(~epoch_day.isin(high_volume_days)).select(
        F.xxhash64(*columns).alias("_hash")
    )
    return (
        history.filter(
            _date_range_predicate(
                daily_counts.keys() - {_NULL_DATE_SENTINEL}, within_days
            )
            | F.col("date").isNull()
        )
        .join(
            F.broadcast(tail_hashes.distinct()),
            F.xxhash64(*columns) == F.col("_hash"),
            "left",
        )
        .filter(F.col("_hash").isNotNull() | epoch_day.isin(retained_days))
        .drop("_hash")
    )


def _date_range_predicate(epoch_days: set[int], margin_days: int) -> Column:
    """Build a simple range filter on `date` that supports predicate pushdown."""
    if not epoch_days:
        return F.lit(False)
    start = min(epoch_days) - margin_days
    end = max(epoch_days) + margin_days
    return F.col("date").between(
        *(F.date_from_unix_date(F.lit(bound)) for bound in (start, end))
    )
