"""Partitioning for warehouse tables, so that incremental loads access only affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.dates import month_index

ACCOUNTS_PER_RANGE = 2**16
MAX_ACCOUNT_PARTITIONS = 4096


def month_partition(date_col: Column | str = "date") -> Column:
    """Return a partition key per calendar month, with partition 0 for null dates."""
    return F.zeroifnull(month_index(date_col))


def account_partition() -> Column:
    """Assign account ID ranges round-robin to a bounded number of partitions."""
    return F.pmod(
        F.floor(F.col("account_id") / ACCOUNTS_PER_RANGE), F.lit(MAX_ACCOUNT_PARTITIONS)
    )


def get_affected_partitions(df: DataFrame, *partition_exprs: Column) -> list[int]:
    """Collect distinct partition keys, bounded by the month count or `MAX_ACCOUNT_PARTITIONS`."""
    return [
        key
        for (key,) in df.select(F.explode(F.array(*partition_exprs)))
        .distinct()
        .collect()
    ]
