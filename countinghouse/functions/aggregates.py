"""Aggregate functions with consistent null handling and tie-breaking across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(column))


def top_label_by_weight(label_col: str, weight_col: str) -> Column:
    """Return the non-null label with the highest weight, breaking ties by ascending label."""
    sort_key = F.struct(
        (-F.col(weight_col)).alias("rank"), F.col(label_col).alias("label")
    )
    return F.min(F.when(F.col(label_col).isNotNull(), sort_key))["label"]
