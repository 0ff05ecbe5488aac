"""Merge change extracts into the card and loan tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import total
from countinghouse.operators.joins import skew_aware_salted_join, union_by_name


def get_latest_changes(
    changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest change per key, ordered by `file_path`, then `line_no`."""
    latest_change = F.max_by(F.struct(*columns), F.struct("file_path", "line_no"))
    return changes.groupBy(key).agg(latest_change.alias("last")).select("last.*")


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace `target` rows with the `changes` that match on `key`, and insert the rest."""
    unchanged = skew_aware_salted_join(target, changes.select(key), [key], "left_anti")
    return union_by_name([unchanged, changes])


def label_merge_outcomes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Label each row of `after` with an `outcome` of 'inserted', 'updated' or 'unchanged'."""
    row_struct = F.struct(*after.columns)
    previous_rows = before.select(key, row_struct.alias("earlier")).distinct()
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_rows, key, "left").select(
        *after.columns, outcome.alias("outcome")
    )


def merge_loan_statuses(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the status on every row of a matched loan, and insert new loans with all columns.

    Adds `old_status` and an `outcome` of 'matched', 'inserted' or 'untouched' to each row.
    """
    new_statuses = changes.select("loan_id", F.col("status").alias("new_status"))
    existing_loans = skew_aware_salted_join(
        loans, new_statuses, ["loan_id"], "left"
    ).withColumns(
        {
            "outcome": F.when(F.col("new_status").isNull(), "untouched").otherwise(
                "matched"
            ),
            "old_status": F.col("status"),
            "status": F.coalesce("new_status", "status"),
        }
    )
    new_loans = changes.join(loans.select("loan_id").distinct(), "loan_id", "left_anti")
    return union_by_name(
        [
            existing_loans.drop("new_status"),
            new_loans.withColumn("outcome", F.lit("inserted")),
        ]
    )


def summarize_status_transitions(merged_loans: DataFrame) -> DataFrame:
    """Count and sum the loans from `merge_loan_statuses` by outcome, old status and new status."""
    return merged_loans.groupBy(
        "outcome", "old_status", F.col("status").alias("new_status")
    ).agg(F.count("*").alias("loan_count"), total("amount").alias("amount_total"))
