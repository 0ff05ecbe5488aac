"""Merge raw extracts into the stored card and loan tables.

A merge writes the new table in full before replacing the old one. Merges are idempotent, and rows
that were loaded more than once are deduplicated. Rows from a landed file keep their source file
path until they are replaced.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators import merges
from countinghouse.plans.preparation import PARSERS, extract_rejects_table
from countinghouse.schemas import CARDS, LOANS, BaseTable
from countinghouse.sources.delimited import get_accepted_lines, get_rejected_lines
from countinghouse.sources.scratch import materialize
from countinghouse.sources.warehouse import Table, Warehouse
from countinghouse.streaming.feeds import schema_with_source_file

_MERGED = "merged"


def upsert_cards(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert cards from an extract and return the stored cards labeled with their merge outcome."""
    target = warehouse.table(CARDS.name)
    existing = _deduplicate_loaded_rows(target, CARDS)
    changes = _prepare_changes(warehouse, lines, CARDS, required=["card_id"])
    merged = target.replace(merges.upsert(existing, changes, CARDS.key), label=_MERGED)
    return merges.label_merge_outcomes(
        existing, merged.select(CARDS.columns), CARDS.key
    )


def merge_loans(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new loans, update existing loans' statuses and return a status transition summary."""
    target = warehouse.table(LOANS.name)
    existing = _deduplicate_loaded_rows(target, LOANS)
    changes = _prepare_changes(warehouse, lines, LOANS, required=["loan_id", "status"])
    merged = merges.merge_loan_statuses(existing, changes)
    target.replace(merged.select(existing.columns), label=_MERGED)
    return merges.summarize_status_transitions(merged)


def _deduplicate_loaded_rows(target: Table, table: BaseTable) -> DataFrame:
    """Deduplicate stored rows unless the last write was a merge, whose duplicates are preserved."""
    df = target.read(schema_with_source_file(table))
    if target.last_label() == _MERGED:
        return df
    return df.groupBy(table.columns).agg(F.min("file_path").alias("file_path"))


def _prepare_changes(
    warehouse: Warehouse, lines: DataFrame, table: BaseTable, required: Sequence[str]
) -> DataFrame:
    """Return the latest change per key. Quarantine lines that are invalid or lack required values."""
    null_reasons = [F.when(F.col(name).isNull(), f"no {name}") for name in required]
    parsed = PARSERS[table](lines).withColumn(
        "reason", F.coalesce("reason", *null_reasons)
    )
    parsed = materialize(parsed, "extract")
    extract_rejects_table(warehouse, table).replace(get_rejected_lines(parsed))
    return merges.get_latest_changes(
        get_accepted_lines(parsed), table.key, table.columns
    )
