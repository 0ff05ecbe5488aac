"""Incremental refresh of month-end balances.

The table holds the entries of every type from each account-month's last active day. That is enough
to merge a batch, however late it arrives, without rereading the ledger. The month-end balances come
from the credits among those entries. The table is partitioned by month.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from countinghouse.operators.cleaning import clean_ledger
from countinghouse.operators.performance import (
    get_credit_balances,
    filter_last_active_days,
)
from countinghouse.schemas import DATE, INTEGER, LEDGER, MONEY, TEXT, columns
from countinghouse.sources import parts
from countinghouse.sources.warehouse import Warehouse
from countinghouse.streaming.feeds import FILE_FEED, quarantine_table, start_file_stream

MONTH_END_ENTRIES = "month_end_entries"
_SCHEMA = columns(account_id=INTEGER, date=DATE, type=TEXT, balance=MONEY)


def seed_month_ends(warehouse: Warehouse, raw_ledger: DataFrame) -> None:
    """Initialise the table from entries that are not in any landed file, unless it exists."""
    table = warehouse.table(MONTH_END_ENTRIES)
    entries_df = _cleaned_entries(raw_ledger)
    if not table.exists():
        table.seed(
            filter_last_active_days(entries_df, entries_df), parts.month_partition()
        )


def start_month_end_refresh(
    warehouse: Warehouse, landing_root: str, follow: bool = False
) -> StreamingQuery:
    """Merge newly landed ledger files, reading and writing only the affected month partitions."""
    table = warehouse.table(MONTH_END_ENTRIES).create_if_absent(_SCHEMA)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        new_df = _cleaned_entries(batch_df)
        existing_df = table.read(
            _SCHEMA, parts.get_affected_partitions(new_df, parts.month_partition())
        )
        candidates_df = existing_df.unionByName(new_df)
        table.replace_parts(
            filter_last_active_days(candidates_df, candidates_df),
            label,
            parts.month_partition(),
        )

    quarantine = quarantine_table(warehouse, MONTH_END_ENTRIES)
    checkpoint_path = table.progress_folder(FILE_FEED)
    return start_file_stream(
        landing_root, LEDGER, merge_batch, quarantine, checkpoint_path, follow
    )


def read_month_end_balance(warehouse: Warehouse) -> DataFrame:
    """Return the month-end balances as of the last merged batch."""
    return get_credit_balances(warehouse.table(MONTH_END_ENTRIES).read(_SCHEMA))


def _cleaned_entries(raw_ledger: DataFrame) -> DataFrame:
    return clean_ledger(raw_ledger).select(_SCHEMA.fieldNames())
