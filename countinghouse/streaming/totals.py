"""Running totals over the ledger stream.

Late entries always count, so there are no watermarks and state is never evicted. Each batch is
partially aggregated before the state update, so a hot account or bank key is one row per task.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countinghouse.operators.accounts import ledger_aggregates, aggregate_usage_by_type
from countinghouse.operators.balances import get_latest_balances
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.operators.costs import monthly_cost
from countinghouse.operators.joins import union_by_name, filter_not_null
from countinghouse.sources import parts
from countinghouse.sources.scratch import discard, materialize
from countinghouse.sources.warehouse import Table, Warehouse
from countinghouse.streaming import runner


def monthly_cost_table(warehouse: Warehouse) -> Table:
    return warehouse.table("monthly_cost")


def latest_balance_table(warehouse: Warehouse) -> Table:
    return warehouse.table("latest_balance")


def account_usage_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live_account_usage")


def start_monthly_cost(
    warehouse: Warehouse, ledger: DataFrame, follow: bool = False
) -> StreamingQuery:
    """Clean and price incoming entries, and overwrite all monthly totals after each batch."""
    table = monthly_cost_table(warehouse)
    return runner.start(
        monthly_cost(clean_ledger(ledger)),
        lambda totals_df, label: table.replace(totals_df),
        table.progress_folder("ledger"),
        follow,
        output_mode="complete",
    )


def start_latest_balance(
    warehouse: Warehouse, ledger: DataFrame, follow: bool = False
) -> StreamingQuery:
    """Upsert the latest balance of the accounts in each batch."""
    balances_df = get_latest_balances(clean_ledger(ledger))
    table = latest_balance_table(warehouse).create_if_absent(balances_df.schema)
    return runner.start_aggregate(
        balances_df, partial(_upsert_accounts, table), table, follow
    )


def start_account_usage(
    warehouse: Warehouse, ledger: DataFrame, accounts: DataFrame, follow: bool = False
) -> StreamingQuery:
    """Maintain the `accounts.compute_account_usage` result as inputs arrive in any order.

    A stream-stream join would keep every entry in state. The streams are instead unioned and
    aggregated to one state row per account, which is emitted once both sides have arrived. Subtotals
    are stored per account partition, so a batch re-aggregates only the partitions that it affects.
    """
    usage_table = account_usage_table(warehouse)
    combined_df = union_by_name(
        [
            ledger.select(
                "account_id", "balance", "amount", F.lit(True).alias("is_entry")
            ),
            accounts.select(
                "account_id", "account_type", F.lit(False).alias("is_entry")
            ),
        ]
    )
    account_totals_df = (
        filter_not_null(combined_df, "account_id")
        .groupBy("account_id")
        .agg(
            F.count_if("is_entry").alias("entries"),
            *ledger_aggregates(),
            F.count_if(~F.col("is_entry")).alias("copies"),
            F.max("account_type").alias("account_type"),
        )
        .filter((F.col("entries") > 0) & (F.col("copies") > 0))
    )
    account_totals_table = warehouse.table("live_account_totals").create_if_absent(
        account_totals_df.schema
    )
    subtotals_table = warehouse.table("live_part_totals")

    def write_batch(changed: DataFrame, label: str) -> None:
        affected_partitions = _upsert_accounts(account_totals_table, changed, label)
        subtotals_df = (
            account_totals_table.read(changed.schema, affected_partitions)
            .groupBy(parts.account_partition().alias("part"), "account_type", "copies")
            .agg(
                *(F.sum(name).alias(name) for name in ("entries", "balance", "amount"))
            )
        )
        if subtotals_table.exists():
            unchanged_df = subtotals_table.read(subtotals_df.schema).filter(
                ~F.col("part").isin(affected_partitions)
            )
            subtotals_df = subtotals_df.union(unchanged_df)
        usage_table.replace(
            aggregate_usage_by_type(subtotals_table.replace(subtotals_df))
        )

    return runner.start_aggregate(
        account_totals_df, write_batch, account_totals_table, follow
    )


def _upsert_accounts(table: Table, changed: DataFrame, label: str) -> list[int]:
    """Upsert `changed` by `account_id` and return the affected partitions."""
    changed = materialize(changed, "changed-accounts")
    affected_partitions = parts.get_affected_partitions(
        changed, parts.account_partition()
    )
    unchanged_df = table.read(changed.schema, affected_partitions).join(
        changed, "account_id", "left_anti"
    )
    table.replace_parts(
        changed.unionByName(unchanged_df), label, parts.account_partition()
    )
    discard(changed)
    return affected_partitions
