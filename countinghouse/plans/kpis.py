"""The analysis job, which rebuilds the eight KPI tables from the cleaned data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.concurrency import map_concurrently, run_concurrently
from countinghouse.operators import (
    accounts,
    cards,
    costs,
    demographics,
    loans,
    performance,
)
from countinghouse.operators.activity import summarize_activity
from countinghouse.operators.joins import union_by_name
from countinghouse.operators.sizing import scoped_shuffle_sizing
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize
from countinghouse.sources.warehouse import Warehouse

# Maps each KPI table to the column that is summed for its control total.
CONTROL_COLUMNS = {
    "demographic_kpi": "average_age",
    "month_end_balance": "balance",
    "banking_kpi": "tot_balance",
    "account_usage": "trxn_volume_vy_acc",
    "salary_bonus": "bonus_salaried_account",
    "card_txns_per_client": "transaction_count",
    "processing_cost": "processing_cost",
    "loan_portfolio": "loan_aggregate",
}


def build_kpi_tables(
    warehouse: Warehouse, bank: Bank, clients: DataFrame, ledger: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite every KPI table and return the stored tables by name.

    `clients` and `ledger` are the cleaned tables; other inputs come from `bank`. Ledger aggregates
    are computed once and reused across tables. A table whose build fails is left unchanged.
    """
    with scoped_shuffle_sizing(bank.spark, ledger.count()):
        return _store_kpi_tables(warehouse, bank, clients, ledger)


def compute_banking_kpi(ledger: DataFrame, account_rows: DataFrame) -> DataFrame:
    """Compute only the banking KPI from the cleaned ledger, sizing shuffles by its row count."""
    with scoped_shuffle_sizing(ledger.sparkSession, ledger.count()):
        activity, account_months = run_concurrently(
            ledger.sparkSession,
            lambda: summarize_activity(ledger),
            lambda: materialize(
                performance.account_months(ledger, account_rows), "account-months"
            ),
        )
        return materialize(
            performance.banking_kpi(activity, account_months), "banking-kpi"
        )


def compute_control_totals(kpi_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each stored KPI table."""
    return union_by_name(
        kpi_tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(F.col(column).cast("decimal(38,4)")).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def _store_kpi_tables(
    warehouse: Warehouse, bank: Bank, clients: DataFrame, ledger: DataFrame
) -> dict[str, DataFrame]:
    month_end_balances, activity, yearly_totals, account_months = run_concurrently(
        bank.spark,
        lambda: warehouse.store(
            "month_end_balance", performance.month_end_balance(ledger)
        ),
        lambda: summarize_activity(ledger),
        lambda: materialize(accounts.compute_yearly_totals(ledger), "yearly-totals"),
        lambda: materialize(
            performance.account_months(ledger, bank.accounts), "account-months"
        ),
    )
    holdings = cards.build_client_card_holdings(bank.links, bank.cards, clients)
    kpis = {
        "banking_kpi": performance.banking_kpi(activity, account_months),
        "card_txns_per_client": cards.compute_txns_per_client(activity, holdings),
        "demographic_kpi": demographics.compute_demographic_kpi(
            clients, bank.districts
        ),
        "account_usage": accounts.compute_account_usage(yearly_totals, bank.accounts),
        "salary_bonus": accounts.compute_salary_bonus(yearly_totals, bank.accounts),
        "processing_cost": costs.processing_cost(ledger),
        "loan_portfolio": loans.loan_portfolio(
            activity.per_account, bank.loans, bank.accounts
        ),
    }
    stored = map_concurrently(
        bank.spark, lambda name: warehouse.store(name, kpis[name]), kpis
    )
    return {
        "month_end_balance": month_end_balances,
        **dict(zip(kpis, stored, strict=True)),
    }
