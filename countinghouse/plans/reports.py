"""The reporting job, which builds six reports from three stored KPI tables."""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.concurrency import map_concurrently
from countinghouse.operators import accounts, performance
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.operators.joins import union_by_name
from countinghouse.operators.ranking import add_row_index
from countinghouse.operators.sizing import scoped_shuffle_sizing
from countinghouse.plans.kpis import compute_banking_kpi
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


class ReportSpec(NamedTuple):
    """A report definition. Rows sort by `falling` (desc), `rising` (asc), then metric `figure`."""

    table: str
    figure: str
    rising: tuple[str, ...]
    draw: Callable[[DataFrame], DataFrame] = lambda df: df
    falling: tuple[str, ...] = ()


_MONTH_COLUMNS = ("txn_year", "txn_month")
REPORTS = {
    "bank_performance": ReportSpec(
        "banking_kpi",
        "total_balance",
        (*_MONTH_COLUMNS, "bank"),
        performance.bank_performance,
    ),
    "mom_txn_growth": ReportSpec(
        "banking_kpi",
        "mom_growth_pct",
        ("bank", *_MONTH_COLUMNS),
        performance.mom_txn_growth,
    ),
    "yoy_txn_growth": ReportSpec(
        "banking_kpi",
        "yoy_growth_pct",
        ("bank", "txn_year"),
        performance.yoy_txn_growth,
    ),
    "yoy_balance_growth": ReportSpec(
        "banking_kpi",
        "yoy_avg_balance_growth_pct",
        ("bank", "txn_year"),
        performance.yoy_balance_growth,
    ),
    "month_end_balance": ReportSpec(
        "month_end_balance", "balance", ("account_id", *_MONTH_COLUMNS)
    ),
    "salary_bonus": ReportSpec(
        "salary_bonus",
        "bonus_salaried_account",
        ("account_id", "year_x"),
        falling=("avg_balance",),
    ),
}

_KPI_BUILDERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "banking_kpi": compute_banking_kpi,
    "month_end_balance": lambda ledger, _: performance.month_end_balance(ledger),
    "salary_bonus": lambda ledger, account_rows: accounts.compute_salary_bonus(
        accounts.compute_yearly_totals(ledger), account_rows
    ),
}


def get_or_build_kpi(warehouse: Warehouse, bank: Bank, name: str) -> DataFrame:
    """Return a stored KPI table, building it from `bank` first if it does not exist."""
    return _get_or_build_kpis(warehouse, bank, [name])[name]


def build_reports(warehouse: Warehouse, bank: Bank) -> dict[str, DataFrame]:
    """Return each sorted report with all its columns and a 1-based `position`. Nulls sort highest."""
    kpi_tables = _get_or_build_kpis(warehouse, bank, _KPI_BUILDERS)

    def build_report(spec: ReportSpec) -> DataFrame:
        descending_keys = map(F.desc_nulls_first, spec.falling)
        sort_keys = [
            *descending_keys,
            *map(F.asc_nulls_last, (*spec.rising, spec.figure)),
        ]
        indexed = add_row_index(spec.draw(kpi_tables[spec.table]), sort_keys)
        return indexed.withColumn("position", F.col("position") + 1).orderBy("position")

    with scoped_shuffle_sizing(
        bank.spark, max(df.count() for df in kpi_tables.values())
    ):
        return dict(
            zip(
                REPORTS,
                map_concurrently(bank.spark, build_report, REPORTS.values()),
                strict=True,
            )
        )


def combine_key_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame with each row's position and key metric."""
    return union_by_name(
        df.withColumnRenamed("year_x", "txn_year").withColumns(
            {
                "report": F.lit(name),
                "figure": F.col(REPORTS[name].figure).cast("double"),
            }
        )
        for name, df in reports.items()
    ).select(
        "report", "position", "bank", "account_id", "txn_year", "txn_month", "figure"
    )


def _get_or_build_kpis(
    warehouse: Warehouse, bank: Bank, names: Collection[str]
) -> dict[str, DataFrame]:
    def build_kpi(name: str) -> DataFrame:
        return warehouse.store(
            name, _KPI_BUILDERS[name](clean_ledger(bank.ledger), bank.accounts)
        )

    missing = [name for name in names if not warehouse.table(name).exists()]
    kpi_tables = {
        name: warehouse.table(name).read() for name in names if name not in missing
    }
    if missing:
        with scoped_shuffle_sizing(bank.spark, bank.ledger.count()):
            kpi_tables.update(
                zip(
                    missing,
                    map_concurrently(bank.spark, build_kpi, missing),
                    strict=True,
                )
            )
    return kpi_tables
