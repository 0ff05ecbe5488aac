"""Monthly and yearly bank performance queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators import performance, sketches, trends
from countinghouse.operators.cleaning import age_reference_year, clean_ledger, set_ages
from countinghouse.plans import kpis, reports, star_schema
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def build_kpi_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and write all eight KPI tables, and return their control totals."""
    bank = Bank(spark, data_dir)
    kpi_tables = kpis.build_kpi_tables(
        Warehouse(spark, warehouse_dir),
        bank,
        clients=set_ages(bank.clients, age_reference_year(bank.ledger)),
        ledger=clean_ledger(bank.ledger),
    )
    return kpis.compute_control_totals(kpi_tables)


def month_end_balance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the balances of credit entries on each account's last active day of each month."""
    balances = performance.month_end_balance(clean_ledger(Bank(spark, data_dir).ledger))
    return Warehouse(spark, warehouse_dir).store("month_end_balance", balances)


def banking_kpi(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write account, transaction and balance metrics per month, bank and account type."""
    bank = Bank(spark, data_dir)
    kpi = kpis.compute_banking_kpi(clean_ledger(bank.ledger), bank.accounts)
    stored_df = Warehouse(spark, warehouse_dir).store("banking_kpi", kpi)
    return stored_df.orderBy(*map(F.asc_nulls_last, performance.KPI_GRAIN))


def kpi_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row count of the banking KPI table."""
    bank = Bank(spark, data_dir)
    ledger = clean_ledger(bank.ledger)
    return performance.count_expected_kpi_rows(
        ledger, performance.month_end_balance(ledger), bank.accounts
    )


def approx_banking_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the banking KPI's distinct account and transaction counts."""
    bank = Bank(spark, data_dir)
    return sketches.estimate_banking_kpi_counts(
        clean_ledger(bank.ledger), bank.accounts
    )


def bank_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report accounts, balances and transactions per account for each bank and month."""
    return performance.bank_performance(
        _get_or_build_banking_kpi(spark, data_dir, warehouse_dir)
    )


def mom_txn_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute transaction growth relative to each bank's previous KPI row."""
    return performance.mom_txn_growth(
        _get_or_build_banking_kpi(spark, data_dir, warehouse_dir)
    )


def yoy_txn_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute yearly transaction totals per bank and their year-over-year growth."""
    return performance.yoy_txn_growth(
        _get_or_build_banking_kpi(spark, data_dir, warehouse_dir)
    )


def yoy_balance_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the yearly mean total balance per bank and its year-over-year growth."""
    return performance.yoy_balance_growth(
        _get_or_build_banking_kpi(spark, data_dir, warehouse_dir)
    )


def monthly_activity_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by month, bank and account type, counting each entry once."""
    bank = Bank(spark, data_dir)
    return trends.compute_monthly_activity_kpi(clean_ledger(bank.ledger), bank.accounts)


def calendar_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per bank and calendar month."""
    return trends.compute_calendar_month_growth(
        clean_ledger(Bank(spark, data_dir).ledger)
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a sketch per bank and month, and use them to estimate active accounts per period."""
    monthly_sketches = sketches.build_active_account_sketches(
        clean_ledger(Bank(spark, data_dir).ledger)
    )
    stored_df = Warehouse(spark, warehouse_dir).store(
        "active_account_sketches", monthly_sketches
    )
    return sketches.estimate_active_accounts(stored_df)


def kpi_report_pack(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build six reports from the stored KPI tables and return their rows in presentation order."""
    kpi_reports = reports.build_reports(
        Warehouse(spark, warehouse_dir), Bank(spark, data_dir)
    )
    return reports.combine_key_metrics(kpi_reports)


def reporting_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write dashboard fact and dimension tables, and return ledger totals by owner attributes."""
    model = star_schema.build_star_schema(
        Warehouse(spark, warehouse_dir), Bank(spark, data_dir)
    )
    return star_schema.compute_totals_by_owner(model)


def _get_or_build_banking_kpi(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    return reports.get_or_build_kpi(
        Warehouse(spark, warehouse_dir), Bank(spark, data_dir), "banking_kpi"
    )
