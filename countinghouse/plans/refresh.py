"""End-to-end refresh pipeline, from landed files to KPI tables."""

from pyspark.sql import DataFrame

from countinghouse.plans.cleaning import run_cleaning
from countinghouse.plans.kpis import build_kpi_tables
from countinghouse.plans.loading import load_new_files
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def refresh_warehouse(warehouse: Warehouse, landing_root: str) -> dict[str, DataFrame]:
    """Load new files, clean the updated base tables, then rebuild the KPI tables.

    Loading skips already processed files and later steps fully rebuild their tables, so the job is
    safe to rerun after an interruption at any point. Returns the stored KPI tables.
    """
    load_new_files(warehouse, landing_root)
    return rebuild_derived_tables(warehouse)


def rebuild_derived_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Clean the warehouse's base tables, then rebuild and return the KPI tables."""
    bank = Bank(warehouse.spark, warehouse.root)
    cleaned = run_cleaning(bank, warehouse)
    return build_kpi_tables(warehouse, bank, cleaned.clients, cleaned.ledger)
