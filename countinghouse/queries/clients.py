"""Queries for clients and their districts of residence."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators import demographics, networks, scorecards
from countinghouse.operators.cleaning import age_reference_year, clean_ledger, set_ages
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male and female clients."""
    return demographics.compute_gender_distribution(Bank(spark, data_dir).clients)


def demographic_kpi(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the salary level, average client age and client counts by sex for each district."""
    bank = Bank(spark, data_dir)
    clients = set_ages(bank.clients, age_reference_year(bank.ledger))
    kpi = demographics.compute_demographic_kpi(clients, bank.districts)
    return (
        Warehouse(spark, warehouse_dir)
        .store("demographic_kpi", kpi)
        .orderBy("district_id")
    )


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clients, accounts, ledger volume and loans per district, ranked within its region."""
    bank = Bank(spark, data_dir)
    return scorecards.build_district_scorecard(
        bank.districts, bank.clients, bank.accounts, bank.ledger, bank.loans
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, cards, loans, activity and current balance per client."""
    bank = Bank(spark, data_dir)
    return scorecards.build_client_profile(
        bank.clients, bank.links, bank.cards, bank.loans, clean_ledger(bank.ledger)
    )


def client_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into households, the connected components formed by shared accounts."""
    bank = Bank(spark, data_dir)
    return networks.assign_households(bank.clients, bank.links)
