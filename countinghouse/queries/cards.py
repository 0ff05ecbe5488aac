"""Queries for card usage by card type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators import cards
from countinghouse.operators.activity import summarize_activity
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def card_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients per card type and bank."""
    return cards.count_distinct_cardholders(
        *_load_ledger_and_client_cards(spark, data_dir)
    )


def card_client_txn_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct client-transaction pairs per card type and bank."""
    return cards.count_client_txn_pairs(*_load_ledger_and_client_cards(spark, data_dir))


def card_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per card type and bank."""
    bank = Bank(spark, data_dir)
    return cards.count_card_txns(
        clean_ledger(bank.ledger), cards.build_card_holdings(bank.links, bank.cards)
    )


def card_txns_per_client(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store client and transaction counts and transactions per client by card type and bank."""
    ledger, holdings = _load_ledger_and_client_cards(spark, data_dir)
    report = cards.compute_txns_per_client(summarize_activity(ledger), holdings)
    stored = Warehouse(spark, warehouse_dir).store("card_txns_per_client", report)
    return stored.orderBy(F.desc("transaction_count"))


def card_withdrawal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute card withdrawals to the account's latest card and aggregate by year and card type."""
    bank = Bank(spark, data_dir)
    holdings = cards.build_card_holdings(bank.links, bank.cards)
    return cards.attribute_withdrawals_to_cards(clean_ledger(bank.ledger), holdings)


def _load_ledger_and_client_cards(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bank = Bank(spark, data_dir)
    holdings = cards.build_client_card_holdings(bank.links, bank.cards, bank.clients)
    return clean_ledger(bank.ledger), holdings
