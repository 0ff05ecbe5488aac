"""Card usage reports by card type.

The four reports by card type and bank attribute every entry of an account to every card on it,
regardless of operation. `attribute_withdrawals_to_cards` counts only actual card withdrawals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import total
from countinghouse.functions.arithmetic import divide_and_round
from countinghouse.functions.entries import is_card_withdrawal, txn_year
from countinghouse.operators.activity import ActivitySummary, count_entries_per_bank
from countinghouse.operators.joins import (
    count_copies,
    lookup_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.sources.scratch import materialize


def build_card_holdings(links: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each card with its `card_type`, `account_id` and `client_id`.

    `matches` is the card's row count in a join of the two tables, including duplicates.
    """
    card_counts = count_copies(
        cards, "card_id", "disp_id", "type", "issued", name="card_rows"
    )
    link_counts = count_copies(
        links, "disp_id", "account_id", "client_id", name="link_rows"
    )
    return lookup_join(card_counts, link_counts, ["disp_id"]).select(
        "card_id",
        F.col("type").alias("card_type"),
        "issued",
        "account_id",
        "client_id",
        (F.col("card_rows") * F.col("link_rows")).alias("matches"),
    )


def build_client_card_holdings(
    links: DataFrame, cards: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return card holdings of known clients, with `matches` also counting duplicate client rows."""
    holdings = build_card_holdings(links, cards)
    return (
        lookup_join(holdings, count_copies(clients, "client_id"), ["client_id"])
        .withColumn("matches", F.col("matches") * F.col("copies"))
        .drop("copies")
    )


def count_distinct_cardholders(ledger: DataFrame, holdings: DataFrame) -> DataFrame:
    """Count distinct cardholders per card type and bank."""
    account_banks = ledger.select("account_id", "bank").distinct()
    return _sort_by_type_and_count(
        lookup_join(holdings, account_banks, ["account_id"])
        .groupBy("card_type", "bank")
        .agg(F.count_distinct("client_id").alias("card_user"))
    )


def count_client_txn_pairs(ledger: DataFrame, holdings: DataFrame) -> DataFrame:
    """Count (card, entry) pairs per card type and bank.

    Entries are deduplicated on account, bank, balance and amount.
    """
    distinct_entries = ledger.select(
        "account_id", "bank", "balance", "amount"
    ).distinct()
    return _sort_by_type_and_count(
        count_copies(distinct_entries, "account_id", "bank", name="records")
        .join(
            count_copies(holdings, "account_id", "card_type", name="cards"),
            "account_id",
        )
        .groupBy("card_type", "bank")
        .agg(F.sum(F.col("records") * F.col("cards")).alias("card_user"))
    )


def count_card_txns(ledger: DataFrame, holdings: DataFrame) -> DataFrame:
    """Count entries with a transaction ID per card type and bank, weighted by card `matches`."""
    return (
        holdings.groupBy("account_id", "card_type")
        .agg(F.sum("matches").alias("matches"))
        .join(count_entries_per_bank(ledger), "account_id")
        .groupBy("card_type", "bank")
        .agg(
            F.sum(F.col("numbered_entries") * F.col("matches")).alias(
                "transaction_count"
            )
        )
        .orderBy(F.desc("transaction_count"))
    )


def compute_txns_per_client(
    activity: ActivitySummary, holdings: DataFrame
) -> DataFrame:
    """Count distinct clients and transaction IDs by card type and bank, with a per-client average.

    The average's numerator is the number of joined (entry, card) rows, not the distinct ID count.
    """
    grain = ("card_type", "bank")
    holdings = materialize(holdings, "holdings")
    card_types = holdings.groupBy("account_id", "card_type").agg(
        F.sum("matches").alias("matches")
    )
    per_account = card_types.join(activity.per_account, "account_id").select(
        *grain,
        F.col("unique_ids").alias("ids"),
        (F.col("matches") * F.col("entries")).alias("matches"),
    )
    repeated_ids = lookup_join(activity.repeated_ids, card_types, ["account_id"])
    cardholders = lookup_join(holdings, activity.per_account, ["account_id"])
    deduplicated_ids = repeated_ids.select(*grain, "trans_id").distinct()
    clients = cardholders.select(*grain, "client_id").distinct()
    avg_per_client = divide_and_round(F.sum("matches"), F.count("client_id"), places=2)
    return (
        union_by_name([per_account, deduplicated_ids, clients])
        .groupBy(*grain)
        .agg(
            F.count("client_id").alias("unique_clients"),
            (F.sum("ids") + F.count("trans_id")).alias("transaction_count"),
            avg_per_client.cast("double").alias("avg_transactions_per_client"),
        )
    )


def attribute_withdrawals_to_cards(ledger: DataFrame, holdings: DataFrame) -> DataFrame:
    """Aggregate card withdrawals by year and card type, attributing each to a single card.

    Uses the account's most recently issued card as of the withdrawal date, breaking ties by the
    highest card ID. Card issues and withdrawals are aggregated by day and unioned, so each window
    partition is bounded by the number of days, regardless of card or entry volume.
    """
    issued_cards = (
        filter_not_null(holdings, "account_id", "issued")
        .groupBy("account_id", F.col("issued").alias("date"))
        .agg(F.max(F.struct("card_id", "card_type")).alias("card"))
    )
    withdrawals = (
        ledger.filter(is_card_withdrawal())
        .groupBy("account_id", "date")
        .agg(F.count("*").alias("withdrawals"), F.sum("amount").alias("amount"))
    )
    as_of_window = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("date"))
    latest_card = F.max(F.when(F.col("card").isNotNull(), F.struct("date", "card.*")))
    return (
        union_by_name([issued_cards, withdrawals])
        .withColumn("card", latest_card.over(as_of_window))
        .filter(F.col("withdrawals").isNotNull())
        .groupBy(
            txn_year(), F.col("card").isNotNull().alias("has_card"), "card.card_type"
        )
        .agg(
            F.sum("withdrawals").alias("withdrawal_count"),
            total("amount").alias("amount_total"),
            F.count_distinct("card.card_id").alias("cards_used"),
        )
    )


def _sort_by_type_and_count(report: DataFrame) -> DataFrame:
    return report.orderBy(F.asc_nulls_last("card_type"), F.desc("card_user"))
