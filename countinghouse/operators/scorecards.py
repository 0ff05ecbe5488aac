"""Wide reporting tables for dashboards, with one row per district or client."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import total
from countinghouse.functions.arithmetic import safe_divide
from countinghouse.functions.entries import last_entry
from countinghouse.operators.cards import build_card_holdings
from countinghouse.operators.joins import lookup_join, filter_not_null
from countinghouse.operators.loans import sum_loans_per_account
from countinghouse.schemas import MONEY_TOTAL


def build_district_scorecard(
    districts: DataFrame,
    clients: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """Build client, account, transaction and loan metrics per district.

    Districts are ranked by transaction amount within their region.
    """
    account_metric_cols = ("txn_count", "txn_amount", "loan_amount", "bad_loan_amount")
    txn_totals = ledger.groupBy("account_id").agg(
        F.count("*").alias("txn_count"), F.sum("amount").alias("txn_amount")
    )
    district_code = F.col("district_id").alias("district_code")
    district_totals = (
        accounts.select("account_id", district_code)
        .distinct()
        .join(txn_totals, "account_id", "left")
        .join(sum_loans_per_account(loans), "account_id", "left")
        .groupBy("district_code")
        .agg(
            F.count("account_id").alias("account_count"),
            *(F.sum(name).alias(name) for name in account_metric_cols),
        )
    )
    client_counts = clients.groupBy(district_code).agg(
        F.count_distinct("client_id").alias("client_count")
    )
    metric_cols = ("client_count", "account_count", *account_metric_cols)
    clients_per_1000 = safe_divide(
        F.col("client_count") * 1000, F.col("no_of_inhabitants")
    )
    region_window = Window.partitionBy("region").orderBy(F.desc("txn_amount"))
    return (
        districts.join(client_counts, "district_code", "left")
        .join(district_totals, "district_code", "left")
        .withColumns({name: F.zeroifnull(name) for name in metric_cols})
        .select(
            "district_code",
            "district_name",
            "region",
            *metric_cols,
            clients_per_1000.alias("clients_per_1000"),
            F.rank().over(region_window).alias("region_rank"),
        )
    )


def build_client_profile(
    clients: DataFrame,
    links: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Summarize each client's accounts, cards, loans, activity and current balance.

    A shared account counts in full for each of its clients. A card counts only for its holder.
    """
    activity = ledger.groupBy("account_id").agg(
        F.count("*").alias("txn_count"),
        F.max("date").alias("last_txn_date"),
        last_entry()["balance"].alias("balance"),
    )
    account_metrics = activity.join(sum_loans_per_account(loans), "account_id", "full")
    client_accounts = (
        filter_not_null(links, "account_id")
        .select("client_id", "account_id")
        .distinct()
    )
    client_metrics = (
        lookup_join(client_accounts, account_metrics, ["account_id"], "left")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("account_count"),
            total("loan_amount").alias("loan_amount"),
            total("txn_count").alias("txn_count"),
            F.max("last_txn_date").alias("last_txn_date"),
            F.sum("balance").cast(MONEY_TOTAL).alias("current_balance"),
        )
    )
    card_counts = (
        build_card_holdings(links, cards)
        .groupBy("client_id")
        .agg(F.count_distinct("card_id").alias("card_count"))
    )
    metric_cols = ("account_count", "card_count", "loan_amount", "txn_count")
    return (
        clients.select("client_id")
        .distinct()
        .join(client_metrics, "client_id", "left")
        .join(card_counts, "client_id", "left")
        .select(
            "client_id",
            *(F.zeroifnull(name).alias(name) for name in metric_cols),
            "last_txn_date",
            "current_balance",
        )
    )
