"""Graph analysis of shared accounts and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.entries import is_withdrawal
from countinghouse.operators.graphs import (
    connected_components,
    find_nearest_origins,
    page_rank,
)
from countinghouse.operators.joins import lookup_join, filter_not_null
from countinghouse.operators.loans import is_bad_loan
from countinghouse.sources.scratch import materialize


def assign_households(clients: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each client to a household: a connected component of clients that share accounts.

    The household ID is its lowest client ID. An account's holders are linked to one representative
    rather than pairwise, so a widely shared account adds only one edge per client.
    """
    client_ids = clients.select("client_id").distinct()
    distinct_links = (
        filter_not_null(links, "account_id")
        .select("account_id", "client_id")
        .distinct()
    )
    account_holders = lookup_join(distinct_links, client_ids, ["client_id"])
    representatives = account_holders.groupBy("account_id").agg(
        F.min("client_id").alias("source")
    )
    edges = lookup_join(
        account_holders, representatives, ["account_id"]
    ).withColumnRenamed("client_id", "target")
    components = connected_components(edges).withColumnRenamed("node", "client_id")
    members = materialize(
        client_ids.join(components, "client_id", "left").withColumn(
            "component", F.coalesce("component", "client_id")
        ),
        "members",
    )
    households = members.groupBy("component").agg(
        F.min("client_id").alias("household_id"), F.count("*").alias("household_size")
    )
    return lookup_join(members, households, ["component"]).drop("component")


def build_payment_edges(ledger: DataFrame) -> DataFrame:
    """Build a (`source`, `target`, `amount`) edge for each payment between different accounts."""
    is_payment = (
        is_withdrawal()
        & (F.col("amount") > 0)
        & (F.col("account_id") != F.col("account"))
    )
    return ledger.filter(is_payment).select(
        F.col("account_id").alias("source"), F.col("account").alias("target"), "amount"
    )


def compute_flow_rank(
    ledger: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank payers and payees by PageRank over the payment graph, weighted by amount."""
    edges = (
        build_payment_edges(ledger)
        .groupBy("source", "target")
        .agg(F.sum(F.col("amount").cast("double")).alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF(
        "account_id", "flow_rank", "payer_count"
    )


def compute_bad_loan_exposure(
    ledger: DataFrame, loans: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find the known accounts reachable in the payment graph from accounts with bad loans.

    Each row has the minimum hop count and the lowest source account ID at that distance.
    """
    known_accounts = accounts.select(F.col("account_id").alias("target")).distinct()
    payment_edges = build_payment_edges(ledger).select("source", "target").distinct()
    bad_loan_accounts = (
        loans.filter(is_bad_loan())
        .select(F.col("account_id").alias("target"))
        .distinct()
    )
    # Origins and edge targets are restricted to known accounts, so edge sources need no filter.
    reachable_accounts = find_nearest_origins(
        edges=lookup_join(payment_edges, known_accounts, ["target"]),
        origins=bad_loan_accounts.join(known_accounts, "target").toDF("node"),
    )
    return reachable_accounts.toDF("account_id", "hops", "source_account")
