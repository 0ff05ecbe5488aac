"""Frequent itemset mining for services that accounts use together."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.arithmetic import safe_divide
from countinghouse.operators.joins import (
    count_copies,
    lookup_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.sources.scratch import materialize


def find_service_bundles(
    ledger: DataFrame, min_support: Fraction = Fraction(1, 5), max_size: int = 4
) -> DataFrame:
    """Find sets of two to `max_size` services used by at least `min_support` of all accounts.

    A service is an operation or a purpose. Itemsets are extended one service at a time and pruned
    when infrequent (Apriori). Accounts with the same frequent services share one weighted basket.
    """
    usage = materialize(_get_services_by_account(ledger), "services")
    total_accounts = usage.select("account_id").distinct().count()
    is_frequent = (
        F.col("account_count") * min_support.denominator
        >= total_accounts * min_support.numerator
    )
    frequent_services = count_copies(usage, "service", name="account_count").filter(
        is_frequent
    )
    baskets = (
        lookup_join(usage, frequent_services, ["service"], "left_semi")
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list("service")).alias("rest"))
    )
    candidates = materialize(
        count_copies(baskets, "rest", name="accounts"), "baskets"
    ).withColumn("services", F.array().cast("array<string>"))
    candidates = _extend_itemsets(candidates)
    frequent_itemsets = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        support_counts = candidates.groupBy("services").agg(
            F.sum("accounts").alias("account_count")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(is_frequent), "bundles")
        )
        candidates = lookup_join(
            candidates, frequent_itemsets[-1], ["services"], "left_semi"
        )
    return union_by_name(frequent_itemsets).select(
        F.array_join("services", " | ").alias("bundle"),
        F.size("services").alias("bundle_size"),
        "account_count",
        safe_divide(F.col("account_count"), F.lit(total_accounts)).alias("support"),
    )


def _get_services_by_account(ledger: DataFrame) -> DataFrame:
    """Return distinct account and service pairs.

    Null services are kept so that accounts with no services still count towards the total.
    """
    services = F.array(
        F.concat(F.lit("op:"), "operation"), F.concat(F.lit("for:"), "purpose")
    )
    return (
        filter_not_null(ledger, "account_id")
        .select("account_id", F.explode(services).alias("service"))
        .distinct()
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend `services` with each item of the sorted `rest`, keeping only later items in `rest`."""
    return itemsets.select("*", F.posexplode("rest").alias("place", "service")).select(
        F.array_append("services", F.col("service")).alias("services"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "accounts",
    )
