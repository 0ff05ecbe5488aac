"""Data quality checks for duplicate, inconsistent, incomplete and anomalous ledger entries."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import top_label_by_weight, total
from countinghouse.functions.arithmetic import safe_divide
from countinghouse.functions.dates import month_index, month_start
from countinghouse.functions.entries import is_credit, is_withdrawal, txn_year
from countinghouse.operators.activity import flag_duplicate_ids
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.operators.joins import (
    count_copies,
    lookup_join,
    null_safe_join,
    skew_aware_salted_join,
    filter_not_null,
)
from countinghouse.operators.sequences import filter_by_predecessor
from countinghouse.schemas import MONEY_TOTAL

# Amounts are rounded to whole units and balances are not, so they may differ by this much.
ROUNDING_TOLERANCE = Decimal("0.50")


def deduplicate(ledger: DataFrame) -> DataFrame:
    """Return one row per distinct entry, with its occurrence count in `copies`.

    `id_conflict` flags different entries that share a `trans_id`. All are kept, since there is no
    way to determine which is correct. An entry with a unique ID can be neither a duplicate nor a
    conflict, so only the few remaining candidates are compared on all columns.
    """
    flagged = flag_duplicate_ids(ledger)
    # No part of this predicate can be pushed below the join, so both branches reuse one shuffle.
    is_candidate = F.col("id_may_repeat") != F.col("trans_id").isNull()
    unique_entries = flagged.filter(~is_candidate).select(
        *ledger.columns,
        F.lit(1).cast("long").alias("copies"),
        F.lit(False).alias("id_conflict")
    )
    candidates = count_copies(flagged.filter(is_candidate), *ledger.columns)
    variant_counts = count_copies(candidates, "trans_id", name="variants")
    has_id_conflict = F.col("trans_id").isNotNull() & (F.col("variants") > 1)
    checked_candidates = null_safe_join(
        candidates, variant_counts, ["trans_id"]
    ).select(*candidates.columns, has_id_conflict.alias("id_conflict"))
    return unique_entries.unionByName(checked_candidates)


def find_balance_mismatches(ledger: DataFrame) -> DataFrame:
    """Return credits and withdrawals whose balance does not reconcile with the previous entry."""
    sort_columns = ("date", "trans_id", "balance", "amount", "type")
    entries = filter_not_null(ledger, "account_id", "date", "trans_id", "balance")
    amount = F.col("amount").cast(MONEY_TOTAL)
    signed_amount = F.when(is_credit(), amount).when(is_withdrawal(), -amount)
    expected_balance = F.col("previous.balance") + signed_amount
    discrepancy = F.col("balance") - expected_balance
    is_duplicate = F.col("previous") == F.struct(*sort_columns)
    is_mismatch = ~is_duplicate & (F.abs(discrepancy) > F.lit(ROUNDING_TOLERANCE))
    mismatches = filter_by_predecessor(
        entries.select("account_id", *sort_columns),
        "account_id",
        sort_columns,
        is_mismatch,
    )
    return mismatches.select(
        "account_id",
        "date",
        "trans_id",
        "balance",
        expected_balance.cast(MONEY_TOTAL).alias("expected_balance"),
        discrepancy.cast(MONEY_TOTAL).alias("gap"),
    )


def infer_counterparty_banks(ledger: DataFrame) -> DataFrame:
    """Return the most frequent bank for each counterparty `account`, with supporting counts."""
    return (
        count_copies(
            filter_not_null(ledger, "account", "bank"),
            "account",
            "bank",
            name="entries",
        )
        .groupBy("account")
        .agg(
            top_label_by_weight("bank", "entries").alias("inferred_bank"),
            F.max("entries").alias("votes"),
            F.sum("entries").alias("evidence_count"),
        )
    )


def infer_missing_banks(ledger: DataFrame) -> DataFrame:
    """Left join entries with a counterparty account but no bank to `infer_counterparty_banks`."""
    missing_bank = (
        filter_not_null(ledger, "account")
        .filter(F.col("bank").isNull())
        .select("trans_id", "account_id", "account")
    )
    inferred = skew_aware_salted_join(
        missing_bank, infer_counterparty_banks(ledger), ["account"], "left"
    )
    return inferred.fillna(0, ["votes", "evidence_count"])


def audit_bank_fill(loaded_ledger: DataFrame) -> DataFrame:
    """Count entries with no bank per corrected year, checking the default against inferred banks.

    An entry is `recoverable` if other entries identify its counterparty's bank. It is also
    `contradicted` if cleaning fills in a different bank.
    """
    missing_bank = loaded_ledger.filter(F.col("bank").isNull())
    per_counterparty = (
        clean_ledger(missing_bank)
        .groupBy(txn_year(), F.col("bank").alias("default_bank"), "account")
        .agg(F.count("*").alias("entries"))
    )
    inferred_bank = F.col("inferred_bank")
    entry_count = F.col("entries")
    return (
        per_counterparty.join(
            infer_counterparty_banks(loaded_ledger), "account", "left"
        )
        .groupBy("txn_year", "default_bank")
        .agg(
            F.sum(entry_count).alias("missing"),
            total(F.when(inferred_bank.isNotNull(), entry_count)).alias("recoverable"),
            total(F.when(inferred_bank != F.col("default_bank"), entry_count)).alias(
                "contradicted"
            ),
        )
        .orderBy(F.asc_nulls_last("txn_year"))
    )


def reconcile_standing_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each standing order's payments and the months missed between the first and last.

    A payment is a distinct withdrawal that matches the order's payer, payee and rounded amount.
    """
    join_keys = ("account_id", "account", "amount")
    months_spanned = month_index("last_paid") - month_index("first_paid") + 1
    payments = (
        filter_not_null(ledger, *join_keys)
        .filter(is_withdrawal())
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("payment_count"),
            F.min("date").alias("first_paid"),
            F.max("date").alias("last_paid"),
            F.count_distinct(month_start("date")).alias("months_paid"),
        )
    )
    expected_payments = orders.select(
        "order_id",
        "account_id",
        F.col("account_to").alias("account"),
        F.round("amount").cast("long").alias("amount"),
    ).distinct()
    return lookup_join(expected_payments, payments, join_keys, "left").select(
        "order_id",
        F.zeroifnull("payment_count").alias("payment_count"),
        "first_paid",
        "last_paid",
        (months_spanned - F.col("months_paid")).alias("missed_months"),
    )


def find_unusual_withdrawals(
    ledger: DataFrame, history_days: int = 90, min_history: int = 5, factor: int = 5
) -> DataFrame:
    """Return withdrawals above `factor` times the account's mean over the prior `history_days`.

    The trailing window is computed from daily totals, and only days whose largest withdrawal is an
    outlier are joined back to the entries.
    """
    withdrawals = (
        filter_not_null(ledger, "account_id", "date")
        .filter(is_withdrawal() & (F.col("amount") > 0))
        .select("trans_id", "account_id", "date", "amount")
    )
    amount = F.col("amount").cast("decimal(19,0)")
    is_outlier = amount * F.col("history_count") > F.col("history_total") * factor
    trailing_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    outlier_days = (
        withdrawals.groupBy("account_id", "date")
        .agg(
            F.count("*").alias("entries"),
            F.sum(amount).alias("total"),
            F.max("amount").alias("amount"),
        )
        .withColumns(
            {
                "history_count": F.sum("entries").over(trailing_window),
                "history_total": F.sum("total").over(trailing_window),
            }
        )
        .filter((F.col("history_count") >= min_history) & is_outlier)
        .select("account_id", "date", "history_count", "history_total")
    )
    return (
        skew_aware_salted_join(withdrawals, outlier_days, ["account_id", "date"])
        .filter(is_outlier)
        .withColumn(
            "history_mean", safe_divide(F.col("history_total"), F.col("history_count"))
        )
        .drop("history_total")
    )
