"""Loan default prediction from loan terms and the account's pre-loan transaction history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.entries import is_credit, is_withdrawal
from countinghouse.models import logistic
from countinghouse.models.features import as_double, log_scale, ratio_or_zero
from countinghouse.operators.joins import lookup_join, union_by_name, filter_not_null
from countinghouse.operators.loans import is_bad_loan


def build_examples(
    loans: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return `loan_id`, `date`, the `is_bad` label and features for each loan with a known status."""
    loan_terms = (
        filter_not_null(loans, "loan_id", "date")
        .filter(F.col("status").isin(*labels.LOAN_STATUSES))
        .groupBy("loan_id", "date")
        .agg(
            F.bool_or(is_bad_loan()).alias("is_bad"),
            *(F.max(name).alias(name) for name in ("account_id", "amount", "payments")),
        )
    )
    opening_dates = accounts.groupBy("account_id").agg(F.min("date").alias("opened"))
    with_history = lookup_join(
        loan_terms,
        _aggregate_pre_loan_history(loan_terms, ledger),
        ["account_id", "date"],
        "left",
    )
    return lookup_join(with_history, opening_dates, ["account_id"], "left").select(
        "loan_id",
        "date",
        "is_bad",
        *(expr.alias(name) for name, expr in _feature_expressions().items()),
    )


def train(loan_examples: DataFrame, before: date) -> DataFrame:
    """Train the model on loans granted strictly before the cutoff date."""
    return logistic.train(
        loan_examples.filter(F.col("date") < before),
        list(_feature_expressions()),
        "is_bad",
    )


def score(loan_examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each loan's `bad_probability` with a trained model."""
    probability = logistic.predict_probability(model).alias("bad_probability")
    return loan_examples.select("loan_id", "date", "is_bad", probability)


def _feature_expressions() -> dict[str, Column]:
    entry_count = F.col("entries")
    inflow = F.col("inflow")
    monthly_inflow = inflow / F.greatest(
        F.months_between("date", "first_day"), F.lit(1)
    )
    return {
        "amount_level": log_scale(F.col("amount")),
        "instalment_level": log_scale(F.col("payments")),
        "account_age": log_scale(F.datediff("date", "opened"), unit=30),
        "has_history": entry_count.isNotNull().cast("double"),
        "income_level": log_scale(monthly_inflow),
        "spending_ratio": log_scale(ratio_or_zero(F.col("outflow"), inflow), unit=1),
        "mean_balance_level": log_scale(
            ratio_or_zero(F.col("balance_total"), entry_count), unit=10_000
        ),
        "lowest_balance_level": log_scale(F.col("lowest_balance")),
        "overdrawn_share": ratio_or_zero(F.col("overdrawn_entries"), entry_count),
    }


def _aggregate_pre_loan_history(loan_terms: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate an account's ledger entries strictly before each of its loan dates.

    Loan dates are unioned with the account's daily totals, which avoids joining every loan to
    every entry and bounds each window partition by the number of days.
    """
    amount = as_double("amount")
    balance = as_double("balance")
    sum_exprs = {
        "entries": F.lit(1),
        "inflow": F.when(is_credit(), amount),
        "outflow": F.when(is_withdrawal(), amount),
        "balance_total": balance,
        "overdrawn_entries": (balance < 0).cast("int"),
    }
    min_exprs = {"lowest_balance": balance, "first_day": F.col("date")}
    loan_dates = (
        filter_not_null(loan_terms, "account_id")
        .select("account_id", "date")
        .distinct()
    )
    daily_totals = (
        filter_not_null(ledger, "date")
        .groupBy("account_id", "date")
        .agg(
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
            *(F.min(expr).alias(name) for name, expr in min_exprs.items()),
        )
        .join(loan_dates.select("account_id").distinct(), "account_id", "left_semi")
    )
    prior_days_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([daily_totals, loan_dates.withColumn("is_loan_day", F.lit(True))])
        .withColumns(
            {name: F.sum(name).over(prior_days_window) for name in sum_exprs}
            | {name: F.min(name).over(prior_days_window) for name in min_exprs}
        )
        .filter(F.col("is_loan_day"))
    )
