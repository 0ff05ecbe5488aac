"""Predict from transaction history which accounts will get their first card within a year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.entries import is_cash, is_credit
from countinghouse.models import logistic
from countinghouse.models.features import as_double, log_scale, fraction_of_rows

_NON_FEATURE_COLUMNS = ("account_id", "took_card")


def build_candidates(ledger: DataFrame, holdings: DataFrame, year: int) -> DataFrame:
    """Return the accounts that had transactions but no card at the start of `year`.

    Features use only earlier transactions. The `took_card` label marks a card issued in `year`.
    """
    cutoff_date = date(year, 1, 1)
    first_cards = holdings.groupBy("account_id").agg(
        F.year(F.min("issued")).alias("card_year")
    )
    return (
        ledger.filter(F.col("account_id").isNotNull() & (F.col("date") < cutoff_date))
        .groupBy("account_id")
        .agg(
            *(
                expr.alias(name)
                for name, expr in _feature_expressions(F.lit(cutoff_date)).items()
            )
        )
        .join(first_cards, "account_id", "left")
        .filter(F.col("card_year").isNull() | (F.col("card_year") >= year))
        .withColumn("took_card", F.col("card_year").eqNullSafe(year))
        .drop("card_year")
    )


def train(past_candidates: DataFrame) -> DataFrame:
    """Train a logistic regression model on the candidates from a completed year."""
    feature_columns = [
        column
        for column in past_candidates.columns
        if column not in _NON_FEATURE_COLUMNS
    ]
    return logistic.train(past_candidates, feature_columns, "took_card")


def score(new_candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each candidate's `uptake_probability` using a trained model."""
    probability = logistic.predict_probability(model).alias("uptake_probability")
    return new_candidates.select(*_NON_FEATURE_COLUMNS, probability)


def _feature_expressions(cutoff_date: Column) -> dict[str, Column]:
    days_ago = F.datediff(cutoff_date, "date")
    tenure_months = F.max(days_ago) / 30 + 1
    inflow = F.sum(F.when(is_credit(), as_double("amount")))
    return {
        "account_age": F.log(tenure_months),
        "idle_time": F.log(F.min(days_ago)),
        "activity": F.log(F.count("*") / tenure_months),
        "recent_activity": F.log1p(F.count_if(days_ago <= 90)),
        "income_level": log_scale(inflow / tenure_months),
        "balance_level": log_scale(F.avg(as_double("balance")), unit=10_000),
        "overdrawn_share": fraction_of_rows(F.col("balance") < 0),
        "cash_share": fraction_of_rows(is_cash()),
        "cash_withdrawal_share": fraction_of_rows(
            F.col("operation") == labels.CASH_WITHDRAWAL
        ),
    }
