"""Recommend a cheaper payment method or a package to clients with many high-cost entries.

The adoption model is trained on past offers and their outcomes. Features come from the client's age
and client-initiated payments. Credits are excluded because they do not reflect payment preferences.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.dates import month_index
from countinghouse.functions.entries import is_withdrawal, latest_date
from countinghouse.functions.fees import STANDARD_FEES, FeeSchedule
from countinghouse.models import logistic
from countinghouse.operators.accounts import get_account_owners
from countinghouse.operators.costs import (
    find_high_cost_clients,
    compute_high_cost_usage,
)
from countinghouse.operators.joins import lookup_join, union_by_name, filter_not_null
from countinghouse.schemas import MONEY_TOTAL
from countinghouse.sources.scratch import materialize

# The operations by which a client can choose to pay.
PAYMENT_METHODS = {
    "transfer": labels.ELECTRONIC_TRANSFER,
    "cash": labels.CASH_WITHDRAWAL,
    "card": labels.CARD_WITHDRAWAL,
    "remittance": labels.REMITTANCE,
}
# Imputed when the age is missing or out of range.
TYPICAL_AGE = 45

_COUNT_COLUMNS = ("payments", "months", *PAYMENT_METHODS)


def count_monthly_payments(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """Count each account owner's payments per month and materialize the result.

    Counts are keyed by the following `month`, the first in which they are available as features.
    """
    operation = F.col("operation")
    per_account = (
        filter_not_null(ledger, "date")
        .filter(is_withdrawal())
        .groupBy("account_id", (month_index("date") + 1).alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.lit(1).alias("months"),
            *(
                F.count_if(operation == method).alias(name)
                for name, method in PAYMENT_METHODS.items()
            ),
        )
    )
    owner_payments = lookup_join(get_account_owners(links), per_account, ["account_id"])
    return materialize(_sum_per_month(owner_payments), "monthly-payments")


def get_answered_offers(campaign: DataFrame) -> DataFrame:
    """Return `client_id`, `date`, `offer` and `adopted` for adopted or declined standard offers."""
    return (
        filter_not_null(campaign.distinct(), "client_id", "date")
        .filter(F.col("offer").isin(*labels.OFFERS))
        .filter(F.col("outcome").isin(labels.ADOPTED, labels.DECLINED))
        .select(
            "client_id",
            "date",
            "offer",
            (F.col("outcome") == labels.ADOPTED).alias("adopted"),
        )
    )


def add_offer_features(
    offers: DataFrame, payments: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add features to each offer, using `count_monthly_payments` output for all earlier months."""
    offers = offers.withColumn("month", F.zeroifnull(month_index("date")))
    cumulative_window = Window.partitionBy("client_id").orderBy("month")
    history = _sum_per_month(
        union_by_name([payments, offers.select("client_id", "month")])
    ).withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(cumulative_window))
            for name in _COUNT_COLUMNS
        }
    )
    birth_dates = clients.groupBy("client_id").agg(
        F.max("birth_date").alias("birth_date")
    )
    history = history.join(birth_dates, "client_id", "left")
    return lookup_join(offers, history, ["client_id", "month"]).withColumns(
        _feature_expressions()
    )


def train(offer_examples: DataFrame) -> DataFrame:
    """Train a model to predict `adopted` from offer features, with separate weights per offer type."""
    return logistic.train(offer_examples, list(_feature_expressions()), "adopted")


def recommend_cheaper_channels(
    ledger: DataFrame,
    links: DataFrame,
    clients: DataFrame,
    campaign: DataFrame,
    fees: FeeSchedule = STANDARD_FEES,
) -> DataFrame:
    """Return the `offer` that each high-cost client is most likely to adopt.

    `yearly_saving` is what the bank would have saved in the client's latest high-cost year by
    replacing their most frequent high-cost operation with electronic transfers, as every offer does.
    `expected_saving` weights it by the `adoption_probability`.
    """
    payments = count_monthly_payments(ledger, links)
    model = train(add_offer_features(get_answered_offers(campaign), payments, clients))
    usage = F.struct(
        "txn_year",
        F.col("top_operation").alias("current_method"),
        F.col("top_operation_count").alias("high_cost_count"),
    )
    candidates = materialize(
        find_high_cost_clients(compute_high_cost_usage(ledger, links, fees))
        .groupBy("client_id")
        .agg(F.max(usage).alias("usage"))
        .withColumn("date", F.add_months(latest_date(ledger), 1))
        .withColumn("offer", F.explode(F.lit(list(labels.OFFERS)))),
        "candidate-offers",
    )
    probability = logistic.predict_probability(model).alias("adoption_probability")
    electronic_fee = F.lit(fees.by_operation[labels.ELECTRONIC_TRANSFER])
    saving = (fees.operation_charge("current_method") - electronic_fee) * F.col(
        "high_cost_count"
    )
    return (
        add_offer_features(candidates, payments, clients)
        .groupBy("client_id", "usage")
        .agg(F.max(F.struct(probability, "offer")).alias("best"))
        .select("client_id", "usage.*", "best.offer", "best.adoption_probability")
        .withColumn("yearly_saving", saving.cast(MONEY_TOTAL))
        .withColumn(
            "expected_saving", F.col("adoption_probability") * F.col("yearly_saving")
        )
    )


def _sum_per_month(counts: DataFrame) -> DataFrame:
    return counts.groupBy("client_id", "month").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _feature_expressions() -> dict[str, Column]:
    age = F.year("date") - F.year("birth_date")
    client_features = {
        "base": F.lit(1),
        "age": F.zeroifnull(F.when(age.between(0, 110), age - TYPICAL_AGE)),
        "pace": F.log1p(F.col("payments") / (F.col("months") + 1)),
        "methods": sum(F.signum(name) for name in PAYMENT_METHODS),
        **{name: F.col(name) / (F.col("payments") + 1) for name in PAYMENT_METHODS},
    }
    return {
        f"offer_{index}_{name}": (F.col("offer") == offer).cast("double") * feature
        for index, offer in enumerate(labels.OFFERS)
        for name, feature in client_features.items()
    }
