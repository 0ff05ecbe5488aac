"""Model training and scoring queries. Saved models can be reused without retraining."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.models import (
    anomalies,
    card_uptake,
    forecast,
    loan_default,
    offers,
    purposes,
    segments,
)
from countinghouse.operators.cards import build_card_holdings
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.schemas import CAMPAIGN
from countinghouse.sources.bank import Bank, read_table
from countinghouse.sources.scratch import materialize
from countinghouse.sources.warehouse import Warehouse


def loan_default_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2021,
) -> DataFrame:
    """Train on loans granted before `year` and score later loans for default risk."""
    bank = Bank(spark, data_dir)
    cutoff_date = date(year, 1, 1)
    examples = materialize(
        loan_default.build_examples(
            bank.loans, clean_ledger(bank.ledger), bank.accounts
        ),
        "loans",
    )
    model = loan_default.train(examples, before=cutoff_date)
    model = Warehouse(spark, warehouse_dir).store("loan_default_model", model)
    return loan_default.score(examples.filter(F.col("date") >= cutoff_date), model)


def card_uptake_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2022,
) -> DataFrame:
    """Train on the previous year and predict which accounts get their first card in `year`."""
    bank = Bank(spark, data_dir)
    ledger = clean_ledger(bank.ledger)
    holdings = build_card_holdings(bank.links, bank.cards)
    model = card_uptake.train(card_uptake.build_candidates(ledger, holdings, year - 1))
    model = Warehouse(spark, warehouse_dir).store("card_uptake_model", model)
    return card_uptake.score(
        card_uptake.build_candidates(ledger, holdings, year), model
    )


def purpose_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2022,
) -> DataFrame:
    """Train on ledger entries before `year` and predict the purpose of all later entries."""
    ledger = clean_ledger(Bank(spark, data_dir).ledger)
    is_training_row = F.col("date") < date(year, 1, 1)
    model = purposes.train(ledger.filter(is_training_row))
    model = Warehouse(spark, warehouse_dir).store("purpose_model", model)
    return purposes.predict(ledger.filter(~is_training_row), model).select(
        "trans_id", "account_id", "date", "amount", "purpose", "predicted_purpose"
    )


def account_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into six behavioural segments."""
    features = materialize(
        segments.build_account_features(Bank(spark, data_dir).ledger), "accounts"
    )
    model = Warehouse(spark, warehouse_dir).store(
        "segment_model", segments.train(features)
    )
    return segments.assign(features, model)


def volume_forecast(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Forecast each operation's entry count for the first six months of `year`."""
    return forecast.forecast_volumes(
        clean_ledger(Bank(spark, data_dir).ledger), date(year, 1, 1)
    )


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account-month by its deviation from the account's history and peer group."""
    bank = Bank(spark, data_dir)
    return anomalies.compute_anomaly_scores(clean_ledger(bank.ledger), bank.accounts)


def cheaper_channel_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the payment channel or package each high-cost client is most likely to adopt."""
    bank = Bank(spark, data_dir)
    campaign = read_table(spark, data_dir, "campaign_offer", CAMPAIGN)
    ledger = clean_ledger(bank.ledger)
    return offers.recommend_cheaper_channels(ledger, bank.links, bank.clients, campaign)
