"""Test model accuracy on holdout data and robustness to edge cases and injected anomalies."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.models import (
    card_uptake,
    loan_default,
    logistic,
    offers,
    purposes,
    segments,
)
from countinghouse.models.anomalies import compute_anomaly_scores
from countinghouse.models.forecast import forecast_volumes
from countinghouse.operators.cards import build_card_holdings
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.queries import predictions
from countinghouse.schemas import ACCOUNTS, CAMPAIGN, CLIENTS, DISPOSITIONS, LOANS
from countinghouse.sources.bank import Bank, read_table
from tests import awkward_bank
from tests.builders import make_df, make_ledger_df, write_tables
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows


@pytest.fixture(scope="module")
def large_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def compute_roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    num_positives = y_true.sum()
    num_negatives = (~y_true).sum()
    return (y_score.rank()[y_true].mean() - (num_positives + 1) / 2) / num_negatives


def test_loan_default_model_meets_auc_threshold(spark, large_dir):
    loans_pdf = predictions.loan_default_model(spark, large_dir).toPandas()
    assert compute_roc_auc(loans_pdf.is_bad, loans_pdf.bad_probability) >= 0.70


def test_card_uptake_model_meets_auc_threshold(spark, large_dir):
    accounts_pdf = predictions.card_uptake_model(spark, large_dir).toPandas()
    assert (
        compute_roc_auc(accounts_pdf.took_card, accounts_pdf.uptake_probability) >= 0.65
    )


def test_purpose_model_meets_accuracy_threshold(spark, large_dir):
    scored_df = predictions.purpose_model(spark, large_dir).where(
        F.col("purpose").isin(*labels.PURPOSES)
    )
    is_correct = (F.col("purpose") == F.col("predicted_purpose")).cast("int")
    assert scored_df.agg(F.avg(is_correct)).first()[0] >= 0.90


def test_segments_converge_to_compact_clusters(spark, large_dir):
    accounts_pdf = predictions.account_segments(spark, large_dir).toPandas()
    features = accounts_pdf.drop(columns=["account_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(accounts_pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.mean(distances.argmin(axis=1) == accounts_pdf.segment) >= 0.95
    assert (
        distances[accounts_pdf.index, accounts_pdf.segment].sum()
        <= 0.60 * (scaled**2).sum().sum()
    )


def test_volume_forecast_error_is_within_tolerance(spark, large_dir):
    forecast_pdf = predictions.volume_forecast(spark, large_dir).toPandas()
    absolute_error = (
        (forecast_pdf.forecast_count - forecast_pdf.actual_count).abs().sum()
    )
    assert absolute_error <= 0.15 * forecast_pdf.actual_count.sum()


def test_offer_adoption_model_meets_auc_threshold(spark, large_dir):
    bank = Bank(spark, large_dir)
    campaign_df = read_table(spark, large_dir, "campaign_offer", CAMPAIGN)
    payments_df = offers.count_monthly_payments(clean_ledger(bank.ledger), bank.links)
    features_df = offers.add_offer_features(
        offers.get_answered_offers(campaign_df), payments_df, bank.clients
    )
    probability = logistic.predict_probability(
        offers.train(features_df.where("year(date) < 2022"))
    ).alias("chance")
    holdout_pdf = (
        features_df.where("year(date) = 2022").select("adopted", probability).toPandas()
    )
    assert compute_roc_auc(holdout_pdf.adopted, holdout_pdf.chance) >= 0.65


@pytest.mark.parametrize(
    ("query", "scored_rows", "is_valid"),
    [
        (
            predictions.loan_default_model,
            """
            SELECT loan_id, date, bool_or(status IN ('B', 'D')) FROM bank_loan
            WHERE loan_id IS NOT NULL AND year(date) >= 2021 AND status IN ('A', 'B', 'C', 'D')
            GROUP BY ALL
            """,
            lambda probability: 0 <= probability <= 1,
        ),
        (
            predictions.card_uptake_model,
            """
            SELECT account_id, coalesce(year(min(issued)) = 2022, false)
            FROM (SELECT DISTINCT account_id FROM $clean_transactions WHERE year(date) < 2022)
            LEFT JOIN (bank_disposition JOIN bank_card USING (disp_id)) USING (account_id)
            WHERE account_id IS NOT NULL
            GROUP BY ALL HAVING coalesce(year(min(issued)) >= 2022, true)
            """,
            lambda probability: 0 <= probability <= 1,
        ),
        (
            predictions.purpose_model,
            """
            SELECT trans_id, account_id, date, amount, purpose FROM $clean_transactions
            WHERE year(date) >= 2022
            """,
            lambda purpose: purpose in labels.PURPOSES,
        ),
        (
            predictions.account_segments,
            """
            SELECT account_id, ln(1 + count(*)),
                   asinh(coalesce(avg(amount), 0) / 1000), asinh(coalesce(avg(balance), 0) / 10000),
                   count(*) FILTER (type = 'Credit') / count(*),
                   count(*) FILTER (operation IN ('Credit in cash', 'Withdrawal in cash'))
                       / count(*),
                   count(*) FILTER (operation = 'Credit card withdrawal') / count(*)
            FROM bank_txn WHERE account_id IS NOT NULL GROUP BY account_id
            """,
            lambda segment: segment in range(6),
        ),
        (
            predictions.volume_forecast,
            f"""
            SELECT o.operation, make_date(2022, m, 1) AS month, count(t.date)
            FROM unnest({list(labels.OPERATIONS)}) o (operation) JOIN range(1, 7) r (m) ON true
            LEFT JOIN $clean_transactions t
                ON t.operation = o.operation AND year(t.date) = 2022 AND month(t.date) = m
            GROUP BY ALL
            """,
            lambda count: count >= 0,
        ),
    ],
    ids=["loans", "cards", "purposes", "segments", "forecast"],
)
def test_every_eligible_row_gets_valid_prediction(
    spark, data_dir, query, scored_rows, is_valid
):
    rows = collect_rows(query(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        fetch_sql_rows(data_dir, scored_rows),
        tolerance=1e-9,
    )
    assert all(is_valid(row[-1]) for row in rows)


@pytest.mark.parametrize(
    ("query", "table", "day_column", "first_year", "changes", "outcome"),
    [
        (
            predictions.loan_default_model,
            "bank_loan",
            "date",
            2021,
            {"status": "B"},
            "is_bad",
        ),
        (
            predictions.card_uptake_model,
            "bank_txn",
            "date",
            2021,
            {"amount": 7},
            "took_card",
        ),
        (
            predictions.card_uptake_model,
            "bank_card",
            "issued",
            2022,
            {"issued": None},
            "took_card",
        ),
        (
            predictions.purpose_model,
            "bank_txn",
            "date",
            2021,
            {"purpose": "Wages"},
            "purpose",
        ),
        (
            predictions.volume_forecast,
            "bank_txn",
            "date",
            2021,
            {"date": None},
            "actual_count",
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, tmp_path, query, table, day_column, first_year, changes, outcome
):
    tables = awkward_bank.generate_tables(seed=7)
    tables["bank_loan"] = [
        row for row in tables["bank_loan"] if row["status"] in labels.LOAN_STATUSES
    ]
    modified_rows = [
        row | changes if row[day_column] and row[day_column].year >= first_year else row
        for row in tables[table]
    ]
    assert modified_rows != tables[table]
    before_df = query(spark, write_tables(tmp_path / "before", **tables))
    after_df = query(
        spark, write_tables(tmp_path / "after", **tables | {table: modified_rows})
    )
    assert_same_rows(
        collect_rows(after_df.drop(outcome)),
        collect_rows(before_df.drop(outcome)),
        tolerance=1e-9,
    )


def test_loan_features_use_only_transactions_before_loan_date(spark):
    loan = {"loan_id": 1, "account_id": 1, "date": "2020-05-05", "status": "A"}
    loans_df = make_df(spark, LOANS.schema, loan)
    accounts_df = make_df(spark, ACCOUNTS.schema)

    def collect_features(*txn_dates: str) -> list[tuple]:
        ledger_df = make_ledger_df(
            spark, *({"date": txn_date, "balance": -5} for txn_date in txn_dates)
        )
        return collect_rows(
            loan_default.build_examples(loans_df, ledger_df, accounts_df)
        )

    assert (
        collect_features("2020-05-05", "2020-05-06")
        == collect_features()
        != collect_features("2020-05-04")
    )


def test_saved_models_reproduce_predictions_without_retraining(
    spark, awkward_dir, warehouse
):
    bank = Bank(spark, awkward_dir)
    ledger_df = clean_ledger(bank.ledger)
    loans_df = loan_default.build_examples(bank.loans, ledger_df, bank.accounts).where(
        "year(date) >= 2021"
    )
    candidates_df = card_uptake.build_candidates(
        ledger_df, build_card_holdings(bank.links, bank.cards), 2022
    )
    accounts_df = segments.build_account_features(bank.ledger)
    txns_df = ledger_df.where("year(date) >= 2022")
    for query, model_table, score_fn, input_df in [
        (
            predictions.loan_default_model,
            "loan_default_model",
            loan_default.score,
            loans_df,
        ),
        (
            predictions.card_uptake_model,
            "card_uptake_model",
            card_uptake.score,
            candidates_df,
        ),
        (predictions.purpose_model, "purpose_model", purposes.predict, txns_df),
        (predictions.account_segments, "segment_model", segments.assign, accounts_df),
    ]:
        expected_df = query(spark, awkward_dir, warehouse.root)
        rescored_df = score_fn(input_df, warehouse.table(model_table).read()).select(
            expected_df.columns
        )
        assert_same_rows(
            collect_rows(rescored_df), collect_rows(expected_df), tolerance=1e-9
        )


@pytest.mark.parametrize("balances", [[5], [5, 5, 5], [5, 5, -(10**15)]])
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, balances):
    rows = (
        {"account_id": account_id, "balance": balance}
        for account_id, balance in enumerate(balances)
    )
    features_df = segments.build_account_features(make_ledger_df(spark, *rows))
    segmented_df = segments.assign(features_df, segments.train(features_df))
    assert len({row.segment for row in segmented_df.collect()}) == len(set(balances))


def test_forecast_extrapolates_linear_trend(spark):
    rows = [
        {
            "date": date(2020 + month // 12, month % 12 + 1, 9),
            "operation": labels.REMITTANCE,
        }
        for month in range(24)
        for _ in range(month + 1)
    ]
    forecast_df = forecast_volumes(
        make_ledger_df(spark, *rows), date(2022, 1, 1), months=2
    )
    counts = sorted(row.forecast_count for row in forecast_df.collect())
    assert counts == pytest.approx([0] * 10 + [25, 26])


def test_forecast_trains_on_full_history(spark):
    def forecast_remittances(monthly_counts: list[int]) -> list[float]:
        rows = [
            {
                "date": date(2022 + month // 12, month % 12 + 1, 9),
                "operation": labels.REMITTANCE,
            }
            for month, count in enumerate(monthly_counts, -len(monthly_counts))
            for _ in range(count)
        ]
        forecast_rows = forecast_volumes(
            make_ledger_df(spark, *rows), date(2022, 1, 1)
        ).collect()
        return [
            row.forecast_count
            for row in forecast_rows
            if row.operation == labels.REMITTANCE
        ]

    assert forecast_remittances([100] * 12) == pytest.approx([100] * 6)
    assert forecast_remittances([900] + [100] * 59) != pytest.approx(
        [100] * 6, rel=1e-3
    )


def test_dormancy_does_not_lower_anomaly_score_of_spike(spark):
    def make_withdrawal(account_id: int, month: int) -> dict:
        txn_date = date(2018 + month // 12, month % 12 + 1, 5)
        amount = 150_000 if account_id < 2 and month == 30 else 5000
        return {
            "account_id": account_id,
            "date": txn_date,
            "type": labels.WITHDRAWAL,
            "amount": amount,
        }

    rows = [
        make_withdrawal(n, month)
        for n in range(20)
        for month in range(31)
        if n or not 6 <= month < 30
    ]
    scores_df = compute_anomaly_scores(
        make_ledger_df(spark, *rows), make_df(spark, ACCOUNTS.schema)
    )
    assert [
        row.account_id for row in scores_df.orderBy(F.desc("anomaly_score")).take(2)
    ] == [0, 1]


def test_injected_anomaly_outranks_large_account_and_seasonal_peak(spark):
    def make_withdrawal(account_id: int, month: int) -> dict:
        amount = (
            (5000 + 40 * account_id)
            * (100 if account_id == 0 else 1)
            * (20 if month == 12 else 1)
        )
        is_anomaly = (account_id, month) == (7, 9)
        return {
            "account_id": account_id,
            "date": date(2020, month, 5),
            "type": labels.WITHDRAWAL,
            "amount": 30 * amount if is_anomaly else amount,
        }

    rows = [
        make_withdrawal(account_id, month)
        for account_id in range(40)
        for month in range(1, 13)
    ]
    scores_df = compute_anomaly_scores(
        make_ledger_df(spark, *rows), make_df(spark, ACCOUNTS.schema)
    )
    top, runner_up = scores_df.orderBy(F.desc("anomaly_score")).take(2)
    assert (top.account_id, top.month_start.month, top.main_signal) == (7, 9, "outflow")
    assert top.anomaly_score > runner_up.anomaly_score


def test_every_active_month_gets_anomaly_score(spark, data_dir):
    active_months_sql = """
    SELECT DISTINCT account_id, date_trunc('month', date)::DATE FROM $clean_transactions
    WHERE account_id IS NOT NULL AND date IS NOT NULL
    """
    scored_df = predictions.account_anomaly_scores(spark, data_dir).where(
        "anomaly_score < 1000"
    )
    assert_same_rows(
        collect_rows(scored_df.select("account_id", "month_start")),
        fetch_sql_rows(data_dir, active_months_sql),
    )


def test_offers_depend_on_outgoing_payments_and_ignore_incoming_wages(spark):
    operation_by_client = {
        1: labels.CARD_WITHDRAWAL,
        2: labels.REMITTANCE,
        3: labels.REMITTANCE,
    }
    adopted_offers = {1: "Digital wallet", 2: "Service package"}
    wage_credit = {
        "account_id": 3,
        "type": labels.CREDIT,
        "operation": labels.ELECTRONIC_TRANSFER,
    }
    payments = [
        {"account_id": client_id, "type": labels.WITHDRAWAL, "operation": operation}
        for client_id, operation in operation_by_client.items()
    ]
    rows = [
        txn | {"date": date(2021, month, 1), "amount": 20_000}
        for txn in (*payments, wage_credit)
        for month in range(1, 9)
    ]
    campaign_rows = [
        {"client_id": client_id, "date": "2021-08-02", "offer": offer}
        | {
            "outcome": (
                labels.ADOPTED
                if offer == adopted_offers[client_id]
                else labels.DECLINED
            )
        }
        for client_id in adopted_offers
        for offer in labels.OFFERS
    ]
    owner_rows = (
        {"client_id": key, "account_id": key, "type": labels.OWNER}
        for key in operation_by_client
    )
    result_df = offers.recommend_cheaper_channels(
        make_ledger_df(spark, *rows),
        make_df(spark, DISPOSITIONS.schema, *owner_rows),
        make_df(spark, CLIENTS.schema),
        make_df(spark, CAMPAIGN, *campaign_rows),
    )
    card_user, remitter, wage_earner = sorted(result_df.collect())
    assert (card_user.offer, remitter.offer, remitter.yearly_saving) == (
        adopted_offers[1],
        adopted_offers[2],
        12,
    )
    assert wage_earner[1:] == remitter[1:]


def test_every_high_cost_client_gets_one_cost_saving_offer(spark, data_dir):
    result_df = predictions.cheaper_channel_offers(spark, data_dir)
    valid_df = result_df.where(
        "yearly_saving > 0 AND adoption_probability BETWEEN 0 AND 1"
    )
    expected_clients = fetch_sql_rows(
        data_dir, "SELECT DISTINCT client_id FROM $high_cost_clients"
    )
    assert_same_rows(collect_rows(valid_df.select("client_id")), expected_clients)
