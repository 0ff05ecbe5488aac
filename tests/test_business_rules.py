"""Tests for error-prone business rules, using manually calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countinghouse import labels
from countinghouse.operators import (
    accounts,
    balances,
    cards,
    cleaning,
    costs,
    loans,
    performance,
)
from countinghouse.operators.activity import count_entries_per_bank, summarize_activity
from countinghouse.operators.demographics import compute_demographic_kpi
from countinghouse.operators.ledger_audits import find_unusual_withdrawals
from countinghouse.queries.directory import QUERIES
from countinghouse.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DISTRICTS,
    INTEGER,
    DISPOSITIONS,
    LOANS,
    columns,
)
from tests.builders import make_df, make_ledger_df
from tests.comparison import collect_rows


@pytest.fixture
def salary_account(spark):
    return make_df(
        spark, ACCOUNTS.schema, {"account_id": 1, "account_type": labels.SALARY_ACCOUNT}
    )


def make_credit_transaction(txn_date: str, balance: int, **overrides) -> dict:
    return {"date": txn_date, "type": labels.CREDIT, "balance": balance} | overrides


def compute_banking_kpi(ledger_df, accounts_df):
    account_months_df = performance.account_months(ledger_df, accounts_df)
    return performance.banking_kpi(summarize_activity(ledger_df), account_months_df)


def test_dates_are_shifted_before_null_banks_are_filled(spark):
    dates = ["2015-06-01", "2016-02-29", "2019-03-01", "2021-12-31", "2022-01-01", None]
    ledger_df = make_ledger_df(
        spark, *({"date": day} for day in dates), {"date": "2017-01-01", "bank": ""}
    )
    assert collect_rows(cleaning.clean_ledger(ledger_df).select("date", "bank")) == [
        (date(2015, 6, 1), None),
        (date(2017, 2, 28), "ADB Bank"),
        (date(2020, 3, 1), None),
        (date(2022, 12, 31), "Sky Bank"),
        (date(2022, 1, 1), "Sky Bank"),
        (None, None),
        (date(2018, 1, 1), ""),
    ]


def test_set_ages_reuses_existing_column_and_keeps_age_when_birth_date_is_null(spark):
    schema = StructType([*CLIENTS.schema, *columns(AGE=INTEGER)])
    clients_df = make_df(
        spark, schema, {"birth_date": "2000-12-31", "AGE": 5}, {"AGE": 70}
    )
    result_df = cleaning.set_ages(
        clients_df,
        cleaning.age_reference_year(make_ledger_df(spark, {"date": "2021-01-01"})),
    )
    assert result_df.columns == clients_df.columns
    assert collect_rows(result_df.select("AGE")) == [(21,), (70,)]


def test_demographic_kpi_returns_null_for_sex_without_clients_and_rounds_ratios_exactly(
    spark,
):
    clients = (
        [(1, labels.FEMALE)] * 2 + [(2, labels.FEMALE)] * 23 + [(2, labels.MALE)] * 160
    )
    clients_df = make_df(
        spark, CLIENTS.schema, *({"district_id": n, "sex": sex} for n, sex in clients)
    )
    districts_df = make_df(
        spark, DISTRICTS.schema, {"district_code": 1}, {"district_code": 2}
    )
    kpi_df = compute_demographic_kpi(
        cleaning.set_ages(clients_df, F.lit(2021)), districts_df
    ).orderBy("district_id")
    assert [row[-4:] for row in collect_rows(kpi_df)] == [
        (None, 2, None, 2),
        (160, 23, 14.38, 183),
    ]


def test_month_end_balance_excludes_months_not_ending_with_credit(spark):
    ledger_df = make_ledger_df(
        spark, make_credit_transaction("2020-01-10", 5), {"date": "2020-01-20"}
    )
    assert performance.month_end_balance(ledger_df).isEmpty()


def test_two_month_end_credits_fan_out_banking_kpi(spark, salary_account):
    ledger_df = make_ledger_df(
        spark,
        make_credit_transaction("2020-01-31", 100),
        make_credit_transaction("2020-01-31", 150),
    )
    (row,) = compute_banking_kpi(ledger_df, salary_account).collect()
    assert (row.tot_txns, row.deposit_count, row.deposit_perc, row.tot_balance) == (
        2,
        4,
        200,
        500,
    )


def test_trans_id_shared_across_accounts_counts_once_per_month(spark):
    ledger_df = make_ledger_df(
        spark,
        make_credit_transaction("2020-01-31", 1, trans_id=7, account_id=1),
        make_credit_transaction("2020-01-31", 1, trans_id=7, account_id=2),
        make_credit_transaction("2020-12-31", 1, trans_id=8, account_id=2),
        make_credit_transaction("2021-03-31", 1, trans_id=None, account_id=1),
    )
    kpi_df = compute_banking_kpi(ledger_df, make_df(spark, ACCOUNTS.schema))
    counts = collect_rows(kpi_df.select("txn_month", "tot_account", "tot_txns"))
    assert sorted(counts) == [(1, 2, 2), (3, 1, 1), (12, 1, 2)]


@pytest.mark.parametrize(
    ("first", "second", "bonus"),
    [
        ("20000", "20000", "20000"),
        ("20000", "20000.01", "800.0002"),
        ("80000", "80000", "6400"),
    ],
)
def test_bonus_rate_is_selected_by_rounded_mean_and_applied_to_sum(
    spark, salary_account, first, second, bonus
):
    ledger_df = make_ledger_df(spark, {"balance": first}, {"balance": second})
    (row,) = accounts.compute_salary_bonus(
        accounts.compute_yearly_totals(ledger_df), salary_account
    ).collect()
    assert row.bonus_salaried_account == Decimal(bonus)


def test_card_reports_count_near_duplicate_transactions_differently(spark):
    ledger_df = make_ledger_df(spark, {"amount": 5}, {"amount": 5})
    holdings_df = cards.build_card_holdings(
        make_df(
            spark, DISPOSITIONS.schema, {"disp_id": 1, "client_id": 1, "account_id": 1}
        ),
        make_df(spark, CARDS.schema, {"card_id": 1, "disp_id": 1}),
    )
    reports = [
        cards.count_distinct_cardholders(ledger_df, holdings_df),
        cards.count_client_txn_pairs(ledger_df, holdings_df),
        cards.count_card_txns(ledger_df, holdings_df),
        cards.compute_txns_per_client(summarize_activity(ledger_df), holdings_df),
    ]
    assert [report_df.first()[-1] for report_df in reports] == [1, 1, 2, 2.0]


def test_processing_cost_boundary_values(spark):
    ledger_df = make_ledger_df(
        spark,
        {},
        {"type": labels.CREDIT, "amount": 1000, "operation": labels.INTEREST_CREDIT},
        {
            "type": labels.WITHDRAWAL,
            "amount": 50_001,
            "operation": labels.CARD_WITHDRAWAL,
        },
    )
    assert [row[-1] for row in collect_rows(costs.processing_cost(ledger_df))] == [
        5,
        Decimal("1.5"),
        8,
    ]


def test_loan_amount_is_weighted_by_account_transaction_count(spark, salary_account):
    loans_df = make_df(spark, LOANS.schema, {"account_id": 1, "amount": 1000})
    txn_counts_df = count_entries_per_bank(make_ledger_df(spark, {}, {}, {}))
    assert (
        loans.loan_portfolio(txn_counts_df, loans_df, salary_account)
        .first()
        .loan_aggregate
        == 3000
    )


def test_daily_balances_are_forward_filled_and_ignore_intraday_overdrafts(spark):
    ledger_df = make_ledger_df(
        spark,
        make_credit_transaction("2020-12-29", -999),
        make_credit_transaction("2020-12-29", 10),
        make_credit_transaction("2020-12-30", -20),
        make_credit_transaction("2021-01-02", 0),
        make_credit_transaction("2021-01-03", -1),
        make_credit_transaction("2021-01-04", 0, account_id=2),
    )
    assert sorted(collect_rows(balances.find_overdraft_periods(ledger_df))) == [
        (1, date(2020, 12, 30), date(2021, 1, 2), 3, -20),
        (1, date(2021, 1, 3), None, 2, -1),
    ]
    assert sorted(collect_rows(balances.compute_average_daily_balance(ledger_df))) == [
        (1, 2020, 3, -10, -20),
        (1, 2021, 4, Decimal("-5.50"), -20),
        (2, 2021, 1, 0, 0),
    ]


def test_unusual_withdrawals_use_90_day_lookback_window(spark):
    withdrawals = [("2020-01-01", 10)] * 5 + [
        ("2020-03-31", 50),
        ("2020-03-31", 51),
        ("2020-04-01", 9999),
    ]
    rows = (
        {"date": day, "type": labels.WITHDRAWAL, "amount": amount}
        for day, amount in withdrawals
    )
    assert collect_rows(find_unusual_withdrawals(make_ledger_df(spark, *rows))) == [
        (7, 1, date(2020, 3, 31), 51, 5, 10.0)
    ]


@pytest.mark.parametrize(
    ("name", "rising", "falling"),
    [
        ("txns_per_year", ["txn_year"], []),
        ("card_issue_years", ["issue_year"], []),
        ("banking_kpi", performance.KPI_GRAIN, []),
        ("bank_performance", ["txn_year", "txn_month", "bank"], []),
        ("yoy_txn_growth", ["bank"], []),
        ("yoy_balance_growth", ["bank"], []),
        ("card_unique_users", ["card_type"], ["card_user"]),
        ("card_client_txn_pairs", ["card_type"], ["card_user"]),
        ("card_txn_counts", [], ["transaction_count"]),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, awkward_dir, name, rising, falling):
    sort_keys = [
        [(row[column] is None, row[column]) for column in rising]
        + [-row[column] for column in falling]
        for row in QUERIES[name](spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
