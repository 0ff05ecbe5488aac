"""Test reports and end-to-end jobs against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from countinghouse import labels
from countinghouse.operators import loans, performance, recurring
from countinghouse.operators.ledger_audits import deduplicate
from countinghouse.plans import star_schema
from countinghouse.plans.live_database import run_live_database
from countinghouse.queries.performance import reporting_star_schema, yoy_txn_growth
from countinghouse.schemas import INTEGER, LOANS, MONEY_TOTAL, ORDERS, TEXT, columns
from tests.builders import make_df, write_landing_file, make_ledger_df, write_tables
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows


@pytest.fixture
def kpi(spark):
    """Return one bank's KPIs with a repeated month, an empty month, a gap and negative balances."""
    schema = columns(
        txn_year=INTEGER,
        txn_month=INTEGER,
        account_type=TEXT,
        tot_txns=INTEGER,
        tot_balance=MONEY_TOTAL,
        bank=TEXT,
    )
    rows = [(2018, 1, None, 5, -30), (2018, 1, "a", 3, -10)]
    rows += [(2019, 2, "a", 0, 0), (2021, 1, "a", 4, 7)]
    return make_df(
        spark, schema, *(dict(zip(schema.names, row, strict=False)) for row in rows)
    )


def test_mom_growth_compares_with_previous_row(kpi):
    growth_df = performance.mom_txn_growth(kpi).select(
        "tot_txns", "prev_month_txn", "mom_growth_pct"
    )
    assert sorted(collect_rows(growth_df)) == [
        (0, 5, -100),
        (3, None, None),
        (4, 0, None),
        (5, 3, 66.67),
    ]


def test_yoy_growth_reads_only_stored_kpi_table(spark, kpi, warehouse, tmp_path):
    warehouse.store("banking_kpi", kpi)
    growth_df = yoy_txn_growth(spark, str(tmp_path / "no-ledger"), warehouse.root).drop(
        "bank"
    )
    assert collect_rows(growth_df) == [
        (2018, 8, None, None),
        (2019, 0, 8, -100),
        (2021, 4, 0, None),
    ]


def test_balance_growth_divides_by_signed_previous_mean(kpi):
    growth_df = performance.yoy_balance_growth(kpi).drop("bank")
    assert collect_rows(growth_df) == [
        (2018, -20, None, None),
        (2019, 0, -20, -100),
        (2021, 7, 0, None),
    ]


def test_deduplicate_removes_duplicates_and_flags_id_conflicts(spark):
    txns = [(1, 5), (1, 5), (2, 5), (2, 6), (3, 5), (None, 7), (None, 7), (None, 8)]
    ledger_df = make_ledger_df(
        spark, *({"trans_id": trans_id, "amount": amount} for trans_id, amount in txns)
    )
    assert_same_rows(
        collect_rows(
            deduplicate(ledger_df).select("trans_id", "amount", "copies", "id_conflict")
        ),
        [(1, 5, 2, False), (2, 5, 1, True), (2, 6, 1, True), (3, 5, 1, False)]
        + [(None, 7, 2, False), (None, 8, 1, False)],
    )


def test_payments_are_allocated_to_oldest_loan_first(spark):
    older_loan = {"account_id": 1, "date": "2020-01-31", "duration": 2, "payments": 10}
    newer_loan = older_loan | {"date": "2020-02-01", "payments": 40}
    loans_df = make_df(
        spark,
        LOANS.schema,
        older_loan,
        older_loan,
        newer_loan,
        newer_loan | {"date": "2020-04-01"},
    )
    payment = {"trans_id": 1, "type": labels.WITHDRAWAL, "purpose": labels.LOAN_PAYMENT}
    ledger_df = make_ledger_df(
        spark, *[payment | {"date": "2020-03-01", "amount": 30}] * 2
    )
    assert collect_rows(loans.compute_loan_arrears(loans_df, ledger_df)) == [
        (1, 3, 60, 30, 30)
    ]
    assert sorted(collect_rows(loans.compute_vintage_arrears(loans_df, ledger_df))) == [
        (date(2020, 1, 1), 0, 1, 0, 0, 0, None),
        (date(2020, 1, 1), 1, 1, 10, 10, 1, 1.0),
        (date(2020, 1, 1), 2, 1, 20, 0, 0, 0.0),
        (date(2020, 2, 1), 0, 1, 0, 0, 0, None),
        (date(2020, 2, 1), 1, 1, 40, 30, 1, 0.75),
    ]


def test_automation_candidates_use_latest_longest_streak_and_exclude_standing_orders(
    spark,
):
    months_by_payee = {7: [1, 2, 3, 5, 6, 7, 9], 8: [1, 2, 4, 5], 9: [1, 2, 3]}
    rows = [
        {
            "type": labels.WITHDRAWAL,
            "amount": 10,
            "account": payee,
            "date": date(2020, month, 9),
        }
        for payee, months in months_by_payee.items()
        for month in months
    ]
    orders_df = make_df(spark, ORDERS.schema, {"account_id": 1, "account_to": 9})
    assert collect_rows(
        recurring.find_automation_candidates(make_ledger_df(spark, *rows), orders_df)
    ) == [(1, 7, 3, date(2020, 5, 1), 7, 70, Decimal("24.50"), date(2020, 9, 9))]


def test_star_schema_totals_match_sql_and_foreign_keys_are_validated(
    spark, data_dir, warehouse
):
    totals = collect_rows(reporting_star_schema(spark, data_dir, warehouse.root))
    assert_same_rows(
        totals,
        fetch_sql_rows(data_dir, "SELECT * FROM $totals_by_owner"),
        tolerance=1e-9,
    )
    tables = {name: warehouse.table(name).read() for name in warehouse.table_names()}
    with pytest.raises(ValueError, match="dim_client"):
        star_schema.validate_foreign_keys(
            tables | {"dim_client": tables["dim_client"].dropna(subset="client_id")}
        )


def test_live_database_changes_are_visible_to_sql_after_each_step(
    spark, warehouse, landing, tmp_path
):
    card = {"card_id": 1, "disp_id": 1}
    loan = {"loan_id": 1, "status": "C"}
    txn = {"trans_id": 1, "account_id": 1, "date": "2017-05-01", "amount": 10}
    data_dir = write_tables(
        tmp_path, bank_txn=[txn], bank_card=[card] * 3, bank_loan=[loan] * 2
    )
    cards_path = write_landing_file(
        tmp_path, "cards/a.csv", '2;1;"gold";930101 00:00:00', "bad"
    )
    loans_path = write_landing_file(
        tmp_path, "loans/a.csv", '1;1;930101;12;12;1.00;"D"'
    )
    write_landing_file(landing, "trnx/a.csv", "2,1,2017-06-01,Withdrawal,,10,5.00,,,")
    input_dirs = map(str, (cards_path.parent, loans_path.parent, landing))
    rows = collect_rows(run_live_database(warehouse, "live", data_dir, *input_dirs))
    metrics = {row[:2]: row[2:] for row in rows}

    def get_step_metrics(table: str, metric_index: int = 0) -> list:
        return [
            metrics[step, table][metric_index]
            for step in ("load", "merge", "ingest", "refresh")
        ]

    assert len(rows) == len(metrics) == 72
    assert (get_step_metrics("bank_card"), get_step_metrics("bank_loan")) == (
        [3, 2, 2, 2],
        [2, 1, 1, 1],
    )
    assert (
        get_step_metrics("bank_txn") == get_step_metrics("bank_txn", 2) == [1, 1, 2, 2]
    )
    assert get_step_metrics("clean_transactions") == [1, 1, 1, 2]
    assert get_step_metrics("clean_transactions", 2) == [0, 0, 0, 0]
    assert get_step_metrics("processing_cost", 1) == [2.5, 2.5, 2.5, 6]
    assert spark.sql("SELECT status FROM live.bank_loan").first() == ("D",)
