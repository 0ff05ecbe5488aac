"""Streaming jobs match the batch operators regardless of input batching and restarts."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from countinghouse import labels
from countinghouse.operators.accounts import (
    compute_account_totals,
    compute_account_usage,
)
from countinghouse.operators.balances import get_latest_balances
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.operators.costs import monthly_cost
from countinghouse.schemas import ACCOUNTS, LEDGER
from countinghouse.sources.bank import Bank
from countinghouse.sources.parts import ACCOUNTS_PER_RANGE, month_partition
from countinghouse.streaming import feeds, monitors, month_end, runner, totals
from countinghouse.streaming.runner import stream_table, await_all_streams
from tests.builders import write_landing_file, make_ledger_df, write_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.faults import last_part_left_alone, stopped_while_writing

# Transaction dates for twelve small batches. The sixth arrives years late.
BATCH_DATES = [
    "2016-01-20" if number == 5 else f"2020-03-{10 + number}" for number in range(12)
]


@pytest.fixture(scope="module")
def bank(spark, awkward_dir) -> Bank:
    return Bank(spark, awkward_dir)


@pytest.fixture(scope="module")
def entries(bank) -> list[dict]:
    return bank.ledger.toArrow().to_pylist()


@pytest.fixture
def deliver(spark, warehouse, landing):
    """Return a helper that writes ledger rows to a new landing file and runs a job to completion."""

    def run(start_job, rows: list[dict]) -> None:
        write_rows(
            landing / f"{len(list(landing.iterdir()))}.parquet", LEDGER.schema, rows
        )
        await_all_streams(
            start_job(warehouse, stream_table(spark, str(landing), LEDGER))
        )

    return run


def deliver_batches_with_restarts(
    deliver, start_job, rows: list[dict], table_name: str
) -> None:
    """Deliver four batches, interrupting the job once before and once after a table write."""
    deliver(start_job, rows[0::4])
    for batch_index, write_finished in ((1, False), (2, True)):
        with stopped_while_writing(table_name, write_finished):
            deliver(start_job, rows[batch_index::4])
    deliver(start_job, rows[3::4])


def test_monthly_cost(bank, entries, warehouse, deliver):
    deliver_batches_with_restarts(
        deliver, totals.start_monthly_cost, entries, "monthly_cost"
    )
    actual_df = totals.monthly_cost_table(warehouse).read()
    assert_same_rows(
        collect_rows(actual_df), collect_rows(monthly_cost(clean_ledger(bank.ledger)))
    )


def test_latest_balance(spark, bank, entries, warehouse, deliver):
    deliver_batches_with_restarts(
        deliver, totals.start_latest_balance, entries, "latest_balance"
    )
    actual_df = totals.latest_balance_table(warehouse).read()
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(get_latest_balances(clean_ledger(bank.ledger))),
    )
    assert all(
        spark.conf.get(name, None) is None for name in runner.LARGE_STATE_SETTINGS
    )


def test_account_usage_handles_late_arriving_accounts(
    spark, bank, entries, warehouse, deliver, tmp_path
):
    accounts = bank.accounts.toArrow().to_pylist()
    accounts_dir = tmp_path / "accounts"
    account_batches = enumerate([[], accounts[0::3], accounts[1::3], accounts[2::3]])

    def start_job(warehouse, ledger_stream):
        batch_index, rows = next(account_batches)
        write_rows(accounts_dir / f"{batch_index}.parquet", ACCOUNTS.schema, rows)
        accounts_stream = stream_table(spark, str(accounts_dir), ACCOUNTS)
        return totals.start_account_usage(warehouse, ledger_stream, accounts_stream)

    deliver_batches_with_restarts(deliver, start_job, entries, "live_account_totals")
    actual_df = totals.account_usage_table(warehouse).read()
    expected_df = compute_account_usage(
        compute_account_totals(bank.ledger), bank.accounts
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_alert_is_raised_once_on_third_distinct_entry(warehouse, deliver):
    def make_high_cost_entry(trans_id: int | None, day: str = "2020-05-01") -> dict:
        high_cost_fields = {
            "type": labels.WITHDRAWAL,
            "operation": labels.REMITTANCE,
            "amount": 10_001,
        }
        return {"trans_id": trans_id, "account_id": 1, "date": day} | high_cost_fields

    start_job = monitors.start_high_cost_alerts
    alerts = monitors.alert_table(warehouse)
    deliver(
        start_job,
        [
            make_high_cost_entry(None),
            make_high_cost_entry(2),
            make_high_cost_entry(3) | {"amount": 10_000},
        ],
    )
    deliver(
        start_job, [make_high_cost_entry(None), make_high_cost_entry(4, "2021-12-01")]
    )
    assert collect_rows(alerts.read()) == []
    with stopped_while_writing("high_cost_alerts", finished=True):
        deliver(start_job, [make_high_cost_entry(5, "2020-05-31")])
    assert collect_rows(alerts.read()) == [(1, 2021, 5)]
    deliver(start_job, [make_high_cost_entry(6)])
    assert collect_rows(alerts.read()) == [(1, 2021, 5)]


@pytest.mark.parametrize("table_name", ["matched_transfers", "transfer_legs"])
def test_transfer_matching_agrees_with_brute_force(
    entries, warehouse, deliver, table_name
):
    rows = [
        row | {"amount": row["amount"] and min(row["amount"], 1)} for row in entries
    ]
    valid_rows = [
        row
        for row in rows
        if None not in (row["account_id"], row["account"], row["date"])
    ]
    sent = [
        row
        for row in valid_rows
        if row["type"] == labels.WITHDRAWAL and row["amount"] == 1
    ]
    received = [
        row for row in valid_rows if row["type"] == labels.CREDIT and row["amount"] == 1
    ]
    expected = Counter(
        (
            a["account_id"],
            b["account_id"],
            a["trans_id"],
            b["trans_id"],
            a["date"],
            b["date"],
            1,
        )
        for a in sent
        for b in received
        if a["account"] == b["account_id"] != a["account_id"] == b["account"]
        and 0 <= (b["date"] - a["date"]).days <= 3
    )
    assert max(expected.values()) > 1
    deliver_batches_with_restarts(
        deliver, monitors.start_transfer_matching, rows, table_name
    )
    assert Counter(collect_rows(monitors.transfer_table(warehouse).read())) == expected


def test_month_ends_are_inserted_replaced_and_deleted(spark, warehouse, landing):
    def refresh_balances() -> list[tuple]:
        await_all_streams(month_end.start_month_end_refresh(warehouse, str(landing)))
        balances_df = month_end.read_month_end_balance(warehouse)
        return sorted(collect_rows(balances_df.select("latest_txn_date", "balance")))

    def make_csv_line(month_day: str, txn_type: str, balance: int) -> str:
        return f"9,1,2020-{month_day},{txn_type},,1,{balance},,,"

    credits = [
        {"date": f"2020-0{n}-10", "type": "Credit", "balance": n} for n in (1, 2, 3, 4)
    ]
    month_end.seed_month_ends(warehouse, make_ledger_df(spark, *credits))
    write_landing_file(
        landing,
        "trnx/a.csv",
        make_csv_line("01-20", "Withdrawal", 10),
        make_csv_line("02-10", "Credit", 20),
        make_csv_line("03-31", "Credit", 30),
        make_csv_line("05-01", "Credit", 50),
    )
    with stopped_while_writing(month_end.MONTH_END_ENTRIES, finished=True):
        refresh_balances()
    write_landing_file(
        landing,
        "trnx/late.csv",
        make_csv_line("01-15", "Credit", 60),
        make_csv_line("03-01", "Credit", 70),
    )
    expected = [(2, 10, 2), (2, 10, 20), (3, 31, 30), (4, 10, 4), (5, 1, 50)]
    assert refresh_balances() == [
        (date(2021, month, day), Decimal(balance)) for month, day, balance in expected
    ]


def test_month_end_refresh_skips_unaffected_partitions(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr(runner, "DELIVERY_BYTES", 1)
    credits = [
        {"date": f"{year}-01-10", "type": "Credit", "balance": 1}
        for year in (2016, 2018)
    ]
    month_end.seed_month_ends(warehouse, make_ledger_df(spark, *credits))
    for batch_index, day in enumerate(BATCH_DATES):
        write_landing_file(
            landing, f"trnx/{batch_index}.csv", f"9,1,{day},Credit,,1,{batch_index},,,"
        )
    with last_part_left_alone(warehouse.table(month_end.MONTH_END_ENTRIES)):
        await_all_streams(month_end.start_month_end_refresh(warehouse, str(landing)))
    balances_df = month_end.read_month_end_balance(warehouse).select(
        "txn_year", "balance"
    )
    assert sorted(collect_rows(balances_df)) == [(2017, 5), (2019, 1), (2021, 11)]


@pytest.mark.parametrize("name", ["latest_balance", "live_account_totals"])
def test_micro_batch_skips_unaffected_account_partitions(
    warehouse, deliver, tmp_path, name
):
    accounts = [{"account_id": account_id} for account_id in (1, ACCOUNTS_PER_RANGE)]
    write_rows(tmp_path / "accounts/0.parquet", ACCOUNTS.schema, accounts)

    def start_job(warehouse, ledger_stream):
        if name == "latest_balance":
            return totals.start_latest_balance(warehouse, ledger_stream)
        accounts_stream = stream_table(
            warehouse.spark, str(tmp_path / "accounts"), ACCOUNTS
        )
        return totals.start_account_usage(warehouse, ledger_stream, accounts_stream)

    deliver(
        start_job,
        [account | {"date": "2020-01-01", "balance": 0} for account in accounts],
    )
    table = warehouse.table(name)
    with last_part_left_alone(table):
        deliver(start_job, [{"account_id": 1, "date": "2020-02-01", "balance": 5}])
        deliver(start_job, [{"account_id": 1, "date": "2016-02-01", "balance": 0}])
    balances_df = table.read().select("account_id", "balance")
    assert sorted(collect_rows(balances_df)) == [(1, 5), (ACCOUNTS_PER_RANGE, 0)]


def test_ledger_deduplication_reads_only_affected_months(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr(runner, "DELIVERY_BYTES", 1)
    table = warehouse.table(LEDGER.name)
    existing_rows = [
        {"trans_id": 5, "date": "2016-01-20"},
        {"trans_id": 12, "date": "2018-01-10"},
    ]
    table.seed(make_ledger_df(spark, *existing_rows), month_partition())
    for batch_index, day in enumerate(BATCH_DATES):
        write_landing_file(
            landing,
            f"trnx/{batch_index}.csv",
            f"{batch_index},1,{day},,,,,,,",
            "5,1,2016-01-20,,,,,,,",
        )
    with last_part_left_alone(table):
        await_all_streams(
            feeds.start_deduplicating_ledger_feed(warehouse, str(landing))
        )
    assert sorted(row.trans_id for row in table.read().collect()) == list(range(13))


def test_alert_deduplication_reads_only_affected_months(warehouse, deliver):
    def make_high_cost_entries(day: str, *trans_ids: int) -> list[dict]:
        entry = {
            "type": labels.WITHDRAWAL,
            "operation": labels.REMITTANCE,
            "amount": 10_001,
        }
        return [
            entry | {"trans_id": n, "account_id": 1, "date": day} for n in trans_ids
        ]

    start_job = monitors.start_high_cost_alerts
    alerts = monitors.alert_table(warehouse)
    deliver(
        start_job,
        make_high_cost_entries("2016-01-10", 1, 2, 3)
        + make_high_cost_entries("2018-01-10", 4, 5, 6),
    )
    with last_part_left_alone(alerts):
        deliver(
            start_job,
            make_high_cost_entries("2016-01-20", 7)
            + make_high_cost_entries("2020-03-10", 8, 9, 10),
        )
    assert sorted(collect_rows(alerts.read())) == [
        (1, 2017, 1),
        (1, 2019, 1),
        (1, 2021, 3),
    ]


def test_transfer_matching_reads_only_nearby_months(warehouse, deliver):
    sent = {"type": labels.WITHDRAWAL, "account_id": 1, "account": 2, "amount": 5}
    received = {"type": labels.CREDIT, "account_id": 2, "account": 1, "amount": 5}
    start_job = monitors.start_transfer_matching
    deliver(start_job, [sent | {"date": "2016-01-31"}, sent | {"date": "2018-01-10"}])
    with last_part_left_alone(warehouse.table("transfer_legs")):
        deliver(
            start_job,
            [received | {"date": "2016-02-02"}, received | {"date": "2020-04-01"}],
        )
        deliver(start_job, [sent | {"date": "2020-03-30"}])
    matched_df = (
        monitors.transfer_table(warehouse).read().select("sent_date", "received_date")
    )
    assert sorted(collect_rows(matched_df)) == [
        (date(2016, 1, 31), date(2016, 2, 2)),
        (date(2020, 3, 30), date(2020, 4, 1)),
    ]
