"""Test that jobs size shuffle partitions from their input, regardless of the session setting."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators import performance
from countinghouse.operators.joins import get_shuffle_partitions
from countinghouse.plans import kpis, reports
from countinghouse.schemas import LEDGER
from countinghouse.sources.bank import Bank
from countinghouse.streaming import monitors
from countinghouse.streaming.runner import stream_table, await_all_streams
from tests.builders import write_rows, write_tables
from tests.comparison import collect_rows

NUM_ACCOUNTS = 1000
# Eight partitions would hold 125 accounts each, exceeding this limit.
MAX_ROWS_PER_TASK = 80


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure) -> None:
    monkeypatch.setattr("countinghouse.operators.sizing.ROWS_PER_TASK", 40)
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def bank(spark, tmp_path) -> Bank:
    credit = {"type": "Credit", "balance": "2.50", "date": "2021-03-01"}
    txns = [
        credit | {"trans_id": i, "account_id": i, "bank": f"Bank {i}"}
        for i in range(NUM_ACCOUNTS)
    ]
    return Bank(spark, write_tables(tmp_path / "tables", bank_txn=txns))


def test_banking_kpi_partitions_scale_with_ledger_size(bank, monkeypatch):
    original_banking_kpi = performance.banking_kpi
    initial_partitions = get_shuffle_partitions(bank.ledger)

    def compute_kpi_with_partition_id(*args) -> DataFrame:
        return original_banking_kpi(*args).withColumn("task", F.spark_partition_id())

    monkeypatch.setattr(performance, "banking_kpi", compute_kpi_with_partition_id)
    kpi_df = kpis.compute_banking_kpi(bank.ledger, bank.accounts)
    assert (
        collect_rows(kpi_df.select("tot_account", "tot_txns", "avg_balance"))
        == [(1, 1, 2.5)] * NUM_ACCOUNTS
    )
    assert (
        max(count for _, count in collect_rows(kpi_df.groupBy("task").count()))
        <= MAX_ROWS_PER_TASK
    )
    assert get_shuffle_partitions(bank.ledger) == initial_partitions


def assert_write_tasks_within_limit(df: DataFrame) -> None:
    parquet_df = df.sparkSession.read.parquet(*df.inputFiles())
    rows_per_file = [
        count
        for _, count in collect_rows(parquet_df.groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_file) == NUM_ACCOUNTS
    assert max(rows_per_file) <= MAX_ROWS_PER_TASK


def test_kpi_table_partitions_scale_with_ledger_size(bank, warehouse):
    clients_df = bank.clients.withColumn("age", F.lit(30))
    kpi_tables = kpis.build_kpi_tables(warehouse, bank, clients_df, bank.ledger)
    assert_write_tasks_within_limit(kpi_tables["month_end_balance"])
    assert_write_tasks_within_limit(kpi_tables["banking_kpi"])


def test_reports_are_built_and_sorted_within_task_row_limit(bank, warehouse):
    balances_df = reports.build_reports(warehouse, bank)["month_end_balance"]
    expected = [(account_id, account_id + 1) for account_id in range(NUM_ACCOUNTS)]
    assert collect_rows(balances_df.select("account_id", "position")) == expected
    assert_write_tasks_within_limit(warehouse.table("month_end_balance").read())
    assert_write_tasks_within_limit(balances_df)


def test_transfer_matching_partitions_scale_with_incoming_and_stored_legs(
    spark, warehouse, landing
):
    leg = {"date": "2021-03-01", "amount": 5}
    payers = range(1, NUM_ACCOUNTS + 1)
    debit_legs = [
        leg | {"type": "Withdrawal", "account_id": payer, "account": 0}
        for payer in payers
    ]
    credit_legs = [
        leg | {"type": "Credit", "account_id": 0, "account": payer} for payer in payers
    ]
    for batch_id, rows in enumerate((debit_legs, credit_legs)):
        write_rows(landing / f"{batch_id}.parquet", LEDGER.schema, rows)
        ledger_stream = stream_table(spark, str(landing), LEDGER)
        await_all_streams(monitors.start_transfer_matching(warehouse, ledger_stream))
    transfers_df = monitors.transfer_table(warehouse).read()
    assert sorted(collect_rows(transfers_df.select("from_account", "to_account"))) == [
        (n, 0) for n in payers
    ]
    assert_write_tasks_within_limit(transfers_df)
