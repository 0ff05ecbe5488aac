import os
import time
from datetime import date, datetime
from decimal import Decimal

import pytest

from countinghouse.plans import loading
from countinghouse.schemas import BASE_TABLES, CARDS, CLIENTS, LEDGER
from countinghouse.sources.landing import list_files, number_lines
from countinghouse.sources.storage import Folder
from countinghouse.streaming import feeds, runner
from countinghouse.streaming.runner import await_all_streams
from tests.builders import write_landing_file, make_ledger_df
from tests.comparison import assert_same_rows, collect_rows
from tests.faults import stopped_while_writing


def entry(trans_id: int, amount: str = "10") -> str:
    return f"{trans_id},1,2021-10-01,Credit,,{amount},5.00,,,"


def read_loaded_ids(warehouse, table=LEDGER) -> list[int]:
    return sorted(
        key
        for (key,) in collect_rows(warehouse.table(table.name).read().select(table.key))
    )


def test_fields_map_to_columns_by_position(warehouse, landing):
    write_landing_file(
        landing,
        "trnx/a.csv",
        '1,2,2021-10-01,Credit,NULL,1107.50,3.005,Null,"A, ""B""",null',
    )
    write_landing_file(landing, "trnx_old/a.csv", entry(2))
    assert collect_rows(loading.copy_into(warehouse, str(landing), LEDGER)) == [
        (
            1,
            2,
            date(2021, 10, 1),
            "Credit",
            None,
            1108,
            Decimal("3.01"),
            "Null",
            'A, "B"',
            None,
        )
    ]


def test_first_line_is_always_skipped_as_header(warehouse, landing):
    write_landing_file(landing, "trnx/looks_like_a_row.csv").write_text(
        f"{entry(1)}\r\n{entry(2)}"
    )
    write_landing_file(landing, "trnx/blank.csv").write_text(f"\n{entry(3)}\n")
    loading.copy_into(warehouse, str(landing), LEDGER)
    assert read_loaded_ids(warehouse) == [2, 3]


def test_rejects_keep_line_numbers_across_file_splits(warehouse, landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    write_landing_file(
        landing,
        "trnx/a.csv",
        *(entry(n, "x" if n % 500 == 0 else "1") for n in range(2, 2001)),
    )
    assert loading.copy_into(warehouse, str(landing), LEDGER).count() == 1995
    assert sorted(
        collect_rows(feeds.quarantine_table(warehouse, LEDGER.name).read())
    ) == [("trnx/a.csv", n, "value", entry(n, "x")) for n in (500, 1000, 1500, 2000)]


def test_line_numbers_are_stable_after_cache_eviction(
    warehouse, landing, configure, monkeypatch
):
    def number_lines_and_unpersist(positioned_df, blocks):
        numbered_df = number_lines(positioned_df, blocks)
        positioned_df.unpersist(blocking=True)
        return numbered_df

    monkeypatch.setattr(feeds, "number_lines", number_lines_and_unpersist)
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    write_landing_file(landing, "trnx/a.csv", *map(entry, range(300)), "bad")
    loading.copy_into(warehouse, str(landing), LEDGER)
    assert read_loaded_ids(warehouse) == list(range(300))
    assert feeds.quarantine_table(warehouse, LEDGER.name).read().first().line_no == 302


def test_incremental_load_ingests_each_path_once_regardless_of_file_age(
    warehouse, landing
):
    write_landing_file(landing, "trnx/a.csv", entry(1))
    first_run_df = loading.load_ledger_incrementally(warehouse, str(landing))
    os.utime(
        write_landing_file(landing, "trnx/resent/a.csv", entry(1), entry(2)), (1, 1)
    )
    second_run_df = loading.load_ledger_incrementally(warehouse, str(landing))
    third_run_df = loading.load_ledger_incrementally(warehouse, str(landing))
    assert [
        tuple(df.first()) for df in (first_run_df, second_run_df, third_run_df)
    ] == [
        (1, 1, 10),
        (2, 3, 30),
        (0, 3, 30),
    ]


def test_hidden_files_are_listed_and_quarantined_once(spark, warehouse, landing):
    paths = ["trnx/_late.csv", "trnx/_resent/b.csv", "trnx/a.csv"]
    for trans_id, path in enumerate(paths):
        write_landing_file(landing, path, entry(trans_id))
    for _ in range(2):
        loading.copy_into(warehouse, str(landing), LEDGER)
    assert (
        sorted(row.file_path for row in list_files(spark, str(landing)).collect())
        == paths
    )
    rejects_df = (
        feeds.quarantine_table(warehouse, LEDGER.name)
        .read()
        .select("file_path", "reason")
    )
    assert sorted(collect_rows(rejects_df)) == [(path, "hidden") for path in paths[:2]]
    assert read_loaded_ids(warehouse) == [2]


def test_micro_batches_defer_hidden_file_scan_to_audit(warehouse, landing, monkeypatch):
    scan_calls = []
    original_scan = Folder.hidden_files
    monkeypatch.setattr(
        Folder,
        "hidden_files",
        lambda folder: scan_calls.append(folder) or original_scan(folder),
    )
    monkeypatch.setattr("countinghouse.sources.landing.FILES_PER_PORTION", 2)
    write_landing_file(landing, "trnx/_early.csv", entry(1))
    write_landing_file(landing, "trnx/a.csv", entry(2))
    query = feeds.start_feed(warehouse, str(landing), LEDGER, follow=True)
    try:
        while query.lastProgress is None and not query.awaitTermination(1):
            pass
    finally:
        query.stop()
    assert read_loaded_ids(warehouse) == [2] and len(scan_calls) == 1
    late_paths = ["trnx/_resent/_b.csv", "trnx/may/.c.csv"]
    for path in late_paths:
        write_landing_file(landing, path, entry(3))
    unreported_df = loading.audit_hidden_files(warehouse, str(landing))
    assert sorted(path for (path,) in collect_rows(unreported_df)) == late_paths


def test_multipart_file_is_treated_as_single_file(
    spark, warehouse, landing, monkeypatch
):
    monkeypatch.setattr(runner, "DELIVERY_BYTES", 1)
    first_part = write_landing_file(
        landing, "trnx/a.csv.parts/arrived=-1/first_line=1/x", entry(1)
    )
    second_part = write_landing_file(
        landing, "trnx/a.csv.parts/arrived=-1/first_line=3/x"
    )
    second_part.write_text(f"{entry(2)}\nbad\n")
    loading.copy_into(warehouse, str(landing), LEDGER)
    assert read_loaded_ids(warehouse) == [1, 2]
    assert feeds.quarantine_table(warehouse, LEDGER.name).read().first()[:2] == (
        "trnx/a.csv",
        4,
    )
    total_bytes = first_part.stat().st_size + second_part.stat().st_size
    arrived_at = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert collect_rows(list_files(spark, str(landing))) == [
        ("trnx/a.csv", "trnx", total_bytes, arrived_at)
    ]


def test_backlog_is_loaded_in_multiple_micro_batches(warehouse, landing, monkeypatch):
    monkeypatch.setattr(runner, "DELIVERY_BYTES", 1)
    for trans_id in range(3):
        write_landing_file(landing, f"trnx/{trans_id}.csv", entry(trans_id))
    loading.copy_into(warehouse, str(landing), LEDGER)
    assert read_loaded_ids(warehouse) == [0, 1, 2]
    assert len(warehouse.table(LEDGER.name).folders()) == 4


@pytest.mark.parametrize("finished", [False, True])
def test_files_are_loaded_exactly_once_across_restarts(warehouse, landing, finished):
    write_landing_file(landing, "trnx/a.csv", entry(1), "bad")
    with stopped_while_writing(LEDGER.name, finished):
        loading.copy_into(warehouse, str(landing), LEDGER)
    write_landing_file(landing, "trnx/b.csv", entry(2))
    loading.copy_into(warehouse, str(landing), LEDGER)
    assert read_loaded_ids(warehouse) == [1, 2]
    assert feeds.quarantine_table(warehouse, LEDGER.name).read().count() == 1


def test_load_base_tables_rebuilds_database(spark, warehouse, landing):
    write_landing_file(landing, "trnx/a.csv", entry(1), "", "bad")
    write_landing_file(landing, "trnx/only_header.csv")
    write_landing_file(landing, "card/a.csv", ",,,", "7,1,Gold,2020-01-01")
    write_landing_file(landing, "account/wrong_case.csv", "1,1,,,,")
    load_stats = {LEDGER.name: (2, 1, 1, 4), CARDS.name: (1, 2, 0, 4)}
    expected = [
        (table.name, *load_stats.get(table.name, (0, 0, 0, 0))) for table in BASE_TABLES
    ]
    for _ in range(2):
        summary_df = loading.load_base_tables(warehouse, str(landing), "loaded")
        assert_same_rows(collect_rows(summary_df), expected)
    for table in BASE_TABLES:
        assert spark.table(f"loaded.{table.name}").schema == table.schema
    assert spark.sql("SELECT count(*), max(card_id) FROM loaded.bank_card").first() == (
        2,
        7,
    )
    assert sorted(collect_rows(loading.summarize_loaded_files(warehouse))) == [
        ("card/a.csv", CARDS.name, 2, 7, 7),
        ("trnx/a.csv", LEDGER.name, 1, 1, 1),
    ]


def test_missing_landing_root_raises_and_leaves_tables_unchanged(
    spark, warehouse, landing
):
    warehouse.table(LEDGER.name).seed(make_ledger_df(spark, {}))
    with pytest.raises(FileNotFoundError):
        loading.load_base_tables(warehouse, f"{landing}-typo", "loaded")
    assert read_loaded_ids(warehouse) == [1]


def test_feeds_poll_for_new_files_and_stop_independently(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr(runner, "POLL_INTERVAL", "200 milliseconds")
    queries = feeds.start_feeds(warehouse, str(landing), follow=True)
    try:
        queries[CLIENTS.name].stop()
        write_landing_file(landing, "client/a.csv", "1,Male,1980-01-01,1")
        write_landing_file(landing, "trnx/a.csv", "bad", entry(1))
        deadline = time.monotonic() + 120
        while not read_loaded_ids(warehouse) and time.monotonic() < deadline:
            queries[LEDGER.name].processAllAvailable()
        queries[LEDGER.name].processAllAvailable()
        assert (read_loaded_ids(warehouse), read_loaded_ids(warehouse, CLIENTS)) == (
            [1],
            [],
        )
    finally:
        for query in queries.values():
            query.stop()
    loading.load_new_files(warehouse, str(landing))
    assert (read_loaded_ids(warehouse), read_loaded_ids(warehouse, CLIENTS)) == (
        [1],
        [1],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1, 100])
def test_deduplicating_ledger_feed_inserts_only_new_rows(
    spark, warehouse, landing, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("countinghouse.operators.joins.BROADCAST_ROWS", broadcast_rows)
    existing_row = {"date": "2021-10-01", "type": "Credit", "amount": 10, "balance": 5}
    warehouse.table(LEDGER.name).seed(
        make_ledger_df(spark, existing_row, existing_row | {"trans_id": 1}, {})
    )
    write_landing_file(
        landing,
        "trnx/a.csv",
        entry(1, "10.00"),
        entry(1, "11"),
        entry(5),
        entry(5),
        "3,1,,,,,,,,",
    )
    with stopped_while_writing(LEDGER.name, finished=True):
        await_all_streams(
            feeds.start_deduplicating_ledger_feed(warehouse, str(landing))
        )
    write_landing_file(landing, "trnx/b.csv", entry(5), entry(6))
    await_all_streams(feeds.start_deduplicating_ledger_feed(warehouse, str(landing)))
    assert read_loaded_ids(warehouse) == [1, 1, 1, 3, 5, 6]
