"""Tests that batch jobs are idempotent and can be safely interrupted at any point."""

from datetime import date

import pytest

from countinghouse.plans import loading, merging
from countinghouse.plans.cleaning import CLEAN_CLIENTS, CLEAN_LEDGER
from countinghouse.plans.kpis import CONTROL_COLUMNS, compute_control_totals
from countinghouse.plans.preparation import extract_rejects_table
from countinghouse.plans.refresh import refresh_warehouse
from countinghouse.queries import files
from countinghouse.schemas import CARDS, LOANS
from tests.builders import make_df, write_landing_file, make_lines_df
from tests.comparison import assert_same_rows, collect_rows
from tests.faults import stopped_while_writing


def test_refresh_recovers_from_failures_without_shifting_dates_twice(
    warehouse, landing
):
    def read_monthly_kpis() -> list[tuple]:
        kpi_df = warehouse.table("banking_kpi").read()
        return sorted(
            collect_rows(kpi_df.select("txn_year", "txn_month", "bank", "tot_txns"))
        )

    write_landing_file(landing, "client/a.csv", "1,Female,2000-12-31,1")
    write_landing_file(landing, "trnx/a.csv", "1,1,2020-01-31,Credit,,10,100,,,")
    with stopped_while_writing(CLEAN_LEDGER, finished=True):
        refresh_warehouse(warehouse, str(landing))
    refresh_warehouse(warehouse, str(landing))
    assert read_monthly_kpis() == [(2021, 1, "DBS Bank", 1)]
    assert warehouse.table(CLEAN_CLIENTS).read().first().age == 20

    write_landing_file(landing, "trnx/b.csv", "2,1,2020-02-29,Credit,,10,110,,,")
    with stopped_while_writing("banking_kpi", finished=False):
        refresh_warehouse(warehouse, str(landing))
    assert read_monthly_kpis() == [(2021, 1, "DBS Bank", 1)]
    kpi_tables = refresh_warehouse(warehouse, str(landing))
    assert read_monthly_kpis() == [(2021, 1, "DBS Bank", 2), (2021, 2, "DBS Bank", 2)]
    totals = {
        name: (row_count, total)
        for name, row_count, total in collect_rows(compute_control_totals(kpi_tables))
    }
    assert totals.keys() == CONTROL_COLUMNS.keys()
    assert totals["month_end_balance"] == (2, 210)
    assert totals["loan_portfolio"] == (0, None)


def test_upsert_cards_replaces_entire_row_with_latest_change(spark, warehouse):
    cards = [
        {"card_id": n, "disp_id": 1, "type": "Gold", "issued": "2017-01-01"}
        for n in (1, 2, 3)
    ]
    warehouse.table(CARDS.name).seed(make_df(spark, CARDS.schema, *cards))
    earlier_df = make_lines_df(
        spark, ";1;gold;", "2;9;gold;", "4;1;gold;", "1;7;gold;", file_path="Z.csv"
    )
    later_df = make_lines_df(
        spark, "1;;junior;", "2;1;classic;930101 00:00:00", "bad", file_path="a.csv"
    )
    assert sorted(
        collect_rows(merging.upsert_cards(warehouse, later_df.union(earlier_df)))
    ) == [
        (1, None, "Silver", None, "updated"),
        (2, 1, "Gold", date(2017, 1, 1), "unchanged"),
        (3, 1, "Gold", date(2017, 1, 1), "unchanged"),
        (4, 1, "Diamond", None, "inserted"),
    ]
    rejects_df = (
        extract_rejects_table(warehouse, CARDS).read().select("file_path", "reason")
    )
    assert sorted(collect_rows(rejects_df)) == [
        ("Z.csv", "no card_id"),
        ("a.csv", "shape"),
    ]


def test_merge_preserves_source_file_lineage(spark, warehouse, landing):
    write_landing_file(landing, "card/a.csv", "1,1,Gold,")
    write_landing_file(landing, "loan/a.csv", "1,1,,,,,C")
    loading.load_new_files(warehouse, str(landing))
    merging.upsert_cards(warehouse, make_lines_df(spark, "2;1;gold;"))
    merging.merge_loans(warehouse, make_lines_df(spark, "1;;;;;;A"))
    assert sorted(
        collect_rows(
            loading.summarize_loaded_files(warehouse).select("file_path", "row_count")
        )
    ) == [
        ("card/a.csv", 1),
        ("loan/a.csv", 1),
    ]


@pytest.mark.parametrize(
    ("merge", "table"), [(files.card_upsert, CARDS), (files.loan_status_merge, LOANS)]
)
def test_repeated_or_failed_merge_leaves_table_unchanged(
    spark, awkward_dir, warehouse, merge, table
):
    target_table = warehouse.table(table.name)
    merge(spark, awkward_dir, warehouse.root)
    merged_rows = collect_rows(target_table.read())
    with stopped_while_writing(table.name, finished=False):
        merge(spark, awkward_dir, warehouse.root)
    assert_same_rows(collect_rows(target_table.read()), merged_rows)
    outcomes = {
        row.outcome for row in merge(spark, awkward_dir, warehouse.root).collect()
    }
    assert outcomes.isdisjoint({"inserted", "updated"})
    assert_same_rows(collect_rows(target_table.read()), merged_rows)
