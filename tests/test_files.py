import os
from datetime import UTC, date, datetime
from pathlib import Path

from hypothesis import example, given, settings
from hypothesis import strategies as st

from countinghouse.plans.preparation import (
    extract_rejects_table,
    prepare_extract,
    prepared_files_table,
)
from countinghouse.schemas import CARDS, INTEGER, LEDGER, RATIO, TEXT, columns
from countinghouse.sources.bank import Bank
from countinghouse.sources.csv_files import export_csv, read_csv
from countinghouse.sources.delimited import (
    NULL_VALUES,
    FileLayout,
    get_accepted_lines,
    parse_lines,
)
from countinghouse.sources.landing import list_files, read_lines
from countinghouse.sources.warehouse import Warehouse
from tests.builders import make_df, write_landing_file, make_lines_df
from tests.comparison import assert_same_rows, collect_rows


def read_csv_lines(csv_dir: str) -> set[str]:
    return {
        line
        for file in Path(csv_dir).glob("*.csv")
        for line in file.read_text().splitlines()
    }


def test_list_files_returns_relative_paths_and_utc_timestamps(
    spark, landing, configure
):
    configure({"spark.sql.session.timeZone": "Europe/Prague"})
    root = landing / "odd [root] 100%"
    mtime = datetime(2022, 10, 30, 0, 30)
    for file_path in ("loose.txt", "trnx/k=v/a b+c.csv"):
        os.utime(
            write_landing_file(root, file_path, "ž"),
            (0, mtime.replace(tzinfo=UTC).timestamp()),
        )
    assert_same_rows(
        collect_rows(list_files(spark, f"{root}/")),
        [("loose.txt", None, 10, mtime), ("trnx/k=v/a b+c.csv", "trnx", 10, mtime)],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, landing, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long.csv": 5000, "short.csv": 3, "sub/short.csv": 4}
    for file_path, line_count in line_counts.items():
        write_landing_file(landing, file_path, *map(str, range(2, line_count + 1)))
    assert_same_rows(
        collect_rows(read_lines(spark, str(landing)).drop("arrived_at")),
        [
            (file_path, line_no, str(line_no) if line_no > 1 else "header")
            for file_path, line_count in line_counts.items()
            for line_no in range(1, line_count + 1)
        ],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.text(), st.floats(allow_nan=False, allow_infinity=False))))
@example(
    [
        (text, 1e300)
        for text in [
            '"',
            '""',
            ' "a" ',
            "a\r\nb\r",
            "\\",
            '\\"',
            "#",
            " ",
            "\0",
            "null",
        ]
    ]
)
def test_csv_export_round_trips_strings_and_numbers(spark, values):
    schema = columns(text=TEXT, id=INTEGER, ratio=RATIO, last=TEXT)
    rows = [
        {"text": text, "id": n, "ratio": x, "last": text}
        for n, (text, x) in enumerate(values)
    ]
    export_dir = export_csv(
        make_df(spark, schema, *rows), Warehouse(spark).table("export")
    )
    expected = [
        tuple(None if value in NULL_VALUES else value for value in row.values())
        for row in rows
    ]
    assert_same_rows(collect_rows(read_csv(spark, export_dir, schema)), expected)


def test_loader_accepts_all_exported_rows(spark, awkward_dir, warehouse):
    export_dir = export_csv(Bank(spark, awkward_dir).ledger, warehouse.table("export"))
    loaded_df = get_accepted_lines(
        parse_lines(read_lines(spark, export_dir), FileLayout(LEDGER.schema))
    )
    assert_same_rows(
        collect_rows(loaded_df.select(LEDGER.columns)),
        collect_rows(read_csv(spark, export_dir, LEDGER.schema)),
    )


def test_prepare_extract_writes_load_ready_files_and_stores_rejects(
    spark, warehouse, landing
):
    write_landing_file(
        landing, "cards.csv", '1;;"junior";931107 00:00:00', '2;5;"a, ""b""";', "3;5"
    )
    prepare_extract(warehouse, read_lines(spark, str(landing)), CARDS)
    (output_dir,) = prepared_files_table(warehouse, CARDS).folders()
    assert read_csv_lines(output_dir) == {
        "card_id,disp_id,type,issued",
        "1,,Silver,2017-11-07",
        '2,5,"a, ""b""",',
    }
    assert collect_rows(extract_rejects_table(warehouse, CARDS).read()) == [
        ("cards.csv", 4, "shape", "3;5")
    ]


def test_prepare_extract_overwrites_output_on_rerun(spark, warehouse):
    prepare_extract(warehouse, make_lines_df(spark, "1;1;gold;", "bad"), CARDS)
    rerun_df = prepare_extract(
        warehouse, make_lines_df(spark, "2;1;gold;930101 00:00:00"), CARDS
    )
    assert collect_rows(rerun_df) == [(2, 1, "Diamond", date(2017, 1, 1))]
    assert extract_rejects_table(warehouse, CARDS).read().isEmpty()
