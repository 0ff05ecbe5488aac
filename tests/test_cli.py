import shutil
from pathlib import Path

import pytest

from countinghouse.cli import main
from countinghouse.queries.directory import QUERIES
from countinghouse.schemas import LEDGER
from tests.builders import write_landing_file, write_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_queries_command_lists_one_query_per_line(run):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)


def test_end_to_end_from_raw_extract_to_query(run, tmp_path, landing, warehouse):
    write_landing_file(tmp_path / "raw", "cards.csv", '1;2;"junior";931107 00:00:00')
    stdout = run(
        "prepare", "cards", "--source", tmp_path / "raw", "--warehouse", warehouse.root
    )
    shutil.copytree(stdout.splitlines()[0].removeprefix("Wrote "), landing / "card")
    write_landing_file(landing, "client/a.csv", "too,short")
    assert "too,short" in run("validate", "--landing", landing)
    run("ingest", "--landing", landing, "--warehouse", warehouse.root)
    run("compact", "bank_card", "--warehouse", warehouse.root)
    assert "Silver" in run("show", "bank_card", "--warehouse", warehouse.root)
    assert "2017" in run("query", "card_issue_years", "--data", warehouse.root)
    obsolete_dirs = run("obsolete", "--warehouse", warehouse.root).splitlines()
    assert [Path(directory).parent.name for directory in obsolete_dirs] == [
        "bank_card"
    ] * 2


def test_watch_command_populates_named_table(run, landing, warehouse):
    transaction = {"account_id": 1, "date": "2020-01-01", "balance": "12.34"}
    write_rows(landing / "a.parquet", LEDGER.schema, [transaction])
    run("watch", "latest_balance", "--entries", landing, "--warehouse", warehouse.root)
    assert "12.34" in run("show", "latest_balance", "--warehouse", warehouse.root)


def test_query_command_writes_result_to_parquet(spark, run, awkward_dir, tmp_path):
    output = str(tmp_path / "out")
    run(
        "query",
        "null_bank_rows_in_year",
        "--data",
        awkward_dir,
        "--year",
        2019,
        "--output",
        output,
    )
    assert {row.date.year for row in spark.read.parquet(output).collect()} == {2019}


def test_query_command_rejects_year_option_when_unsupported(run, awkward_dir):
    with pytest.raises(SystemExit):
        run("query", "row_counts", "--data", awkward_dir, "--year", 2019)
