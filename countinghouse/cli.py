"""Load, clean, audit and analyse a retail bank's data."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators import deliveries
from countinghouse.plans import kpis, loading, merging, preparation
from countinghouse.plans.refresh import refresh_warehouse
from countinghouse.queries.directory import QUERIES
from countinghouse.schemas import ACCOUNTS, CARDS, DISTRICTS, LEDGER, LOANS
from countinghouse.session import build_session, local_settings
from countinghouse.sources.bank import Bank
from countinghouse.sources.landing import list_files, read_lines
from countinghouse.sources.warehouse import Warehouse
from countinghouse.streaming import monitors, month_end, totals
from countinghouse.streaming.feeds import start_feeds
from countinghouse.streaming.runner import stream_table, await_all_streams

Command = Callable[[SparkSession, Namespace], DataFrame | None]

EXTRACTS = {"cards": CARDS, "loans": LOANS, "districts": DISTRICTS}
MERGE_FUNCTIONS = {"cards": merging.upsert_cards, "loans": merging.merge_loans}
LEDGER_STREAMS = {
    "monthly_cost": totals.start_monthly_cost,
    "latest_balance": totals.start_latest_balance,
    "high_cost_alerts": monitors.start_high_cost_alerts,
    "matched_transfers": monitors.start_transfer_matching,
}

FOLDER_HELP = {
    "accounts": "the folder in which Parquet files of accounts arrive",
    "entries": "the folder in which Parquet files of ledger entries arrive",
    "data": "a warehouse, or a folder of <table>.parquet files",
    "landing": "the root of the landing folders",
    "source": "the folder that holds the raw extract",
    "warehouse": "the folder of the stored tables",
}


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a raw extract into load-ready CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    table = EXTRACTS[args.extract]
    rows = preparation.prepare_extract(warehouse, read_lines(spark, args.source), table)
    print("Wrote", *preparation.prepared_files_table(warehouse, table).folders())
    return rows


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a raw extract into its stored table."""
    return MERGE_FUNCTIONS[args.extract](
        Warehouse(spark, args.warehouse), read_lines(spark, args.source)
    )


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the landed files."""
    return list_files(spark, args.landing).orderBy("file_path")


def hidden(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the landed files with hidden names that are not quarantined yet."""
    warehouse = Warehouse(spark, args.warehouse)
    return loading.audit_hidden_files(warehouse, args.landing).orderBy("file_path")


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the landed lines that cannot be loaded, without loading anything."""
    return deliveries.find_rejects(read_lines(spark, args.landing)).orderBy(
        "file_path", "line_no"
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or replace the base tables, and fill them from all landed files."""
    return loading.load_base_tables(
        Warehouse(spark, args.warehouse), args.landing, args.database
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the files that have not been loaded yet."""
    warehouse = Warehouse(spark, args.warehouse)
    await_all_streams(*start_feeds(warehouse, args.landing, args.follow).values())
    return loading.summarize_load(warehouse, args.landing)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new files, clean the base tables and rebuild the KPI tables."""
    return kpis.compute_control_totals(
        refresh_warehouse(Warehouse(spark, args.warehouse), args.landing)
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Update one table from arriving ledger entries."""
    entries = stream_table(spark, args.entries, LEDGER)
    await_all_streams(
        LEDGER_STREAMS[args.table](
            Warehouse(spark, args.warehouse), entries, args.follow
        )
    )


def watch_usage(spark: SparkSession, args: Namespace) -> None:
    """Update the table live_account_usage from arriving entries and accounts."""
    entries = stream_table(spark, args.entries, LEDGER)
    accounts = stream_table(spark, args.accounts, ACCOUNTS)
    warehouse = Warehouse(spark, args.warehouse)
    await_all_streams(
        totals.start_account_usage(warehouse, entries, accounts, args.follow)
    )


def watch_month_ends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge landed ledger files into the month-end balances."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.history:
        month_end.seed_month_ends(warehouse, Bank(spark, args.history).ledger)
    await_all_streams(
        month_end.start_month_end_refresh(warehouse, args.landing, args.follow)
    )
    return month_end.read_month_end_balance(warehouse)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one query."""
    function = QUERIES[args.name]
    accepted = inspect.signature(function).parameters
    options = {"warehouse_dir": args.warehouse, "year": args.year}
    given = {name: value for name, value in options.items() if value is not None}
    return function(
        spark, args.data, **{name: given[name] for name in given if name in accepted}
    )


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a stored table."""
    return Warehouse(spark, args.warehouse).table(args.table).read()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a stored table's many small writes as one."""
    Warehouse(spark, args.warehouse).table(args.table).compact()


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders of superseded and failed writes, which can be deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).obsolete_folders():
            print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="countinghouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(command: Command, *folders: str) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(run=command)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        options.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        options.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        options.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return options

    add(prepare, "source", "warehouse").add_argument("extract", choices=EXTRACTS)
    add(merge, "source", "warehouse").add_argument("extract", choices=MERGE_FUNCTIONS)
    add(files, "landing")
    add(hidden, "landing", "warehouse")
    add(validate, "landing")
    add(load, "landing", "warehouse").add_argument(
        "--database",
        default="bank",
        help="the database under which SQL finds the tables",
    )
    add(refresh, "landing", "warehouse")
    watch_options = add(watch, "entries", "warehouse")
    watch_options.add_argument("table", choices=LEDGER_STREAMS)
    month_end_options = add(watch_month_ends, "landing", "warehouse")
    month_end_options.add_argument(
        "--history", help="tables with the entries before those files"
    )
    for options in (
        add(ingest, "landing", "warehouse"),
        add(watch_usage, "entries", "accounts", "warehouse"),
        watch_options,
        month_end_options,
    ):
        options.add_argument(
            "--follow", action="store_true", help="go on as new files land"
        )
    query_options = add(query, "data")
    query_options.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `queries`"
    )
    query_options.add_argument(
        "--warehouse", help="where the query stores its tables, if any"
    )
    query_options.add_argument(
        "--year", type=int, help="for queries that are about one year"
    )
    commands.add_parser("queries", help="List the queries.")
    add(show, "warehouse").add_argument("table")
    add(compact, "warehouse").add_argument("table")
    add(obsolete, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name:30} {function.__doc__}")
        return
    if args.command == "query" and args.year is not None:
        if "year" not in inspect.signature(QUERIES[args.name]).parameters:
            parser.error(f"{args.name} takes no --year")
    spark = build_session(local_settings(args.local) if args.local else None)
    try:
        result = args.run(spark, args)
    except FileNotFoundError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
