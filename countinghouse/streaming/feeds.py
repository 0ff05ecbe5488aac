"""Streaming feeds that ingest CSV files from the landing directories into the base tables.

Files are tracked by path and must not change once they have landed.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from countinghouse.concurrency import map_concurrently
from countinghouse.operators.history import prune_history
from countinghouse.operators.joins import null_safe_join
from countinghouse.schemas import BASE_TABLES, LEDGER, TEXT, BaseTable, columns
from countinghouse.sources import parts
from countinghouse.sources.delimited import (
    REJECTS_SCHEMA,
    FileLayout,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from countinghouse.sources.landing import (
    index_blocks,
    list_hidden_files,
    number_lines,
    stream_lines,
    with_positions,
)
from countinghouse.sources.scratch import cached
from countinghouse.sources.warehouse import Table, Warehouse
from countinghouse.streaming import runner

# All ingestion modes for a table share one checkpoint, so they can be used interchangeably.
FILE_FEED = "files"


def schema_with_source_file(table: BaseTable) -> StructType:
    """Return the table's schema with a trailing column for each row's source file."""
    return StructType([*table.schema, *columns(file_path=TEXT)])


def quarantine_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the quarantine table for lines rejected while loading `table_name`."""
    return warehouse.table(f"{table_name}_rejects")


def start_file_stream(
    landing_root: str,
    table: BaseTable,
    write_batch: runner.BatchWriter,
    quarantine: Table,
    checkpoint_path: str,
    follow: bool,
) -> StreamingQuery:
    """Parse landed files for `table`, quarantine bad lines and pass valid rows to `write_batch`."""
    lines_df = stream_lines(
        quarantine.spark, landing_root, table.landing_folder, runner.DELIVERY_BYTES
    )
    parsed_df = parse_lines(lines_df, FileLayout(table.schema)).withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with (
            cached(with_positions(batch_df)) as positioned_df,
            cached(index_blocks(positioned_df, landing_root)) as blocks_df,
        ):
            numbered_df = number_lines(positioned_df, blocks_df)
            quarantine.append(get_rejected_lines(numbered_df), label)
            write_batch(
                get_accepted_lines(numbered_df).select(
                    schema_with_source_file(table).fieldNames()
                ),
                label,
            )

    _quarantine_hidden_files(landing_root, table, quarantine)
    return runner.start(parsed_df, process_batch, checkpoint_path, follow)


def start_feed(
    warehouse: Warehouse, landing_root: str, table: BaseTable, follow: bool = False
) -> StreamingQuery:
    """Append each file in the table's landing directory to the table, creating it if needed."""
    target = _get_or_create_base_table(warehouse, table)
    quarantine = quarantine_table(warehouse, table.name)
    checkpoint_path = target.progress_folder(FILE_FEED)
    return start_file_stream(
        landing_root, table, target.append, quarantine, checkpoint_path, follow
    )


def start_feeds(
    warehouse: Warehouse, landing_root: str, follow: bool = False
) -> dict[str, StreamingQuery]:
    """Start one feed per base table, keyed by name. Each checkpoints and stops independently."""
    queries = map_concurrently(
        warehouse.spark,
        partial(start_feed, warehouse, landing_root, follow=follow),
        BASE_TABLES,
    )
    return {
        table.name: query for table, query in zip(BASE_TABLES, queries, strict=True)
    }


def start_deduplicating_ledger_feed(
    warehouse: Warehouse, landing_root: str, follow: bool = False
) -> StreamingQuery:
    """Like `start_feed` for the ledger, but insert only rows that are not already present.

    Batches are deduplicated against the ledger itself, so duplicates may arrive any time apart.
    Writes are partitioned by month. If the seed data was too, a batch reads only its own months.
    """
    ledger_table = _get_or_create_base_table(warehouse, LEDGER)

    def insert_new_rows(batch_df: DataFrame, label: str) -> None:
        deduplicated_df = batch_df.groupBy(LEDGER.columns).agg(
            F.min("file_path").alias("file_path")
        )
        history_df = ledger_table.read(
            LEDGER.schema,
            parts.get_affected_partitions(batch_df, parts.month_partition()),
        )
        existing_df = prune_history(history_df, batch_df, LEDGER.columns).distinct()
        new_df = null_safe_join(
            deduplicated_df, existing_df, LEDGER.columns, "left_anti"
        )
        ledger_table.append(new_df, label, parts.month_partition())

    quarantine = quarantine_table(warehouse, LEDGER.name)
    checkpoint_path = ledger_table.progress_folder(FILE_FEED)
    return start_file_stream(
        landing_root, LEDGER, insert_new_rows, quarantine, checkpoint_path, follow
    )


def _get_or_create_base_table(warehouse: Warehouse, table: BaseTable) -> Table:
    return warehouse.table(table.name).create_if_absent(schema_with_source_file(table))


def _quarantine_hidden_files(
    landing_root: str, table: BaseTable, quarantine: Table
) -> None:
    """Record each hidden file in quarantine once. Spark skips such a file until it is renamed."""
    hidden_df = list_hidden_files(
        quarantine.spark, f"{landing_root}/{table.landing_folder}"
    )
    if hidden_df is None:
        return
    path = F.concat(F.lit(f"{table.landing_folder}/"), "file_path")
    rejects_df = hidden_df.select(
        path.alias("file_path"), F.lit("hidden").alias("reason")
    ).to(REJECTS_SCHEMA)
    existing_df = (
        quarantine.create_if_absent(REJECTS_SCHEMA)
        .read(REJECTS_SCHEMA)
        .filter(F.col("reason") == "hidden")
    )
    new_df = rejects_df.join(existing_df, "file_path", "left_anti")
    if not new_df.isEmpty():
        quarantine.append(new_df, f"hidden-{uuid.uuid4().hex}")
