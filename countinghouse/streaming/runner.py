"""Helpers for starting streaming queries with exactly-once writes.

Spark may replay a micro-batch after a restart. Each batch therefore gets a label that is stable
across restarts, and tables skip writes whose label is already committed.
"""

from collections.abc import Callable
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countinghouse.schemas import BaseTable
from countinghouse.session import default_settings
from countinghouse.sources.landing import MAX_FILE_AGE
from countinghouse.sources.storage import escape_glob
from countinghouse.sources.warehouse import Table

# Writes one micro-batch, using its label as the idempotency key.
BatchWriter = Callable[[DataFrame, str], None]

POLL_INTERVAL = "1 minute"
# A backlog is processed in micro-batches of about this size, each committed separately.
DELIVERY_BYTES = 256 * 2**30

# Keep state on disk instead of the heap. Existing session settings take precedence.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(spark: SparkSession, folder: str, table: BaseTable) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the table's schema."""
    reader = spark.readStream.schema(table.schema)
    return reader.options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=DELIVERY_BYTES
    ).parquet(escape_glob(folder), recursiveFileLookup=True)


def start(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_path: str,
    follow: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `write_batch` on every micro-batch, resuming from `checkpoint_path`.

    With `follow`, the query runs until it is stopped. Otherwise it ends once it has caught up.
    """
    stream_name = basename(checkpoint_path)
    trigger = {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(df, f"{stream_name}-{batch_id}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def start_aggregate(
    aggregated_df: DataFrame, write_batch: BatchWriter, table: Table, follow: bool
) -> StreamingQuery:
    """Like `start`, but for a high-cardinality aggregation in update mode.

    `write_batch` receives the updated groups and writes them to `table` under the batch label.
    """

    def update_state_and_write(batch_df: DataFrame, label: str) -> None:
        if table.holds(label):
            # The table will skip this replay, but Spark saves state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        write_batch(batch_df, label)

    checkpoint_path = table.progress_folder("aggregate")
    # A streaming query copies the session config when it starts.
    with default_settings(aggregated_df.sparkSession, LARGE_STATE_SETTINGS):
        return start(
            aggregated_df, update_state_and_write, checkpoint_path, follow, "update"
        )


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, even if some of them fail."""
    if queries:
        try:
            queries[0].awaitTermination()
        finally:
            await_all_streams(*queries[1:])
