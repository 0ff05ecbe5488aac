"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from countinghouse.session import default_settings
from countinghouse.sources.storage import Folder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_MATERIALIZE_SETTINGS = {
    # A job's shuffle files are no longer needed once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Directories created by `materialize` in this run. Only these are ever deleted.
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="countinghouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/countinghouse-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a new scratch directory as Parquet and read them back.

    This truncates the lineage and lets Spark plan downstream joins from actual file sizes. The
    directory is deleted by `discard` or when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with default_settings(spark, _MATERIALIZE_SETTINGS):
        rows.write.mode("errorifexists").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(path))
    _materialized_folders[materialized_df] = Folder(spark, path)
    _materialized_folders[materialized_df].delete_when_spark_ends()
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They cannot be read again."""
    for df in dfs:
        _materialized_folders.pop(df).delete()


def materialize_and_measure(
    rows: DataFrame, prefix: str, metric: Column
) -> tuple[DataFrame, int | float]:
    """Materialize `rows` and compute a count or sum in the same pass. A null result becomes 0."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), prefix
    )
    return materialized_df, observation.get["value"] or 0


def materialize_and_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    return materialize_and_measure(rows, prefix, F.count("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost blocks are recomputed from source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
