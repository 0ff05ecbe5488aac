"""Warehouse tables backed by plain Parquet.

Data files are immutable. Each write goes to a new subdirectory of the table and is committed by
creating an empty marker file of the same name in `_done`. A failed write therefore leaves the
previous version readable, a table can be rebuilt from itself, and the storage does not need atomic
renames. A table supports one writer at a time.

A write can be partitioned with Spark's `partitionBy`. A job then reads and overwrites only the
partitions that its batch affects.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countinghouse.concurrency import map_concurrently
from countinghouse.sources import catalog
from countinghouse.sources.scratch import new_scratch_path
from countinghouse.sources.storage import Folder, escape_glob

# Holds the rows of unpartitioned writes, which may belong to any partition.
_DEFAULT_PARTITION = "part=any"
# Label for non-Parquet writes.
_OTHER_FILES = "other"


class WriteMode(StrEnum):
    CREATE = "create"
    REPLACE = "replace"
    APPEND = "append"
    REPLACE_PARTS = "parts"


class Write(NamedTuple):
    """A committed write. The label is an idempotency key used to detect replayed batches."""

    number: int
    mode: WriteMode
    attempt: str
    label: str

    @classmethod
    def from_name(cls, name: str) -> "Write":
        version, mode, attempt, label = name.split("-", 3)
        return cls(int(version), WriteMode(mode), attempt, label)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.mode}-{self.attempt}-{self.label}"


class Table:
    """A table that supports appends, full overwrites and partition overwrites."""

    def __init__(self, warehouse: "Warehouse", name: str):
        self.spark = warehouse.spark
        self.path = f"{warehouse.root}/{name}"
        self._warehouse = warehouse
        self._done = Folder(self.spark, f"{self.path}/_done")
        # Commits are immutable, so a long-running job can cache their partition listings.
        self._listed_parts: dict[Write, dict[str, str]] = {}

    def exists(self) -> bool:
        return bool(self._writes())

    def folders(self, parts: Collection[int] | None = None) -> list[str]:
        """Return the current data directories, optionally only those that may contain `parts`."""
        active_commits = self._writes_since(WriteMode.CREATE, WriteMode.REPLACE)
        if not active_commits:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        self._listed_parts = {
            commit: self._listed_parts.get(commit) or self._parts_of(commit.name)
            for commit in active_commits
        }
        paths_by_partition = defaultdict(list)
        for commit, partition_paths in self._listed_parts.items():
            for partition, path in partition_paths.items():
                if (
                    commit.mode is WriteMode.REPLACE_PARTS
                    and partition != _DEFAULT_PARTITION
                ):
                    paths_by_partition[partition].clear()
                paths_by_partition[partition].append(path)
        selected = (
            paths_by_partition
            if parts is None
            else [_DEFAULT_PARTITION, *(f"part={part}" for part in parts)]
        )
        return sorted(
            path for partition in selected for path in paths_by_partition[partition]
        )

    def obsolete_folders(self) -> list[str]:
        """Return superseded and failed write directories, safe to delete once the table is idle."""
        write_names = [
            name for name in Folder(self.spark, self.path).names() if name[0].isdigit()
        ]
        all_paths = {
            path for name in write_names for path in self._parts_of(name).values()
        }
        return sorted(all_paths.difference(self.folders()))

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this table."""
        create_versions = [
            commit.number
            for commit in self._writes()
            if commit.mode is WriteMode.CREATE
        ]
        return f"{self.path}/_progress/{stream_name}-{max(create_versions, default=0)}"

    def read(
        self, schema: StructType | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table. Pruning to `parts` may still return other rows."""
        return self._read_folders(self.folders(parts), schema)

    def create(self, schema: StructType) -> None:
        """Create an empty table, resetting any existing one as `start_over` does."""
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        self.start_over(self.spark.range(0).select(null_columns))

    def create_if_absent(self, schema: StructType) -> "Table":
        if not self.exists():
            self.create(schema)
        return self

    def start_over(self, df: DataFrame) -> None:
        """Recreate the table from `df`. Its streams get new checkpoints and reload every file."""
        self._write(WriteMode.CREATE, df.write.parquet)

    def seed(self, df: DataFrame, partition_col: Column | None = None) -> None:
        """Initialise the table with `df`. Does nothing if the table exists."""
        if not self.exists():
            self._write(WriteMode.REPLACE, _make_parquet_writer(df, partition_col))

    def replace(
        self, df: DataFrame, expected_rows: int | None = None, label: str = "batch"
    ) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame over the written files.

        If the written row count differs from `expected_rows`, raise and leave the table unchanged.
        """

        def write_and_verify(path: str) -> None:
            df.write.parquet(path)
            if expected_rows is None:
                return
            actual_rows = self._read_folders([path], df.schema).count()
            if actual_rows != expected_rows:
                raise ValueError(
                    f"{self.path} should get {expected_rows} rows, not {actual_rows}"
                )

        return self._read_folders(
            [self._write(WriteMode.REPLACE, write_and_verify, label)], df.schema
        )

    def replace_files(self, write_fn: Callable[[str], None]) -> str:
        """Overwrite the table with the files that `write_fn` writes, and return their directory."""
        return self._write(WriteMode.REPLACE, write_fn, _OTHER_FILES)

    def append(
        self, df: DataFrame, label: str, partition_col: Column | None = None
    ) -> None:
        """Append `df`, partitioned by `partition_col`, unless `label` is already committed."""
        self._write_once(
            WriteMode.APPEND, _make_parquet_writer(df, partition_col), label
        )

    def replace_parts(self, df: DataFrame, label: str, partition_col: Column) -> None:
        """Overwrite the partitions present in `df`, unless `label` is already committed.

        Every earlier non-empty write must have been partitioned by the same `partition_col`.
        """
        self._write_once(
            WriteMode.REPLACE_PARTS, _make_parquet_writer(df, partition_col), label
        )

    def compact(self) -> None:
        """Compact small writes into one, preserving partitions and stream checkpoints."""
        path_partition = F.regexp_extract(
            "_metadata.file_path", "/part=([^/]+)/[^/]+$", 1
        )
        partition_col = F.coalesce(
            F.nullif(path_partition, F.lit("")),
            F.lit(_DEFAULT_PARTITION.removeprefix("part=")),
        )
        is_partitioned = any(
            "/part=" in path.removeprefix(self.path) for path in self.folders()
        )
        self._write(
            WriteMode.REPLACE,
            _make_parquet_writer(
                self.read(), partition_col if is_partitioned else None
            ),
        )

    def publish(self) -> None:
        """Publish the current snapshot as a view in each database. Runs after every write."""
        for database in self._warehouse.databases():
            if self.last_label() != _OTHER_FILES:
                catalog.create_database(
                    self.spark, database, f"{self._warehouse.root}/_database"
                )
                catalog.create_or_replace_view(
                    self.spark, database, self.path, self.folders()
                )

    def last_label(self) -> str:
        return self._writes()[-1].label

    def holds(self, label: str) -> bool:
        """Return whether `label` has been committed since the table was last created."""
        return any(
            commit.label == label for commit in self._writes_since(WriteMode.CREATE)
        )

    def _writes(self) -> list[Write]:
        return [Write.from_name(name) for name in self._done.names()]

    def _writes_since(self, *modes: WriteMode) -> list[Write]:
        """Return commits from the latest one in `modes` onwards, or all commits if none match."""
        commits = self._writes()
        start_indices = [
            index for index, commit in enumerate(commits) if commit.mode in modes
        ]
        return commits[max(start_indices, default=0) :]

    def _parts_of(self, write_name: str) -> dict[str, str]:
        path = f"{self.path}/{write_name}"
        partitions = Folder(self.spark, path).names("part=*")
        return {partition: f"{path}/{partition}" for partition in partitions} or {
            _DEFAULT_PARTITION: path
        }

    def _write_once(
        self, mode: WriteMode, write_fn: Callable[[str], None], label: str
    ) -> None:
        if self.holds(label):
            # The job may have stopped after committing but before publishing.
            self.publish()
        else:
            self._write(mode, write_fn, label)

    def _write(
        self, mode: WriteMode, write_fn: Callable[[str], None], label: str = "batch"
    ) -> str:
        previous_commits = self._writes()
        version = previous_commits[-1].number + 1 if previous_commits else 1
        commit = Write(version, mode, uuid.uuid4().hex[:8], label)
        path = f"{self.path}/{commit.name}"
        write_fn(path)
        if self._writes() != previous_commits:
            raise RuntimeError(f"another job wrote to {self.path} at the same time")
        self._done.touch(commit.name)
        self.publish()
        return path

    def _read_folders(
        self, paths: Sequence[str], schema: StructType | None
    ) -> DataFrame:
        if not paths:
            return self._read_folders(self.folders()[:1], schema).filter(F.lit(False))
        reader = self.spark.read
        reader = (
            reader.option("mergeSchema", True)
            if schema is None
            else reader.schema(schema)
        )
        return reader.parquet(*map(escape_glob, paths))


class Warehouse:
    """A directory of tables. Defaults to a new one under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def table(self, name: str) -> Table:
        return Table(self, name)

    def table_names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if self.table(name).exists()
        ]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table `name` with `df` and return a DataFrame over the written files."""
        return self.table(name).replace(df)

    def publish_as(self, database: str) -> None:
        """Expose every table to SQL as `database.<name>`, refreshed on each later commit."""
        if database not in self.databases():
            Folder(self.spark, f"{self.root}/_published").touch(database)
        if names := self.table_names():
            map_concurrently(self.spark, lambda name: self.table(name).publish(), names)

    def databases(self) -> list[str]:
        return Folder(self.spark, f"{self.root}/_published").names()


def _make_parquet_writer(
    df: DataFrame, partition_col: Column | None
) -> Callable[[str], None]:
    if partition_col is None:
        return df.write.parquet
    # Rebalance to write few files per partition while still splitting large ones across tasks.
    return (
        df.withColumn("part", partition_col)
        .hint("rebalance", "part")
        .write.partitionBy("part")
        .parquet
    )
