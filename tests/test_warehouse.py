from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from countinghouse.schemas import INTEGER, TEXT, columns
from countinghouse.sources.scratch import discard, materialize, get_checkpoint_dir
from countinghouse.sources.storage import Folder
from tests.builders import make_df
from tests.comparison import collect_rows

SCHEMA = columns(id=INTEGER, text=TEXT)


@pytest.fixture
def table(warehouse):
    return warehouse.table("things")


@pytest.fixture
def things(spark):
    return lambda *pairs: make_df(
        spark, SCHEMA, *({"id": key, "text": text} for key, text in pairs)
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted(collect_rows(table.read()))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    names = [" a, b ", "100%20", "part=1", "two\nlines", "é[*]"]
    assert Folder(spark, str(tmp_path)).names() == []
    for name in names:
        (tmp_path / name).mkdir()
    assert Folder(spark, str(tmp_path)).names() == names
    assert Folder(spark, str(tmp_path)).names("part=*") == ["part=1"]


def test_reader_lists_only_new_writes(warehouse, table, things, monkeypatch):
    table.append(things((1, "a")), "first", F.col("id"))
    table.folders()
    warehouse.table("things").append(things((2, "b")), "second", F.col("id"))
    listed_paths, original_names = [], Folder.names

    def record_listing(folder: Folder, pattern: str | None = None) -> list[str]:
        listed_paths.append(folder.absolute_path)
        return original_names(folder, pattern)

    monkeypatch.setattr(Folder, "names", record_listing)
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]
    assert not any(path.endswith("-first") for path in listed_paths)


def test_table_can_be_overwritten_from_its_own_data(table, things):
    original_df = table.replace(things((1, "a")))
    table.replace(original_df.withColumn("text", F.upper("text")))
    assert read_sorted_rows(table) == [(1, "A")]
    assert collect_rows(original_df) == [(1, "a")]
    assert len(table.obsolete_folders()) == 1


def test_failed_write_preserves_previous_version(table, things):
    original_df = table.replace(things((1, "a")))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            original_df.withColumn("text", F.raise_error("broken row").cast("string"))
        )
    with pytest.raises(ValueError, match="should get 2 rows"):
        table.replace(things((2, "b")), expected_rows=2)
    assert read_sorted_rows(table) == [(1, "a")]


def test_append_is_idempotent_per_label_across_compaction(table, things):
    checkpoint_dir = table.progress_folder("feed")
    table.append(things((1, "a")), "first")
    table.append(things((1, "a")), "second")
    table.compact()
    table.append(things((1, "a")), "second")
    assert read_sorted_rows(table) == [(1, "a"), (1, "a")]
    assert table.progress_folder("feed") == checkpoint_dir


def test_recreating_table_resets_data_checkpoints_and_labels(table, things):
    table.create(SCHEMA)
    checkpoint_dir = table.progress_folder("feed")
    table.append(things((1, "a")), "first")
    table.create(SCHEMA)
    assert (table.read().schema, read_sorted_rows(table)) == (SCHEMA, [])
    assert table.progress_folder("feed") != checkpoint_dir
    table.append(things((2, "b")), "first")
    assert read_sorted_rows(table) == [(2, "b")]


def test_partition_overwrite_preserves_other_partitions_across_compaction(
    table, things
):
    table.seed(things((1, "a"), (1, "b"), (2, "c")), F.col("id"))
    table.replace_parts(things((1, "d"), (3, "e")), "first", F.col("id"))
    table.compact()
    table.replace_parts(things((3, "f"), (3, "f")), "second", F.col("id"))
    table.replace_parts(things((1, "replayed")), "first", F.col("id"))
    assert read_sorted_rows(table) == [(1, "d"), (2, "c"), (3, "f"), (3, "f")]
    assert collect_rows(table.read(parts=[2, 9])) == [(2, "c")]
    assert collect_rows(table.read(parts=[9])) == []


def test_published_table_reflects_every_write(spark, warehouse, table, things):
    warehouse.publish_as("current")
    table.seed(things((1, "a"), (2, "b")), F.col("id"))
    assert spark.table("current.things").count() == 2
    table.replace_parts(things((1, "c")), "first", F.col("id"))
    table.append(things((3, "d")), "second")
    assert sorted(collect_rows(spark.table("current.things"))) == [
        (1, "c"),
        (2, "b"),
        (3, "d"),
    ]


def test_only_scratch_results_can_be_discarded(table, things):
    with pytest.raises(KeyError):
        discard(table.replace(things((1, "a"))))
    assert read_sorted_rows(table) == [(1, "a")]


def test_slower_concurrent_writer_fails(table, things):
    def write_with_conflict(output_dir: str) -> None:
        table.replace(things((1, "fast")))
        things((1, "slow")).write.parquet(output_dir)

    with pytest.raises(RuntimeError, match="at the same time"):
        table.replace_files(write_with_conflict)
    assert read_sorted_rows(table) == [(1, "fast")]


def test_materialize_writes_to_checkpoint_dir(spark, things):
    for path in materialize(things((1, "a")), "things").inputFiles():
        assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
