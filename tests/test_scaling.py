"""Test properties that only matter at scale: data skew handling and efficient query plans."""

import io
import random
from collections import Counter
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators import joins
from countinghouse.operators.activity import flag_duplicate_ids
from countinghouse.operators.history import prune_history
from countinghouse.operators.joins import (
    count_copies,
    expand_copies,
    lookup_join,
    skew_aware_salted_join,
)
from countinghouse.operators.ledger_audits import deduplicate
from countinghouse.operators.sequences import filter_by_predecessor
from countinghouse.queries import quality
from countinghouse.queries.definitions import load_definition
from countinghouse.queries.directory import QUERIES
from countinghouse.schemas import DATE, INTEGER, columns
from countinghouse.sources.bank import Bank
from tests.builders import make_df, make_ledger_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

# Simulate cluster scale, where no table is small enough to broadcast and no partitions coalesce.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(90_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def lookup(skewed) -> DataFrame:
    return (
        skewed.groupBy("key")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 6 OR key % 2 = 0")
    )


def test_salting_distributes_hot_and_null_keys_without_aqe(skewed, lookup, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.adaptive.enabled": "false"})
    assert (
        get_max_partition_fraction(
            skew_aware_salted_join(skewed, lookup, ["key"], "left")
        )
        < 0.12
    )


def test_all_hot_keys_are_salted(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    df = spark.range(3_000_000).select((F.col("id") % 300).alias("key"))
    hot_keys_by_salt_count = joins._group_hot_keys_by_salt_count(df, F.xxhash64("key"))
    assert sum(map(len, hot_keys_by_salt_count.values())) == 300


def test_aqe_splits_skewed_partitions_for_lookup_join_but_not_plain_join(
    skewed, lookup, configure
):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    configure(NO_BROADCAST_OR_COALESCE_CONF | small_partition_conf)
    df = skewed.withColumn("weight", F.rand(0))
    assert get_max_partition_fraction(df.join(lookup, "key", "left")) > 0.33
    assert get_max_partition_fraction(lookup_join(df, lookup, ["key"], "left")) < 0.12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_joins_match_plain_join(skewed, lookup, how):
    expected = collect_rows(skewed.join(lookup, "key", how))
    assert_same_rows(collect_rows(lookup_join(skewed, lookup, ["key"], how)), expected)
    assert_same_rows(
        collect_rows(skew_aware_salted_join(skewed, lookup, ["key"], how)), expected
    )


def test_expand_copies_restores_rows_in_balanced_partitions(
    skewed, configure, monkeypatch
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr("countinghouse.operators.joins.REPEATS_PER_TASK", 700)
    expanded_df = expand_copies(count_copies(skewed, "key"))
    assert_same_rows(collect_rows(expanded_df), collect_rows(skewed))
    assert get_max_partition_fraction(expanded_df) < 0.12


def test_history_is_pruned_when_batch_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("countinghouse.operators.joins.BROADCAST_ROWS", 5)

    def make_key_date_df(pairs):
        rows = ({"key": key, "date": day and date(2021, 1, day)} for key, day in pairs)
        return make_df(spark, columns(key=INTEGER, date=DATE), *rows)

    history_df = make_key_date_df(
        [(day, day) for day in range(1, 32)] + [(50, None), (51, None)]
    )
    batch_df = make_key_date_df(
        [(2, 3), (2, 3), (50, None)] + [(key, 20) for key in range(100, 120)]
    )
    pruned_df = prune_history(history_df, batch_df, ["key"], within_days=1)
    assert sorted(key for key, _ in collect_rows(pruned_df)) == [2, 19, 20, 21, 50]


@pytest.mark.parametrize("sample", [0.0, 0.02, 1.0])
def test_predecessors_are_found_across_range_boundaries(
    spark, configure, monkeypatch, sample
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr("countinghouse.operators.sequences.CUT_SAMPLE", sample)
    rng = random.Random(1)
    pairs = [
        (rng.choice([0, 0, rng.randrange(9)]), rng.randrange(150)) for _ in range(400)
    ]
    pairs += [(0, 77)] * 200
    df = make_df(
        spark,
        columns(key=INTEGER, step=INTEGER),
        *({"key": k, "step": s} for k, s in pairs),
    )
    is_not_consecutive = ~(F.col("previous.step") + 1).eqNullSafe(F.col("step"))
    result_df = filter_by_predecessor(df, "key", ["step"], is_not_consecutive)
    expected, last_step_by_key = [], {}
    for key, step in sorted(pairs):
        if last_step_by_key.get(key) != step - 1:
            expected.append((key, step, last_step_by_key.get(key)))
        last_step_by_key[key] = step
    assert_same_rows(
        collect_rows(result_df.select("key", "step", "previous.step")), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "banking_kpi",
        "card_txns_per_client",
        "balance_continuity_audit",
        "dedup_transactions",
        "impute_bank_by_partner",
        "fk_orphans",
        "late_delivery_report",
    ],
)
def test_results_are_independent_of_partitioning_and_join_strategy(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr("countinghouse.operators.joins.BROADCAST_ROWS", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), load_definition(name), awkward_dir
    )


@pytest.mark.parametrize(
    ("query", "scan_detail"),
    [
        (
            quality.null_bank_rows_in_year,
            "IsNull(bank), GreaterThanOrEqual(date,2016-01-01)",
        ),
        (quality.null_bank_rows, "PushedFilters: [IsNull(bank)]"),
        (quality.banks_in_year, "GreaterThanOrEqual(date,2021-01-01)"),
        (quality.txns_per_year, "ReadSchema: struct<date:date,bank:string>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, query, scan_detail
):
    assert scan_detail in get_query_plan(query(spark, awkward_dir))


def test_flag_duplicate_ids_has_no_false_negatives(spark):
    id_counts = {
        -1: 2,
        -2: 1,
        0: 1,
        63: 2,
        64: 3,
        65: 1,
        200: 4,
        2**63 - 1: 2,
        2**40: 1,
        None: 2,
    }
    ledger_df = make_ledger_df(
        spark, *({"trans_id": trans_id} for trans_id in Counter(id_counts).elements())
    )
    flagged_df = flag_duplicate_ids(ledger_df).filter("id_may_repeat")
    assert {row.trans_id for row in flagged_df.collect()} == {
        -1,
        63,
        64,
        65,
        200,
        2**63 - 1,
    }


def test_deduplication_shuffles_ledger_once(spark, awkward_dir, configure, monkeypatch):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    monkeypatch.setattr("countinghouse.operators.joins.BROADCAST_ROWS", 0)
    result_df = deduplicate(Bank(spark, awkward_dir).ledger)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert plan.count("FileScan parquet [trans_id") == 1
