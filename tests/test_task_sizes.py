"""Task count scales with row count so that task size stays bounded."""

import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.loans import compute_vintage_arrears
from countinghouse.operators.performance import account_months
from countinghouse.operators.sizing import repartition_and_aggregate
from countinghouse.schemas import ACCOUNTS, LOANS
from tests.builders import make_df, make_ledger_df
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr("countinghouse.operators.sizing.ROWS_PER_TASK", 100)


def get_final_physical_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def test_account_months_partition_count_scales_with_ledger_size(spark, small_tasks):
    credit = {"type": "Credit", "balance": "2.50"}
    start_date = date(2021, 3, 1)
    entries = (
        credit | {"account_id": account_id, "date": start_date + timedelta(days)}
        for account_id in range(1000)
        for days in (0, 5, 9, 9)
    )
    accounts_df = make_df(spark, ACCOUNTS.schema, *[{"account_id": 0}] * 2)
    months_df = account_months(make_ledger_df(spark, *entries), accounts_df)
    partition_id = F.spark_partition_id()
    actual = collect_rows(
        months_df.select("account_id", "month_end_rows", "balance", partition_id)
    )
    expected = [(0, 4, Decimal(10))] + [
        (account_id, 2, Decimal(5)) for account_id in range(1, 1000)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) <= 50


def test_only_hot_keys_are_preaggregated_before_shuffle(spark):
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.sum("uses").alias("uses"))

    uniform_df = spark.range(30_000).select(
        (F.col("id") % 5000).alias("key"), F.lit(1).alias("uses")
    )
    key = F.col("key")
    skewed_df = uniform_df.withColumn(
        "key", F.when(key % 3 == 0, 0).when(key % 3 == 1, key)
    )
    for df, has_hot_keys in ((uniform_df, False), (skewed_df, True)):
        aggregated_df = repartition_and_aggregate(df, ["key"], sum_by_key, tasks=10)
        assert ("Union" in get_final_physical_plan(aggregated_df)) == has_hot_keys
        assert_same_rows(collect_rows(aggregated_df), collect_rows(sum_by_key(df)))


def test_vintage_arrears_sizes_partitions_by_loan_months_and_avoids_broadcast(
    spark, small_tasks
):
    terms = {"date": "2021-01-15", "duration": 12, "payments": 10}
    loans_df = make_df(
        spark,
        LOANS.schema,
        *(terms | {"account_id": account_id} for account_id in range(300)),
    )
    payment = {
        "date": "2021-10-05",
        "type": "Withdrawal",
        "purpose": "Loan payment",
        "amount": 90,
    }
    arrears_df = compute_vintage_arrears(loans_df, make_ledger_df(spark, payment))
    plan = get_final_physical_plan(arrears_df)
    assert "BroadcastHashJoin" not in plan
    assert (
        re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)
        == ["30"] * 3
    )
    arrears_by_month = {row[1]: row[2:6] for row in collect_rows(arrears_df)}
    assert arrears_by_month[8] == (300, 24_000, 24_000, 300)
    assert arrears_by_month[9] == (300, 27_000, 26_910, 299)
