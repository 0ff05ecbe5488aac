"""Tests that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from countinghouse.operators.sketches import estimate_balance_quantiles
from countinghouse.queries import accounts, performance
from countinghouse.schemas import ACCOUNTS
from tests.builders import make_df, make_ledger_df
from tests.comparison import assert_same_rows, fetch_sql_rows, collect_rows


def assert_close_counts(
    approx_rows: list[tuple], exact_rows: list[tuple], key_size: int
) -> None:
    """Assert that group keys match and counts differ by at most 5% or 2, whichever is greater."""
    estimates_by_key = {row[:key_size]: row[key_size:] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        assert estimates_by_key[row[:key_size]] == pytest.approx(
            row[key_size:], rel=0.05, abs=2
        )


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    exact_sql = """
    SELECT bank, y, m, count(*), count(DISTINCT account_id)
    FROM (SELECT *, year(date) AS y, month(date) AS m FROM $clean_transactions)
    WHERE account_id IS NOT NULL AND date IS NOT NULL
    GROUP BY bank, ROLLUP (y, m)
    """
    approx_rows = collect_rows(performance.approx_active_accounts(spark, data_dir))
    assert_close_counts(approx_rows, fetch_sql_rows(data_dir, exact_sql), key_size=4)


def test_approx_banking_kpi_counts_are_within_tolerance(spark, data_dir):
    exact_rows = [row[:6] for row in fetch_sql_rows(data_dir, "FROM $banking_kpi")]
    assert_close_counts(
        collect_rows(performance.approx_banking_kpi(spark, data_dir)),
        exact_rows,
        key_size=4,
    )


def test_approx_balance_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = """
    SELECT account_type, year(date), list(balance ORDER BY balance)
    FROM $clean_transactions
    JOIN (SELECT DISTINCT account_id, account_type FROM bank_account) USING (account_id)
    WHERE balance IS NOT NULL
    GROUP BY ALL
    """
    groups = {
        (account_type, year): balances
        for account_type, year, balances in fetch_sql_rows(data_dir, exact_sql)
    }
    quantiles_df = accounts.approx_balance_quantiles(spark, data_dir)
    for account_type, year, count, *estimates in collect_rows(quantiles_df):
        balances = groups.pop((account_type, year))
        assert count == len(balances)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(balances, estimate) + 1
            max_rank = bisect_right(balances, estimate)
            tolerance = 0.005 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
    assert not groups


def test_quantiles_preserve_cent_precision_for_extreme_balances(spark):
    min_balance = Decimal("-9999999999999999.99")
    accounts_df = make_df(spark, ACCOUNTS.schema, {"account_id": 1})
    assert (
        estimate_balance_quantiles(
            make_ledger_df(spark, {"balance": min_balance}), accounts_df
        )
        .first()
        .p50
        == min_balance
    )


def test_frequent_counterparties_match_exact_counts(spark, data_dir):
    exact_sql = """
    SELECT account, count(*) FROM bank_txn WHERE account IS NOT NULL
    GROUP BY account HAVING 200 * count(*) >= (SELECT count(account) FROM bank_txn)
    """
    assert_same_rows(
        collect_rows(accounts.frequent_partners(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
    )
