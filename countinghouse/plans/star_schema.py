"""Star schema fact and dimension tables for dashboards.

Surrogate keys are hashes of natural keys, so facts derive their foreign keys without a join. The
hash of null identifies each dimension's unknown member. Facts join to clients through the
`account_owners` bridge table, whose shares sum to 1 per account, so totals can be grouped by any
client attribute without double counting.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from countinghouse.concurrency import map_concurrently
from countinghouse.functions.entries import txn_month, txn_year
from countinghouse.functions.fees import STANDARD_FEES, FeeSchedule
from countinghouse.operators.accounts import get_account_owners
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.operators.joins import (
    count_copies,
    lookup_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse

# Foreign key relationships as (child table, key column, parent table).
FOREIGN_KEYS = (
    ("fact_txn", "date_key", "dim_calendar"),
    ("fact_txn", "bank_key", "dim_bank"),
    ("fact_txn", "account_key", "dim_account"),
    ("fact_txn", "account_key", "account_owners"),
    ("account_owners", "client_key", "dim_client"),
)


def build_star_schema(
    warehouse: Warehouse, bank: Bank, fees: FeeSchedule = STANDARD_FEES
) -> dict[str, DataFrame]:
    """Overwrite all star schema tables, validate foreign keys and return the stored tables."""
    ledger = clean_ledger(bank.ledger)
    accounts = _group_dimension_members(
        union_by_name([bank.accounts, ledger.select("account_id")]), "account_id"
    )
    accounts = accounts.agg(F.max("account_type").alias("account_type"))
    attributes = F.max(F.struct("sex", "birth_date", "district_id")).alias("traits")
    clients = (
        _group_dimension_members(bank.clients, "client_id")
        .agg(attributes)
        .select("client_id", "traits.*")
    )
    regions = bank.districts.groupBy(F.col("district_code").alias("district_id"))
    regions = regions.agg(F.max("region").alias("region"))
    date_parts = txn_year(), F.quarter("date").alias("txn_quarter"), txn_month()
    model = {
        "fact_txn": ledger.select(
            *map(_surrogate_key, ("date", "bank", "account_id")),
            *("trans_id", "type", "operation", "amount"),
            fees.cost().alias("cost"),
        ),
        "dim_calendar": _group_dimension_members(ledger, "date").agg(
            _surrogate_key("date"), *date_parts
        ),
        "dim_bank": _group_dimension_members(ledger, "bank").agg(
            _surrogate_key("bank")
        ),
        "dim_account": accounts.select(_surrogate_key("account_id"), "*"),
        "dim_client": lookup_join(clients, regions, ["district_id"], "left").select(
            _surrogate_key("client_id"), "*"
        ),
        "account_owners": _allocate_owner_shares(accounts, bank),
    }
    tables = map_concurrently(
        bank.spark, lambda name: warehouse.store(name, model[name]), model
    )
    stored_model = dict(zip(model, tables, strict=True))
    validate_foreign_keys(stored_model)
    return stored_model


def validate_foreign_keys(model: Mapping[str, DataFrame]) -> None:
    """Raise `ValueError` if any relationship in `FOREIGN_KEYS` has orphaned keys."""
    violations = union_by_name(
        model[child_table]
        .select(key)
        .distinct()
        .join(model[parent_table].select(key).distinct(), key, "left_anti")
        .select(F.lit(parent_table).alias("table"))
        for child_table, key, parent_table in FOREIGN_KEYS
    )
    if tables := sorted(row.table for row in violations.distinct().collect()):
        raise ValueError(f"members are missing from {', '.join(tables)}")


def compute_totals_by_owner(model: Mapping[str, DataFrame]) -> DataFrame:
    """Sum weighted counts, amounts and costs by quarter, bank, account type, owner sex and region."""
    measures = {
        "weighted_txns": F.lit(1),
        "amount_total": F.col("amount"),
        "total_cost": F.col("cost"),
    }
    totals = (
        lookup_join(model["fact_txn"], model["dim_calendar"], ["date_key"])
        .groupBy("txn_year", "txn_quarter", "bank_key", "account_key")
        .agg(
            *(
                F.sum(measure.cast("decimal(24,2)")).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    for _, key, table in FOREIGN_KEYS[1:]:
        totals = lookup_join(totals, model[table], [key])
    return totals.groupBy(
        "txn_year", "txn_quarter", "bank", "account_type", "sex", "region"
    ).agg(
        *(
            F.zeroifnull(F.sum(F.col(name) * F.col("share"))).alias(name)
            for name in measures
        )
    )


def _surrogate_key(natural_key: str) -> Column:
    return F.xxhash64(natural_key).alias(f"{natural_key.removesuffix('_id')}_key")


def _group_dimension_members(df: DataFrame, natural_key: str) -> GroupedData:
    """Group rows by non-null natural key, adding an all-null group for the unknown member."""
    unknown_member = df.sparkSession.range(1).select(F.lit(None).alias(natural_key))
    return union_by_name([filter_not_null(df, natural_key), unknown_member]).groupBy(
        natural_key
    )


def _allocate_owner_shares(accounts: DataFrame, bank: Bank) -> DataFrame:
    """Split each account equally among known owners, or assign it to the unknown client if none."""
    known_owners = lookup_join(
        get_account_owners(bank.links), bank.clients, ["client_id"], "left_semi"
    )
    known_owners = lookup_join(
        known_owners,
        count_copies(known_owners, "account_id", name="owners"),
        ["account_id"],
    )
    share = F.coalesce(1 / F.col("owners"), F.lit(1.0)).alias("share")
    owned = lookup_join(known_owners, accounts, ["account_id"], "left_semi")
    unowned = accounts.join(
        known_owners.select("account_id").distinct(), "account_id", "left_anti"
    )
    return union_by_name([owned, unowned]).select(
        _surrogate_key("account_id"), _surrogate_key("client_id"), share
    )
