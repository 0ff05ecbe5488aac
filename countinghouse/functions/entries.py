"""Column expressions for ledger entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse import labels


def is_credit() -> Column:
    return F.col("type") == labels.CREDIT


def is_withdrawal() -> Column:
    return F.col("type") == labels.WITHDRAWAL


def is_cash() -> Column:
    return F.col("operation").isin(labels.CASH_CREDIT, labels.CASH_WITHDRAWAL)


def is_card_withdrawal() -> Column:
    return F.col("operation") == labels.CARD_WITHDRAWAL


def is_client_activity() -> Column:
    """Match all entries except interest credits, which the bank posts automatically."""
    return ~F.col("operation").eqNullSafe(labels.INTEREST_CREDIT)


def txn_year() -> Column:
    return F.year("date").alias("txn_year")


def txn_month() -> Column:
    return F.month("date").alias("txn_month")


def last_entry() -> Column:
    """Aggregate to a struct of the latest entry's `date`, `trans_id` and `balance`.

    Ties on date are broken by the highest `trans_id` (nulls rank lowest), then the highest
    balance, so the result is independent of row order. Entries with a null date or balance are
    ignored.
    """
    has_date_and_balance = F.col("date").isNotNull() & F.col("balance").isNotNull()
    return F.max(F.when(has_date_and_balance, F.struct("date", "trans_id", "balance")))


def latest_date(ledger: DataFrame) -> Column:
    """Return the latest date in `ledger` as a scalar subquery usable from any DataFrame."""
    return ledger.select(F.max("date")).scalar()
