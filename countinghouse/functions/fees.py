"""The bank's processing costs for ledger entries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from countinghouse import labels

# The precision is low enough for Spark to sum costs as 64-bit integers.
COST_TYPE = DecimalType(8, 2)


@dataclass(frozen=True)
class FeeSchedule:
    """Fee schedule with three additive charges: by entry type, by amount and by operation."""

    by_type: Mapping[str, Decimal]
    other_type: Decimal
    # (inclusive upper bound, charge) pairs in ascending order of bound.
    by_amount: Sequence[tuple[int, Decimal]]
    # Charge for amounts that are null or exceed the highest bound.
    other_amount: Decimal
    by_operation: Mapping[str, Decimal]
    high_cost_from: Decimal

    def cost(self) -> Column:
        """Compute each entry's cost from its `type`, `amount` and `operation`. Never null."""
        type_cases = [
            (F.col("type") == name, fee) for name, fee in self.by_type.items()
        ]
        amount_cases = [
            (F.col("amount") <= bound, fee) for bound, fee in self.by_amount
        ]
        return (
            _first_matching_charge(type_cases, self.other_type)
            + _first_matching_charge(amount_cases, self.other_amount)
            + self.operation_charge("operation")
        ).cast(COST_TYPE)

    def operation_charge(self, column: str) -> Column:
        """Return the charge for the operation in `column`, or 0 if the operation is unknown."""
        operation_cases = [
            (F.col(column) == name, fee) for name, fee in self.by_operation.items()
        ]
        return _first_matching_charge(operation_cases, Decimal(0))

    def is_high_cost(self) -> Column:
        return self.cost() >= F.lit(self.high_cost_from)


def _first_matching_charge(
    cases: Sequence[tuple[Column, Decimal]], default: Decimal
) -> Column:
    charge = F.lit(default).cast(COST_TYPE)
    for condition, fee in reversed(cases):
        charge = F.when(condition, F.lit(fee).cast(COST_TYPE)).otherwise(charge)
    return charge


# The bank's standard processing charges.
STANDARD_FEES = FeeSchedule(
    by_type={labels.WITHDRAWAL: Decimal("3.00")},
    other_type=Decimal("2.00"),
    by_amount=(
        (1_000, Decimal("0.50")),
        (10_000, Decimal("1.00")),
        (50_000, Decimal("2.00")),
    ),
    other_amount=Decimal("3.00"),
    by_operation={
        labels.CASH_WITHDRAWAL: Decimal("1.00"),
        labels.REMITTANCE: Decimal("2.00"),
        labels.INTEREST_CREDIT: Decimal("-1.00"),
        labels.ELECTRONIC_TRANSFER: Decimal("0.50"),
        labels.CASH_CREDIT: Decimal("1.00"),
        labels.CARD_WITHDRAWAL: Decimal("2.00"),
    },
    high_cost_from=Decimal("7.00"),
)
