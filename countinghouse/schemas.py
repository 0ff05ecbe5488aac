"""Schemas, keys, string length limits and landing folders for the eight base tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INTEGER = LongType()
TEXT = StringType()
DATE = DateType()
RATIO = DoubleType()
# Use decimals for money so that sums do not depend on task completion order.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class BaseTable:
    """A base table definition. Key and length constraints are audited but never enforced."""

    name: str
    landing_folder: str
    schema: StructType
    text_lengths: Mapping[str, int]
    parents: Mapping[str, "BaseTable"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The primary key column. Uniqueness is not enforced."""
        return self.columns[0]


DISTRICTS = BaseTable(
    name="bank_district",
    landing_folder="district",
    schema=columns(
        district_code=INTEGER,
        district_name=TEXT,
        region=TEXT,
        no_of_inhabitants=INTEGER,
        no_of_municipalities_with_inhabitants_less_499=INTEGER,
        no_of_municipalities_with_inhabitants_500_btw_1999=INTEGER,
        no_of_municipalities_with_inhabitants_2000_btw_9999=INTEGER,
        # Despite its name, this counts the municipalities above 10,000 inhabitants.
        no_of_municipalities_with_inhabitants_less_10000=INTEGER,
        no_of_cities=INTEGER,
        ratio_of_urban_inhabitants=RATIO,
        average_salary=INTEGER,
        no_of_entrepreneurs_per_1000_inhabitants=INTEGER,
        no_committed_crime_2017=INTEGER,
        no_committed_crime_2018=INTEGER,
    ),
    text_lengths={"district_name": 100, "region": 100},
)

ACCOUNTS = BaseTable(
    name="bank_account",
    landing_folder="Account",
    schema=columns(
        account_id=INTEGER,
        district_id=INTEGER,
        frequency=TEXT,
        date=DATE,
        account_type=TEXT,
        card_assigned=TEXT,
    ),
    text_lengths={"frequency": 40, "account_type": 40, "card_assigned": 20},
    parents={"district_id": DISTRICTS},
)

CLIENTS = BaseTable(
    name="bank_client",
    landing_folder="client",
    schema=columns(client_id=INTEGER, sex=TEXT, birth_date=DATE, district_id=INTEGER),
    text_lengths={"sex": 10},
    parents={"district_id": DISTRICTS},
)

# A disposition (or link) gives a client access to an account.
DISPOSITIONS = BaseTable(
    name="bank_disposition",
    landing_folder="disp",
    schema=columns(disp_id=INTEGER, client_id=INTEGER, account_id=INTEGER, type=TEXT),
    text_lengths={"type": 15},
    parents={"client_id": CLIENTS, "account_id": ACCOUNTS},
)

CARDS = BaseTable(
    name="bank_card",
    landing_folder="card",
    schema=columns(card_id=INTEGER, disp_id=INTEGER, type=TEXT, issued=DATE),
    text_lengths={"type": 10},
    parents={"disp_id": DISPOSITIONS},
)

ORDERS = BaseTable(
    name="bank_order",
    landing_folder="order",
    schema=columns(
        order_id=INTEGER,
        account_id=INTEGER,
        bank_to=TEXT,
        account_to=INTEGER,
        amount=MONEY,
    ),
    text_lengths={"bank_to": 45},
    parents={"account_id": ACCOUNTS},
)

LOANS = BaseTable(
    name="bank_loan",
    landing_folder="loan",
    schema=columns(
        loan_id=INTEGER,
        account_id=INTEGER,
        date=DATE,
        amount=INTEGER,
        duration=INTEGER,
        payments=INTEGER,
        status=TEXT,
    ),
    text_lengths={"status": 35},
    parents={"account_id": ACCOUNTS},
)

# In the ledger, `bank` and `account` identify the counterparty.
LEDGER = BaseTable(
    name="bank_txn",
    landing_folder="trnx",
    schema=columns(
        trans_id=INTEGER,
        account_id=INTEGER,
        date=DATE,
        type=TEXT,
        operation=TEXT,
        amount=INTEGER,
        balance=MONEY,
        purpose=TEXT,
        bank=TEXT,
        account=INTEGER,
    ),
    text_lengths={"type": 30, "operation": 40, "purpose": 40, "bank": 45},
    parents={"account_id": ACCOUNTS},
)

BASE_TABLES = (LEDGER, ACCOUNTS, CLIENTS, DISPOSITIONS, CARDS, ORDERS, LOANS, DISTRICTS)

# Names of the cleaned tables, which are stored alongside the base tables.
CLEAN_CLIENTS = "client_age"
CLEAN_LEDGER = "clean_transactions"

# Schema of the offer history, which is not a base table and has no landing folder.
CAMPAIGN = columns(
    offer_id=INTEGER,
    client_id=INTEGER,
    date=DATE,
    offer=TEXT,
    contact=TEXT,
    outcome=TEXT,
)
