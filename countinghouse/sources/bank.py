"""Readers for the bank's base tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countinghouse import schemas
from countinghouse.schemas import BaseTable
from countinghouse.sources.storage import Folder, escape_glob
from countinghouse.sources.warehouse import Warehouse


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, falling back to the warehouse table `name` there."""
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).exists():
        return spark.read.schema(schema).parquet(escape_glob(path))
    return Warehouse(spark, data_dir).table(name).read(schema)


class Bank:
    """Reader for the eight raw base tables in `data_dir`.

    Each table is a snapshot taken on first read, so later appends by feeds are not visible.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[BaseTable, DataFrame] = {}

    def read(self, table: BaseTable) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(
                self.spark, self.data_dir, table.name, table.schema
            )
        return self._tables[table]

    @property
    def ledger(self) -> DataFrame:
        return self.read(schemas.LEDGER)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schemas.ACCOUNTS)

    @property
    def clients(self) -> DataFrame:
        return self.read(schemas.CLIENTS)

    @property
    def links(self) -> DataFrame:
        return self.read(schemas.DISPOSITIONS)

    @property
    def cards(self) -> DataFrame:
        return self.read(schemas.CARDS)

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def loans(self) -> DataFrame:
        return self.read(schemas.LOANS)

    @property
    def districts(self) -> DataFrame:
        return self.read(schemas.DISTRICTS)
