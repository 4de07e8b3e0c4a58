"""The bank's input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schema
from ledgerloom.operators.joins import estimated_size_bytes
from ledgerloom.sources.files import Folder

INPUT_SCHEMAS = {
    "landed_transactions": schema.LANDED,
    "source_transactions": schema.TRANSACTION,
    "txn_messages": schema.MESSAGE,
    "bank_accounts": schema.ACCOUNT,
    "bank_customers": schema.CUSTOMER,
    "alert_marks": schema.ALERT_MARK,
    "fraud_reviews": schema.VERDICT,
}

Inputs = str | Mapping[str, str]
"""A directory containing each table as `<name>.parquet`, or a mapping from table name to path."""


class Tables:
    """Reads the input tables with their declared schemas.

    Each table's files are listed once, so all steps of a run see the same snapshot while ingestion continues.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self._spark = spark
        self._inputs = inputs
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        if isinstance(self._inputs, Mapping):
            return self._inputs[name]
        return f"{self._inputs}/{name}.parquet"

    def folder(self, name: str) -> Folder:
        """Return the named table's directory, which must exist."""
        folder = Folder(self._spark, self.path(name))
        if not folder.exists():
            raise FileNotFoundError(f"{name} is not at {folder.path}")
        return folder

    def read(self, name: str) -> DataFrame:
        """Read the named table, reusing the DataFrame on later calls."""
        if name not in self._opened:
            self._opened[name] = self._spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def checked(self, name: str, may_be_empty: bool = False) -> DataFrame:
        """Read the named table after validating that its files are Parquet and have the declared columns."""
        if may_be_empty and not estimated_size_bytes(self.read(name)):
            return self.read(name)
        missing_cols = set(INPUT_SCHEMAS[name].names) - set(
            self._spark.read.parquet(self.path(name)).columns
        )
        if missing_cols:
            raise ValueError(f"{name} lacks the columns {sorted(missing_cols)}")
        return self.read(name)

    @property
    def transactions(self) -> DataFrame:
        """Transactions ingested so far, including duplicate IDs and exact duplicate rows."""
        return self.read("landed_transactions")

    @property
    def source(self) -> DataFrame:
        """The operational source table, with one row per transaction ID."""
        return self.read("source_transactions")

    @property
    def messages(self) -> DataFrame:
        """Stored messages with their topic partitions and offsets."""
        return self.read("txn_messages")

    @property
    def accounts(self) -> DataFrame:
        """One row per account, with its owner."""
        return self.read("bank_accounts")

    @property
    def customers(self) -> DataFrame:
        """One row per customer."""
        return self.read("bank_customers")

    @property
    def alert_marks(self) -> DataFrame:
        """The latest alert for each account, as recorded by a previous consumer."""
        return self.read("alert_marks")

    @property
    def verdicts(self) -> DataFrame:
        """Analysts' fraud verdicts, at most one per transaction ID."""
        return self.read("fraud_reviews")
