"""Materialized insight tables that are updated incrementally from new messages instead of being rebuilt."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.clock import utc_month
from ledgerloom.functions.money import total
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.insights.accounts import (
    ACCOUNT_MONTH,
    compute_monthly_aggregates,
    summarize_months,
)
from ledgerloom.insights.balances import build_balance_report, to_balance_changes
from ledgerloom.operators.dates import dates_between, distinct_dates, on_dates
from ledgerloom.operators.levels import merge_summaries, summarize_running_sums
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import LANDED, MESSAGE, POSITION, SENDER
from ledgerloom.sources.batch_tables import SEED_BATCH_ID, AppendTable, KeyedTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch, materialize
from ledgerloom.sources.tables import Inputs, Tables

_FIELDS = [
    SENDER,
    "timestamp",
    "transaction_type",
    "amount",
    "device_type",
    "transaction_date",
]
_JOURNAL_SCHEMA = StructType(
    [*(MESSAGE[name] for name in POSITION), *(LANDED[name] for name in _FIELDS)]
)

_MONTH_KEY_SCHEMA = "sender_account_id string, year int, month int"
_TALLY_SCHEMA = f"{_MONTH_KEY_SCHEMA}, device_type string, transaction_type string, rows long, amount decimal(20,2), first_day date"
_MONTHLY_SCHEMA = (
    f"{_MONTH_KEY_SCHEMA}, monthly_transactions long, monthly_volume decimal(20,2), transaction_type_diversity long, "
    "primary_device string, device_usage_count long, refreshed boolean"
)
_MONTH_BALANCES_SCHEMA = (
    "account_id string, month date, opening decimal(20,2), closing decimal(20,2), highest decimal(20,2), "
    "lowest decimal(20,2), level_sum decimal(38,2), rows long, until timestamp"
)
_ACCOUNT_BALANCES_SCHEMA = (
    "account_id string, opening_balance decimal(20,2), current_balance decimal(20,2), highest_balance decimal(20,2), "
    "lowest_balance decimal(20,2), avg_balance double, last_updated timestamp, refreshed boolean"
)


class IncrementalInsight(ABC):
    """A summary table backed by stored partial aggregates, from which any of its rows can be recomputed.

    Messages are first appended to a journal, which skips topic positions it already holds so each is ingested
    only once. Every journal batch then updates the affected partial aggregates and summary rows; a batch left
    incomplete by a failure is finished by the next `apply`.
    """

    def __init__(self, folder: Folder, landed_df: DataFrame, summary: KeyedTable):
        self._landed = landed_df.select(_FIELDS)
        self._journal = AppendTable(folder / "journal", _JOURNAL_SCHEMA)
        self.summary = summary

    def build(self) -> None:
        """Build the initial summary from the landed rows, unless it already exists."""
        if not self.summary.batches():
            self.summary.upsert(
                self._seed().withColumn("refreshed", F.lit(False)), SEED_BATCH_ID
            )

    def apply(self, messages_df: DataFrame) -> DataFrame:
        """Apply the valid messages that haven't been processed yet, and return the updated summary."""
        self.build()
        new_df = parse_valid_transactions(messages_df, keep=POSITION).join(
            self._journal.read(), POSITION, "left_anti"
        )
        new_batch_id = max(self._journal.batches(), default=SEED_BATCH_ID) + 1
        self._journal.append(new_df, new_batch_id)
        for batch_id in range(max(self.summary.batches()) + 1, new_batch_id + 1):
            updates_df = self._refresh(self._journal.changes(batch_id), batch_id)
            self.summary.upsert(
                updates_df.withColumn("refreshed", F.lit(True)), batch_id
            )
        return self.summary.read()

    @abstractmethod
    def _seed(self) -> DataFrame:
        """Store the partial aggregates of the landed rows, and return their summary rows."""

    @abstractmethod
    def _refresh(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the partial aggregates affected by the journal batch `batch_df`, and return their summary rows."""


class IncrementalMonthly(IncrementalInsight):
    """Incremental `account_monthly`. Its partial aggregates are additive, so updates never read landed rows."""

    def __init__(self, folder: Folder, landed_df: DataFrame):
        super().__init__(
            folder,
            landed_df,
            KeyedTable(folder / "summary", _MONTHLY_SCHEMA, ACCOUNT_MONTH),
        )
        self._tallies = AppendTable(
            folder / "tallies", _TALLY_SCHEMA, by_date="first_day"
        )

    def _seed(self) -> DataFrame:
        return summarize_months(self._store_tallies(self._landed, SEED_BATCH_ID))

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_aggregates_df = self._store_tallies(batch_df, batch_id)
        return summarize_months(
            self._tallies.read(before=batch_id + 1)
            .filter(
                on_dates(distinct_dates(batch_aggregates_df, "first_day"), "first_day")
            )
            .join(
                batch_aggregates_df.select(ACCOUNT_MONTH).distinct(),
                ACCOUNT_MONTH,
                "left_semi",
            )
            .groupBy(*ACCOUNT_MONTH, "device_type", "transaction_type")
            .agg(F.sum("rows").alias("rows"), total().alias("amount"))
        )

    def _store_tallies(self, df: DataFrame, batch_id: int) -> DataFrame:
        aggregates_df = compute_monthly_aggregates(df).withColumn(
            "first_day", F.make_date("year", "month", F.lit(1))
        )
        return self._tallies.append(aggregates_df, batch_id)


class IncrementalBalance(IncrementalInsight):
    """Incremental `account_balance`. Each partial aggregate summarizes one account-month from a zero balance.

    A late-arriving message therefore changes only one partial aggregate. That month's rows are reread, and
    merging the partial aggregates carries the change into all later balances.
    """

    def __init__(self, folder: Folder, landed_df: DataFrame, accounts_df: DataFrame):
        super().__init__(
            folder,
            landed_df,
            KeyedTable(folder / "summary", _ACCOUNT_BALANCES_SCHEMA, ["account_id"]),
        )
        self._months = KeyedTable(
            folder / "months", _MONTH_BALANCES_SCHEMA, ["account_id", "month"]
        )
        self._accounts = accounts_df

    def _seed(self) -> DataFrame:
        self._store_months(self._bookings(self._landed), self._landed, SEED_BATCH_ID)
        return build_balance_report(
            merge_summaries(self._months.read(), self.summary.keys)
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # Unlike the account ID, this join key is never null. A hash collision only recomputes an extra month.
        key_hash = F.xxhash64(*self._months.keys).alias("part")
        affected_df = materialize(
            self._bookings(batch_df).select(*self._months.keys, key_hash).distinct()
        )
        history_df = self._landed.union(
            self._journal.read(before=batch_id + 1).select(_FIELDS)
        )
        pruned_df = history_df.filter(
            on_dates(dates_between(affected_df, F.col("month"), F.last_day("month")))
        )
        changes_df, sample_df = (
            self._bookings(df).select("*", key_hash)
            for df in (pruned_df, skew_sample(pruned_df))
        )
        self._store_months(
            lookup(
                changes_df, affected_df.select("part"), ["part"], "left_semi", sample_df
            ),
            pruned_df,
            batch_id,
        )
        account_months_df = self._months.matching(
            affected_df.select(self.summary.keys), before=batch_id + 1
        )
        return build_balance_report(
            merge_summaries(account_months_df, self.summary.keys)
        )

    def _bookings(self, df: DataFrame) -> DataFrame:
        return to_balance_changes(df, self._accounts).withColumn("month", utc_month())

    def _store_months(
        self, changes_df: DataFrame, transactions_df: DataFrame, batch_id: int
    ) -> None:
        sample_df = self._bookings(skew_sample(transactions_df))
        self._months.upsert(
            summarize_running_sums(
                changes_df, self._months.keys, "timestamp", "change", sample_df
            ),
            batch_id,
        )


def run_incremental_account_monthly(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the monthly table from the landed rows and update it from the stored messages."""
    tables = Tables(spark, inputs)
    table = IncrementalMonthly(
        folder_or_scratch(spark, output, "monthly"), tables.transactions
    )
    return table.apply(tables.messages)


def run_incremental_account_balance(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the balance table from the landed rows and update it from the stored messages."""
    tables = Tables(spark, inputs)
    table = IncrementalBalance(
        folder_or_scratch(spark, output, "balance"),
        tables.transactions,
        tables.accounts,
    )
    return table.apply(tables.messages)
