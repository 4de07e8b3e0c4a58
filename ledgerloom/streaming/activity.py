"""Daily totals per account, updated incrementally from the stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerloom.fraud.daily import (
    DAILY_AMOUNT,
    DAILY_COUNT,
    daily_activity_flags,
    with_fraud_flag,
)
from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_start,
)
from ledgerloom.functions.money import coalesce_zero, total
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.operators.dates import distinct_dates, on_dates
from ledgerloom.schema import ACCOUNT_DAY, ARRIVAL_ORDER, LANDED, MESSAGE
from ledgerloom.sources.batch_tables import AppendTable, KeyedTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.replay import replay

_TOTALS_SCHEMA = f"sender_account_id string, transaction_date date, {DAILY_COUNT} long, {DAILY_AMOUNT} decimal(20,2)"


class DailyActivity(StreamJob):
    """Maintains the count, amount and fraud flag per account and day, including arbitrarily late messages.

    This requires unbounded state, covering every day seen. Use `ClosingDailyActivity` to bound it.
    """

    def __init__(self, folder: Folder, limits: FraudLimits = DEFAULT_LIMITS):
        super().__init__(folder)
        self.limits = limits
        self.activity = KeyedTable(
            folder / "activity", f"{_TOTALS_SCHEMA}, is_fraud boolean", ACCOUNT_DAY
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        totals_df = daily_activity_flags(
            parse_valid_transactions(topic.stream()), self.limits
        )
        return [
            self._per_unwritten_batch(totals_df, self.activity, self.activity.upsert)
        ]

    def result(self) -> DataFrame:
        return self.activity.read()


class ClosingDailyActivity(StreamJob):
    """Maintains daily totals that are finalized `open_for` after the day ends; late messages go to a side table.

    Lateness depends only on a message's own arrival time, so it is unaffected by batch boundaries or partition lag.
    No streaming state is kept between batches: each batch merges its messages into the stored totals and reads only
    the affected dates, so a finalized day is never reloaded.
    """

    def __init__(
        self,
        folder: Folder,
        limits: FraudLimits = DEFAULT_LIMITS,
        open_for: timedelta = 48 * HOUR,
    ):
        super().__init__(folder)
        self.limits = limits
        self._open_for = open_for
        self.on_time = KeyedTable(
            folder / "activity", _TOTALS_SCHEMA, ACCOUNT_DAY, by_date="transaction_date"
        )
        self.late = AppendTable(
            folder / "late",
            StructType([*(MESSAGE[name] for name in ARRIVAL_ORDER), *LANDED]),
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        return [
            self._per_cached_batch(
                parse_valid_transactions(topic.stream(), keep=ARRIVAL_ORDER),
                self._store,
            )
        ]

    def result(self) -> DataFrame:
        totals_df = (
            self.on_time.read()
            .unionByName(self.late.read(), allowMissingColumns=True)
            .groupBy(ACCOUNT_DAY)
            .agg(
                F.zeroifnull(F.sum(DAILY_COUNT)).alias(DAILY_COUNT),
                coalesce_zero(total(DAILY_AMOUNT)).alias(DAILY_AMOUNT),
                F.count("amount").alias("late_count"),
                coalesce_zero(total()).alias("late_amount"),
            )
        )
        return with_fraud_flag(totals_df, self.limits).select(
            *ACCOUNT_DAY,
            DAILY_COUNT,
            DAILY_AMOUNT,
            "is_fraud",
            "late_count",
            "late_amount",
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = micros_between(
            period_start("timestamp", DAY), "arrived_at"
        ) >= to_micros(DAY + self._open_for)
        on_time_df = batch_df.filter(~is_late)

        def filter_to_batch_keys(stored_df: DataFrame) -> DataFrame:
            pruned_df = stored_df.filter(on_dates(distinct_dates(on_time_df)))
            return pruned_df.join(
                on_time_df.select(ACCOUNT_DAY).distinct(), ACCOUNT_DAY, "left_semi"
            )

        totals_df = (
            self.on_time.read(batch_id, filter_to_batch_keys)
            .union(on_time_df.select(*ACCOUNT_DAY, F.lit(1), "amount"))
            .groupBy(ACCOUNT_DAY)
            .agg(
                F.sum(DAILY_COUNT).alias(DAILY_COUNT),
                total(DAILY_AMOUNT).alias(DAILY_AMOUNT),
            )
        )
        self.on_time.upsert(totals_df, batch_id)
        self.late.append(batch_df.filter(is_late), batch_id)


def run_stream_daily_activity(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replay the stored messages as a stream to compute daily totals and fraud flags."""
    return replay(
        DailyActivity(folder_or_scratch(spark, output, "activity"), limits),
        Tables(spark, inputs),
    )


def run_stream_daily_activity_closing(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replay the stored messages as a stream to compute daily totals, finalized 48 hours after each day ends."""
    job = ClosingDailyActivity(folder_or_scratch(spark, output, "closing"), limits)
    return replay(job, Tables(spark, inputs))
