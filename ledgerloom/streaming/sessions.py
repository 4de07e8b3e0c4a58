"""Streaming sessionization of account activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period,
    shift_timestamp,
    utc_date,
)
from ledgerloom.functions.money import total
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.operators.dates import dates_between, on_dates
from ledgerloom.schema import SENDER
from ledgerloom.sources.batch_tables import KeyedTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.replay import replay

_SESSION_SCHEMA = (
    "sender_account_id string, session_start timestamp, session_end timestamp, "
    "transaction_count long, total_amount decimal(20,2), filed_under date"
)


class AccountSessions(StreamJob):
    """Maintains each account's sessions, which end after more than `gap` without a transaction.

    Spark's built-in session windows drop late messages, but a late message can merge two sessions. Each batch is
    therefore merged with the stored sessions it may affect. Messages in the same `gap`-long time bucket always share
    a session and are pre-aggregated into one partial session, so even a hot account sends a task one row per bucket.
    """

    def __init__(self, folder: Folder, gap: timedelta = 30 * MINUTE):
        super().__init__(folder)
        self._gap = gap
        self.table = KeyedTable(
            folder / "sessions",
            _SESSION_SCHEMA,
            [SENDER, "session_start"],
            by_date="filed_under",
        )

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        transactions = parse_valid_transactions(topic.stream()).select(
            SENDER, "timestamp", "amount"
        )
        return [self._per_cached_batch(transactions, self._merge)]

    def result(self) -> DataFrame:
        return self.table.read().drop("filed_under")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = batch.groupBy(
            SENDER, period("timestamp", self._gap).alias("period")
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("transaction_count"),
            total().alias("total_amount"),
        )
        stored_sessions = self.table.read(
            batch_id, lambda stored: self._within_reach(stored, batch)
        )
        is_new = F.col("period").isNotNull()
        sender_window = Window.partitionBy(SENDER).orderBy("session_start")
        previous_end = F.max("session_end").over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            micros_between(previous_end, "session_start") <= to_micros(self._gap)
        ).eqNullSafe(True)
        # Assign each row to its merged session. A stored session also emits a tombstone for its old start time,
        # which deletes it unless a merged session still has that start.
        target_keys = F.stack(
            F.lit(2),
            "joins",
            F.lit(True),
            F.when(~is_new, F.col("session_start")),
            F.lit(False),
        )
        is_part = F.col("is_part")
        start_changed = F.col("joins") != F.col("session_start")
        is_short_session = micros_between("session_start", "session_end") <= to_micros(
            DAY
        )
        changed_sessions = (
            partial_sessions.unionByName(stored_sessions, allowMissingColumns=True)
            .withColumn("opens", F.when(~is_within_gap, F.col("session_start")))
            .withColumn("joins", F.max("opens").over(sender_window))
            .select(
                "*",
                (is_new | start_changed).alias("changes"),
                target_keys.alias("start", "is_part"),
            )
            .filter(F.col("start").isNotNull())
            .groupBy(SENDER, F.col("start").alias("session_start"))
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum(F.when(is_part, F.col("transaction_count"))).alias(
                    "transaction_count"
                ),
                total(F.when(is_part, F.col("total_amount"))).alias("total_amount"),
                F.bool_or("changes").alias("changes"),
            )
            .filter("changes")
            .withColumn(
                "filed_under", F.when(is_short_session, utc_date("session_start"))
            )
        )
        self.table.upsert(
            changed_sessions, batch_id, delete_if=F.col("transaction_count").isNull()
        )

    def _within_reach(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the stored sessions that may merge with their account's new messages.

        Sessions are partitioned by start date, with those longer than a day in the null partition. However late a
        message is, only the adjacent date partitions and those few long sessions are read.
        """
        first_day, last_day = (
            utc_date(shift_timestamp("timestamp", delta))
            for delta in (-DAY - self._gap, self._gap)
        )
        in_date_range = on_dates(
            dates_between(batch, first_day, last_day), "filed_under"
        )
        lower_bounds = batch.groupBy(SENDER).agg(
            shift_timestamp(F.min("timestamp"), -self._gap).alias("reach")
        )
        candidates = stored.filter(in_date_range | F.isnull("filed_under"))
        return (
            candidates.join(lower_bounds, SENDER)
            .filter(F.col("session_end") >= F.col("reach"))
            .drop("reach")
        )


def run_stream_account_sessions(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages into sessions that end after 30 minutes of inactivity."""
    return replay(
        AccountSessions(folder_or_scratch(spark, output, "sessions")),
        Tables(spark, inputs),
    )
