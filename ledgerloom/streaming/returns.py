"""Streaming detection of transfers that are returned to the sender shortly afterwards."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerloom.functions.clock import (
    DAY,
    to_micros,
    micros_between,
    period,
    shift_timestamp,
    utc_date,
)
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.network.transfers import transfers
from ledgerloom.operators.dates import dates_between, on_dates
from ledgerloom.operators.skew import lookup
from ledgerloom.schema import LANDED, RECEIVER, SENDER
from ledgerloom.sources.batch_tables import AppendTable, KeyedTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch, materialize, release
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.replay import replay

_TRANSFER_COLUMNS = [
    "transaction_date",
    "timestamp",
    "transaction_id",
    SENDER,
    RECEIVER,
    "amount",
]
_MATCH_SCHEMA = (
    "sent_id string, returned_id string, sender_account_id string, receiver_account_id string, "
    "amount decimal(10,2), sent_at timestamp, returned_at timestamp"
)


def match_returned_transfers(
    sent: DataFrame, returned: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each transfer in `sent` to the later ones in `returned` that send its amount back within `max_delay`.

    The join key is the account pair, the amount and the time bucket, so few candidate pairs need filtering out.
    """
    time_bucket = period("timestamp", max_delay)
    outbound = sent.select(
        F.col("transaction_id").alias("sent_id"),
        F.col("timestamp").alias("sent_at"),
        SENDER,
        RECEIVER,
        "amount",
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
    )
    inbound = returned.select(
        F.col("transaction_id").alias("returned_id"),
        F.col("timestamp").alias("returned_at"),
        F.col(RECEIVER).alias(SENDER),
        F.col(SENDER).alias(RECEIVER),
        "amount",
        time_bucket.alias("period"),
    )
    in_window = micros_between("sent_at", "returned_at").between(
        1, to_micros(max_delay)
    )
    return (
        lookup(outbound, inbound, [SENDER, RECEIVER, "amount", "period"], "inner")
        .filter(in_window)
        .drop("period")
    )


class ReturnedTransfers(StreamJob):
    """Appends a match as soon as a transfer and its return of the same amount have both arrived.

    Either may arrive first and arbitrarily late, so a stream-stream join could never evict its state. The
    distinct transfers are stored in a table instead, from which each batch reads only the nearby dates.
    """

    def __init__(self, folder: Folder, max_delay: timedelta = DAY):
        super().__init__(folder)
        self._within = max_delay
        schema = StructType([LANDED[name] for name in _TRANSFER_COLUMNS])
        self._seen = KeyedTable(
            folder / "transfers", schema, _TRANSFER_COLUMNS, by_date="transaction_date"
        )
        self.matches = AppendTable(folder / "matches", _MATCH_SCHEMA)

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        transfer_stream = transfers(
            parse_valid_transactions(topic.stream())
        ).withColumn("transaction_date", utc_date())
        return [self._per_cached_batch(transfer_stream, self._match)]

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        existing = materialize(
            self._seen.read(batch_id, lambda stored: self._related(stored, batch))
        )
        self._seen.upsert(
            batch.distinct().join(existing, _TRANSFER_COLUMNS, "left_anti"), batch_id
        )
        inserted = self._seen.changes(batch_id)
        outbound_pairs = match_returned_transfers(
            inserted, inserted.union(existing), self._within
        )
        self.matches.append(
            outbound_pairs.union(
                match_returned_transfers(existing, inserted, self._within)
            ),
            batch_id,
        )
        release(existing)

    def _related(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the stored transfers on nearby dates that share an account pair and amount with one in the batch."""
        first_day, last_day = (
            utc_date(shift_timestamp("timestamp", delta))
            for delta in (-self._within, self._within)
        )
        nearby = stored.filter(
            on_dates(dates_between(batch, first_day, last_day))
        ).select("*", _undirected_transfer_key())
        return nearby.join(
            batch.select(_undirected_transfer_key()).distinct(), "exchange", "left_semi"
        ).drop("exchange")


def _undirected_transfer_key() -> Column:
    """Build a direction-independent join key from the two accounts and the amount."""
    return F.struct(
        F.least(SENDER, RECEIVER), F.greatest(SENDER, RECEIVER), "amount"
    ).alias("exchange")


def run_stream_returned_transfers(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Stream the stored messages and match transfers that are returned within a day."""
    return replay(
        ReturnedTransfers(folder_or_scratch(spark, output, "returns")),
        Tables(spark, inputs),
    )
