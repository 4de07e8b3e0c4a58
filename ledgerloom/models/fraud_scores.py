"""Batch and streaming fraud scoring with a model trained on analyst verdicts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.clock import utc_date
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.models.classifier import LogisticModel
from ledgerloom.models.fraud_features import (
    fraud_features,
    sender_pasts,
    with_prior_day_history,
)
from ledgerloom.models.habits import HABITS, habit_uses, with_first_uses, with_habits
from ledgerloom.operators.bloom import bloom_filter, split_by_bloom_filter
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.operators.skew import skew_sample
from ledgerloom.schema import POSITION, SENDER
from ledgerloom.sources.batch_tables import AppendTable
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch, materialize, release
from ledgerloom.sources.stores import FolderStore
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import Topic
from ledgerloom.streaming.job import StreamJob
from ledgerloom.streaming.replay import replay

HISTORY_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)
STREAM_CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)

_ID = "transaction_id"
_INPUT_COLUMNS = [
    "timestamp",
    SENDER,
    "amount",
    "transaction_type",
    "product_name",
    *HABITS,
]
_LABEL = "confirmed_fraud"
_PASTS, _USES = "sender_pasts", "habit_uses"


class _TransactionHistory:
    """Transactions deduplicated to the earliest row per id, with their materialized `sender_pasts` and `habit_uses`.

    Ties are broken deterministically by the other input columns. Id hashes are counted first so that only candidate
    duplicates are shuffled and materialized. All other rows are read directly from the source.
    """

    def __init__(self, transactions: DataFrame):
        hashed_df = with_habits(transactions).select(
            _ID, *_INPUT_COLUMNS, F.xxhash64(_ID).alias("digest")
        )
        self._repeated = materialize(
            hashed_df.groupBy("digest").count().filter("count > 1").drop("count")
        )
        candidates_df, unique_df = split_by_bloom_filter(
            hashed_df, self._repeated, "digest"
        )
        self._firsts = materialize(
            top_n_per_group(candidates_df.drop("digest"), [_ID], _INPUT_COLUMNS).drop(
                "rank"
            )
        )
        self.rows = unique_df.drop("digest").unionByName(self._firsts)
        self.pasts = sender_pasts(self.rows)
        self.uses = materialize(
            habit_uses(self.rows).drop("last_day"), partition_by=["habit"]
        )
        self.sample = materialize(skew_sample(self.rows))

    def fit(self, verdicts: DataFrame, cutoff: datetime) -> LogisticModel:
        """Train a model on the transactions reviewed before `cutoff`."""
        labels = verdicts.filter(
            F.col(_LABEL).isNotNull() & (F.col("reviewed_at") < cutoff)
        ).select(_ID, _LABEL)
        labelled_df = materialize(
            bloom_filter(self.rows, labels, _ID).join(labels, _ID)
        )
        train_df = with_prior_day_history(
            labelled_df, self.pasts, self.uses, self.sample
        )
        features = fraud_features()
        model = LogisticModel.fit(
            train_df.withColumns(features), list(features), _LABEL
        )
        release(labelled_df)
        return model

    def release(self) -> None:
        """Delete the materialized tables."""
        release(self._repeated, self._firsts, self.pasts, self.uses, self.sample)


def fraud_score_model(
    transactions: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> tuple[LogisticModel, DataFrame]:
    """Train on the verdicts given before `cutoff`; return the model and its scores for transactions from `cutoff` on.

    Transactions are deduplicated to the earliest row per id. To avoid leakage, features use only the transaction
    itself and the sender's history from earlier days.
    """
    history = _TransactionHistory(transactions)
    model = history.fit(verdicts, cutoff)
    scoring_df = history.rows.filter(F.col("timestamp") >= cutoff)
    sender_history = history.pasts.filter(F.col("day") >= utc_date(F.lit(cutoff)))
    enriched_df = with_prior_day_history(
        scoring_df, sender_history, history.uses, history.sample
    )
    return model, enriched_df.withColumns(fraud_features()).select(
        _ID, "timestamp", model.probability().alias("fraud_score")
    )


class FraudScoring(StreamJob):
    """Streaming job that scores each valid message against the sender's history as of training time.

    The model and history are saved together and are not updated by the stream, so scores are unaffected by
    batch sizes and restarts.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._saved = FolderStore(folder)
        self.scores = AppendTable(
            folder / "scores",
            "topic_partition long, topic_offset long, transaction_id string, fraud_score double",
        )

    def train(
        self, transactions: DataFrame, verdicts: DataFrame, cutoff: datetime
    ) -> None:
        """Train on the verdicts given before `cutoff` and save the result. Do nothing if a saved model exists."""
        if LogisticModel.load(self.folder / "model"):
            return
        history = _TransactionHistory(transactions)
        self._saved.replace(_PASTS, history.pasts.filter(F.col("day").isNull()))
        self._saved.replace(_USES, history.uses)
        history.fit(verdicts, cutoff).save(self.folder / "model")
        history.release()

    def writers(self, topic: Topic) -> list[DataStreamWriter]:
        model = LogisticModel.load(self.folder / "model")
        if model is None:
            raise RuntimeError("train a model before starting the stream")
        sender_history = self._saved.read(_PASTS)
        habit_usage = self._saved.read(_USES)
        features = fraud_features()

        def score_batch(batch: DataFrame, batch_id: int) -> None:
            features_df = with_first_uses(
                batch, habit_usage, skew_sample(batch), (sender_history, [SENDER])
            ).withColumns(features)
            self.scores.append(
                features_df.withColumn("fraud_score", model.probability()), batch_id
            )

        transactions = with_habits(
            parse_valid_transactions(topic.stream(), keep=POSITION)
        )
        return [
            self._per_cached_batch(
                transactions.select(*POSITION, _ID, *_INPUT_COLUMNS), score_batch
            )
        ]

    def result(self) -> DataFrame:
        return self.scores.read()


def run_fraud_score_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train on the verdicts given before `cutoff`, save the model and score the later transactions."""
    tables = Tables(spark, inputs)
    model, scores = fraud_score_model(tables.transactions, tables.verdicts, cutoff)
    model.save(folder_or_scratch(spark, output, "model"))
    return scores


def run_stream_fraud_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    cutoff: datetime = STREAM_CUTOFF,
) -> DataFrame:
    """Train on historical transactions, then replay the stored messages and score each valid one."""
    tables = Tables(spark, inputs)
    job = FraudScoring(folder_or_scratch(spark, output, "scoring"))
    job.train(tables.transactions, tables.verdicts, cutoff)
    return replay(job, tables)
