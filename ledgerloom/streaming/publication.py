"""Publish snapshots of the consumer's state as plain tables, for readers that cannot merge its change logs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.schema import ACCOUNT_DAY, ARRIVAL_ORDER
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.stores import FolderStore, Store
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.streaming.detection import FraudStatus
from ledgerloom.streaming.replay import feed_in_order

ACTIVITY_TABLE = "live_daily_activity"
STATUS_TABLE = "live_fraud_status"

FIRST_PUBLICATION = datetime(2024, 4, 1, tzinfo=UTC)


def publish_live_fraud_state(job: FraudStatus, store: Store) -> DataFrame:
    """Overwrite the activity and status tables in `store`, and return each published account-day with its status.

    The job's folder is only read, so this is safe while the job is running. Both tables are read as of its last
    completed batch. The status table is written first, so readers never see a flagged day without a status.
    """
    next_batch_id = max(job.status.batches(), default=-1) + 1
    status = store.replace(
        STATUS_TABLE, job.status.read(next_batch_id).drop(*ARRIVAL_ORDER)
    )
    return store.replace(ACTIVITY_TABLE, job.activity.read(next_batch_id)).join(
        status, ACCOUNT_DAY, "left"
    )


def run_publish_live_fraud_state(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    store: Store | None = None,
    cutoff: datetime = FIRST_PUBLICATION,
    limits: FraudLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Stream the stored messages, publish activity and status at `cutoff` and at the end, and return both snapshots.

    The tables are written to `store`, which defaults to a folder under `output`.
    """
    messages = Tables(spark, inputs).messages
    folder = folder_or_scratch(spark, output, "publication")
    job = FraudStatus(folder / "detection", limits)
    store = store or FolderStore(folder / "published")
    is_before_cutoff = F.col("arrived_at") < cutoff
    report_paths = []
    for publication_number, arrival_filter in enumerate(
        (is_before_cutoff, ~is_before_cutoff), start=1
    ):
        report_folder = folder / f"report-{publication_number}"
        if not report_folder.is_complete():
            feed_in_order(job, messages.filter(arrival_filter))
            published = publish_live_fraud_state(job, store)
            report_folder.write(
                published.select(
                    F.lit(publication_number).alias("publication"), "*"
                ).write
            )
        report_paths.append(report_folder.path)
    return spark.read.parquet(*report_paths)
