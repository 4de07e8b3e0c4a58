"""End-to-end pipeline: operational table -> messages -> landed table -> insight tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ingest.export import operational_rows, to_messages
from ledgerloom.insights.rankings import TOP_CUSTOMERS_TABLE
from ledgerloom.plans.daily import (
    LOOKUP_TABLES,
    validate_lookup_tables,
    rebuild_insights,
)
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.stores import FolderStore, JdbcStore, Store
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import TextTopic
from ledgerloom.streaming.landing import Landing


def run_source_to_insights(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    store: Store | None = None,
    source: JdbcStore | None = None,
) -> DataFrame:
    """Export the operational table, land the messages, rebuild the insights and return the top customers.

    Rerunning with the same `output` reuses a completed export and resumes landing from its checkpoint.
    The insight tables are written to `store`, by default a folder under `output`. The operational table is read from
    the `source` database if given, otherwise from `inputs`.
    """
    tables = Tables(spark, inputs)
    validate_lookup_tables(tables)
    folder = folder_or_scratch(spark, output, "flow")

    topic = TextTopic(folder.latest("export") or folder.claim_next("export"))
    if not topic.folder.is_complete():
        topic.folder.write(
            topic.writer(to_messages(operational_rows(spark, source or inputs))), "text"
        )

    landing = Landing(folder / "landing")
    landing.run(topic)

    paths = {name: tables.path(name) for name in LOOKUP_TABLES} | {
        "landed_transactions": landing.table.path
    }
    store = store or FolderStore(folder / "insights")
    rebuild_insights(Tables(spark, paths), store)
    return store.read(TOP_CUSTOMERS_TABLE)
