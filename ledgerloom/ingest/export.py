"""Publish the operational table as JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import null_if_zero
from ledgerloom.functions.wire import format_timestamp
from ledgerloom.schema import MONEY_FIELDS, TRANSACTION
from ledgerloom.sources.scratch import folder_or_scratch
from ledgerloom.sources.stores import JdbcStore
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.sources.topics import KafkaTopic, TextTopic

OPERATIONAL_TABLE = "transactions"


def to_messages(source: DataFrame, zero_as_null: bool = True) -> DataFrame:
    """Serialize each row to a single-line JSON `payload` with all thirteen fields, including nulls.

    Zero monetary values are serialized as null, so rows with a zero amount are rejected at ingestion. Pass
    `zero_as_null=False` to preserve zeros.
    """
    wire_columns = {"timestamp": format_timestamp("timestamp")}
    if zero_as_null:
        wire_columns |= {name: null_if_zero(name) for name in MONEY_FIELDS}
    payload = F.to_json(F.struct(TRANSACTION.names), {"ignoreNullFields": "false"})
    return source.withColumns(wire_columns).select(payload.alias("payload"))


def build_export_report(messages: DataFrame) -> DataFrame:
    """Return each payload from `to_messages` with its deserialized transaction ID, timestamp, amount and fee."""
    read_schema = "transaction_id string, timestamp string, amount decimal(10,2), transaction_fee decimal(10,2)"
    return messages.withColumn("found", F.from_json("payload", read_schema)).select(
        "found.transaction_id",
        F.col("payload").alias("value"),
        F.col("found.timestamp").alias("wire_timestamp"),
        F.col("found.amount").alias("wire_amount"),
        F.col("found.transaction_fee").alias("wire_fee"),
    )


def operational_rows(
    spark: SparkSession, inputs: Inputs | JdbcStore, table: str = OPERATIONAL_TABLE
) -> DataFrame:
    """Read the operational table from files, or from `table` over JDBC in parallel, and cast it to `TRANSACTION`."""
    df = (
        inputs.read(table, split_by="timestamp")
        if isinstance(inputs, JdbcStore)
        else Tables(spark, inputs).source
    )
    return df.select([df[field.name].cast(field.dataType) for field in TRANSACTION])


def run_export_json(
    spark: SparkSession,
    inputs: Inputs | JdbcStore,
    output: KafkaTopic | str | None = None,
) -> DataFrame:
    """Export the operational table to a Kafka topic or a JSON Lines directory, and report this run's messages."""
    messages = to_messages(operational_rows(spark, inputs))
    if isinstance(output, KafkaTopic):
        output.send(messages)
        return build_export_report(messages)
    topic = TextTopic(folder_or_scratch(spark, output, "export"))
    existing_files = set(topic.folder.data_files())
    topic.send(messages)
    new_paths = [
        file.path for file in topic.folder.data_files() if file not in existing_files
    ]
    return build_export_report(spark.read.text(new_paths).toDF("payload"))
