"""Data quality checks for the topic: field completeness, offset gaps and arrival latency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    utc_date,
)
from ledgerloom.ingest.parse import (
    typed_field,
    parse_valid_transactions,
    with_field_texts,
)
from ledgerloom.operators.history import with_previous
from ledgerloom.schema import MONEY_FIELDS, TRANSACTION
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables


def _count_object_shapes(messages: DataFrame) -> DataFrame:
    """Count JSON objects by their combination of `keys`, `null_keys` and `unreadable_keys`."""
    raw_fields, keys = F.col("texts"), F.col("keys")

    def is_null_last_occurrence(entry: Column, index: Column) -> Column:
        return entry["value"].isNull() & ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        )

    # Only objects with keys outside the schema need a second parse to find their null values.
    has_extra_keys = F.size(F.array_except(keys, F.lit(TRANSACTION.names))) > 0
    all_null_keys = F.filter(
        F.map_entries(F.from_json("payload", "map<string, string>")),
        is_null_last_occurrence,
    )["key"]
    schema_null_keys = F.array(
        [F.when(raw_fields[name].isNull(), name) for name in TRANSACTION.names]
    )
    typed_fields = ["timestamp", *MONEY_FIELDS]
    unparseable_keys = F.array(
        [
            F.when(raw_fields[name].isNotNull() & typed_field(name).isNull(), name)
            for name in typed_fields
        ]
    )
    return (
        with_field_texts(messages)
        .filter(raw_fields.isNotNull())
        .withColumn("keys", F.json_object_keys("payload"))
        .withColumn(
            "null_keys",
            F.when(has_extra_keys, all_null_keys).otherwise(schema_null_keys),
        )
        .groupBy("keys", "null_keys", unparseable_keys.alias("unreadable_keys"))
        .count()
    )


def audit_message_fields(messages: DataFrame) -> DataFrame:
    """Count missing, null, unparseable and valid values for each schema field and each extra key found."""
    shape_counts = materialize(_count_object_shapes(messages))
    # A placeholder row with no count keeps every schema field in the report, even if no message contains it.
    schema_placeholder = messages.sparkSession.range(1, numPartitions=1).select(
        F.lit(TRANSACTION.names).alias("keys")
    )

    def count_objects_with_field(keys_col: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.array_contains(keys_col, F.col("field")), F.col("count")))
        )

    present_count, null_count, unparseable_count = map(
        count_objects_with_field, ("keys", "null_keys", "unreadable_keys")
    )
    return (
        shape_counts.unionByName(schema_placeholder, allowMissingColumns=True)
        .withColumn("field", F.explode(F.array_distinct("keys")))
        .groupBy("field")
        .agg(
            present_count.alias("present"),
            null_count.alias("null_count"),
            unparseable_count.alias("unreadable_count"),
            (present_count - null_count - unparseable_count).alias("readable_count"),
        )
        .select(
            "field",
            F.col("field").isin(TRANSACTION.names).alias("declared"),
            (
                shape_counts.agg(F.zeroifnull(F.sum("count"))).scalar()
                - F.col("present")
            ).alias("missing_count"),
            "null_count",
            "unreadable_count",
            "readable_count",
        )
    )


def find_topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each partition, with the arrival times before and after each gap."""
    offset = F.col("topic_offset")
    previous_offset = F.col("previous.topic_offset")
    return (
        with_previous(messages, ["topic_partition"], ["topic_offset", "arrived_at"])
        .filter(offset - previous_offset > 1)
        .select(
            "topic_partition",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            F.col("previous.arrived_at").alias("stopped_at"),
            F.col("arrived_at").alias("resumed_at"),
        )
    )


def profile_arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival time for valid messages, by arrival date."""
    delay_micros = micros_between("timestamp", "arrived_at")
    thresholds = {"over_minute": MINUTE, "over_hour": HOUR, "over_day": DAY}
    return (
        parse_valid_transactions(messages, keep=["arrived_at"])
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("valid_messages"),
            F.count_if(delay_micros < 0).alias("early"),
            *(
                F.count_if(delay_micros > to_micros(threshold)).alias(name)
                for name, threshold in thresholds.items()
            ),
            F.count_if(F.col("transaction_date") < utc_date("arrived_at")).alias(
                "for_earlier_day"
            ),
            floor_div(F.max(delay_micros), to_micros(SECOND)).alias(
                "max_delay_seconds"
            ),
        )
    )


def run_message_field_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report values silently dropped during parsing and keys that producers send outside the schema."""
    return audit_message_fields(Tables(spark, inputs).messages)


def run_topic_offset_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect lost messages from gaps in the topic's offsets."""
    return find_topic_offset_gaps(Tables(spark, inputs).messages)


def run_arrival_delay_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report message arrival latency by day."""
    return profile_arrival_delays(Tables(spark, inputs).messages)
