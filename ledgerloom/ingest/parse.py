"""Transaction message parsing and validation, shared by batch and streaming jobs."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.barrier import pushdown_barrier
from ledgerloom.functions.clock import utc_date
from ledgerloom.functions.wire import (
    is_single_json_object,
    parse_leading_object,
    parse_timestamp,
    parse_money,
    with_exact_numbers,
)
from ledgerloom.schema import LANDED, MONEY_FIELDS, POSITION, SENDER, TRANSACTION
from ledgerloom.sources.tables import Inputs, Tables

# Maps each required field to its rejection reason. The first null field determines the reason reported.
REQUIRED_FIELDS = {
    "transaction_id": "no_transaction_id",
    SENDER: "no_sender",
    "amount": "bad_amount",
    "timestamp": "bad_timestamp",
}


def with_field_texts(messages: DataFrame) -> DataFrame:
    """Add `texts`, a struct of the schema fields as raw strings, or null if the payload is not a single JSON object."""
    parsed = messages.withColumn(
        "leading", parse_leading_object(F.col("payload"), TRANSACTION.names)
    )
    # A separate projection allows codegen; passed directly to `pushdown_barrier`, the expression would be interpreted.
    return parsed.withColumn("texts", _field_texts()).select(
        *messages.columns, pushdown_barrier(F.col("texts")).alias("texts")
    )


@cache
def _field_texts() -> Column:
    payload = F.col("payload")
    leading_object = F.col("leading")
    string_fields = [
        name for name in TRANSACTION.names if name not in ("timestamp", *MONEY_FIELDS)
    ]
    raw_fields = with_exact_numbers(
        payload, leading_object, TRANSACTION.names, string_fields
    )
    return F.when(is_single_json_object(payload, leading_object), raw_fields)


@cache
def typed_field(name: str) -> Column:
    """Parse a raw field from `with_field_texts` to its schema type, returning null if missing or unparseable."""
    raw_value = F.col("texts")[name]
    if name in MONEY_FIELDS:
        return parse_money(raw_value, F.col("payload"), name)
    return parse_timestamp(raw_value) if name == "timestamp" else raw_value


@cache
def _parsed_columns() -> list[Column]:
    required_columns = {name: F.col("required")[name] for name in REQUIRED_FIELDS}
    reason = F.when(F.col("texts").isNull(), "malformed")
    for name, reason_code in REQUIRED_FIELDS.items():
        reason = reason.when(required_columns[name].isNull(), reason_code)
    return [
        *(
            required_columns.get(name, typed_field(name)).alias(name)
            for name in TRANSACTION.names
        ),
        utc_date(required_columns["timestamp"]).alias("transaction_date"),
        reason.alias("reason"),
    ]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message, adding the `LANDED` columns and a rejection `reason` that is null for valid messages."""
    required_struct = F.struct(
        [typed_field(name).alias(name) for name in REQUIRED_FIELDS]
    )
    parsed = with_field_texts(messages).withColumn(
        "required", pushdown_barrier(required_struct)
    )
    return parsed.select(*messages.columns, *_parsed_columns())


def is_valid() -> Column:
    """Return a predicate matching the valid rows in the output of `parse_messages`."""
    return F.col("reason").isNull()


def parse_valid_transactions(
    messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid messages with the passthrough columns in `keep`, followed by the `LANDED` columns."""
    return parse_messages(messages).filter(is_valid()).select(*keep, *LANDED.names)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original columns and rejection `reason`."""
    return (
        parse_messages(messages).filter(~is_valid()).select(*messages.columns, "reason")
    )


def run_parse_valid_transactions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse and validate stored messages, preserving their topic partition and offset."""
    return parse_valid_transactions(Tables(spark, inputs).messages, keep=POSITION)
