"""Schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The thirteen transaction fields, in the order used by the operational table and the message payload.
TRANSACTION = _table(
    transaction_id=StringType(),
    timestamp=TimestampType(),
    transaction_type=StringType(),
    sender_account_id=StringType(),
    receiver_account_id=StringType(),
    amount=MONEY,
    transaction_fee=MONEY,
    subtype=StringType(),
    device_type=StringType(),
    location=StringType(),
    product_name=StringType(),
    product_amount=MONEY,
    transaction_message=StringType(),
)
MONEY_FIELDS = [field.name for field in TRANSACTION if field.dataType == MONEY]

LANDED = StructType([*TRANSACTION, StructField("transaction_date", DateType())])

MESSAGE = _table(
    topic_partition=LongType(),
    topic_offset=LongType(),
    arrived_at=TimestampType(),
    payload=StringType(),
)
REJECT = StructType([*MESSAGE, StructField("reason", StringType())])
POSITION = ["topic_partition", "topic_offset"]
ARRIVAL_ORDER = ["arrived_at", *POSITION]

ACCOUNT = _table(account_id=StringType(), customer_id=LongType())
CUSTOMER = _table(
    id=LongType(),
    full_name=StringType(),
    income=DecimalType(12, 2),
    customer_segment=StringType(),
)
ALERT_MARK = _table(account_id=StringType(), last_alert_at=TimestampType())
VERDICT = _table(
    transaction_id=StringType(),
    reviewed_at=TimestampType(),
    confirmed_fraud=BooleanType(),
)

SENDER = "sender_account_id"
RECEIVER = "receiver_account_id"
ACCOUNT_DAY = [SENDER, "transaction_date"]
