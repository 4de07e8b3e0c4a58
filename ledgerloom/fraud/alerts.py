"""Convert fraud detections into alerts, at most one per account per cooldown period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.fraud.daily import find_fraud_first_crossing
from ledgerloom.fraud.limits import DEFAULT_LIMITS, FraudLimits
from ledgerloom.functions.clock import to_micros, micros_between
from ledgerloom.schema import ACCOUNT_DAY, SENDER
from ledgerloom.sources.tables import Inputs, Tables

# User-facing alert message. The placeholders are account, date, count and amount.
ALERT_TEMPLATE = "🚨 Fraud Alert 🚨\nAccount: %s\nDate: %s\nDaily Transactions: %d\nDaily Amount: $%s"


def apply_alert_cooldown(
    detections: DataFrame,
    limits: FraudLimits,
    last_alerts: DataFrame | None = None,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the detections that trigger an alert, with their alert messages.

    Detections are ordered by `detected_at`, then `tiebreakers`. An alert fires once a full cooldown has elapsed
    since the account's last alert, seeded from `last_alerts`. Each decision depends on the previous ones, so this
    uses a fold instead of a window. An account has at most one detection per calendar day, which bounds the array size.
    """
    detection = F.struct(
        "detected_at", *tiebreakers, "transaction_date", "daily_count", "daily_amount"
    )
    per_account = detections.groupBy(SENDER).agg(
        F.sort_array(F.collect_list(detection)).alias("detections")
    )
    if last_alerts is None:
        per_account = per_account.withColumn(
            "last_alert_at", F.lit(None).cast("timestamp")
        )
    else:
        per_account = per_account.join(
            last_alerts, F.col(SENDER) == F.col("account_id"), "left"
        )

    def update_state(state: Column, detected_at: Column) -> Column:
        should_alert = state["mark"].isNull() | (
            micros_between(state["mark"], detected_at) >= to_micros(limits.cooldown)
        )
        return F.struct(
            F.when(should_alert, detected_at).otherwise(state["mark"]).alias("mark"),
            F.array_append(state["alerts"], should_alert).alias("alerts"),
        )

    initial_state = F.struct(
        F.col("last_alert_at").alias("mark"),
        F.array().cast("array<boolean>").alias("alerts"),
    )
    message = F.format_string(
        ALERT_TEMPLATE,
        SENDER,
        F.col("transaction_date").cast("string"),
        "daily_count",
        F.format_number("daily_amount", 2),
    )
    return (
        per_account.withColumn(
            "alerts",
            F.aggregate("detections.detected_at", initial_state, update_state)[
                "alerts"
            ],
        )
        .select(SENDER, F.inline(F.arrays_zip("detections", "alerts")))
        .filter("alerts")
        .select(SENDER, "detections.*")
        .select(
            *ACCOUNT_DAY,
            "daily_count",
            "daily_amount",
            F.col("detected_at").alias("alerted_at"),
            message.alias("message"),
        )
    )


def fraud_alerts(
    transactions: DataFrame, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the alerts that historical transactions would have raised, using event time."""
    return apply_alert_cooldown(find_fraud_first_crossing(transactions, limits), limits)


def run_fraud_alerts(
    spark: SparkSession, inputs: Inputs, limits: FraudLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Replay landed transactions against the fraud limits and the alert cooldown."""
    return fraud_alerts(Tables(spark, inputs).transactions, limits)
