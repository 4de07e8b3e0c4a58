"""Tests for the fraud rules, using small inputs with hand-computed expected results."""

from datetime import timedelta

import pytest

from ledgerloom.fraud.alerts import fraud_alerts
from ledgerloom.fraud.breaches import (
    find_rolling_day_breaches,
    find_unusual_daily_amounts,
)
from ledgerloom.fraud.daily import daily_activity_flags, find_fraud_first_crossing
from ledgerloom.fraud.limits import FraudLimits
from ledgerloom.fraud.patterns import find_new_device_and_location
from ledgerloom.schema import SENDER
from tests.compare import assert_rows_equal
from tests.made_up import at, landed, transaction


def test_daily_activity_is_flagged_only_above_limits(spark):
    amounts = [
        ("at the limit", 10_000),
        ("above", 10_000.01),
        ("twice", 1),
        ("twice", 1),
    ]
    flags = daily_activity_flags(
        landed(
            spark, [transaction(amount=amount, sender=name) for name, amount in amounts]
        )
    )
    assert_rows_equal(
        flags.select(SENDER, "is_fraud"),
        [("at the limit", False), ("above", True), ("twice", True)],
    )


def test_first_crossing_reports_running_totals_at_breach_time(spark):
    amounts = [6_000, 6_000, -12_000, 20_000]
    df = landed(
        spark, [transaction(at(hour), amount) for hour, amount in enumerate(amounts)]
    )
    assert_rows_equal(
        find_fraud_first_crossing(df, FraudLimits(count=5)),
        [("A", at().date(), "t", at(1), 2, 12_000)],
    )


def test_only_emitted_alerts_reset_cooldown(spark):
    df = landed(
        spark, [transaction(at(hour), 20_000) for hour in (23, 46, 69, 93, 116.99)]
    )
    assert_rows_equal(
        fraud_alerts(df).select("alerted_at"), [(at(23),), (at(69),), (at(93),)]
    )


def test_alert_message_format(spark):
    alerts = fraud_alerts(
        landed(spark, [transaction(amount=-1_000), transaction(amount=-234.5)])
    )
    assert alerts.first().message.split("\n") == [
        "🚨 Fraud Alert 🚨",
        "Account: A",
        "Date: 2024-03-01",
        "Daily Transactions: 2",
        "Daily Amount: $-1,234.50",
    ]


def test_rolling_window_excludes_rows_exactly_24_hours_old(spark):
    times = {"inside": at(47, microseconds=-1), "outside": at(47)}
    rows = [
        transaction(ts, 6_000, sender)
        for sender, second_ts in times.items()
        for ts in (at(23), second_ts)
    ]
    assert_rows_equal(
        find_rolling_day_breaches(landed(spark, rows)),
        [("inside", times["inside"], 2, 12_000, 6_000, True)],
    )


def test_unusual_amounts_skip_zero_variance_and_short_baselines(spark):
    baselines = {"steady": [0.1] * 10, "varied": [1, 3] * 5, "short": [1, 3] * 4}
    rows = [
        transaction(at(days=day), amount, sender)
        for sender, baseline in baselines.items()
        for day, amount in enumerate([*baseline, 500])
    ]
    assert_rows_equal(
        find_unusual_daily_amounts(landed(spark, rows)).select(SENDER, "baseline_mean"),
        [("varied", 2.0)],
    )


def test_new_location_rule_normalizes_names_and_counts_strictly_earlier_rows(spark):
    history = [
        transaction(at(hour), device_type="web", location="Oslo") for hour in range(10)
    ]
    unnormalized_txn = transaction(at(10), device_type="atm", location=" OSLO ")
    new_txn = transaction(at(11), device_type="kiosk", location="Bergen")
    flagged = find_new_device_and_location(
        landed(spark, [*history, unnormalized_txn, new_txn, new_txn])
    )
    assert_rows_equal(
        flagged.select("location", "earlier_transactions"), [("Bergen", 11)] * 2
    )


def test_invalid_limits_raise_value_error():
    with pytest.raises(ValueError, match="negative"):
        FraudLimits(count=-1)
    with pytest.raises(ValueError, match="cooldown"):
        FraudLimits(mark_lifetime=timedelta(hours=1))
