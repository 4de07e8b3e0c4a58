"""Tests for the insight tables' business rules, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from ledgerloom.functions.bands import (
    frequency_band,
    income_band,
    register_income_category,
)
from ledgerloom.insights.accounts import account_monthly, time_based
from ledgerloom.insights.balances import (
    account_balance,
    build_monthly_statements,
    find_negative_balance_periods,
    compute_running_balances,
)
from ledgerloom.insights.customers import (
    customer_activity,
    customer_segments,
    run_customer_segments,
)
from ledgerloom.insights.owners import filter_owned_transactions
from ledgerloom.insights.products import product_location
from ledgerloom.insights.rankings import top_customers
from ledgerloom.insights.traffic import transaction_flow
from ledgerloom.schema import ACCOUNT, CUSTOMER
from ledgerloom.statements import load_statement
from tests.compare import run_sql, assert_rows_equal
from tests.made_up import at, frame, landed, money, transaction


@pytest.fixture
def accounts(spark):
    return frame(
        spark,
        ACCOUNT,
        [("A", 1), ("B", 1), ("C", 2), ("ownerless", None), ("unlisted", 9)],
    )


@pytest.fixture
def customers(spark):
    return frame(
        spark,
        CUSTOMER,
        [(1, "Kim Test", money(30_000), "Retail"), (2, "Kim Test", None, None)],
    )


def credit(timestamp, amount, sender="A"):
    return transaction(timestamp, amount, sender, transaction_type="CREDIT")


def test_unattributed_transactions_rank_as_one_customer_and_sort_last_on_ties(
    spark, accounts, customers
):
    amounts = {"A": 5, "B": 5, "C": 10, "ownerless": 4, "unknown": 6, "unlisted": 11}
    df = landed(
        spark,
        [
            transaction(amount=amount, sender=sender)
            for sender, amount in amounts.items()
        ],
    )
    expected = [
        (9, None, 11, 1),
        (1, "Kim Test", 10, 2),
        (2, "Kim Test", 10, 3),
        (None, None, 10, 4),
    ]
    assert_rows_equal(top_customers(df, accounts, customers), expected)
    assert_rows_equal(top_customers(df, accounts, customers, size=2), expected[:2])
    assert_rows_equal(
        top_customers(filter_owned_transactions(df, accounts), accounts, customers),
        expected[:3],
    )


def test_income_bands_in_dataframes_and_in_sql(spark):
    bands = [
        (None, "Unknown"),
        (-1, "Low"),
        (19_999.99, "Low"),
        (20_000, "Medium"),
        (69_999.99, "Medium"),
    ]
    bands = [
        (income and money(income), band) for income, band in [*bands, (70_000, "High")]
    ]
    incomes = frame(spark, "income decimal(12,2)", [(income,) for income, _ in bands])
    register_income_category(spark)
    assert_rows_equal(incomes.select("income", income_band()), bands)
    assert_rows_equal(incomes.selectExpr("income", "income_category(income)"), bands)


def test_frequency_bands(spark):
    bands = [(50, "Low"), (51, "Medium"), (100, "Medium"), (101, "High")]
    counts = frame(spark, "n long, band string", bands)
    assert_rows_equal(counts.select("n", frequency_band(counts["n"])), bands)


def test_median_is_not_interpolated_and_mean_is_not_rounded(spark, accounts, customers):
    df = landed(spark, [transaction(amount=amount) for amount in (1, 1, 2, 4, 4, 8)])
    assert_rows_equal(
        customer_segments(df, accounts, customers),
        [(1, "Kim Test", "Medium", "Retail", 6, 20, 20 / 6, 2, "Low")],
    )


def test_approximate_median_is_within_error_bound_for_largest_customer(
    spark, large_bank
):
    largest = (
        run_customer_segments(spark, large_bank)
        .orderBy("total_transactions", ascending=False)
        .first()
    )
    query = f"SELECT amount FROM ({load_statement('attributed_transactions')}) WHERE customer_id = {largest.customer_id}"
    amounts = sorted(run_sql(large_bank, query)["amount"].to_pylist())
    median_index = (len(amounts) - 1) // 2
    tolerance = 1 + len(amounts) // 10_000
    assert len(amounts) > 20_000
    assert (
        amounts[median_index - tolerance]
        <= largest.median_transaction_amount
        <= amounts[median_index + tolerance]
    )


def test_average_gap_uses_whole_seconds_and_is_null_for_single_transaction(
    spark, accounts, customers
):
    times = {"A": [0.9, 3.1], "B": [1.1], "C": [5]}
    df = landed(
        spark,
        [
            transaction(at(seconds=time), sender=sender)
            for sender in times
            for time in times[sender]
        ],
    )
    activity = customer_activity(df, accounts, customers)
    assert_rows_equal(
        activity.select("customer_id", "avg_time_between_transactions"),
        [(1, 1.5), (2, None)],
    )


def test_opening_and_current_balances_follow_timestamp_order(spark, accounts):
    df = landed(spark, [credit(at(3), 1), credit(at(1), 10), credit(at(2), 100)])
    assert_rows_equal(
        account_balance(df, accounts), [("A", 10, 111, 111, 10, 77.0, at(3))]
    )


def test_unknown_senders_share_one_balance(spark, accounts):
    df = landed(
        spark, [credit(at(1), 10, "unknown"), transaction(at(2), 30, "stranger")]
    )
    assert_rows_equal(
        account_balance(df, accounts), [(None, 10, -20, 10, -20, -5.0, at(2))]
    )


def test_tied_timestamps_share_running_balance_and_credit_type_is_case_sensitive(spark):
    debits = [transaction(at(2), 3), transaction(at(3), 4, transaction_type="credit")]
    balances = compute_running_balances(
        landed(spark, [credit(at(1), 10), credit(at(1), 5), *debits])
    )
    assert_rows_equal(
        balances.select("signed_amount", "running_balance"),
        [(10, 15), (5, 15), (-3, 12), (-4, 8)],
    )


def test_negative_balance_period_ends_at_zero_and_same_timestamp_rows_are_netted(spark):
    first_period = [transaction(at(1), 5), transaction(at(2), 5), credit(at(3), 10)]
    df = landed(
        spark,
        [*first_period, transaction(at(4), 7), credit(at(4), 7), transaction(at(5), 1)],
    )
    assert_rows_equal(
        find_negative_balance_periods(df),
        [("A", at(1), at(3), -10, 2), ("A", at(5), None, -1, 1)],
    )


def test_statements_carry_balance_forward_through_inactive_months(spark):
    df = landed(
        spark,
        [
            credit(at(days=30), 31),
            transaction(at(days=61), 31, transaction_fee=money(2)),
        ],
    )
    assert_rows_equal(
        build_monthly_statements(df),
        [
            ("A", date(2024, 3, 1), 0, 31, 0, 0, 31, 1, 1.0),
            ("A", date(2024, 4, 1), 31, 0, 0, 0, 31, 0, 31.0),
            ("A", date(2024, 5, 1), 31, 0, 31, 2, 0, 1, 0.0),
        ],
    )


def test_primary_device_is_most_frequent_with_alphabetical_tie_break(spark):
    rows = [
        transaction(device_type=device)
        for device in ("b", "b", "a", "a", None, None, None)
    ]
    assert_rows_equal(
        account_monthly(landed(spark, [*rows, credit(at(microseconds=-1), 1)])),
        [("A", 2024, 3, 7, 7, 0, "a", 4), ("A", 2024, 2, 1, 1, 1, None, 0)],
    )


def test_each_time_band_is_averaged_over_all_rows(spark):
    amounts = {0: 6, 8.99: 6, 9: 60, 17.99: 60, 18: 600, 23.99: 600}
    df = landed(
        spark, [transaction(at(hour), amount) for hour, amount in amounts.items()]
    )
    assert_rows_equal(time_based(df), [("A", 20.0, 200.0, 2.0, at(23.99))])


def test_week_starts_on_sunday_and_last_analyzed_uses_event_time(spark):
    saturday, sunday = at(23, days=1), at(days=2)
    flow = transaction_flow(landed(spark, [transaction(saturday), transaction(sunday)]))
    assert_rows_equal(flow, [(23, 7, None, 1, 1, saturday), (0, 1, None, 1, 1, sunday)])


def test_unique_customers_counts_distinct_accounts(spark):
    df = landed(
        spark,
        [
            *(transaction(sender=sender, product_name="tea") for sender in "AAB"),
            transaction(),
        ],
    )
    assert_rows_equal(product_location(df), [("tea", None, 3, 3, 1.0, 2, at())])
