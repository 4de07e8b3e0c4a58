"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter

import pytest

from ledgerloom.insights.estimates import (
    run_approx_active_accounts,
    run_approx_daily_limit_quantiles,
    run_approx_product_reach,
)
from ledgerloom.schema import RECEIVER
from ledgerloom.statements import load_statement
from ledgerloom.streaming.dashboards import run_stream_heavy_receivers
from tests.compare import run_sql, collect_rows


@pytest.fixture(params=["in_batches", "large_bank"])
def bank(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    """Assert that 95% of estimates are within 5% of exact and all within 15%, with absolute tolerances of 2 and 5."""
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.15 * exact, 5)
        for estimate, exact in pairs
    )


def test_active_accounts(spark, bank):
    exact = sorted(collect_rows(run_sql(bank, load_statement("exact_active_accounts"))))
    approx = sorted(collect_rows(run_approx_active_accounts(spark, bank)))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    for column in (2, 3, 4):
        assert_close_counts(
            [
                (row[column], exact_row[column])
                for row, exact_row in zip(approx, exact, strict=True)
            ]
        )


def test_product_reach(spark, bank):
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(bank, load_statement("exact_product_reach")))
    }
    approx = collect_rows(run_approx_product_reach(spark, bank))
    assert Counter(row[:4] for row in approx) == Counter(list(exact))
    for level in range(4):
        assert_close_counts(
            [(row[4], exact[row[:4]]) for row in approx if row[0] == level]
        )


def test_daily_limit_quantiles(spark, bank):
    exact = {
        segment: values
        for segment, *values in collect_rows(
            run_sql(bank, load_statement("sorted_daily_totals"))
        )
    }
    approx = collect_rows(run_approx_daily_limit_quantiles(spark, bank))
    assert len(approx) == len(exact)
    for segment, num_days, *estimates in approx:
        amounts, counts = exact[segment]
        assert num_days == len(amounts)
        quantile_specs = [
            (amounts, 0.5),
            (amounts, 0.95),
            (amounts, 0.99),
            (counts, 0.99),
        ]
        for estimate, (values, quantile) in zip(estimates, quantile_specs, strict=True):
            index = math.ceil(quantile * num_days) - 1
            rank_tolerance = 1 + num_days // 1_000
            assert (
                estimate
                in values[max(index - rank_tolerance, 0) : index + rank_tolerance + 1]
            )


def test_heavy_receivers(spark, bank):
    receivers = (
        run_sql(bank, load_statement("stream_land_valid"))[RECEIVER]
        .drop_null()
        .to_pylist()
    )
    counts = Counter(receivers)
    expected_total = len(receivers)
    approx = collect_rows(run_stream_heavy_receivers(spark, bank))
    assert (
        {
            receiver
            for receiver, count in counts.items()
            if count >= expected_total / 100
        }
        <= {row[0] for row in approx}
        != set()
    )
    for receiver, estimate, total_messages in approx:
        assert total_messages == expected_total
        assert counts[receiver] >= expected_total / 200
        assert 0 <= estimate - counts[receiver] <= expected_total / 1_000
