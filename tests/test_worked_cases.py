"""Check each job's boundary conditions against hand-computed expected rows."""

from collections.abc import Sequence
from datetime import date

import pytest

from ledgerloom.fraud.patterns import (
    find_rapid_location_changes,
    find_suspected_double_charges,
)
from ledgerloom.insights.rankings import compute_customer_value_scores
from ledgerloom.insights.recurring import find_recurring_payments
from ledgerloom.network.flows import pass_through_transfers, transfer_round_trips
from ledgerloom.network.structure import transfer_rank
from ledgerloom.network.tracing import trace_fraud_funds
from ledgerloom.schema import ACCOUNT, TRANSACTION, VERDICT
from ledgerloom.upkeep.repairs import reconcile_source_landed
from tests.compare import assert_rows_equal
from tests.made_up import at, frame, landed, money, transaction, transfer


def cycle_transfers(accounts: Sequence[str], *leg_times: list) -> list[dict]:
    """Build transfers that form a three-account cycle, given a list of timestamps for each leg."""
    return [
        transfer(accounts[leg], accounts[leg - 2], ts)
        for leg, times in enumerate(leg_times)
        for ts in times
    ]


def test_round_trips(spark):
    rows = [
        *cycle_transfers("ABC", [at(0)], [at(1)], [at(72)]),
        *cycle_transfers("DEF", [at(0)], [at(1)], [at(72, microseconds=1)]),
        *cycle_transfers("GHI", [at(0)], [at(0)], [at(1)]),
        *cycle_transfers("JKL", [at(0)], [at(1)], [at(1)]),
        *cycle_transfers(
            "MNO",
            [at(-70), at(-60), at(0), at(5), at(20)],
            [at(5)],
            [at(5), at(10), at(70), at(80)],
        ),
    ]
    assert_rows_equal(
        transfer_round_trips(landed(spark, rows * 2)),
        [(*"ABC", at(0), at(72)), (*"MNO", at(-60), at(70)), (*"NOM", at(5), at(20))],
    )


def test_round_trips_scale_linearly_with_hot_edge_in_many_cycles(spark, stored_sizes):
    materialized_sizes = []
    for count in (100, 200):
        rows = [transfer("A", "B", at(seconds=i)) for i in range(count)]
        rows += [
            row
            for i in range(count)
            for row in cycle_transfers(["A", "B", str(i)], [], [at(1)], [at(2)])
        ]
        expected = [("A", "B", str(i), at(), at(2)) for i in range(count)]
        assert_rows_equal(transfer_round_trips(landed(spark, rows)), expected)
        materialized_sizes.append(sum(stored_sizes) - sum(materialized_sizes))
    assert materialized_sizes[1] == pytest.approx(2 * materialized_sizes[0], rel=0.02)


def test_pass_through_transfers(spark):
    rows = [
        *[transfer("A", "mule", at(0), 1000, transaction_id="in")] * 2,
        transfer("mule", "X", at(0), 500),
        transfer("mule", "X", at(1), 400),
        transfer("mule", "Y", at(2), 500),
        transfer("mule", "Y", at(2, microseconds=1), 500),
        transfer("A", "saver", at(0), 1000),
        transfer("saver", "X", at(1), "899.99"),
        transfer("A", "small", at(0), "999.99"),
        transfer("small", "X", at(1), "999.99"),
    ]
    assert_rows_equal(
        pass_through_transfers(landed(spark, rows)),
        [("in", at(0), "A", "mule", 1000, 2, 900)],
    )


def test_fraud_fund_tracing(spark):
    chain = [
        transfer(str(hop), str(hop + 1), at(48 * hop), transaction_id=f"hop {hop}")
        for hop in range(6)
    ]
    out_of_window = [
        transfer("1", "same instant", at(0)),
        transfer("1", "too late", at(48, microseconds=1)),
    ]
    shortcut = transfer("1", "5", at(1), transaction_id="shortcut")
    verdicts_df = frame(spark, VERDICT, [("hop 0", at(), True), ("t", at(), False)])
    assert_rows_equal(
        trace_fraud_funds(
            landed(spark, [*chain, *out_of_window, shortcut]), verdicts_df
        ),
        [
            ("1", 1, at(0), 1),
            ("2", 2, at(48), 1),
            ("3", 3, at(96), 1),
            ("4", 4, at(144), 1),
            ("5", 2, at(1), 2),
        ],
    )


def test_transfer_rank_single_iteration(spark):
    df = landed(
        spark,
        [
            transfer("A", "B", amount=1),
            *[transfer("A", "C", amount=1)] * 3,
            transfer("B", "C"),
        ],
    )
    contribs = {"A": 1 / 9, "B": 1 / 12 + 1 / 9, "C": 1 / 4 + 1 / 3 + 1 / 9}
    assert_rows_equal(
        transfer_rank(df, iterations=1),
        [(account, 0.05 + 0.85 * share) for account, share in contribs.items()],
    )


def test_double_charges(spark):
    def make_charge(txn_id: str, amount: int = 5, **time_offset: float) -> dict:
        return transaction(
            at(**time_offset), amount, transaction_id=txn_id, product_name="tea"
        )

    rows = [
        make_charge("b"),
        make_charge("a"),
        make_charge("a", seconds=30),
        make_charge("c", seconds=60),
        make_charge("other", 6),
    ]
    rows.append(make_charge("d", seconds=120, microseconds=1))
    assert_rows_equal(
        find_suspected_double_charges(landed(spark, rows)),
        [
            ("A", None, "tea", 5, "b", at(), "a", at()),
            ("A", None, "tea", 5, "c", at(seconds=60), "b", at()),
        ],
    )


def test_rapid_location_changes(spark):
    visits = [
        (0, "Oslo"),
        (10, " OSLO"),
        (20, " "),
        (30, None),
        (40, "Bergen"),
        (40, "Bergen"),
        (70.001, "Oslo"),
    ]
    rows = [
        transaction(at(minutes=minute), transaction_id=str(minute), location=location)
        for minute, location in visits
    ]
    expected = ("A", "40", at(minutes=40), "Bergen", "10", at(minutes=10), " OSLO")
    assert_rows_equal(find_rapid_location_changes(landed(spark, rows)), [expected])


def test_customer_value_scores(spark):
    rows = [
        transaction(at(3), 9, "A"),
        transaction(at(1), 4, "B"),
        transaction(at(2), 5, "B"),
    ]
    rows += [transaction(at(1), -1, "C"), transaction(at(9), 99, "D")]
    accounts_df = frame(
        spark, ACCOUNT, [("A", 1), ("B", 2), ("C", 3), ("idle", 4), ("D", None)]
    )
    assert_rows_equal(
        compute_customer_value_scores(landed(spark, rows), accounts_df),
        [
            (1, at(3), 1, 9, 4, 1, 2),
            (2, at(2), 2, 9, 2, 4, 2),
            (3, at(1), 1, -1, 1, 1, 1),
        ],
    )


def test_reconciliation(spark):
    def make_row(txn_id: str, amount: int = 5, **fields) -> dict:
        return transaction(amount=amount, transaction_id=txn_id, **fields)

    source_rows = [
        make_row("agrees", transaction_fee=money(0)),
        make_row("zero", 0),
        make_row("lost"),
        make_row("twice"),
        make_row("moved"),
    ]
    landed_rows = [
        make_row("agrees"),
        make_row("twice"),
        make_row("twice"),
        make_row("moved"),
        make_row("old"),
    ]
    landed_rows.append(make_row("moved", timestamp=at(days=-400)))
    assert_rows_equal(
        reconcile_source_landed(
            frame(spark, TRANSACTION, source_rows), landed(spark, landed_rows)
        ),
        [
            ("zero", "unsendable", 0, 0, None),
            ("lost", "missing", 0, 5, None),
            ("twice", "repeated", 2, 5, 10),
            ("moved", "changed", 2, 5, 10),
        ],
    )


def test_recurring_payments(spark):
    def make_payments(payee: str, *days: int, **fields) -> list[dict]:
        return [
            transaction(at(days=day), 700, receiver_account_id=payee, **fields)
            for day in days
        ]

    rows = [
        *make_payments("landlord", -89, -61, -30, -30),
        *make_payments("club", -120, -88, -60, -32),
        *make_payments("too often", -57, -30, 0),
    ]
    rows += [
        *make_payments("A", -60, -30, 0),
        *make_payments("employer", -59, -29, 1, transaction_type="CREDIT"),
    ]
    assert_rows_equal(
        find_recurring_payments(landed(spark, rows)),
        [
            (
                "A",
                "landlord",
                700,
                date(2023, 12, 3),
                date(2024, 1, 31),
                3,
                date(2024, 2, 29),
                False,
            ),
            (
                "A",
                "club",
                700,
                date(2023, 12, 4),
                date(2024, 1, 29),
                3,
                date(2024, 2, 29),
                True,
            ),
        ],
    )
