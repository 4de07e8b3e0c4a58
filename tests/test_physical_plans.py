"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.fraud.daily import find_fraud_first_crossing
from ledgerloom.ingest.parse import parse_valid_transactions
from ledgerloom.insights import accounts
from ledgerloom.insights.dashboards import enriched_transactions
from ledgerloom.insights.products import product_location
from ledgerloom.insights.rankings import (
    top_customers,
    rank_top_customers_by_segment_month,
)
from ledgerloom.network.transfers import transfers
from ledgerloom.plans.daily import INSIGHTS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Tables
from ledgerloom.upkeep.dated_table import DatedTable
from tests.compare import physical_plan
from tests.made_up import at, landed, transaction


@pytest.fixture
def tables(spark, small_bank):
    return Tables(spark, small_bank)


@pytest.mark.parametrize("insight", INSIGHTS, ids=lambda insight: insight.table)
def test_insights_prune_message_column_and_avoid_expensive_operators(tables, insight):
    plan = physical_plan(insight.job(*map(tables.read, insight.inputs)))
    assert "transaction_message" not in plan
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|rangepartitioning", plan
    )


def test_product_filter_is_pushed_down_to_scan(tables):
    assert "PushedFilters: [IsNotNull(product_name)]" in physical_plan(
        product_location(tables.transactions)
    )


def test_top_customers_avoids_global_sort(tables):
    plan = physical_plan(
        top_customers(tables.transactions, tables.accounts, tables.customers)
    )
    assert "TakeOrderedAndProject" in plan and "Window" not in plan


def test_first_crossing_applies_window_group_limit_before_single_shuffle(tables):
    plan = physical_plan(find_fraud_first_crossing(tables.transactions))
    assert "row_number(), 2, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_lookup_tables_are_broadcast_only_below_size_threshold(configure, tables):
    def get_plan():
        return physical_plan(
            enriched_transactions(
                tables.transactions, tables.accounts, tables.customers
            )
        )

    assert "hashpartitioning" not in get_plan()
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in get_plan()


def test_message_json_is_parsed_once(tables):
    plan = physical_plan(transfers(parse_valid_transactions(tables.messages)))
    unconditional_parts = [
        node.partition("CASE WHEN")[0] for node in plan.split("\n\n")
    ]
    assert "".join(unconditional_parts).count("from_json(") == 1


def test_date_filter_prunes_partitions(spark, folder):
    table = DatedTable.copy_of(
        landed(spark, [transaction(at(days=day)) for day in range(3)]), folder
    )
    plan = physical_plan(table.read().filter(F.col("transaction_date") > at().date()))
    assert re.search(r"PartitionFilters: \[.*transaction_date#\d+ > 2024-03-01", plan)


def test_dormant_accounts_scans_transactions_once(monkeypatch, tables):
    plans = []
    monkeypatch.setattr(
        accounts,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    plans.append(
        physical_plan(
            accounts.find_dormant_accounts(tables.transactions, tables.accounts)
        )
    )
    assert "".join(plans).count("sender_account_id:string") == 1


def test_previous_ranks_use_broadcast_join_without_shuffling_by_segment(tables):
    plan = physical_plan(
        rank_top_customers_by_segment_month(
            tables.transactions, tables.accounts, tables.customers
        )
    )
    assert "hashpartitioning(league" not in plan and "BroadcastHashJoin Inner" in plan
