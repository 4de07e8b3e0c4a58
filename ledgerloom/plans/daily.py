"""Daily batch pipeline: validate the input tables, then rebuild the nine insight tables."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import total
from ledgerloom.insights import (
    accounts,
    balances,
    customers,
    products,
    rankings,
    traffic,
)
from ledgerloom.insights.senders import compute_usage_aggregates
from ledgerloom.operators.skew import skew_sample
from ledgerloom.schema import MONEY_TOTAL, SENDER
from ledgerloom.sources.scratch import cached
from ledgerloom.sources.stores import (
    StagedTable,
    Store,
    StoreTarget,
    stage_table,
    open_store,
)
from ledgerloom.sources.tables import Inputs, Tables

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")

LOOKUP_TABLES = ("bank_customers", "bank_accounts")

_MAX_CONCURRENT_STAGING = 4


@dataclass(frozen=True)
class Insight:
    """Definition of an output table: its name, job, input tables and control total column."""

    table: str
    job: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control: str | None = "total_amount"
    from_tallies: bool = False
    """Whether the job accepts the output of `compute_usage_aggregates` in place of the transactions."""
    takes_sample: bool = False
    """Whether the job takes a sample of the transactions to detect hot sender keys."""

    def draft(
        self, tables: Tables, usage_df: DataFrame, sample: DataFrame, store: Store
    ) -> StagedTable:
        """Run the job and stage the new version of the table in `store`."""
        transactions_df, *lookup_dfs = map(tables.read, self.inputs)
        job = partial(self.job, sample=sample) if self.takes_sample else self.job
        return stage_table(
            store,
            self.table,
            job(usage_df if self.from_tallies else transactions_df, *lookup_dfs),
        )


_LANDED_INPUTS = ("landed_transactions",)
_ACCOUNT_INPUTS = (*_LANDED_INPUTS, "bank_accounts")
_CUSTOMER_INPUTS = (*_ACCOUNT_INPUTS, "bank_customers")

INSIGHTS = (
    Insight(
        rankings.TOP_CUSTOMERS_TABLE,
        rankings.top_customers,
        _CUSTOMER_INPUTS,
        from_tallies=True,
    ),
    Insight(
        customers.SEGMENTS_TABLE,
        customers.customer_segments,
        _CUSTOMER_INPUTS,
        takes_sample=True,
    ),
    Insight(
        customers.ACTIVITY_TABLE,
        customers.customer_activity,
        _CUSTOMER_INPUTS,
        from_tallies=True,
    ),
    Insight(
        balances.BALANCE_TABLE,
        balances.account_balance,
        _ACCOUNT_INPUTS,
        "current_balance",
        takes_sample=True,
    ),
    Insight(
        accounts.MONTHLY_TABLE,
        accounts.account_monthly,
        _LANDED_INPUTS,
        "monthly_volume",
        from_tallies=True,
    ),
    Insight(
        accounts.DEVICE_TABLE, accounts.device_usage, _LANDED_INPUTS, from_tallies=True
    ),
    Insight(products.PRODUCT_TABLE, products.product_location, _LANDED_INPUTS),
    Insight(traffic.FLOW_TABLE, traffic.transaction_flow, _LANDED_INPUTS),
    Insight(
        accounts.TIME_OF_DAY_TABLE,
        accounts.time_based,
        _LANDED_INPUTS,
        None,
        from_tallies=True,
    ),
)


def _with_one_retry(name: str, step: Callable[[], _Result]) -> _Result:
    _log.info("step %s", name)
    try:
        return step()
    except Exception:
        _log.warning("step %s failed and is tried once more", name, exc_info=True)
        return step()


def _stage_and_commit_in_order(
    spark: SparkSession, steps: Mapping[str, Callable[[], StagedTable]]
) -> list[DataFrame]:
    """Stage tables concurrently so that straggler tasks don't leave cores idle, but commit them sequentially."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_STAGING)
    futures = {
        name: pool.submit(inheritable_thread_target(spark)(step))
        for name, step in steps.items()
    }

    def commit_table(name: str) -> DataFrame:
        staged_table = futures.pop(name).result() if name in futures else steps[name]()
        return staged_table.install()

    try:
        return [_with_one_retry(name, partial(commit_table, name)) for name in steps]
    finally:
        pool.shutdown(cancel_futures=True)
        for future in futures.values():
            if not future.cancelled() and future.exception() is None:
                future.result().discard()


def validate_lookup_tables(tables: Tables) -> dict[str, int]:
    """Return the row count of each lookup table. Raises if a table is missing, unreadable or lacks a column."""

    def count_rows(name: str) -> int:
        return tables.checked(name).count()

    return {
        name: _with_one_retry(name, partial(count_rows, name)) for name in LOOKUP_TABLES
    }


def rebuild_insights(tables: Tables, store: Store) -> list[DataFrame]:
    """Overwrite the `INSIGHTS` tables in order. A step that fails twice aborts the run, leaving later tables unchanged.

    Nothing is written unless the landed table has the required columns or has no files yet. Five of the tables share
    one scan of it, and all hot sender detection shares one sample.
    """
    landed_df = _with_one_retry(
        *_LANDED_INPUTS, partial(tables.checked, *_LANDED_INPUTS, may_be_empty=True)
    )
    amounts_df = landed_df.select(SENDER, "timestamp", "transaction_type", "amount")
    with cached(compute_usage_aggregates(landed_df)) as usage_df, cached(
        skew_sample(amounts_df)
    ) as sample:
        steps = {
            insight.table: partial(insight.draft, tables, usage_df, sample, store)
            for insight in INSIGHTS
        }
        return _stage_and_commit_in_order(landed_df.sparkSession, steps)


def run_table_row_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate the customer and account tables and return their row counts."""
    tables = Tables(spark, inputs)
    count_dfs = (
        tables.checked(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in LOOKUP_TABLES
    )
    return reduce(DataFrame.union, count_dfs)


def run_daily_insights(
    spark: SparkSession, inputs: Inputs, output: StoreTarget = None
) -> DataFrame:
    """Run the daily batch and return each step's row count and control total, read back from storage."""
    tables = Tables(spark, inputs)
    validate_lookup_tables(tables)
    output_dfs = rebuild_insights(tables, open_store(spark, output))
    steps = [(name, tables.read(name), None) for name in LOOKUP_TABLES]
    steps += [
        (insight.table, df, insight.control)
        for insight, df in zip(INSIGHTS, output_dfs, strict=True)
    ]
    report_dfs = (
        df.agg(
            F.lit(step_number).alias("step"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                total(control_col) if control_col else F.lit(None).cast(MONEY_TOTAL)
            ).alias("control_total"),
        )
        for step_number, (name, df, control_col) in enumerate(steps, start=1)
    )
    return reduce(DataFrame.union, report_dfs)
