"""Reconcile the landed table with its sources, and correct, backfill or compact it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.clock import utc_date
from ledgerloom.functions.money import null_if_zero, total
from ledgerloom.ingest.parse import REQUIRED_FIELDS, parse_valid_transactions
from ledgerloom.operators.bloom import bloom_filter
from ledgerloom.operators.dates import distinct_dates, on_dates
from ledgerloom.operators.grouping import repartition_and_aggregate
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.operators.skew import lookup
from ledgerloom.schema import ARRIVAL_ORDER, LANDED, MONEY_FIELDS, SENDER, TRANSACTION
from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import folder_or_scratch, materialize
from ledgerloom.sources.tables import Inputs, Tables
from ledgerloom.upkeep.dated_table import ROWS_PER_FILE, DatedTable

_ID = "transaction_id"


def _fingerprint() -> dict[str, Column]:
    """Return a 128-bit transaction hash as two columns, treating zero amounts as null to match the wire format."""
    fields = [
        null_if_zero(name) if name in MONEY_FIELDS else F.col(name)
        for name in TRANSACTION.names
    ]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    null_flags = [field.isNull() for field in fields]
    return {
        hash_column: F.xxhash64(F.lit(hash_column), *null_flags, *fields)
        for hash_column in ("high", "low")
    }


def reconcile_source_landed(source_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the source rows that did not land exactly once and unchanged, each with its `status`.

    Rows are compared by fingerprint to avoid shuffling long free-text fields. A Bloom filter on the source IDs
    also removes history that the source no longer retains before the shuffle, regardless of date.
    """
    fingerprint = _fingerprint()
    landed_summary_df = (
        bloom_filter(landed_df, source_df, _ID)
        .withColumns(fingerprint)
        .groupBy(_ID)
        .agg(
            F.count("*").alias("landed_rows"),
            total().alias("landed_amount"),
            *(
                F.when(F.min(name) == F.max(name), F.min(name)).alias(f"common_{name}")
                for name in fingerprint
            ),
        )
    )
    is_sendable = (
        F.col("timestamp").isNotNull()
        & F.col(SENDER).isNotNull()
        & null_if_zero("amount").isNotNull()
    )
    fingerprints_match = F.col("high").eqNullSafe(F.col("common_high")) & F.col(
        "low"
    ).eqNullSafe(F.col("common_low"))
    status = (
        F.when(
            F.col("landed_rows").isNull(),
            F.when(F.col("sendable"), "missing").otherwise("unsendable"),
        )
        .when(~fingerprints_match, "changed")
        .when(F.col("landed_rows") > 1, "repeated")
    )
    return (
        source_df.withColumns({**fingerprint, "sendable": is_sendable})
        .join(landed_summary_df, _ID, "left")
        .select(
            _ID,
            status.alias("status"),
            F.zeroifnull("landed_rows").alias("landed_rows"),
            F.col("amount").alias("source_amount"),
            "landed_amount",
        )
        .filter(F.col("status").isNotNull())
    )


def merge_source_corrections(table: DatedTable, source_df: DataFrame) -> None:
    """Upsert valid source rows, replacing all landed rows with the same ID. Only affected partitions are rewritten."""
    valid_df = source_df.select(TRANSACTION.names).dropna(subset=list(REQUIRED_FIELDS))
    corrections_df = valid_df.withColumn("transaction_date", utc_date())
    landed_df = table.read()
    ids_df = valid_df.select(_ID)
    affected_dates = distinct_dates(
        lookup(landed_df, ids_df, [_ID], "left_semi").unionByName(corrections_df)
    )
    unchanged_df = lookup(
        landed_df.filter(on_dates(affected_dates)), ids_df, [_ID], "left_anti"
    )
    table.replace_dates(unchanged_df.unionByName(corrections_df), affected_dates)


def backfill_from_messages(table: DatedTable, messages_df: DataFrame) -> DataFrame:
    """Append the first valid message for each ID missing from the table, and return the appended rows as stored."""
    deduplicated_df = top_n_per_group(
        parse_valid_transactions(messages_df, keep=ARRIVAL_ORDER), [_ID], ARRIVAL_ORDER
    )
    missing_df = materialize(
        deduplicated_df.join(
            table.read().select(_ID).distinct(), _ID, "left_anti"
        ).select(LANDED.names)
    )
    table.append(missing_df)
    return (
        table.read()
        .filter(on_dates(distinct_dates(missing_df)))
        .join(missing_df, _ID, "left_semi")
    )


def _totals_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("transaction_date", _ID).agg(
        F.count("*").alias("rows"), total().alias("amount")
    )


def compact_landed_by_date(
    landed_df: DataFrame, parent: Folder, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the distinct landed rows as a new `DatedTable` in `parent`, and return before/after statistics by date."""
    deduplicated_df = repartition_and_aggregate(
        landed_df, landed_df.columns, lambda rows: rows.distinct()
    )
    compacted_table = DatedTable.create(deduplicated_df, parent, rows_per_file)
    before_df = landed_df.groupBy("transaction_date").agg(
        F.count("*").alias("rows_before")
    )
    after_df = (
        repartition_and_aggregate(
            compacted_table.read(), ["transaction_date", _ID], _totals_by_id
        )
        .groupBy("transaction_date")
        .agg(
            F.sum("rows").alias("rows_after"),
            total().alias("amount_after"),
            F.count(_ID).alias("ids_after"),
        )
    )
    return before_df.join(after_df, "transaction_date", "left")


def run_reconcile_source_landed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the source transactions that did not land exactly once and unchanged."""
    tables = Tables(spark, inputs)
    return reconcile_source_landed(tables.source, tables.transactions)


def run_merge_source_corrections(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Upsert the source table into a copy of the landed table, and return the copy."""
    tables = Tables(spark, inputs)
    table = DatedTable.copy_of(
        tables.transactions, folder_or_scratch(spark, output, "merge")
    )
    merge_source_corrections(table, tables.source)
    return table.read()


def run_backfill_from_messages(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the landed table from stored messages, and return the appended rows."""
    tables = Tables(spark, inputs)
    table = DatedTable.copy_of(
        tables.transactions, folder_or_scratch(spark, output, "backfill")
    )
    return backfill_from_messages(table, tables.messages)


def run_compact_landed_by_date(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Compact the landed table into a few files per date partition, removing exact duplicates."""
    return compact_landed_by_date(
        Tables(spark, inputs).transactions,
        folder_or_scratch(spark, output, "compaction"),
    )
