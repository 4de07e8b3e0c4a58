"""Money flow analysis between accounts: net flows, pass-through transfers and round trips."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.clock import HOUR, to_micros, period, shift_timestamp
from ledgerloom.functions.money import coalesce_zero, total
from ledgerloom.network.transfers import LARGE_TRANSFER, transfers
from ledgerloom.operators.graph.cycles import three_cycles
from ledgerloom.operators.history import History, totals_as_of
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.operators.skew import lookup, skew_sample
from ledgerloom.schema import MONEY_TOTAL, RECEIVER, SENDER
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import Inputs, Tables


def counterparty_net_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate the transfers between each pair of accounts into totals per direction and a net amount."""
    amount = F.col("amount")
    is_a_to_b = F.col(SENDER) < F.col(RECEIVER)
    account_pair = F.least(SENDER, RECEIVER).alias("account_a"), F.greatest(
        SENDER, RECEIVER
    ).alias("account_b")
    return (
        transfers(transactions)
        .groupBy(*account_pair)
        .agg(
            coalesce_zero(total(F.when(is_a_to_b, amount))).alias("amount_a_to_b"),
            coalesce_zero(total(F.when(~is_a_to_b, amount))).alias("amount_b_to_a"),
            total(F.when(is_a_to_b, amount).otherwise(-amount)).alias("net_amount"),
            F.count("*").alias("transfer_count"),
            F.max("timestamp").alias("last_transfer_time"),
        )
    )


def pass_through_transfers(
    transactions: DataFrame,
    min_amount: int = LARGE_TRANSFER,
    within: timedelta = 2 * HOUR,
    tolerance_percent: int = 10,
) -> DataFrame:
    """Return the large transfers whose receiver forwards about the same amount `within` the given time.

    An outgoing transfer counts as forwarding anything its sender received in the preceding window. It is added to
    the sender's running total at the start of that window and subtracted at its own timestamp. Each incoming
    transfer then looks up the running total as of its arrival.
    """

    def get_large_incoming(df: DataFrame) -> DataFrame:
        large_transfers = df.filter(F.col("amount") >= min_amount)
        return large_transfers.withColumns(
            {"account": F.col(RECEIVER), "at": F.col("timestamp")}
        )

    def get_outgoing_deltas(df: DataFrame) -> DataFrame:
        increment = shift_timestamp("timestamp", -within), F.lit(1), F.col("amount")
        decrement = F.col("timestamp"), F.lit(-1), -F.col("amount")
        deltas = F.stack(F.lit(2), *increment, *decrement).alias(
            "at", "onward_count", "onward_amount"
        )
        return df.select(F.col(SENDER).alias("account"), deltas)

    deduplicated = transfers(transactions).distinct()
    sampled = skew_sample(transfers(transactions))
    event_sample = get_large_incoming(sampled).unionByName(
        get_outgoing_deltas(sampled), allowMissingColumns=True
    )
    onward_amount = F.col("onward_amount")
    return (
        totals_as_of(
            get_large_incoming(deduplicated),
            get_outgoing_deltas(deduplicated),
            ["account"],
            "at",
            event_sample,
        )
        .filter(
            F.abs(onward_amount - F.col("amount")) * 100
            <= F.col("amount") * tolerance_percent
        )
        .select(*deduplicated.columns, "onward_count", onward_amount.cast(MONEY_TOTAL))
    )


def transfer_round_trips(
    transactions: DataFrame,
    min_amount: int = LARGE_TRANSFER,
    within: timedelta = 72 * HOUR,
) -> DataFrame:
    """Find the account triples through which a large amount returned to its sender `within` the given time.

    Each transfer on a cycle's least-used edge is a pivot, evaluated as the first, second and third leg of a trip.
    The best matching transfers on the other two edges are found by as-of joins that scan in time order, so a
    high-volume edge is sorted once per scan, regardless of how many cycles contain it.
    """
    large = transfers(transactions).filter(F.col("amount") >= min_amount)
    pivots, edge_times = _cycle_transfers(
        large.withColumnsRenamed({SENDER: "src", RECEIVER: "dst"}), within
    )
    at = F.col("at")
    span = to_micros(within)
    leg = F.col("turn")

    def by_leg(*choices: Column | str) -> Column:
        return F.element_at(F.array(*choices), leg)

    # The pivot goes from a to b, `onward` from b to c and `homeward` from c to a.
    bc_time = F.col("onward")
    ca_time = F.col("homeward")
    trips = pivots.withColumn("turn", F.explode(F.lit([1, 2, 3])))
    trips = _with_nearest_transfer_time(
        trips, edge_times, "onward", "bc", not_before=by_leg(at + 1, at + 1, at - span)
    )
    trips = _with_nearest_transfer_time(
        trips, edge_times, "homeward", "ca", not_after=by_leg(at + span, at - 1, at - 1)
    )
    trips = trips.filter(
        F.when(leg == 2, bc_time - ca_time <= span).otherwise(bc_time < ca_time)
    )
    # A middle-leg pivot now has its nearest matches. Extend each as far out as the other's time window allows.
    trips = _with_nearest_transfer_time(
        trips, edge_times, "earliest", "ca", not_before=bc_time - span
    )
    trips = _with_nearest_transfer_time(
        trips, edge_times, "latest", "bc", not_after=ca_time + span
    )
    account_cols = {
        "account_a": by_leg(*"acb"),
        "account_b": by_leg(*"bac"),
        "account_c": by_leg(*"cba"),
    }
    return trips.groupBy(
        *(account.alias(name) for name, account in account_cols.items())
    ).agg(
        F.timestamp_micros(F.min(by_leg(at, "earliest", bc_time))).alias(
            "first_started_at"
        ),
        F.timestamp_micros(F.max(by_leg(ca_time, "latest", at))).alias(
            "last_closed_at"
        ),
    )


def _cycle_transfers(
    transfers_df: DataFrame, within: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the pivot transfers and the times of all transfers that lie on a cycle.

    A pivot is a cycle (a, b, c) with the time `at` of one transfer on its least-used edge, a to b. A trip spans at
    most two adjacent periods of length `within`, so cycles are detected separately in each two-period frame.
    """
    time_bucket = period("timestamp", within)
    edge_keys = ["frame", "src", "dst"]
    frames = F.explode(F.array(time_bucket - 1, time_bucket)).alias("frame")
    framed = materialize(
        transfers_df.select(
            frames, "src", "dst", F.unix_micros("timestamp").alias("at")
        ).distinct()
    )
    edges = materialize(framed.groupBy(edge_keys).count())
    rotations = F.stack(F.lit(3), *"abc", *"bca", *"cab").alias("src", "dst", "c")
    legs = materialize(
        three_cycles(edges, "frame").select(
            "frame", F.array(*"abc").alias("cycle"), rotations
        )
    )
    pivot_edges = materialize(
        top_n_per_group(
            lookup(legs, edges, edge_keys), ["frame", "cycle"], ["count", "src"]
        )
    )
    pivots = (
        lookup(framed, pivot_edges, edge_keys, "inner")
        .select("src", "dst", "c", "at")
        .toDF("a", "b", "c", "at")
    )
    edge_times = lookup(
        framed, legs.select(edge_keys).distinct(), edge_keys, "left_semi"
    ).drop("frame")
    return pivots.distinct(), materialize(edge_times.distinct())


def _with_nearest_transfer_time(
    trips: DataFrame,
    edge_times: DataFrame,
    output_col: str,
    endpoint_cols: Sequence[str],
    not_before: Column | None = None,
    not_after: Column | None = None,
) -> DataFrame:
    """Add the time of an edge's first transfer at or after `not_before`, or its last at or before `not_after`."""
    sign, bound = (1, not_after) if not_before is None else (-1, not_before)
    probes = trips.select(*endpoint_cols, sign * bound, F.struct("*")).toDF(
        "src", "dst", "time", "trip"
    )
    events = probes.unionByName(
        edge_times.select("src", "dst", (sign * F.col("at")).alias("time")), True
    )
    as_of = History.of(events, ["src", "dst"], ["time"]).running_max(
        found=F.when(F.isnull("trip"), F.col("time"))
    )
    return materialize(
        as_of.rows.filter("trip IS NOT NULL").select(
            "trip.*", (sign * F.col("found")).alias(output_col)
        )
    )


def run_counterparty_net_flows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Net the transfers between each pair of accounts."""
    return counterparty_net_flows(Tables(spark, inputs).transactions)


def run_pass_through_transfers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find large transfers that are forwarded within two hours, a typical money mule pattern."""
    return pass_through_transfers(Tables(spark, inputs).transactions)


def run_transfer_round_trips(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find large amounts that return to their sender through two other accounts within three days."""
    return transfer_round_trips(Tables(spark, inputs).transactions)
