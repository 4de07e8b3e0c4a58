"""Tests that the skew-resistant operators match their naive equivalents and spread hot keys across partitions."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.baskets import (
    top_new_items,
    score_candidates,
    item_cooccurrence_counts,
)
from ledgerloom.operators.bloom import bloom_filter, split_by_bloom_filter
from ledgerloom.operators.history import History, with_previous
from ledgerloom.operators.levels import summarize_running_sums
from ledgerloom.operators.lookups import lookup_all
from ledgerloom.operators.quantiles import exact_percentiles
from ledgerloom.operators.skew import HotKeys, lookup, skew_sample
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import frame


@pytest.fixture(params=["spread", "tied"])
def rows(request, spark, configure, as_if_large):
    """Return 6,000 skewed rows: two thirds have a null key, with positions either spread out or mostly tied."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_id = F.col("id")
    is_hot = F.pmod(F.hash(row_id), F.lit(3)) > 0
    position = F.pmod(F.xxhash64(row_id), F.lit(2_000))
    if request.param == "tied":
        position = F.when(is_hot & (position > 200), 100).otherwise(position)
    return spark.range(6_000, numPartitions=24).select(
        F.when(~is_hot, F.pmod(row_id, F.lit(200)).cast("string")).alias("key"),
        position.alias("position"),
        F.nullif(F.pmod(row_id, F.lit(11)) - 5, F.lit(0)).alias("value"),
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_same_but_balanced(balanced_df: DataFrame, naive_df: DataFrame) -> None:
    assert_rows_equal(balanced_df, collect_rows(naive_df.select(balanced_df.columns)))
    assert (
        largest_partition_share(balanced_df)
        < 1 / 3
        < 0.6
        < largest_partition_share(naive_df)
    )


def test_running_totals_match_window_aggregates(rows):
    history = History.of(rows, ["key"], ["position"]).running_sum(total=F.col("value"))
    history = history.running_max(peak=F.col("total")).group_sum(
        "whole", F.col("value")
    )
    key_window = Window.partitionBy("key")
    expected = (
        rows.withColumn("total", F.sum("value").over(key_window.orderBy("position")))
        .withColumn("peak", F.max("total").over(key_window.orderBy("position")))
        .withColumn("whole", F.sum("value").over(key_window))
    )
    assert_same_but_balanced(history.rows, expected)


def test_with_previous_matches_lag(rows):
    actual = with_previous(rows, ["key"], ["position"]).withColumn(
        "previous", F.col("previous.position")
    )
    expected = rows.withColumn(
        "previous",
        F.lag("position").over(Window.partitionBy("key").orderBy("position")),
    )
    assert_same_but_balanced(actual, expected)


def test_running_sum_summaries_match_window_aggregates(rows):
    deltas = rows.withColumn("value", F.zeroifnull("value"))
    expected = (
        deltas.withColumn(
            "level", F.sum("value").over(Window.partitionBy("key").orderBy("position"))
        )
        .groupBy("key")
        .agg(
            *(
                aggregate_by("level", "position")
                for aggregate_by in (F.min_by, F.max_by)
            ),
            *(aggregate("level") for aggregate in (F.max, F.min, F.sum, F.count)),
            F.max("position"),
        )
    )
    assert_rows_equal(
        summarize_running_sums(deltas, ["key"], "position", "value"),
        collect_rows(expected),
    )


def test_unrepresentative_sample_does_not_change_results(rows):
    biased_sample = rows.withColumns(
        {"position": 7 * F.col("position") - 900, "key": F.left("key", F.lit(1))}
    )
    actual = (
        History.of(rows, ["key"], ["position"], biased_sample)
        .running_sum(total=F.col("value"))
        .rows
    )
    expected = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("position"))
    )
    assert_rows_equal(actual, collect_rows(expected))


def test_lookup_matches_standard_join(spark, rows):
    rows = rows.fillna({"key": "hot"}).replace("7", None, "key")
    lookup_df = frame(
        spark,
        "key string, label long",
        [("hot", -1), *((str(key), key) for key in range(150))],
    )
    assert_same_but_balanced(
        lookup(rows, lookup_df, ["key"]), rows.join(lookup_df, "key", "left")
    )
    for how in ("inner", "left_semi", "left_anti"):
        assert_rows_equal(
            lookup(rows, lookup_df, ["key"], how),
            collect_rows(rows.join(lookup_df, "key", how)),
        )


def test_hot_key_split_points_are_bounded_by_partition_count(spark):
    hot_keys = HotKeys.find(
        spark.range(500_000).withColumn("key", F.lit(0)), ["key"], ["id"]
    )
    assert hot_keys.most_cuts == 8 * shuffle_partitions(spark)


def test_exact_percentiles(rows):
    groups: dict[str | None, list[int]] = {}
    for key, position, _ in collect_rows(rows):
        groups.setdefault(key, []).append(position)
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in (50, 99)
            ),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(rows, ["key"], "position", {"median": 50, "tail": 99}),
        expected,
    )


@pytest.fixture
def shopping():
    """Return 60 baskets, one of which contains every item."""
    rng = random.Random(3)
    items = ["", *(f"item {i}" for i in range(24))]
    return {"all": items} | {
        str(i): rng.sample(items, rng.choice([1, 3, 6, 23])) for i in range(59)
    }


def basket_entries(spark, baskets) -> DataFrame:
    return frame(
        spark,
        "basket string, item string",
        [(basket, item) for basket in baskets for item in baskets[basket]],
    )


@pytest.mark.parametrize("block_items", [7, 2_000])
def test_item_cooccurrence_counts(spark, shopping, block_items):
    pair_counts = Counter(
        pair for items in shopping.values() for pair in permutations(items, 2)
    )
    assert_rows_equal(
        item_cooccurrence_counts(basket_entries(spark, shopping), block_items),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


def test_top_new_items(spark, shopping):
    rng, items = random.Random(4), shopping["all"]
    weights = {
        (a, b): rng.uniform(-1, 1)
        for a in items
        for b in items
        if a == b or rng.random() < 0.5
    }
    expected = []
    for basket, basket_items in shopping.items():
        scores = {
            item: sum(weights.get((src, item), 0) for src in [*basket_items, item])
            for item in set(items) - set(basket_items)
        }
        top_items = sorted(scores, key=scores.get, reverse=True)[:3]
        expected += [
            (basket, item, scores[item], rank) for rank, item in enumerate(top_items, 1)
        ]
    weights_df = frame(
        spark,
        "item string, other string, weight double",
        [(*pair, w) for pair, w in weights.items()],
    )
    assert_rows_equal(
        top_new_items(basket_entries(spark, shopping), weights_df, 3), expected
    )


def test_top_new_items_with_fewer_baskets_and_items_than_partitions(spark):
    weights_df = frame(
        spark,
        "item string, other string, weight double",
        [("x", "x", 1.0), ("y", "y", 2.0)],
    )
    actual = top_new_items(
        basket_entries(spark, {"A": ["x"], "B": ["x", "y"]}), weights_df, 5
    )
    assert_rows_equal(actual, [("A", "y", 2.0, 1)])


@pytest.mark.parametrize(("density", "tile_rows"), [(0.05, 100), (0.6, 100), (0.0, 12)])
def test_top_new_items_and_tie_breaks_do_not_depend_on_tile_size(
    spark, as_if_large, shopping, density, tile_rows
):
    rng = random.Random(5)
    items = shopping["all"]
    baskets = dict(list(shopping.items())[:12])
    weights = {
        (a, b): rng.randint(-2, 2) / 2
        for a in items
        for b in items
        if a == b or rng.random() < density
    }
    expected = []
    for basket, basket_items in baskets.items():
        scores = {
            item: sum(weights.get((src, item), 0) for src in [*basket_items, item])
            for item in set(items) - set(basket_items)
        }
        top_items = sorted(sorted(scores), key=scores.get, reverse=True)[:3]
        expected += [
            (basket, item, scores[item], rank) for rank, item in enumerate(top_items, 1)
        ]
    weights_df = frame(
        spark,
        "item string, other string, weight double",
        [(*pair, w) for pair, w in weights.items()],
    )
    assert_rows_equal(
        top_new_items(basket_entries(spark, baskets), weights_df, 3, tile_rows),
        expected,
    )


def test_dense_weights_yield_only_top_k_candidates_per_basket_before_shuffle(spark):
    entries = spark.range(600).select(
        (F.col("id") % 200).alias("basket"), (F.col("id") % 97).alias("item")
    )
    pairs = spark.range(97).toDF("item").crossJoin(spark.range(97).toDF("other"))
    weights = pairs.withColumn("weight", 1 / (1 + F.col("item") + F.col("other")))
    assert score_candidates(entries, weights, 5).count() == 5 * 200


def test_candidate_count_scales_with_cooccurring_pairs_in_large_sparse_catalogue(spark):
    basket = F.floor(F.col("id") / 2)
    item = F.ceil(F.col("id") / 2)
    entries = materialize(
        spark.range(100_000).select(basket.alias("basket"), item.alias("item"))
    )
    pairs = materialize(item_cooccurrence_counts(entries))
    base_scores = entries.select(
        "item", F.col("item").alias("other"), 1 / (F.col("item") + 2)
    ).distinct()
    assert pairs.count() == 100_000
    weights = materialize(pairs.union(base_scores).toDF("item", "other", "weight"))
    assert score_candidates(entries, weights, 5).count() <= 9 * 50_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    filtered = bloom_filter(df, df.filter("id < 2000"), "key")
    assert filtered.filter("id < 2000").count() == 2000 and filtered.count() < 2400


def test_bloom_filter_split_assigns_each_row_to_exactly_one_output(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(2_000), spark.range(100), "id"
    )
    assert_rows_equal(candidates.union(unmatched), [(i,) for i in range(2_000)])
    assert unmatched.filter("id < 100").isEmpty()


@pytest.mark.parametrize("hot_owner", [0, None])
def test_lookup_all_matches_chained_left_joins(spark, as_if_large, hot_owner):
    rng, values = random.Random(6), [None, *range(40)]
    records = [
        (rng.choice([hot_owner, rng.choice(values)]), rng.choice(values))
        for _ in range(200)
    ]
    df = frame(spark, "owner long, day long", records)
    owners = frame(
        spark,
        "owner long, age long",
        [(owner, rng.choice(values)) for owner in values[:30]],
    )
    spend_records = [
        (owner, day, rng.random()) for owner in values for day in values[:30]
    ]
    daily_spend = frame(spark, "owner long, day long, spent double", spend_records)
    actual = lookup_all(
        df,
        [(owners, ["owner"]), (daily_spend, ["owner", "day"])],
        "owner",
        skew_sample(df),
    )
    expected = df.join(owners, "owner", "left").join(
        daily_spend, ["owner", "day"], "left"
    )
    assert_rows_equal(actual.select(expected.columns), collect_rows(expected))
