"""Exact sparse matrix products over distinct (basket, item) rows, the entries of an incidence matrix X.

Cost scales with the number of co-occurring item pairs, regardless of catalogue size. No baskets or items
are dropped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.history import History
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.operators.skew import lookup
from ledgerloom.session import cores, shuffle_partitions
from ledgerloom.sources.scratch import materialize, release, supersede

_TILE_ROWS = 2_000_000


def item_cooccurrence_counts(
    basket_items: DataFrame, block_size: int = 256
) -> DataFrame:
    """Count the `shared` baskets of each ordered pair (item, other): XᵀX.

    Large baskets are split into blocks of about `block_size` items, and the block pairs are distributed across tasks.
    Item pairs are aggregated map-side, so only counts are shuffled. `basket_items` should be materialized.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(F.col("count") > block_size)
    )
    last_block = F.zeroifnull(F.floor(F.col("count") / block_size))
    is_lower = F.col("block") <= F.col("partner")
    is_higher = F.col("block") > F.col("partner")
    block_pairs = (
        lookup(basket_items, large_baskets, ["basket"])
        .withColumn("block", F.pmod(F.xxhash64("item"), last_block + 1))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_block)))
        .withColumn(
            "blocks",
            F.struct(F.least("block", "partner"), F.greatest("block", "partner")),
        )
        .repartition(shuffle_partitions(basket_items.sparkSession), "basket", "blocks")
        .groupBy(
            "basket",
            "blocks",
            (F.col("block") == F.col("partner")).alias("is_one_block"),
        )
        .agg(
            F.collect_list(F.when(is_lower, F.col("item"))).alias("items"),
            F.collect_list(F.when(is_higher, F.col("item"))).alias("others"),
        )
    )
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    pair_counts = (
        block_pairs.select("*", F.posexplode("items").alias("place", "item"))
        .withColumn(
            "other",
            F.explode(
                F.when(F.col("is_one_block"), later_items).otherwise(F.col("others"))
            ),
        )
        .groupBy(
            F.least("item", "other").alias("low"),
            F.greatest("item", "other").alias("high"),
        )
        .agg(F.count("*").alias("shared"))
    )
    return pair_counts.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("item", "other"), "shared"
    )


def top_new_items(
    basket_items: DataFrame, weights: DataFrame, top_n: int, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Return the `top_n` items not already in each basket, with their `score` in XW and their `rank`.

    `weights` holds (item, other, weight) rows: the finite amount that having `item` adds to the score of `other`.
    Every item needs a row paired with itself, which gives its base score. Both tables should be materialized.
    """
    return top_n_per_group(
        score_candidates(basket_items, weights, top_n, tile_rows),
        ["basket"],
        [F.desc("score"), "item"],
        top_n,
    )


def score_candidates(
    basket_items: DataFrame, weights: DataFrame, top_n: int, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Return each basket's `top_n` scored items per stripe, a superset of its `top_new_items`.

    Baskets are partitioned into bands of about `tile_rows` entries and scored items into stripes of about as many
    weights. Each task multiplies one band by one stripe, so neither partial products nor the full XW are shuffled.

    A basket's candidates are the items that its own items have weights for, plus those with the highest base scores:
    `top_n` of them, and one more for each item it may already contain or have weighted negatively. The basket is
    replicated only to the stripes that contain its candidates.
    """
    num_bands = max(
        math.ceil(basket_items.count() / tile_rows), cores(basket_items.sparkSession)
    )
    num_stripes = max(math.ceil(weights.count() / tile_rows), 1)
    item_index = _index_items(weights)
    contribs = materialize(_score_contributions(weights, item_index, num_stripes))
    stats = contribs.groupBy("source").agg(
        F.collect_list("stripe").alias("stripes"), F.sum("lowered").alias("lowered")
    )
    sources = materialize(
        item_index.select("item", F.col("code").alias("source")).join(stats, "source")
    )

    depth = F.sum("lowered") + top_n
    base_score_stripes = F.sequence(F.lit(0), F.least(depth, F.lit(num_stripes)) - 1)
    baskets = materialize(
        lookup(basket_items, sources, ["item"], "inner")
        .repartition(
            max(num_bands, shuffle_partitions(basket_items.sparkSession)), "basket"
        )
        .groupBy("basket")
        .agg(
            F.concat(
                F.sequence(_tier_source(depth), F.lit(-1)),
                F.sort_array(F.collect_list("source")),
            ).alias("sources"),
            F.array_union(
                F.flatten(F.collect_list("stripes")), base_score_stripes
            ).alias("stripes"),
        )
        .withColumn("band", F.pmod(F.xxhash64("basket"), num_bands))
    )
    band_sources = baskets.select(
        "band", F.explode("sources").alias("source")
    ).distinct()
    tiles = (
        baskets.select(
            "band", F.explode("stripes").alias("stripe"), "basket", "sources"
        )
        .unionByName(
            contribs.drop("lowered").join(band_sources, "source"),
            allowMissingColumns=True,
        )
        .repartitionById(
            num_bands * num_stripes,
            (F.col("band") * num_stripes + F.col("stripe")).cast("int"),
        )
    )
    candidates = materialize(_top_items_per_tile(tiles, top_n))
    release(contribs, sources, baskets)
    return lookup(candidates, item_index, ["code"], "inner").select(
        "basket", "item", "score"
    )


def _index_items(weights: DataFrame) -> DataFrame:
    """Materialize each item's base score (`start`), sorted index (`code`) and descending base score rank (`place`)."""
    base_scores = weights.filter(F.col("item") == F.col("other")).select(
        "item",
        F.col("weight").alias("start"),
        (-F.col("weight")).alias("lag"),
        F.isnull("item").alias("all"),
    )
    indexed = materialize(
        History.of(base_scores, ["all"], ["item"]).running_sum(code=F.lit(1)).rows
    )
    ranked = (
        History.of(indexed, ["all"], ["lag", "code"]).running_sum(place=F.lit(1)).rows
    )
    return supersede(indexed, ranked.drop("all", "lag"))


def _tier_source(rank: Column) -> Column:
    """Map a base score rank to its tier's negative `source` ID. Each tier is twice the size of the previous one."""
    return -F.length(F.bin(rank)).cast("long")


def _score_contributions(
    weights: DataFrame, item_index: DataFrame, num_stripes: int
) -> DataFrame:
    """Collect the score contributions per `source` and `stripe`, counting the negative ones in `lowered`.

    A source is an item code or a `_tier_source` ID. An item contributes negative infinity to its own score, which
    excludes it for baskets that already contain it.
    """
    weight = F.when(F.col("source") == F.col("code"), -math.inf).otherwise(
        F.col("weight")
    )
    source_weights = lookup(
        weights,
        item_index.select("item", F.col("code").alias("source")),
        ["item"],
        "inner",
    )
    return (
        lookup(
            source_weights,
            item_index.withColumnRenamed("item", "other"),
            ["other"],
            "inner",
        )
        .select("source", "code", "place", "start", weight.alias("weight"))
        .union(
            item_index.select(
                _tier_source(F.col("place")), "code", "place", "start", F.lit(0.0)
            )
        )
        .groupBy("source", F.pmod(F.col("place") - 1, num_stripes).alias("stripe"))
        .agg(
            F.collect_list(
                F.struct("code", F.col("start").cast("double").alias("start"), "weight")
            ).alias("offer"),
            F.count_if(F.col("weight") < 0).alias("lowered"),
        )
        .select(
            "source", "stripe", "lowered", "offer.code", "offer.start", "offer.weight"
        )
    )


def _top_items_per_tile(tiles: DataFrame, top_n: int) -> DataFrame:
    """Return each basket's `top_n` (code, score) rows within each partition. Ties go to the lower code."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basket_batches, contrib_batches = [], []
        for batch in batches:
            basket_batches.append(batch.filter(batch["source"].is_null()))
            contrib_batches.append(batch.filter(batch["source"].is_valid()))
        if not any(batch.num_rows for batch in contrib_batches):
            return
        contribs = pa.Table.from_batches(contrib_batches)
        code, base_score, weight = (
            contribs[name].combine_chunks() for name in ("code", "start", "weight")
        )
        codes, first_indices, columns = np.unique(
            code.flatten().to_numpy(), return_index=True, return_inverse=True
        )
        base_scores = base_score.flatten().to_numpy()[first_indices]
        all_columns = np.arange(len(codes))
        sources = contribs["source"].to_pylist()
        offsets = np.cumsum(code.value_lengths().to_numpy())[:-1]
        columns_by_source = dict(zip(sources, np.split(columns, offsets), strict=True))
        weights_by_source = dict(
            zip(sources, np.split(weight.flatten().to_numpy(), offsets), strict=True)
        )

        def select_top_items(source_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
            candidates = all_columns
            bins = np.concatenate([columns_by_source[source] for source in source_ids])
            # With few contributions, score only the referenced columns instead of the full stripe.
            if 8 * len(bins) < len(codes):
                candidates, bins = np.unique(bins, return_inverse=True)
            basket_weights = np.concatenate(
                [weights_by_source[source] for source in source_ids]
            )
            scores = base_scores[candidates] + np.bincount(
                bins, basket_weights, len(candidates)
            )
            threshold = (
                np.partition(scores, -top_n)[-top_n] if len(scores) > top_n else -np.inf
            )
            eligible = np.flatnonzero((scores >= threshold) & (scores > -np.inf))
            top_indices = eligible[np.argsort(-scores[eligible], kind="stable")[:top_n]]
            return codes[candidates[top_indices]], scores[top_indices]

        for batch in basket_batches:
            matched = (
                [source for source in ids if source in columns_by_source]
                for ids in batch["sources"].to_pylist()
            )
            if results := [
                (row_index, *select_top_items(ids))
                for row_index, ids in enumerate(matched)
                if ids
            ]:
                row_indices, top_codes, scores = zip(*results, strict=True)
                baskets = batch["basket"].take(
                    np.repeat(row_indices, list(map(len, top_codes)))
                )
                yield pa.record_batch(
                    {
                        "basket": baskets,
                        "code": np.hstack(top_codes),
                        "score": np.hstack(scores),
                    }
                )

    output_template = tiles.select(
        "basket", F.col("source").alias("code"), F.get("weight", 0).alias("score")
    )
    return tiles.mapInArrow(score_partition, output_template.schema)
