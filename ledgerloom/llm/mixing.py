"""Weighted source mixing using hash-threshold histograms.

Each document gets a sampling hash (`lot`). A source's target is met with a number of full passes over the source plus
the documents whose hash is below a threshold. The threshold comes from a histogram of sizes bucketed by the leading
hash bits, in which only the boundary bucket is refined with further bits. Documents are never sorted, and the mix for
a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    skew_aware_join,
    pack_columns,
    unpack_columns,
    document_text,
    word_count,
)
from ledgerloom.sources.scratch import materialize, release, supersede

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources get weight 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cycled_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class Mix:
    """A per-source sampling plan. `thresholds` has one row for each source of non-zero size."""

    thresholds: DataFrame
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add the `source_size` and `target` of each document's source, and its number of `copies` in the mix."""
        return unpack_columns(self._decide(docs), "source_size", "target", "copies")

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, one row per copy, with their columns unchanged."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return unpack_columns(self._decide(docs).withColumn("repeat", repeats))

    def _decide(self, docs: DataFrame) -> DataFrame:
        packed_docs = pack_columns(docs, origin=_source_join_key(), lot=_lot(self.seed))
        copies = F.col("passes") + (F.col("lot") < F.col("threshold")).cast("int")
        joined = skew_aware_join(
            packed_docs, self.thresholds, "origin", "source_size", "left"
        ).withColumn("copies", copies)
        return joined.fillna(0, ["source_size", "target", "copies"])


def plan_mixes(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> list[Mix]:
    """Plan one mix of `docs` per budget. A budget is a multiple of the total `size`, which defaults to word count.

    `weight` is an expression over `source` and `source_size`. Each budget is allocated by weight, with every source
    capped at `max_repeats` times its size and the excess redistributed to the others. A source's sampled size is
    within half a document of its target.

    A null source is treated as its own source. Null and empty texts have size 0, as do null and negative values of
    `size`; these rows are sampled by hash like any other. A source of size 0 is still assigned a weight, but its whole
    allocation is redistributed. Rows with the same id and text share a hash and count as one large document.
    """
    size = word_count(document_text()) if size is None else F.greatest(size, F.lit(0))
    hashed_docs = materialize(
        docs.select(
            _source_join_key().alias("origin"),
            _lot(seed).alias("lot"),
            size.alias("size"),
        )
    )
    shift = _SAMPLING_HASH_BITS - _BUCKET_BITS
    coarse_histogram = materialize(_build_histogram(hashed_docs, shift))
    boundaries = materialize(
        _refine_boundaries(
            _compute_targets(coarse_histogram, weight, budgets, max_repeats),
            coarse_histogram,
        )
    )
    while not boundaries.filter("first_lot < last_lot").isEmpty():
        boundary_docs = hashed_docs.withColumn(
            "bucket", F.shiftright("lot", shift)
        ).join(boundaries, ["origin", "bucket"], "semi")
        shift -= _BUCKET_BITS
        boundaries = supersede(
            boundaries,
            _refine_boundaries(boundaries, _build_histogram(boundary_docs, shift)),
        )
    release(hashed_docs, coarse_histogram)
    include_boundary_doc = (2 * F.col("wanted") >= F.col("size")).cast("long")
    has_remainder = F.col("target") > F.col("passes") * F.col("source_size")
    threshold = (
        F.when(has_remainder, F.col("first_lot") + include_boundary_doc)
        .otherwise(0)
        .alias("threshold")
    )
    thresholds = boundaries.select(
        "budget", "origin", "source_size", "target", "passes", threshold
    )
    return [
        Mix(thresholds.filter(F.col("budget") == budget).drop("budget"), seed)
        for budget in budgets
    ]


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _lot(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _build_histogram(hashed_docs: DataFrame, shift: int) -> DataFrame:
    """Sum sizes by source and bucket. Zero-size documents don't affect bucket bounds, but their source still appears."""
    nonempty_doc_hash = F.when(F.col("size") > 0, F.col("lot"))
    return hashed_docs.groupBy(
        "origin", F.shiftright("lot", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min(nonempty_doc_hash).alias("first_lot"),
        F.max(nonempty_doc_hash).alias("last_lot"),
    )


def _compute_targets(
    histogram: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the `target`, full `passes` and remainder (`wanted`) in the root `bucket` for each source and budget.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Assuming all preceding sources are
    capped, each source gives a candidate level, the remaining budget per unit of remaining weight. The highest
    candidate is the level that exhausts the budget.
    """
    sources = (
        histogram.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("origin.source"))
        .withColumn("weight", weight)
        .filter("source_size > 0")
        .withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
    )
    budget_window = Window.partitionBy("budget")
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(0)
    ordered_window = budget_window.orderBy(F.try_divide(cap, "weight"), "origin")
    remaining_budget = F.col("budget") * F.sum("source_size").over(budget_window) - (
        F.sum(cap).over(ordered_window) - cap
    )
    capped_weight = F.sum("weight").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    level = F.try_divide(
        remaining_budget,
        F.sum("weight").over(budget_window) - F.zeroifnull(capped_weight),
    )
    return (
        sources.withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn(
            "target",
            F.least(
                cap.cast("double"), F.max("level").over(budget_window) * F.col("weight")
            ),
        )
        .withColumn(
            "passes", F.expr("cast(round(target) AS long) div source_size").cast("int")
        )
        .withColumn("wanted", F.round("target").cast("long") % F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("long"))
    )


def _refine_boundaries(boundaries: DataFrame, histogram: DataFrame) -> DataFrame:
    """Narrow each boundary to the child bucket where the cumulative size first exceeds `wanted`."""
    parent_buckets = boundaries.drop("size", "first_lot", "last_lot").withColumnRenamed(
        "bucket", "outer"
    )
    child_buckets = histogram.withColumn(
        "outer", F.shiftright("bucket", _BUCKET_BITS)
    ).join(parent_buckets, ["origin", "outer"])
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    ) - F.col("size")
    return (
        child_buckets.withColumn("wanted", F.col("wanted") - preceding_size)
        .filter("wanted >= 0 AND wanted < size")
        .drop("outer")
    )
