"""Compute a corpus's near-duplicate classes with an exact Jaccard similarity join on spot signatures.

Candidates come from prefix and length filtering: with signatures ordered by ascending frequency, two similar sets share
a prefix signature and are at most one length partition apart. Each (signature, partition) pair forms a blocking key,
`cell`, and sets are only compared within a cell. They are first compared with the cell's centre, which links large
clusters of near duplicates in linear time. After that, only sets in different classes need to be compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import skew_aware_join
from ledgerloom.llm.spotsigs import length_partition, pruned_jaccard, with_signatures
from ledgerloom.operators.graph.components import connected_components
from ledgerloom.operators.skew import lookup
from ledgerloom.sources.scratch import materialize, release

_ROUNDING_TOLERANCE = 1e-9


def find_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, tile_size: int = 1000, **options
) -> DataFrame:
    """Return each document's `doc_id` and `class_id`, the smallest id in its connected component.

    Documents are connected if their similarity is at least `threshold`. Each cell is compared in tiles of about
    `tile_size` sets, and `options` are passed to `spot_signatures`. Texts without words, including nulls, form one
    class. Duplicate rows are preserved, and `class_id` is null only if every id in the class is null.
    """
    if threshold <= 0:
        raise ValueError("at a threshold of 0 all documents are alike")
    doc_signatures = with_signatures(docs, **options).select(
        "doc_id", "signatures", F.xxhash64("signatures").alias("node")
    )
    doc_signatures = materialize(doc_signatures)
    signature_sets = materialize(doc_signatures.drop("doc_id").dropDuplicates(["node"]))
    postings = _build_postings(signature_sets, threshold)
    centre_edges = _filter_similar_pairs(
        _pair_with_centres(postings, threshold), signature_sets, threshold
    )
    cross_class_edges = _filter_similar_pairs(
        _pair_across_classes(
            _assign_classes(postings, centre_edges), threshold, tile_size
        ),
        signature_sets,
        threshold,
    )
    members = _assign_classes(
        doc_signatures.drop("signatures"), centre_edges.union(cross_class_edges)
    )
    classes = materialize(
        members.groupBy("group").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("count")
        )
    )
    release(doc_signatures, signature_sets, postings, centre_edges, cross_class_edges)
    return skew_aware_join(members, classes, "group", "count").select(
        "doc_id", "class_id"
    )


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and `cell`, with the set's `size` and suffix length (`rest`) from the cell's signature."""
    entries = signature_sets.select(
        "node",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    shared_signatures = materialize(
        entries.groupBy("signature").count().filter("count > 1")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    )
    partition = length_partition(F.col("size"), threshold) + F.col("is_guest").cast(
        "int"
    )
    postings = materialize(
        skew_aware_join(entries, shared_signatures, "signature", "count")
        .withColumn("rest", suffix_length)
        .filter(F.col("rest") / F.col("size") >= threshold - _ROUNDING_TOLERANCE)
        .withColumn("is_guest", F.explode(F.lit([False, True])))
        .select(
            F.xxhash64("signature", partition).alias("cell"),
            "node",
            "size",
            "rest",
            "is_guest",
        )
    )
    release(shared_signatures)
    return postings


def _pair_with_centres(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair each cell's members with its centre, the member with the smallest fraction of rarer signatures."""
    centre = F.max_by(
        _posting_struct(), F.struct(F.col("rest") / F.col("size"), "node")
    ).alias("other")
    centres = materialize(
        postings.groupBy("cell")
        .agg(centre, F.count("*").alias("count"))
        .filter("count > 1")
    )
    return _prune_candidate_pairs(
        skew_aware_join(postings, centres, "cell", "count").filter(
            "node != other.node"
        ),
        threshold,
    )


def _pair_across_classes(
    postings: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Within each cell, pair the members outside the largest class with the members of every other class."""
    cells = materialize(
        postings.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.sum("count").alias("count"),
        )
        .filter("count > largest.count")
    )
    multiclass_postings = skew_aware_join(postings, cells, "cell", "count")
    num_tiles = F.ceil(F.col("count") / tile_size)
    minority_postings = multiclass_postings.filter("group != largest.group").select(
        "cell",
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        _posting_struct().alias("other"),
        F.col("group").alias("other_group"),
    )
    pairs = multiclass_postings.withColumn("tile", F.pmod("node", num_tiles)).join(
        minority_postings, ["cell", "tile"]
    )
    return _prune_candidate_pairs(pairs.filter("group != other_group"), threshold)


def _posting_struct() -> Column:
    return F.struct("node", "size", "rest", "is_guest")


def _prune_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Apply positional filtering: keep pairs that would meet the threshold if one suffix contained the other."""
    max_overlap = F.least("rest", "other.rest")
    upper_bound = max_overlap / (F.col("size") + F.col("other.size") - max_overlap)
    return (
        pairs.filter(
            (upper_bound >= threshold - _ROUNDING_TOLERANCE)
            & ~(F.col("is_guest") & F.col("other.is_guest"))
        )
        .select(
            F.least("node", "other.node").alias("src"),
            F.greatest("node", "other.node").alias("dst"),
        )
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    materialized_pairs = pairs = materialize(pairs)
    for side in ("src", "dst"):
        pairs = lookup(
            pairs,
            signature_sets.select("node", "signatures").toDF(side, f"of_{side}"),
            [side],
            "inner",
        )
    similarity = pruned_jaccard(F.col("of_src"), F.col("of_dst"), threshold)
    edges = materialize(pairs.filter(similarity.isNotNull()).select("src", "dst"))
    release(materialized_pairs)
    return edges


def _assign_classes(df: DataFrame, edges: DataFrame) -> DataFrame:
    grouped = lookup(
        df, materialize(connected_components(edges).drop("size")), ["node"]
    )
    return materialize(grouped.withColumn("group", F.coalesce("group", "node")))
