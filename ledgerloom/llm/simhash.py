"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance comparisons.

Fingerprints are deduplicated first, so a large group of exact copies costs one row. By the pigeonhole principle, two
fingerprints within the radius match on at least one of radius + 1 disjoint bit subsets, and so share a bucket.
Oversized buckets are split recursively on their remaining bits, which bounds bucket size without losing any edges.
Tasks compare within buckets and emit a spanning forest instead of all pairs; connected components merges the forests.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import limit_arrow_batch_size, apply_batch_udf
from ledgerloom.llm.bit_slices import unpack_bits, find_close_pairs, pack_bits
from ledgerloom.llm.columns import (
    document_key,
    skew_aware_join,
    unpack_columns,
    document_text,
    join_document_decisions,
)
from ledgerloom.operators.graph.components import connected_components
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.sources.scratch import materialize, release

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 14


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_size: int = 1024
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint`, and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`. `bucket_size` only affects how work is
    partitioned. Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Null
    ids are included, but `component_id` is null only if every id in the group is null.
    """
    hashed_docs = _materialize_fingerprints(docs, shingle_words)
    grouped = skew_aware_join(
        hashed_docs,
        _find_group_representatives(hashed_docs, radius, bucket_size),
        "fingerprint",
        "copies",
        "left",
    )
    representative = F.coalesce("leader", _representative_sort_key())
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        representative["key"]["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_size: int = 1024
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with columns unchanged.

    Ties on id are broken by row contents, and exact duplicates are reduced to one row.
    """
    hashed_docs = _materialize_fingerprints(docs, shingle_words)
    grouped = skew_aware_join(
        hashed_docs,
        _find_group_representatives(hashed_docs, radius, bucket_size),
        "fingerprint",
        "copies",
    )
    is_representative = (F.col("key") == F.col("leader.key")).alias("stays")
    duplicate_keys = materialize(
        grouped.groupBy("key", is_representative)
        .count()
        .filter("NOT stays OR count > 1")
    )
    release(hashed_docs)
    flagged_docs = join_document_decisions(docs, duplicate_keys)
    unique_docs = unpack_columns(flagged_docs.filter("stays IS NULL"))
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    return unique_docs.union(
        unpack_columns(
            top_n_per_group(
                flagged_docs.filter("stays"), ["key"], [F.to_json(F.struct("*"))]
            )
        )
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text with too few words produces a single short shingle.
    """
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_numpy(False)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bit_counts += unpack_bits(hashes[start : start + _HASH_BATCH_SIZE]).sum(
                0, np.uint16
            )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(pack_bits(majority_bits).view(np.int64))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build (`src`, `dst`) edges with the same connected components as all fingerprint pairs within `radius`.

    The input must be a materialized table of distinct fingerprints.
    """
    if not 1 <= 2**radius <= bucket_size:
        raise ValueError("a bucket must have room for 2**radius fingerprints")
    members = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    )
    masks = [0]
    buckets = []
    while masks:
        bucket = F.struct(
            "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
        ).alias("bucket")
        members = members.withColumn(
            "mask", F.explode(_refine_masks(masks, radius))
        ).select("fingerprint", bucket)
        oversized_buckets = materialize(
            members.groupBy("bucket").count().filter(F.col("count") > bucket_size)
        )
        masks = [
            row.mask
            for row in oversized_buckets.select("bucket.mask").distinct().collect()
        ]
        flagged_members = skew_aware_join(
            members, oversized_buckets, "bucket", "count", "left"
        )
        buckets.append(flagged_members.filter("count IS NULL"))
        if masks:
            members = materialize(
                flagged_members.filter("count IS NOT NULL").select(
                    "fingerprint", "bucket.mask"
                )
            )
    limit_arrow_batch_size(distinct_fingerprints.sparkSession)
    return (
        reduce(DataFrame.unionByName, buckets)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(partial(_build_bucket_edges, radius=radius), "src long, dst long")
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = apply_batch_udf(
        docs.sparkSession,
        partial(fingerprints, shingle_words=shingle_words),
        document_text(),
        "long",
    )
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _representative_sort_key() -> Column:
    return F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")


def _find_group_representatives(
    hashed_docs: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return each `fingerprint` in a multi-document group with its `copies` count and representative (`leader`)."""
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.count("*").alias("copies"),
            F.min(_representative_sort_key()).alias("first"),
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct, radius, bucket_size)
    )
    duplicates = materialize(
        distinct.join(
            components.select(F.col("node").alias("fingerprint"), "group"),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR group IS NOT NULL")
        .withColumn("group", F.coalesce("group", "fingerprint"))
    )
    groups = materialize(
        duplicates.groupBy("group").agg(
            F.min("first").alias("leader"), F.count("*").alias("size")
        )
    )
    representatives = materialize(
        skew_aware_join(duplicates, groups, "group", "size").select(
            "fingerprint", "copies", "leader"
        )
    )
    release(distinct, duplicates, groups)
    return representatives


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Expand the row's `mask` into radius + 1 masks, each adding a disjoint subset of its unset bits."""

    def build_child_masks(mask: int) -> Column:
        unset_bits = [
            1 << bit if bit < 63 else -(1 << 63)
            for bit in range(64)
            if not mask >> bit & 1
        ]
        return F.lit(
            [mask | sum(unset_bits[part :: radius + 1]) for part in range(radius + 1)]
        ).cast("array<long>")

    return F.coalesce(
        *(F.when(F.col("mask") == mask, build_child_masks(mask)) for mask in masks)
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        starts = np.unique(
            sizes.cumsum() // _FINGERPRINT_BATCH_SIZE, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=False):
            hashes = batch["members"][start:end].flatten().to_numpy().view(np.uint64)
            pairs = find_close_pairs(
                hashes, np.repeat(sizes[start:end].cumsum(), sizes[start:end]), radius
            )
            roots = _find_component_roots(len(hashes), *pairs)
            children = np.flatnonzero(roots != np.arange(len(hashes)))
            yield pa.record_batch(
                {
                    "src": hashes[roots[children]].view(np.int64),
                    "dst": hashes[children].view(np.int64),
                }
            )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
