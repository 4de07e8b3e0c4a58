"""Exact top-k search by inner product in a forest of M-trees.

Vectors are hash-partitioned by id and value into trees of bounded size, so that clusters and duplicates don't cause
task skew. The forest is a materialized table of page entries. Each task searches one group of trees (`grove`) with one
block of queries. Both are as large as task memory allows, since their sizes determine how often each side is
replicated. The top results of all tree groups are then merged.
"""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lists_to_matrix, matrix_to_lists
from ledgerloom.llm.mtree import BestFirstSearch, Hits, MTree
from ledgerloom.session import cores
from ledgerloom.sources.scratch import materialize, supersede

_ENTRY_SCHEMA = "tree long, page long, child long, vec_id long, vector array<long>, parent_distance double, covering_radius double"
_HIT_SCHEMA = "query_id long, vec_id long, score long"

_TREES_PER_TASK = 8
_QUERY_BATCH_SIZE = 2048


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(embedding, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


@dataclass(frozen=True)
class Forest:
    """An M-tree index that supports top-k searches for k up to `max_k`."""

    entries: DataFrame
    trees: int
    max_k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_k: int = 100,
        tree_size: int = 16_384,
        page_size: int = 64,
    ) -> "Forest":
        """Index vectors from `quantize_embeddings`. Duplicate rows are capped at `max_k`, the most a search returns."""
        repeats = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(max_k))))
        capped_vectors = materialize(
            vectors.groupBy("vec_id", "vector")
            .count()
            .withColumn("count", repeats)
            .drop("count")
        )
        num_trees = capped_vectors.count() // tree_size + 1
        entries = _partition_by_group(
            capped_vectors, _hash_group_id(num_trees), num_trees
        ).applyInArrow(lambda rows: _bulk_load_tree(rows, page_size), _ENTRY_SCHEMA)
        return cls(supersede(capped_vectors, entries), num_trees, max_k)

    def top_k(self, queries: DataFrame, k: int, block_size: int = 131_072) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's k highest inner products.

        Ties go to the smaller id. Rows with the query's own id are excluded, and a query gets fewer than k results
        if there are too few candidates. Shorter vectors are zero-padded. Duplicate candidates are returned
        separately; queries are deduplicated by id, keeping the lexicographically greatest vector.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"k must be from 1 to {self.max_k}")
        query_vectors = materialize(
            queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )
        num_blocks = query_vectors.count() // block_size + 1
        num_tree_groups = max(
            self.trees // _TREES_PER_TASK + 1,
            min(self.trees, cores(query_vectors.sparkSession)),
        )
        entries = self.entries.withColumn(
            "grove", F.col("tree") % num_tree_groups
        ).withColumn("block", _explode_group_ids(num_blocks))
        query_vectors = query_vectors.withColumn(
            "block", _hash_group_id(num_blocks)
        ).withColumn("grove", _explode_group_ids(num_tree_groups))
        partition_args = (
            F.col("grove") * num_blocks + F.col("block"),
            num_tree_groups * num_blocks,
        )
        cogrouped = _partition_by_group(entries, *partition_args).cogroup(
            _partition_by_group(query_vectors, *partition_args)
        )
        hits = cogrouped.applyInArrow(
            lambda tree_group, query_block: _search_trees(tree_group, query_block, k),
            _HIT_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def _hash_group_id(num_groups: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), num_groups)


def _explode_group_ids(num_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1).cast("long")))


def _partition_by_group(
    df: DataFrame, group_id: Column, num_groups: int
) -> GroupedData:
    """Put each group in its own partition. Groups are small but compute-heavy, so they must not be coalesced."""
    return (
        df.withColumn("task", group_id.cast("int"))
        .repartitionById(num_groups, "task")
        .groupBy("task")
    )


def _max_vector_dimension(*tables: pa.Table) -> int:
    return max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
    )


def _bulk_load_tree(rows: pa.Table, page_size: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    tree = MTree.bulk_load(
        rows["vec_id"].to_numpy(),
        lists_to_matrix(rows["vector"], _max_vector_dimension(rows)),
        page_size,
    )
    tree_ids = np.full(len(tree.page), rows["task"][0].as_py())
    return pa.table(
        {"tree": tree_ids, **vars(tree), "vector": matrix_to_lists(tree.vector)}
    )


def _deserialize_tree(entries: pa.Table, dimension: int) -> MTree:
    entries = entries.sort_by("page")
    columns = {
        field.name: entries[field.name].to_numpy()
        for field in fields(MTree)
        if field.name != "vector"
    }
    return MTree(vector=lists_to_matrix(entries["vector"], dimension), **columns)


def _search_trees(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((0, 3), np.int64)]
    if len(entries) and len(queries):
        dimension = _max_vector_dimension(entries, queries)
        tree_ids = entries["tree"].unique()
        trees = [
            _deserialize_tree(entries.filter(pc.field("tree") == tree_id), dimension)
            for tree_id in tree_ids
        ]
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(offset, _QUERY_BATCH_SIZE)
            hits = Hits.none(
                batch["vec_id"].to_numpy(),
                lists_to_matrix(batch["vector"], dimension),
                k,
            )
            for tree in trees:
                BestFirstSearch(tree, hits).run()
            results.append(hits.found())
    return pa.table(list(np.concatenate(results).T), ["query_id", "vec_id", "score"])
