"""Column expressions and joins shared by the corpus operators. All of them run entirely in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import fits_broadcast
from ledgerloom.sources.scratch import materialize

PASSTHROUGH_PREFIX = "own_"

_HEAVY_KEYS = 10_000
_HOT_KEY_THRESHOLD = 100


def document_text() -> Column:
    """Return the `text` column, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even when their ids are missing or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or max, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def get_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(get_levels(array), array, scan_step))


def array_literal(values: list, data_type: str) -> Column:
    """Encode a nested list of any size as a single literal."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Prefix the input columns with `PASSTHROUGH_PREFIX` to avoid name collisions, and append `working_cols`."""
    return rows.select("*", *working_cols.values()).toDF(
        *(PASSTHROUGH_PREFIX + name for name in rows.columns), *working_cols
    )


def unpack_columns(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the columns prefixed by `pack_columns` and drop all working columns except `output_cols`.

    An output column replaces any input column with the same name.
    """

    def should_keep(name: str) -> bool:
        return (
            name.removeprefix(PASSTHROUGH_PREFIX).lower() not in output_cols
            if name.startswith(PASSTHROUGH_PREFIX)
            else name in output_cols
        )

    projected = rows.drop(*(name for name in rows.columns if not should_keep(name)))
    return projected.toDF(
        *(name.removeprefix(PASSTHROUGH_PREFIX) for name in projected.columns)
    )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, freq_col: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a materialized `lookup` table with one row per key and its frequency in `freq_col`.

    The table is broadcast if it is small enough. Otherwise only its hottest keys (at most 10,000) are broadcast and
    the remaining rows are shuffled. On large inputs, no shuffled key can exceed 1/10,000 of the total frequency.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return _join_with_hot_keys(
        rows, lookup, key, freq_col, lambda df: df.join(lookup, key, how)
    )


def join_document_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply `pack_columns` to `docs` and left-join a materialized table with a row `count` per `document_key`.

    The decisions table grows with the corpus, so it is never broadcast in full. It is the build side of a shuffle
    hash join, which avoids sorting the texts.
    """
    rows = pack_columns(docs, key=document_key())
    build_side = decisions.hint("shuffle_hash")
    return _join_with_hot_keys(
        rows, decisions, "key", "count", lambda df: df.join(build_side, "key", "left")
    )


def _join_with_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    freq_col: str,
    shuffle_join: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    hot_keys = lookup.filter(F.col(freq_col) >= _HOT_KEY_THRESHOLD)
    if hot_keys.isEmpty():
        return shuffle_join(rows)
    hot_keys = F.broadcast(
        materialize(hot_keys.orderBy(F.desc(freq_col), key).limit(_HEAVY_KEYS))
    )
    return rows.join(hot_keys, key).unionByName(
        shuffle_join(rows.join(hot_keys, key, "left_anti"))
    )
