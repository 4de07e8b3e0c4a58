"""Bloom filters that drop rows with no matching join key before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 22
_SATURATED_KEYS_PER_WORD = 48


def bloom_filter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Return all rows of `probe_df` whose `key` occurs in `build_df`, plus any false positives."""
    return split_by_bloom_filter(probe_df, build_df, key)[0]


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows whose `key` may occur in `build_df` and rows whose key definitely does not.

    Uses a blocked Bloom filter: each key sets three bits of one 64-bit word. The words are broadcast, 32 MiB at
    most. If there are enough keys to saturate the filter, it is not built and every row passes.
    """
    num_keys = build_df.count()
    if num_keys > _MAX_WORDS * _SATURATED_KEYS_PER_WORD:
        return probe_df, probe_df.limit(0)
    word_index = F.pmod(
        F.xxhash64(key), min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    ).alias("_word")
    mask = (
        _bit_mask(key, 40).bitwiseOR(_bit_mask(key, 48)).bitwiseOR(_bit_mask(key, 56))
    )
    filter_words = build_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = probe_df.select("*", word_index).join(
        F.broadcast(filter_words), "_word", "left"
    )
    may_match = F.isnotnull("_bits") & (F.col("_bits").bitwiseAND(mask) == mask)
    return probed.filter(may_match).select(probe_df.columns), probed.filter(
        ~may_match
    ).select(probe_df.columns)


def _bit_mask(key: str, shift: int) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftright(F.xxhash64(key), shift).cast("int"),
    )
