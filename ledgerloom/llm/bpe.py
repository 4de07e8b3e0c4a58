"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy.

The symbols of a batch's distinct words are stored in one flat array. Each pass finds the lowest-rank pair in every
word, by binary search over the sorted pair keys, and merges all of its occurrences in that word. Finished words are
removed from the array. There is no shuffle, and task memory scales with batch size rather than partition size.

A word needs one pass for each merge rank it uses, so a very long word would need thousands. Words are therefore first
split between adjacent bytes that no merge joins. This does not change the tokens, and the segments are merged in the
same passes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    split_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    apply_batch_udf,
)
from ledgerloom.llm.columns import pack_columns, unpack_columns, document_text
from ledgerloom.llm.splitter import Splitter, compile_splitter
from ledgerloom.llm.vocabulary import Vocabulary

_NO_MERGE = np.iinfo(np.int32).max
_REMOVED_TOKEN = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` for the full text, matching the `tokenizers` library without added special tokens.

    Special token strings in the text map to their ids. Null and empty texts produce no ids. Duplicate rows are each
    encoded.
    """
    ids = apply_batch_udf(
        docs.sparkSession,
        build_encoder(vocabulary).encode,
        document_text(),
        "array<int>",
    )
    return docs.withColumn("token_ids", ids)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    text = apply_batch_udf(
        rows.sparkSession, Decoder(vocabulary).decode, F.col("token_ids"), "string"
    )
    return rows.withColumn("decoded", text)


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` as `encode` does, plus a `decodes_back` flag for whether they round-trip to the full text.

    Null and empty texts pass the check. Decoding runs in the same task as encoding to avoid transferring a second
    copy of the text.
    """
    round_trip = partial(
        _round_trip, encoder=build_encoder(vocabulary), decoder=Decoder(vocabulary)
    )
    encoded = apply_batch_udf(
        docs.sparkSession,
        round_trip,
        document_text(),
        "token_ids array<int>, decodes_back boolean",
    )
    return unpack_columns(
        pack_columns(docs, coded=encoded).select("*", "coded.*"),
        "token_ids",
        "decodes_back",
    )


def build_encoder(vocabulary: Vocabulary) -> "Encoder":
    """Build an encoder that can be serialized and sent to executors."""
    return Encoder(vocabulary, compile_splitter(vocabulary.specials))


class Encoder:
    """Encodes batches of texts as token ids."""

    def __init__(self, vocabulary: Vocabulary, splitter: Splitter):
        self._splitter = splitter
        self._specials = vocabulary.specials
        self._byte_tokens = vocabulary.byte_tokens
        left, right, self._merged = vocabulary.merges.T
        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        token_bytes, offsets = flatten_bytes(pa.array(vocabulary.spellings))
        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[
            token_bytes[offsets[left + 1] - 1], token_bytes[offsets[right]]
        ] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words = self._splitter.split(texts)
        data, offsets = flatten_bytes(words.spellings)
        symbols = self._byte_tokens[data]
        for special, token_id in self._specials.items():
            if (word_idx := words.spellings.index(special).as_py()) >= 0:
                symbols[offsets[word_idx] : offsets[word_idx + 1]] = [
                    _REMOVED_TOKEN
                ] * (len(special) - 1) + [token_id]
        split_points = np.flatnonzero(self._never_joined[data[:-1], data[1:]])
        tokens = self._merge(symbols, np.append(offsets[1:] - 1, split_points))
        keep_mask = tokens != _REMOVED_TOKEN
        return to_list_array(
            *words.expand(
                to_list_array(tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets])
            )
        )

    def _merge(self, symbols: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Apply all merges. Return each final token at its first symbol's position, and `_REMOVED_TOKEN` elsewhere."""
        tokens, positions = np.full_like(symbols, _REMOVED_TOKEN), np.arange(
            len(symbols), dtype=np.int32
        )
        is_last, is_new = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        is_last[word_ends] = True
        ranks = np.empty_like(symbols)
        while len(symbols):
            stale_idx = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_last[:-1])
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            word_offsets = np.concatenate(([0], np.flatnonzero(is_last) + 1))
            ranks[word_offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = symbols[~is_active]
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx], is_last[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_last[merge_idx + 1],
            )
            is_new[:] = False
            is_new[merge_idx], is_active[merge_idx + 1] = True, False
            keep = np.flatnonzero(is_active)
            symbols, positions, ranks, is_last, is_new = (
                a[keep] for a in (symbols, positions, ranks, is_last, is_new)
            )
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_MERGE)


class Decoder:
    """Decodes batches of token id lists to texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        data, offsets = flatten_bytes(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        texts = split_bytes(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def _round_trip(texts: pa.Array, encoder: Encoder, decoder: Decoder) -> pa.Array:
    ids = encoder.encode(texts)
    return pa.StructArray.from_arrays(
        [ids, pc.equal(decoder.decode(ids), texts)], ["token_ids", "decodes_back"]
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of consecutive positions (as in "aaaa")."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
