"""Feature extraction for the quality classifier: text statistics and hashed word frequencies."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import Words, hash_strings

WORD_BUCKETS = 96

# Uppercase letters, digits, ordinary punctuation, emphatic punctuation, and all other symbols.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:]",
    r"[!?]",
    r"[^\p{L}\p{M}\p{N}.,;:!?]",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text. The last `WORD_BUCKETS` columns are the hashed word frequencies."""
    words = Words.between_spaces(texts)
    text_indices = words.owners
    word_counts = np.diff(words.offsets)
    word_lengths = pc.utf8_length(words.spellings).to_numpy().astype(np.int64)
    char_counts = words.totals(word_lengths)
    hashes = hash_strings(pc.utf8_lower(words.spellings))[words.sequence]
    # Salt the hashes with the text index so that words and trigrams only count as repeats within the same text.
    salted_hashes = (hashes + text_indices.astype(np.uint64)) * _HASH_MULTIPLIER
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    trigram_hashes = (
        (salted_hashes[:-2] * _HASH_MULTIPLIER + salted_hashes[1:-1]) * _HASH_MULTIPLIER
        + salted_hashes[2:]
    )[trigram_starts]

    def count_repeats(
        values: np.ndarray,
        value_text_indices: np.ndarray,
        include_nonadjacent: bool = True,
    ) -> np.ndarray:
        order = values.argsort() if include_nonadjacent else slice(None)
        return np.bincount(
            value_text_indices[order][1:][np.diff(values[order]) == 0],
            minlength=len(texts),
        )

    char_class_counts = [
        words.totals(pc.count_substring_regex(words.spellings, pattern).to_numpy())
        for pattern in _CHARACTER_CLASSES
    ]
    word_level_counts = [
        words.totals(
            ~pc.match_substring_regex(words.spellings, r"\p{L}").to_numpy(False)
        ),
        words.totals(word_lengths <= 3),
        words.totals(word_lengths >= 20),
        pc.count_substring(texts, "\n").to_numpy(),
        count_repeats(salted_hashes, text_indices, include_nonadjacent=False),
        count_repeats(salted_hashes, text_indices),
        count_repeats(trigram_hashes, text_indices[trigram_starts]),
    ]
    buckets = text_indices * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64)
    frequencies = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    inverse_word_counts = 1 / np.maximum(word_counts, 1)
    columns = (
        np.log1p(word_counts) / 10,
        np.log1p(char_counts * inverse_word_counts) / 2,
        np.column_stack(char_class_counts) / np.maximum(char_counts, 1)[:, None],
        np.column_stack(word_level_counts) * inverse_word_counts[:, None],
        frequencies * inverse_word_counts[:, None],
    )
    return np.column_stack(columns).astype(np.float32)
