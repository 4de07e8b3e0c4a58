"""Arrow and NumPy helpers for processing text batches in tasks without creating a Python object per word or byte."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.session import apply_defaults

# Spark sizes batches by row count, and 10,000 long documents would not fit in a worker's memory.
_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, or a single row if it is larger, unless the session sets its own limit."""
    apply_defaults(spark, _ARROW_BATCH_CONFIG)


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply `func` to batches of `column` as an Arrow UDF."""
    limit_arrow_batch_size(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_indices_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of the concatenated runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to `width`."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxh64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded so that each distinct word is processed only once."""

    spellings: pa.Array
    """The dictionary of distinct words."""
    sequence: np.ndarray
    """The flattened words of all texts, as indices into `spellings`."""
    offsets: np.ndarray
    """The offsets of the text boundaries in `sequence`."""

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Build from a flat array of words and per-text offsets, dropping empty words."""
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts into words on whitespace."""
        word_lists = pc.utf8_split_whitespace(texts)
        return cls.of(word_lists.values, word_lists.offsets.to_numpy())

    @property
    def owners(self) -> np.ndarray:
        """The text index of each word in `sequence`."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one integer per distinct word, over the words of each text."""
        return np.diff(lengths_to_offsets(word_values[self.sequence])[self.offsets])

    def expand(self, word_values: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Replace each word with its list in `word_values`. Return the flattened values and per-text offsets."""
        expanded = word_values.take(self.sequence)
        return expanded.values, expanded.offsets.to_numpy()[self.offsets]
