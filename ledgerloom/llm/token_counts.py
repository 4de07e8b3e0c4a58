"""Compute exact token counts with finite-state transducers, without materializing the tokens.

One transducer splits texts into words, and a second consumes the words and emits counts on its transitions. Both
process chunks in parallel: each chunk maps entry states to exit states, and a parallel prefix scan composes the maps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import (
    split_bytes,
    flatten_bytes,
    run_indices_and_positions,
    apply_batch_udf,
)
from ledgerloom.llm.columns import document_text
from ledgerloom.llm.merge_transducer import START_STATE, MergeTransducer
from ledgerloom.llm.splitter import Splitter, compile_splitter
from ledgerloom.llm.vocabulary import Vocabulary

_CHUNK_BYTES = 24
_CHUNKS_AT_ONCE = 8192


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of the full text when encoded without adding special tokens.

    A special token in the text counts as one. Null and empty texts count as zero; duplicate rows are each counted.
    """
    counter = TokenCounter(vocabulary, compile_splitter(vocabulary.specials))
    return docs.withColumn(
        "n_tokens",
        apply_batch_udf(docs.sparkSession, counter.count, document_text(), "long"),
    )


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, vocabulary: Vocabulary, splitter: Splitter):
        self._splitter = splitter
        self._transducer = MergeTransducer(vocabulary)
        self._specials = pa.array(list(vocabulary.specials), pa.large_binary())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        words = self._splitter.split(texts)
        is_special = pc.is_in(words.spellings, self._specials).to_numpy(False)
        return pa.array(
            words.totals(np.where(is_special, 1, self._count_words(words.spellings)))
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        word_ids, positions = run_indices_and_positions(
            -(-np.diff(offsets) // _CHUNK_BYTES)
        )
        chunks = split_bytes(
            data, np.append(offsets[word_ids] + positions * _CHUNK_BYTES, len(data))
        )
        ends_word = np.diff(word_ids, append=len(words)) > 0
        counts = np.zeros(len(words), np.int64)
        state = START_STATE
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            batch = slice(start, start + _CHUNKS_AT_ONCE)
            exit_states, emitted = self._compose(
                chunks[batch], ends_word[batch], self._transducer.make_room(state)
            )
            state = START_STATE
            if not ends_word[batch][-1]:
                state, exit_states[-1] = exit_states[-1], START_STATE
            counts[
                word_ids[start] : word_ids[start] + len(exit_states)
            ] += emitted + self._transducer.owed(exit_states)
        return counts

    def _compose(
        self, chunks: pa.Array, ends_word: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state and emitted count of each word in `chunks`, starting the first chunk in `state`.

        Uses pointer jumping: each pass of the scan doubles the number of chunks that a map entry spans.
        """
        exit_states, emitted, successors = self._chunk_maps(
            chunks, np.append(~ends_word[:-1], False), state
        )
        path_counts = np.where(successors == np.arange(len(successors)), 0, emitted)
        while (successors != successors[successors]).any():
            path_counts = path_counts + path_counts[successors]
            successors = successors[successors]
        word_starts = np.flatnonzero(np.append(True, ends_word[:-1]))
        return (
            exit_states[successors[word_starts]],
            path_counts[word_starts] + emitted[successors[word_starts]],
        )

    def _chunk_maps(
        self, chunks: pa.Array, word_continues: np.ndarray, state: int
    ) -> tuple[np.ndarray, ...]:
        """Return the exit state, emitted count and successor of every map entry. Word-final entries point to themselves.

        Each chunk is first run speculatively, as if it started a word. Its map is then extended with the possible exit
        states of the previous chunk. Runs from different states converge after a few bytes, so the maps stay small.
        """
        entry_states = np.append(state, np.full(len(chunks) - 1, START_STATE))
        exit_states, emitted = (
            values.tolist() for values in self._transducer.run(chunks, entry_states)
        )
        successors = list(range(len(chunks)))
        pending = [(chunk, chunk) for chunk in np.flatnonzero(word_continues).tolist()]
        chunk_bytes = {chunk + 1: chunks[chunk + 1].as_py() for _, chunk in pending}
        entry_ids, run_cache = {}, {}
        while pending:
            required_runs = {
                (chunk_bytes[chunk + 1], exit_states[entry]) for entry, chunk in pending
            }
            if cache_misses := [
                run_key for run_key in required_runs if run_key not in run_cache
            ]:
                texts, states = zip(*cache_misses, strict=True)
                results = np.column_stack(
                    self._transducer.run(pa.array(texts), np.array(states))
                )
                run_cache.update(zip(cache_misses, results.tolist(), strict=True))
            frontier, pending = pending, []
            for entry, chunk in frontier:
                successors[entry] = next_entry = entry_ids.setdefault(
                    (chunk + 1, exit_states[entry]), len(exit_states)
                )
                if next_entry == len(exit_states):
                    exit_state, count = run_cache[
                        chunk_bytes[chunk + 1], exit_states[entry]
                    ]
                    exit_states.append(exit_state)
                    emitted.append(count)
                    successors.append(next_entry)
                    if word_continues[chunk + 1]:
                        pending.append((next_entry, chunk + 1))
        return np.array(exit_states), np.array(emitted), np.array(successors)
