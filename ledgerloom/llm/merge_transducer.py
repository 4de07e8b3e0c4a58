"""Compile the merges of a BPE vocabulary into a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its bytes if and only if no merge would join any two adjacent tokens (Berglund,
Martens and van der Merwe, 2024). A nondeterministic automaton can therefore track candidate encodings: each hypothesis
consists of the previous token and a node of the vocabulary trie, and exactly one hypothesis completes a token at each
byte. The weighted subset construction (Mohri, 1997) determinizes this automaton. A state is the set of active
hypotheses, each with a residual count of tokens not yet emitted, and a transition emits the minimum residual. The
state space is finite but far too large to enumerate, so transitions are compiled lazily on first use.
"""

import math
from array import array

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import flatten_bytes
from ledgerloom.llm.vocabulary import Vocabulary

START_STATE = 0

_ROOT, _NO_TOKEN = 0, -1
_KEPT_TRANSITIONS = 400_000
_CACHE_SLOTS = 2_097_143
_COUNT_BITS = 16


class MergeTransducer:
    """Counts a word's tokens by summing the counts emitted from `START_STATE` and the final weight (see `owed`)."""

    def __init__(self, vocabulary: Vocabulary):
        merges = vocabulary.merges.tolist()
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = dict.fromkeys(
            vocabulary.byte_tokens.tolist(), (-1, _NO_TOKEN, _NO_TOKEN)
        )
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[token] = (rank, left, right)
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token in self._origins:
            node = _ROOT
            for byte in vocabulary.spellings[token]:
                node = self._children.setdefault(
                    node << 8 | byte, len(self._children) + 1
                )
            self._token_at[node] = token
        self._branches = {edge >> 8 for edge in self._children}
        self._forget()

    def run(
        self, chunks: pa.Array, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all chunks in lockstep from their entry states. Return their exit states and emitted counts."""
        data, offsets = flatten_bytes(chunks)
        states = entry_states.astype(np.int64)
        emitted = np.zeros(len(chunks), np.int64)
        active_chunks = np.arange(len(chunks))
        positions = offsets[:-1]
        while len(active_chunks):
            transitions = self._moves(states[active_chunks] << 8 | data[positions])
            states[active_chunks] = transitions >> _COUNT_BITS
            emitted[active_chunks] += transitions & (1 << _COUNT_BITS) - 1
            has_next = positions + 1 < offsets[active_chunks + 1]
            active_chunks = active_chunks[has_next]
            positions = positions[has_next] + 1
        return states, emitted

    def owed(self, states: np.ndarray) -> np.ndarray:
        """Return each state's final weight: the number of tokens left to count if a word ends in that state."""
        return np.frombuffer(self._owed, np.int64)[states]

    def make_room(self, state: int) -> int:
        """Clear the transition cache if it exceeds its size limit, and return the current id of `state`.

        Clearing the cache invalidates all other compiled state ids.
        """
        hypotheses = self._guesses[state]
        if len(self._transitions) > _KEPT_TRANSITIONS:
            self._forget()
        return self._number(hypotheses)

    def _forget(self) -> None:
        self._transitions: dict[int, int] = {}
        self._guesses: list[tuple[int, ...]] = [(_ROOT, _NO_TOKEN, 0)]
        self._numbers = {self._guesses[START_STATE]: START_STATE}
        self._owed = array("q", [0])
        self._recent: np.ndarray | None = None

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transition for each (state, byte) key, reading recent ones in bulk from a direct-mapped cache."""
        if self._recent is None:
            self._recent = np.full((2, _CACHE_SLOTS), -1)
        (cached_keys, cached_transitions), slots = self._recent, keys % _CACHE_SLOTS
        transitions = cached_transitions[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        transitions[misses] = [
            self._transitions.get(key) or self._compile(key)
            for key in keys[misses].tolist()
        ]
        cached_keys[slots[misses]], cached_transitions[slots[misses]] = (
            keys[misses],
            transitions[misses],
        )
        return transitions

    def _number(self, hypotheses: tuple[int, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._guesses))
        if state_id == len(self._guesses):
            self._guesses.append(hypotheses)
            self._owed.append(hypotheses[-1])
        return state_id

    def _compile(self, key: int) -> int:
        """Compile and cache one transition. A state is a flat tuple of (trie node, previous token, residual) triples."""
        byte, fields, hypotheses = key & 0xFF, iter(self._guesses[key >> 8]), []
        completed = ()
        for node, previous_token, residual in zip(fields, fields, fields, strict=True):
            child = self._children.get(node << 8 | byte)
            if child in self._branches:
                hypotheses += (child, previous_token, residual)
            if not completed and child in self._token_at:
                token = self._token_at[child]
                if previous_token == _NO_TOKEN or self._stay_apart(
                    previous_token, token, math.inf
                ):
                    completed = (_ROOT, token, residual + 1)
        hypotheses += completed
        emitted = min(hypotheses[2::3])
        if emitted:
            hypotheses[2::3] = [residual - emitted for residual in hypotheses[2::3]]
        transition = self._transitions[key] = (
            self._number(tuple(hypotheses)) << _COUNT_BITS | emitted
        )
        return transition

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return whether no merge with a rank below `rank_limit` crosses the boundary between two tokens.

        The check undoes the merges that formed the tokens, most recent first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False
