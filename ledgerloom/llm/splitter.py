r"""The byte-level BPE pre-tokenizer, compiled to a deterministic transducer.

It produces the same splits as this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Every substring defines a map from entry state to exit state. There are few distinct maps, so they are enumerated and
composed by table lookup. A parallel prefix scan over progressively longer chunks then computes the state at every byte.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from ledgerloom.llm.batches import Words, split_bytes, flatten_bytes

# STMD, RV, E and L are the letters used in contractions. TRAIL is a UTF-8 continuation byte.
_Kind = IntEnum(
    "_Kind", "OTHER LETTER NUMBER SPACE BLANK QUOTE STMD RV E L TRAIL", start=0
)
_State = IntEnum(
    "_State", "FRESH OTHERS LETTERS NUMBERS SPACE BLANK QUOTE WANTS_E WANTS_L", start=0
)
_CUT_HERE, _CUT_BEFORE_LAST = 1, 2
_FIRST_BYTE_OFFSET = len(_Kind)

_RUN_STATES = {
    _Kind.OTHER: _State.OTHERS,
    _Kind.QUOTE: _State.OTHERS,
    _Kind.NUMBER: _State.NUMBERS,
    _Kind.SPACE: _State.SPACE,
    _Kind.BLANK: _State.BLANK,
}
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _Kind.STMD): _State.FRESH,
    (_State.QUOTE, _Kind.RV): _State.WANTS_E,
    (_State.QUOTE, _Kind.L): _State.WANTS_L,
    (_State.WANTS_E, _Kind.E): _State.FRESH,
    (_State.WANTS_L, _Kind.L): _State.FRESH,
}


def _transition(state: _State, kind: _Kind) -> tuple[_State, int]:
    """Return the next state and the cut flags emitted after consuming one byte."""
    if kind == _Kind.TRAIL:
        return state, 0
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind], 0
    if state in (_State.WANTS_E, _State.WANTS_L):
        next_state, cut_flags = _transition(_State.LETTERS, kind)
        return next_state, cut_flags | _CUT_BEFORE_LAST
    run_state = _RUN_STATES.get(kind, _State.LETTERS)
    new_word_state = _State.QUOTE if kind == _Kind.QUOTE else run_state
    if state in (_State.SPACE, _State.BLANK):
        if run_state in (_State.SPACE, _State.BLANK):
            return run_state, 0
        return (
            (run_state, _CUT_BEFORE_LAST)
            if state == _State.SPACE
            else (new_word_state, _CUT_BEFORE_LAST | _CUT_HERE)
        )
    continues_run = run_state == (_State.OTHERS if state == _State.QUOTE else state)
    return (run_state, 0) if continues_run else (new_word_state, _CUT_HERE)


def _first_byte_transition(state: _State, kind: _Kind) -> tuple[_State, int]:
    """Apply `_transition` to the first byte of a text, which also terminates the previous text."""
    in_contraction = state in (_State.WANTS_E, _State.WANTS_L)
    return (
        _transition(_State.FRESH, kind)[0],
        _CUT_HERE | _CUT_BEFORE_LAST * in_contraction,
    )


@cache
def _classify_code_points() -> np.ndarray:
    """Classify every code point, using the `tokenizers` library so that the Unicode versions match."""
    kinds = np.full(0x110000, _Kind.OTHER, np.uint8)
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    for chunk in np.array_split(code_points, 64):
        text = chunk.tobytes().decode("utf-32-le")
        for kind, excluded in (
            (_Kind.LETTER, r"\P{L}+"),
            (_Kind.NUMBER, r"\P{N}+"),
            (_Kind.BLANK, r"\S+"),
        ):
            kinds[
                np.frombuffer(
                    Replace(Regex(excluded), "")
                    .normalize_str(text)
                    .encode("utf-32-le"),
                    "<u4",
                )
            ] = kind
    overrides = {
        " ": _Kind.SPACE,
        "'": _Kind.QUOTE,
        "stmd": _Kind.STMD,
        "rv": _Kind.RV,
        "e": _Kind.E,
        "l": _Kind.L,
    }
    for characters, kind in overrides.items():
        kinds[list(characters.encode())] = kind
    return kinds


def _chunked_lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `table.take(indices)` in chunks, because NumPy upcasts the whole index array to 64 bits."""
    return np.concatenate(
        [
            table.take(chunk)
            for chunk in np.array_split(indices, 1 + len(indices) // 65536)
        ]
    )


def compile_splitter(special_tokens: Iterable[bytes]) -> "Splitter":
    """Build lookup tables for the transducer, the state maps generated by its transitions, and their compositions."""
    transitions = np.array(
        [
            [fn(state, kind) for state in _State]
            for fn in (_transition, _first_byte_transition)
            for kind in _Kind
        ]
    )
    symbol_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
    maps = list(dict.fromkeys(symbol_maps))
    for earlier in maps:
        maps.extend(
            {
                tuple(symbol_map[state] for state in earlier)
                for symbol_map in symbol_maps
            }.difference(maps)
        )
    composed, cut_flags = np.zeros((2, 256, 256), np.uint8)
    composed[: len(maps), : len(maps)] = [
        [maps.index(tuple(later[state] for state in earlier)) for earlier in maps]
        for later in maps
    ]
    cut_flags[: len(symbol_maps), : len(maps)] = transitions[
        :, [state_map[_State.FRESH] for state_map in maps], 1
    ]
    return Splitter(
        specials=sorted(special_tokens, key=len, reverse=True),
        character_kinds=_classify_code_points(),
        byte_kinds=_classify_code_points()[:128].tobytes() + bytes([_Kind.TRAIL]) * 128,
        map_of_symbol=np.array(
            [maps.index(symbol_map) for symbol_map in symbol_maps], np.uint8
        ),
        composed=composed,
        cuts=cut_flags,
    )


@dataclass(frozen=True)
class Splitter:
    """Splits texts into the words within which BPE merges apply. Each special token is a separate word."""

    specials: list[bytes]
    character_kinds: np.ndarray
    byte_kinds: bytes
    map_of_symbol: np.ndarray
    """State map id for each symbol. A symbol is a byte's kind, plus `_FIRST_BYTE_OFFSET` if it starts a text."""
    composed: np.ndarray
    """Composition table, indexed by [later map, earlier map]."""
    cuts: np.ndarray
    """Cut flags, indexed by [symbol, state map of all preceding bytes]."""

    def split(self, texts: pa.Array) -> Words:
        """Split valid UTF-8 texts into words, returned as bytes."""
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes() + b"...."
        special_spans = self._find_specials(raw, offsets)
        symbols = self._symbols(raw)[: len(data) + 1]
        symbols[np.union1d(offsets, special_spans)] += _FIRST_BYTE_OFFSET
        cut_flags = np.full(len(symbols), _CUT_HERE, np.uint8)
        prefix_maps = self._scan(_chunked_lookup(self.map_of_symbol, symbols[:-1]))
        cut_flags[1:] = _chunked_lookup(
            self.cuts, symbols[1:].astype(np.uint16) << 8 | prefix_maps
        )
        is_word_start = (cut_flags & _CUT_HERE).view(bool)
        deferred_cuts = np.flatnonzero(cut_flags >= _CUT_BEFORE_LAST) - 1
        while (is_continuation := data[deferred_cuts] >> 6 == 0b10).any():
            deferred_cuts -= is_continuation
        is_word_start[deferred_cuts] = True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        boundaries = np.flatnonzero(is_word_start)
        return Words.of(
            split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _scan(self, maps: np.ndarray) -> np.ndarray:
        """Prefix-scan `maps` in place: compose adjacent pairs, scan them recursively, then fill in the rest."""
        if len(maps) > 1:
            maps[1::2] = self._scan(self._compose_pairs(maps))
            maps[2::2] = self._compose_pairs(maps[1:])
        return maps

    def _compose_pairs(self, maps: np.ndarray) -> np.ndarray:
        return _chunked_lookup(self.composed, maps[: len(maps) // 2 * 2].view("<u2"))

    def _symbols(self, raw: bytes) -> np.ndarray:
        """Return each character's kind at its lead byte. `raw` is padded at the end, so lookahead is safe."""
        data = np.frombuffer(raw, np.uint8)
        symbols = np.frombuffer(raw.translate(self.byte_kinds), np.uint8).copy()
        lead_indices = np.flatnonzero(data >= 0xC0)
        code_points = data[lead_indices].astype(np.int32)
        continuation_counts = (
            1 + (code_points >= 0xE0).astype(np.int32) + (code_points >= 0xF0)
        )
        code_points &= 0x3F >> continuation_counts
        for offset in (1, 2, 3):
            code_points = code_points << 6 | data[lead_indices + offset] & 0x3F
        symbols[lead_indices] = self.character_kinds[
            code_points >> 6 * (3 - continuation_counts)
        ]
        return symbols

    def _find_specials(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of each special token, using leftmost-longest matching."""
        spans = []
        if present_tokens := [token for token in self.specials if token in raw]:
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                spans += (match.span() for match in pattern.finditer(raw, start, end))
        return np.array(spans, np.int64).reshape(-1, 2)
