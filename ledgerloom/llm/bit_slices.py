"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: plane b is one word that holds bit b of every fingerprint.
XOR with a probe's bit gives the 64 differences at that position, and carry-save adders sum the planes into vertical
counters. The counters are initialized to overflow when a distance exceeds the radius, and a block is pruned once all
of its lanes have overflowed.
"""

import numpy as np

from ledgerloom.llm.batches import run_indices_and_positions

_LANES = _BITS = 64
_PLANES_PER_CHECK = 8
_ALL_ONES = ~np.uint64(0)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. This is the inverse of `unpack_bits`."""
    return np.packbits(bits, bitorder="little").view("<u8")


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all index pairs i < j < ends[i] whose fingerprints have a Hamming distance of at most `radius`."""
    bit_blocks = unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    ).reshape(-1, _LANES, _BITS)
    planes = pack_bits(bit_blocks.transpose(2, 0, 1)).reshape(_BITS, -1)
    first_blocks = np.arange(1, len(fingerprints) + 1) // _LANES
    probes, block_offsets = run_indices_and_positions(
        (ends - 1) // _LANES - first_blocks + 1
    )
    blocks = first_blocks[probes] + block_offsets
    active_lanes = _lane_mask_from(probes + 1 - blocks * _LANES) & ~_lane_mask_from(
        ends[probes] - blocks * _LANES
    )
    digits = range(max(1, radius.bit_length()))
    counters = [
        np.full(len(probes), 0 if radius >> digit & 1 else _ALL_ONES, np.uint64)
        for digit in digits
    ]
    for plane in range(0, _BITS, 2):
        diff_a, diff_b = (
            planes[b, blocks] ^ (fingerprints[probes] >> b & 1) * _ALL_ONES
            for b in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | partial_sum & counters[0],
        )
        for digit in digits[1:]:
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active_lanes &= ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            keep_idx = np.flatnonzero(active_lanes)
            probes, blocks, active_lanes, *counters = (
                a[keep_idx] for a in (probes, blocks, active_lanes, *counters)
            )
    matches, lanes = np.nonzero(unpack_bits(active_lanes))
    return probes[matches], blocks[matches] * _LANES + lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < _LANES,
        _ALL_ONES << first_lane.clip(0, _LANES - 1).astype(np.uint64),
        np.uint64(0),
    )
