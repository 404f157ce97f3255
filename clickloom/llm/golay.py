"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword
and decodes to that codeword's 12-bit index. A word and its neighbours decode to only a few distinct
indices. Two words within distance `2 * r` have a midpoint within distance `r` of both, so they
share an index if each is probed with radius `r`.

Each fingerprint is split into three segments. If two fingerprints differ in `d` bits, one segment
contains at least a third of those bits, so the other two contain at most `d - ceil(d / 3)` in
total. A key therefore consists of a segment pair and the decoded index of each segment.
"""

from functools import cache
from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS = 23, 12
_CHECK_BITS = _WORD_BITS - _INDEX_BITS
# (bit offset, bit width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _enumerate_bit_masks(n_bits: int, max_weight: int) -> np.ndarray:
    """Return all masks of width `n_bits` with at most `max_weight` bits set."""
    bit_sets = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(n_bits), weight)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _syndrome(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    errors = _enumerate_bit_masks(_WORD_BITS, 3)
    return errors[np.argsort(_syndrome(errors))]


def decode(words: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return the nearest codeword's index for each word (row) XORed with each mask (column)."""
    errors = _build_syndrome_table()[_syndrome(words)[:, None] ^ _syndrome(masks)]
    return (words[:, None] ^ masks ^ errors) >> _CHECK_BITS


def _probe_radius(max_distance: int) -> int:
    return (2 * max_distance // 3 + 1) // 2


def count_probes(max_distance: int) -> int:
    """Return the maximum number of probes per fingerprint and segment pair."""
    return len(
        _enumerate_bit_masks(
            _SEGMENTS[0][1] + _SEGMENTS[1][1], _probe_radius(max_distance)
        )
    )


def compute_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into `fingerprints` and their fuzzy keys.

    Fingerprints within Hamming distance `max_distance` share at least one key.
    """
    segments = [
        (fingerprints >> offset & ((1 << bits) - 1), bits) for offset, bits in _SEGMENTS
    ]
    row_indices, keys = [], []
    for pair_id, ((left, left_bits), (right, right_bits)) in enumerate(
        combinations(segments, 2)
    ):
        masks = _enumerate_bit_masks(
            left_bits + right_bits, _probe_radius(max_distance)
        )
        pair_keys = decode(
            left, masks & ((1 << left_bits) - 1)
        ) << _INDEX_BITS | decode(right, masks >> left_bits)
        pair_keys.sort(axis=1)
        is_distinct = np.diff(pair_keys, axis=1, prepend=-1) != 0
        row_indices.append(np.nonzero(is_distinct)[0])
        keys.append(pair_keys[is_distinct] | pair_id << 2 * _INDEX_BITS)
    return np.concatenate(row_indices), np.concatenate(keys)
