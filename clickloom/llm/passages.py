"""Split text into passages keyed by minimizer, so identical n-grams share a key across the corpus.

The anchor (minimizer) of a byte n-gram is the smallest hash among its half-length substrings.
Identical n-grams have the same anchor, and adjacent ones usually do too. A passage is a run of
consecutive n-grams with the same anchor, which takes far fewer bytes than storing each separately.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import run_start_mask, spans

MAX_STRINGS_PER_PASSAGE = 64

_HASH_BASE = 0x9E3779B97F4A7C15


class Passages(NamedTuple):
    """Start offset, n-gram count, anchor and content hash of each passage."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every complete sliding window of `length` bytes."""
    table_size = 1 << (len(data) - 1).bit_length()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_HASH_BASE, table_size)[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[length:] - prefix_sums[:-length]
    hashes *= _powers(pow(_HASH_BASE, -1, 1 << 64), table_size)[: len(hashes)]
    return _mix_hashes(hashes)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_HASH_BASE)
    return hashes


def cut(data: np.ndarray, mask: np.ndarray, length: int) -> Passages:
    """Return passages covering the n-grams of `length` bytes that start where `mask` is true."""
    if not mask.any():
        return Passages(*[np.empty(0, np.int64)] * 4)
    half_length = (length + 1) // 2
    anchors = hashes = rolling_hashes(data, half_length)
    covered = half_length
    while covered < length:
        step = min(covered - half_length + 1, length - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    mask = mask[: len(anchors)]
    run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(mask))
    starts = run_starts[mask[run_starts]]
    counts = np.diff(run_starts, append=len(mask))[mask[run_starts]]

    passages_per_run = -(-counts // MAX_STRINGS_PER_PASSAGE)
    ends = np.repeat(starts + counts, passages_per_run)
    starts = np.repeat(starts, passages_per_run) + MAX_STRINGS_PER_PASSAGE * spans(
        np.zeros_like(passages_per_run), passages_per_run
    )
    counts = np.minimum(ends - starts, MAX_STRINGS_PER_PASSAGE)
    content_hashes = np.zeros(len(starts), np.uint64)
    for positions in (starts, starts + counts - 1):
        content_hashes = _mix_hashes(
            _mix_hashes(content_hashes + hashes[positions])
            + hashes[positions + length - half_length]
        )
    # Minimizers are biased towards small values, so rehash them to restore a uniform distribution.
    return Passages(
        starts,
        counts,
        _mix_hashes(anchors[starts]).view(np.int64),
        content_hashes.view(np.int64),
    )
