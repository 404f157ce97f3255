"""Depth-limited suffix arrays and longest common prefix (LCP) arrays for one shard, in NumPy."""

import numpy as np

from clickloom.llm.arrays import run_start_mask

# Pack two ranks and a position into one 64-bit integer, as NumPy's sort is much faster than argsort.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_INITIAL_PREFIX_BYTES = 5

MAX_BYTES = _POSITION_MASK


def _read_64bit_words(data: np.ndarray, padding: int, dtype: str) -> np.ndarray:
    """Return the 8-byte word starting at each position, zero-padded past the end of `data`."""
    padded = np.append(data, np.zeros(padding + 8, np.uint8))
    return np.ndarray(len(data) + padding, dtype, padded, strides=1)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` bytes, with ties in text order.

    Uses prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007), where a suffix's
    rank is the position of its group. Each round sorts the unresolved groups by the rank of a later
    suffix, doubling the sorted depth. Singleton groups are skipped in subsequent rounds.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard may have at most {MAX_BYTES} bytes")
    sorted_depth = min(_INITIAL_PREFIX_BYTES, depth)
    slots = np.arange(len(data), dtype=np.int32)
    keys = (
        _read_64bit_words(data, 0, ">u8") >> np.uint64(64 - 8 * sorted_depth)
    ).astype(np.int64)
    keys <<= _POSITION_BITS
    keys |= slots
    suffix_array = np.empty(len(data), np.int32)
    rank = np.zeros(len(data) + depth, np.int32)
    while len(keys):
        keys.sort()
        suffixes = keys & _POSITION_MASK
        suffix_array[slots] = suffixes
        if sorted_depth == depth:
            break
        keys >>= _POSITION_BITS
        group_starts = run_start_mask(keys)
        groups = np.maximum.accumulate(slots * group_starts)
        rank[suffixes] = groups + 1
        group_starts[:-1] &= group_starts[1:]
        unresolved = np.flatnonzero(~group_starts)
        slots = slots.take(unresolved)
        suffixes = suffixes.take(unresolved)
        step = min(sorted_depth, depth - sorted_depth)
        keys = groups.take(unresolved).astype(np.int64)
        keys <<= _POSITION_BITS
        keys |= rank[step:].take(suffixes)
        keys <<= _POSITION_BITS
        keys |= suffixes
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `depth`.

    Based on Kasai et al., "Linear-time longest-common-prefix computation", 2001: in text order, a
    match is still a match after dropping its first byte. So for a run of consecutive suffixes whose
    predecessors are also consecutive, bytes only need to be compared at the end of the run. The
    text is treated as zero-padded.
    """
    if len(suffix_array) < 2:
        return np.zeros(len(suffix_array), np.int32)
    predecessors = np.empty(len(suffix_array), np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    continues_run = (predecessors[:-1] + 1 == predecessors[1:]) & (
        data[:-1] == data.take(predecessors[:-1])
    )
    run_ends = np.flatnonzero(np.append(~continues_run, True))

    words = _read_64bit_words(data, depth, "<u8")
    run_match_ends = np.empty(len(run_ends), np.int32)
    active_runs = np.arange(len(run_ends))
    positions = run_ends
    prev_positions = predecessors.take(run_ends)
    for offset in range(0, depth, 8):
        diff_bits = words[offset:][positions] ^ words[offset:][prev_positions]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        run_match_ends[active_runs] = positions + offset + equal_bytes
        matching = np.flatnonzero(equal_bytes == 8)
        active_runs = active_runs[matching]
        positions = positions[matching]
        prev_positions = prev_positions[matching]
    match_ends = np.repeat(run_match_ends, np.diff(run_ends, prepend=-1))
    lcp_by_position = match_ends - np.arange(len(suffix_array), dtype=np.int32)
    lcp = np.minimum(lcp_by_position, depth).take(suffix_array)
    lcp[0] = 0
    return lcp


def find_first_occurrences(
    data: np.ndarray, candidate_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return the first position in `candidate_mask` of each distinct substring of `length` bytes.

    Results are sorted by substring. Every candidate substring must end within `data`.
    """
    suffix_array = build_suffix_array(data, length)
    substring_ids = np.cumsum(
        build_lcp_array(data, suffix_array, length) < length, dtype=np.int32
    )
    is_candidate = candidate_mask.take(suffix_array)
    return suffix_array[is_candidate][run_start_mask(substring_ids[is_candidate])]


def merge_runs(
    prefixes: np.ndarray, run_ids: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Merge sorted runs of suffixes by binary search, removing duplicates.

    `prefixes` has one row of bytes per suffix, and `run_ids` numbers their runs in ascending order
    from 0. Returns the indices of the retained rows in sorted order; among duplicates, the row with
    the lowest value in `priorities` is kept. Runs are merged pairwise until one remains. Each key
    is prefixed with its pair id, so a single search handles all pairs in a round.
    """
    key_bytes = np.empty((len(prefixes), 4 + prefixes.shape[1]), np.uint8)
    key_bytes[:, 4:] = prefixes
    pair_ids = key_bytes[:, :4].view(">u4")[:, 0]
    keys = key_bytes.view(f"S{key_bytes.shape[1]}")[:, 0]
    rows = np.arange(len(prefixes))
    while len(run_ids) and run_ids[-1]:
        is_right = (run_ids & 1).astype(bool)
        pair_ids[rows] = run_ids >> 1
        left, right = rows[~is_right], rows[is_right]
        left_keys = keys.take(left)
        right_keys = keys.take(right)
        insert_positions = np.searchsorted(left_keys, right_keys)
        is_duplicate = left_keys.take(insert_positions, mode="clip") == right_keys
        prefer_right = is_duplicate & (
            priorities[right] < priorities[left.take(insert_positions, mode="clip")]
        )
        left[insert_positions[prefer_right]] = right[prefer_right]
        rows = np.insert(left, insert_positions[~is_duplicate], right[~is_duplicate])
        run_ids = pair_ids[rows]
    return rows
