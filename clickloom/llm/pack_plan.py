"""Plan sequence packing by computing a repeat count for each pattern of piece lengths.

Based on Krell et al., "Efficient sequence packing without cross-contamination", 2021. Only the
length histogram is needed, so the sizes of the problem and the plan depend on the window size
rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_MIN_GAIN = 0.05
_SHORTLIST, _STEPS_PER_SHORTLIST = 4096, 16
_ROWS_PER_CHUNK = 32


def enumerate_full_patterns(
    lengths: np.ndarray, window: int, max_depth: int
) -> np.ndarray:
    """Return every combination of up to `max_depth` lengths that exactly fills the window.

    Each row is sorted in descending order and zero-padded.
    """
    choices = np.append(0, lengths)
    patterns = np.empty((1, 0), np.int64)
    capacity = np.array([window])
    for slots_left in range(max_depth, 0, -1):
        max_length = (
            np.minimum(capacity, patterns[:, -1]) if patterns.shape[1] else capacity
        )
        first_choice_idx = np.searchsorted(choices, -(-capacity // slots_left))
        n_choices = np.maximum(
            np.searchsorted(choices, max_length, "right") - first_choice_idx, 0
        )
        parent_idx = np.repeat(np.arange(len(capacity)), n_choices)
        choice_offsets = (
            np.arange(len(parent_idx)) - (np.cumsum(n_choices) - n_choices)[parent_idx]
        )
        next_lengths = choices[first_choice_idx[parent_idx] + choice_offsets]
        patterns = np.column_stack((patterns[parent_idx], next_lengths))
        capacity = capacity[parent_idx] - next_lengths
    return patterns


class _ActiveSet:
    """Active patterns and their repeat counts, with an incrementally updated inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray):
        self._patterns, self._weights = patterns, weights
        self._inverse = np.zeros((len(weights), len(weights)))
        self.members = np.empty(0, np.int64)
        self.repeats = np.empty(0)

    def usage(self) -> np.ndarray:
        """Return the number of pieces of each length used by the active patterns."""
        lengths = self._patterns[self.members]
        slot_repeats = np.repeat(self.repeats, lengths.shape[1])
        return np.bincount(lengths.ravel(), slot_repeats, len(self._weights))

    def admit(self, pattern_idx: int, gain: float) -> None:
        """Add a pattern and re-solve the repeat counts, dropping patterns whose count reaches 0."""
        size = len(self.members)
        column = np.bincount(self._patterns[pattern_idx], minlength=len(self._weights))
        gram_column = (column * self._weights)[self._patterns[self.members]].sum(axis=1)
        nonzero_idx = np.flatnonzero(gram_column)
        direction = np.append(
            gram_column[nonzero_idx] @ self._inverse[nonzero_idx, :size], -1
        )
        schur_complement = column**2 @ self._weights - gram_column @ direction[:-1]
        if schur_complement < _EPSILON:
            return
        self._inverse[size, : size + 1] = self._inverse[: size + 1, size] = 0
        self._update(direction, 1 / schur_complement)
        self.members, self.repeats = np.append(self.members, pattern_idx), np.append(
            self.repeats, 0
        )
        solution = self.repeats - direction * gain / schur_complement
        while len(negative_idx := np.flatnonzero(solution < 0)):
            step_sizes = self.repeats[negative_idx] / (
                self.repeats[negative_idx] - solution[negative_idx]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (solution - self.repeats), 0
            )
            solution = self._drop(negative_idx[step_sizes.argmin()], solution)
        self.repeats = solution

    def _drop(self, idx: int, solution: np.ndarray) -> np.ndarray:
        """Remove member `idx`, move the last member into its slot, and return the new solution."""
        last = len(self.members) - 1
        inverse = self._inverse
        row = inverse[idx, : last + 1].copy()
        solution = solution - row * solution[idx] / row[idx]
        self._update(row, -1 / row[idx])
        inverse[idx, : last + 1] = inverse[last, : last + 1]
        inverse[: last + 1, idx] = inverse[: last + 1, last]
        for values in (self.members, self.repeats, solution):
            values[idx] = values[last]
        self.members, self.repeats = self.members[:last], self.repeats[:last]
        return solution[:last]

    def _update(self, direction: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = rows[start : start + _ROWS_PER_CHUNK]
            self._inverse[chunk, : len(direction)] += (factor * direction[chunk])[
                :, None
            ] * direction


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram by non-negative least squares (Lawson-Hanson).

    Errors are weighted by length, since short pieces are easy to place afterwards. The solver stops
    when no pattern could change the result by a significant fraction of one piece.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    active_set = _ActiveSet(patterns, weights)
    columns = np.ascontiguousarray(patterns.T)
    tolerance = max(_MIN_GAIN, _EPSILON * histogram.max())

    def compute_gains(pattern_columns: np.ndarray) -> np.ndarray:
        return (
            (weights * (histogram - active_set.usage()))
            .take(pattern_columns)
            .sum(axis=0)
        )

    for _ in range(len(histogram)):
        # Scoring every pattern is expensive, so reuse a shortlist of candidates for several steps.
        candidates = np.flatnonzero(compute_gains(columns) > tolerance)
        if len(candidates) == 0:
            break
        candidates = candidates[:: len(candidates) // _SHORTLIST + 1]
        for _ in range(_STEPS_PER_SHORTLIST):
            gains = compute_gains(columns[:, candidates])
            if gains.max() > tolerance:
                active_set.admit(candidates[gains.argmax()], gains.max())
    return np.bincount(active_set.members, active_set.repeats, len(patterns))


def _best_fit_decreasing(
    histogram: np.ndarray, window: int
) -> list[tuple[Pattern, int]]:
    """Pack pieces longest first into the fullest sequence that fits, batching equal lengths."""
    bins_by_capacity: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    capacities = [window]

    def add_bins(pattern: Pattern, n_sequences: int) -> None:
        if n_sequences:
            capacity = window - sum(pattern)
            if not bins_by_capacity[capacity]:
                insort(capacities, capacity)
            bins_by_capacity[capacity].append((pattern, n_sequences))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            capacity = capacities[bisect_left(capacities, length)]
            pattern, n_sequences = (
                bins_by_capacity[capacity].pop()
                if capacity < window
                else ((), remaining)
            )
            if capacity < window and not bins_by_capacity[capacity]:
                capacities.remove(capacity)
            pieces_per_sequence = min(capacity // length, remaining)
            n_filled = min(n_sequences, remaining // pieces_per_sequence)
            add_bins(pattern + (length,) * pieces_per_sequence, n_filled)
            if pattern:
                add_bins(pattern, n_sequences - n_filled)
            remaining -= pieces_per_sequence * n_filled
    return [entry for entries in bins_by_capacity.values() for entry in entries]


def plan_packing(
    histogram: np.ndarray, max_depth: int = 3
) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that use exactly `histogram[n]` pieces of length `n`.

    The last histogram index is the window size. Rounded repeat counts are capped by the available
    pieces, and the remaining pieces are packed greedily with no depth limit.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = [((window,), int(remaining[window]))] if remaining[window] else []
    remaining[window] = 0
    patterns = enumerate_full_patterns(np.flatnonzero(remaining), window, max_depth)
    if len(patterns):
        repeats = np.rint(solve_repeats(patterns, remaining)).astype(np.int64)
        for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            pattern = tuple(length for length in patterns[idx].tolist() if length)
            max_repeats = min(
                remaining[length] // count for length, count in Counter(pattern).items()
            )
            if n_repeats := int(min(repeats[idx], max_repeats)):
                plan.append((pattern, n_repeats))
                np.subtract.at(remaining, list(pattern), n_repeats)
    return plan + _best_fit_decreasing(remaining, window)
