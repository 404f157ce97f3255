"""A gap-weighted subsequence kernel over text windows, and a support vector machine that uses it.

Based on Lodhi et al., "Text classification using string kernels", 2002: two strings are similar if
they contain the same symbols in the same order, even with gaps. A word boundary is an ordinary
symbol that can be matched or skipped. As a result, "id io t" and "ixdxixoxt" remain similar to
"idiot", and a pair of words has subsequences that neither word has alone.

The kernel is the sum of the gapped kernel and its contiguous variant, so the model can distinguish
an exact spelling from an accidental gapped match. Long windows are normalized by their length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm import arrays
from clickloom.llm.spelling import BOUNDARY, FILLER, SYMBOL_BITS, EncodedTexts

# Subsequences have LENGTH symbols and may skip one between any two. Each gap multiplies by DECAY.
LENGTH, DECAY = 5, 0.95
# Feature value of a subsequence in the contiguous kernel.
CONTIGUOUS_WEIGHT = 2.0
# A window spans from one word boundary to a later one. Windows longer than SHORT are scaled down.
SHORT, WIDTH = 14, 32

_GAP_PATTERNS = [np.cumsum((0, *steps)) for steps in product((1, 2), repeat=LENGTH - 1)]
_ALPHABET_SIZE = 1 << SYMBOL_BITS
_NUM_CONTIGUOUS_KEYS = _ALPHABET_SIZE**LENGTH
_LENGTH_SCALES = SHORT / np.maximum(np.arange(WIDTH + 1), SHORT)
# Scores are summed in fixed point, so a text's score does not depend on the rest of its batch.
_WEIGHT_UNIT, _DECAY_UNIT = 2**22, 2**24
_DECAY_WEIGHTS = np.round(_DECAY_UNIT * DECAY ** np.arange(LENGTH)).astype(np.int64)
_EDGE_BATCH_SIZE = 1 << 12
_WINDOW_BATCH_SIZE = 128
_RIDGE_PENALTY = 1e-6


class SparseFeatures(NamedTuple):
    """A sparse COO matrix of (subsequence key, window index, value) entries, sorted by key."""

    keys: np.ndarray
    windows: np.ndarray
    values: np.ndarray


class ScoredWindows(NamedTuple):
    """Windows of `EncodedTexts` and their SVM margins, ordered by start position."""

    starts: np.ndarray
    ends: np.ndarray
    margins: np.ndarray


def features(windows: Sequence[bytes]) -> SparseFeatures:
    symbols, bounds = EncodedTexts.joined(windows)
    coords, weights = [], []
    for pattern in _GAP_PATTERNS:
        counts = np.maximum(np.diff(bounds) - pattern[-1], 0)
        subsequences = symbols[
            arrays.spans(bounds[:-1], counts) + pattern[:, None]
        ].astype(np.int64)
        keys = (subsequences << SYMBOL_BITS * np.arange(LENGTH)[::-1, None]).sum(axis=0)
        pattern_coords = keys << 32 | np.repeat(np.arange(len(counts)), counts)
        coords.append(pattern_coords[(subsequences != FILLER).all(axis=0)])
        weights.append(np.full(len(coords[-1]), DECAY ** (pattern[-1] + 1 - LENGTH)))
    coords.append(coords[0] + (_NUM_CONTIGUOUS_KEYS << 32))
    weights.append(CONTIGUOUS_WEIGHT * weights[0])
    coords, inverse = np.unique(np.concatenate(coords), return_inverse=True)
    return SparseFeatures(
        coords >> 32, coords & 0xFFFFFFFF, np.bincount(inverse, np.concatenate(weights))
    )


def _length_scales(windows: Sequence[bytes]) -> np.ndarray:
    return _LENGTH_SCALES[list(map(len, windows))]


def compute_kernel_matrix(
    windows: Sequence[bytes], landmarks: Sequence[bytes]
) -> np.ndarray:
    landmark_features = features(landmarks)
    kernel = np.empty((len(windows), len(landmarks)), np.float32)
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
        batch_features = features(windows[batch_slice])
        rows = kernel[batch_slice]
        match_starts = np.searchsorted(landmark_features.keys, batch_features.keys)
        counts = (
            np.searchsorted(landmark_features.keys, batch_features.keys, "right")
            - match_starts
        )
        matches = arrays.spans(match_starts, counts)
        flat_indices = (
            np.repeat(batch_features.windows, counts) * len(landmarks)
            + landmark_features.windows[matches]
        )
        products = (
            np.repeat(batch_features.values, counts) * landmark_features.values[matches]
        )
        rows[:] = np.bincount(flat_indices, products, rows.size).reshape(rows.shape)
    kernel *= _length_scales(windows)[:, None]
    kernel *= _length_scales(landmarks)
    return kernel


def _find_window_edges(symbols: np.ndarray) -> np.ndarray:
    """Return window edges: word boundaries, plus every position in words too long for a window."""
    is_edge = symbols == BOUNDARY
    boundaries = np.flatnonzero(is_edge)
    long_words = np.flatnonzero(np.diff(boundaries) >= WIDTH)
    is_edge[
        arrays.spans(
            boundaries[long_words], boundaries[long_words + 1] - boundaries[long_words]
        )
    ] = True
    return np.flatnonzero(is_edge)


@dataclass(frozen=True)
class KernelSVM:
    """An SVM whose margin is `bias` plus the weighted sum of a window's kernel with each landmark.

    The sum is expanded into one weight per subsequence. Prefix sums over a text then give the
    margins of all its windows, at a cost independent of the number of landmarks.
    """

    landmarks: Sequence[bytes]
    coefficients: np.ndarray
    bias: float

    def __reduce__(self) -> tuple:
        """Pickle without the weight tables, which are much larger; each task rebuilds them."""
        return type(self), (self.landmarks, self.coefficients, self.bias)

    def margins(self, windows: Sequence[bytes]) -> np.ndarray:
        return (
            compute_kernel_matrix(windows, self.landmarks) @ self.coefficients
            + self.bias
        )

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables from a subsequence to its weights, via its 3- and 4-symbol prefixes.

        The first two levels store row offsets into the next level; row 0 is reserved for prefixes
        that occur in no landmark. The leaf level has one table for gapped subsequences and one for
        contiguous ones.
        """
        landmark_features = features(self.landmarks)
        weights = (
            landmark_features.values
            * (self.coefficients * _length_scales(self.landmarks))[
                landmark_features.windows
            ]
        )
        is_contiguous, keys = np.divmod(landmark_features.keys, _NUM_CONTIGUOUS_KEYS)
        prefixes4, prefix4_ids = np.unique(keys >> SYMBOL_BITS, return_inverse=True)
        prefixes3, prefix3_ids = np.unique(
            prefixes4 >> SYMBOL_BITS, return_inverse=True
        )
        prefix3_table = np.zeros(_ALPHABET_SIZE**3, np.int32)
        prefix3_table[prefixes3] = _ALPHABET_SIZE * np.arange(1, len(prefixes3) + 1)
        prefix4_table = np.zeros((len(prefixes3) + 1, _ALPHABET_SIZE), np.int32)
        prefix4_table[prefix3_ids + 1, prefixes4 % _ALPHABET_SIZE] = (
            _ALPHABET_SIZE * np.arange(1, len(prefixes4) + 1)
        )
        leaves = np.zeros((2, (len(prefixes4) + 1) * _ALPHABET_SIZE), np.int32)
        leaf_indices, inverse = np.unique(
            _ALPHABET_SIZE * (prefix4_ids + 1) + keys % _ALPHABET_SIZE,
            return_inverse=True,
        )
        for table, factor in zip(leaves, (0, CONTIGUOUS_WEIGHT)):
            total = np.bincount(inverse, weights * np.where(is_contiguous, factor, 1))
            table[leaf_indices] = np.round(_WEIGHT_UNIT * total)
        return prefix3_table, prefix4_table.ravel(), leaves

    def _running_totals(self, symbols: np.ndarray) -> np.ndarray:
        """Return exclusive prefix sums of subsequence weights by start, one row per gap count."""
        prefix3_table, prefix4_table, (gapped, contiguous) = self._trie
        shifted = sliding_window_view(
            np.pad(symbols, (0, 2 * LENGTH)).astype(np.int32), len(symbols)
        )
        weights = np.zeros((LENGTH, len(symbols) + 1), np.int32)
        for second in (1, 2):
            prefix2_offsets = (
                shifted[0] * _ALPHABET_SIZE + shifted[second]
            ) * _ALPHABET_SIZE
            for third in (second + 1, second + 2):
                prefix3_offsets = prefix3_table.take(prefix2_offsets + shifted[third])
                for fourth in (third + 1, third + 2):
                    prefix4_offsets = prefix4_table.take(
                        prefix3_offsets + shifted[fourth]
                    )
                    for fifth in (fourth + 1, fourth + 2):
                        num_gaps = fifth + 1 - LENGTH
                        leaves = gapped if num_gaps else contiguous
                        weights[num_gaps, 1:] += leaves.take(
                            prefix4_offsets + shifted[fifth]
                        )
        return weights.cumsum(axis=1)

    def _best_windows(
        self, symbols: np.ndarray, edges: np.ndarray, window_counts: np.ndarray
    ) -> ScoredWindows:
        """For each start edge `i`, return the best window ending in the next `window_counts[i]` edges."""
        prefix_sums = self._running_totals(symbols[edges[0] : edges[-1] + 1])
        local_edges = edges - edges[0]
        gap_counts = np.arange(LENGTH)[:, None]
        end_indices = (
            np.maximum(local_edges + 2 - LENGTH - gap_counts, 0)
            + gap_counts * prefix_sums.shape[1]
        )
        # Row n covers subsequences with fewer than n gaps, for windows too short to fit more.
        start_sums, end_sums = (
            np.pad(
                np.cumsum(_DECAY_WEIGHTS[:, None] * edge_sums, axis=0), ((1, 0), (0, 0))
            ).ravel()
            for edge_sums in (
                prefix_sums.take(local_edges, axis=1),
                prefix_sums.take(end_indices),
            )
        )
        first_edge = np.repeat(np.arange(len(window_counts)), window_counts)
        last_edge = arrays.spans(np.arange(1, len(window_counts) + 1), window_counts)
        sizes = edges[last_edge] - edges[first_edge] + 1
        row_offsets = np.clip(sizes + 1 - LENGTH, 0, LENGTH) * len(edges)
        scores = (
            end_sums[row_offsets + last_edge] - start_sums[row_offsets + first_edge]
        ) * _LENGTH_SCALES[sizes]
        best = arrays.argmax_per_group(first_edge, scores)
        margins = scores[best] / (_WEIGHT_UNIT * _DECAY_UNIT) + self.bias
        return ScoredWindows(
            edges[first_edge[best]], edges[last_edge[best]] + 1, margins
        )

    def scan(self, texts: EncodedTexts) -> Iterator[ScoredWindows]:
        """Yield the highest-margin window for each start position, preferring the shortest on ties."""
        edges = _find_window_edges(texts.symbols)
        for offset in range(0, len(edges), _EDGE_BATCH_SIZE):
            batch_edges = edges[offset : offset + _EDGE_BATCH_SIZE + WIDTH]
            starts = batch_edges[:_EDGE_BATCH_SIZE]
            limits = np.minimum(starts + WIDTH, texts.bounds[texts.text_of(starts) + 1])
            window_counts = np.searchsorted(batch_edges, limits) - np.arange(
                1, len(starts) + 1
            )
            yield self._best_windows(texts.symbols, batch_edges, window_counts)

    def windows(self, texts: EncodedTexts) -> ScoredWindows:
        """Return the concatenated results of `scan`. Requires at least one text."""
        return ScoredWindows(*map(np.concatenate, zip(*self.scan(texts))))


def fit_svm(
    windows: Sequence[bytes],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[bytes],
) -> KernelSVM:
    """Fit an SVM on the Nyström approximation of the kernel defined by `landmarks`.

    This finds the best model whose weights w are a linear combination of the landmarks. Newton's
    method minimizes |w|**2 plus the cost-weighted squared hinge loss (Chapelle, 2007).
    """
    design_matrix = np.pad(
        compute_kernel_matrix(windows, landmarks), ((0, 0), (0, 1)), constant_values=1
    )
    regularizer = np.pad(
        compute_kernel_matrix(landmarks, landmarks).astype(np.float64), (0, 1)
    )
    regularizer[np.diag_indices(len(regularizer))] += _RIDGE_PENALTY * (
        1 + regularizer.max()
    )
    solution, margins = np.zeros(len(regularizer)), np.zeros(len(design_matrix))
    hessian = regularizer.copy()
    rhs = np.zeros(len(regularizer))
    is_active = np.zeros(len(design_matrix), bool)

    def compute_loss(candidate: tuple[np.ndarray, np.ndarray]) -> float:
        coefficients, outputs = candidate
        return (
            coefficients @ regularizer @ coefficients
            + costs @ np.maximum(1 - labels * outputs, 0) ** 2
        )

    for _ in range(50):
        changed = np.flatnonzero(is_active != (labels * margins < 1))
        is_active[changed] ^= True
        for chunk in np.array_split(changed, len(changed) // 1024 + 1):
            rows = design_matrix[chunk].astype(np.float64)
            weighted = rows.T * np.where(is_active[chunk], costs[chunk], -costs[chunk])
            hessian += weighted @ rows
            rhs += weighted @ labels[chunk]
        step = np.linalg.solve(hessian, rhs) - solution
        margin_delta, previous_loss = np.einsum(
            "ij,j->i", design_matrix, step
        ), compute_loss((solution, margins))
        candidates = (
            (solution + step_size * step, margins + step_size * margin_delta)
            for step_size in 0.7 ** np.arange(12)
        )
        solution, margins = min(candidates, key=compute_loss)
        if previous_loss - compute_loss((solution, margins)) < 1e-3 * previous_loss:
            break
    return KernelSVM(list(landmarks), solution[:-1], solution[-1])
