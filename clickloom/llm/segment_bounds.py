"""Exact top-k inner product search that prunes most candidates using per-segment statistics.

Based on Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding",
2012: over a segment of l entries, the squared distance between two vectors is at least l times the
sum of the squared differences of their means and of their standard deviations. Finer segments give
tighter bounds at a higher cost. The inner product equals (|q|**2 + |x|**2 - distance**2) / 2, so a
lower bound on the distance gives an upper bound on the score.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np

from clickloom.llm.arrays import paired_products, run_start_mask, spans

_NO_SCORE = np.iinfo(np.int64).min
# Bounds are relaxed by this fraction of the norm product, well above any rounding error.
_EPSILON = 1e-10
# Approximate per-pair speedup of a dense matrix product over gathering each pair's rows.
_MATMUL_SPEEDUP = 16
_FIRST_TILE, _LARGEST_TILE = 32, 2048
_PAIRS_PER_TILE = 1 << 17


def default_segments(dimensions: int) -> list[int]:
    """Return segment lengths, coarse to fine: the full vector, descending powers of 4, then 2."""
    powers = [4**power for power in range(dimensions.bit_length(), 0, -1)]
    return [dimensions, *(length for length in (*powers, 2) if length < dimensions)]


def summarize_segments(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment.

    Values are scaled so that the distance between summaries is a lower bound on the true distance.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack((np.sqrt(sizes) * means, np.sqrt(sum_squares)))


class TopK:
    """Track the running top `k` candidates for each query in a block.

    Candidates must be offered in ascending id order, so later ties can be discarded. All squared
    norms must fit in a long, which guarantees that every score does too.

    `work` maps each segment length to the number of pairs bounded at that level. Key 1 counts the
    pairs that were scored exactly.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, segments: Sequence[int]
    ):
        self.work = Counter()
        self._ids = ids
        self._queries = queries
        self._segments = segments
        self._summaries = self._summarize(queries)
        self._scores = np.full((len(ids), k), _NO_SCORE)
        self._found = np.zeros((len(ids), k), np.int64)
        self._offered = 0

    def _summarize(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return per-level summaries whose inner products are upper bounds on the scores.

        A summary has the same norm as its vector, so the norm terms in the bound cancel.
        """
        tolerance = np.sqrt(_EPSILON) * np.linalg.norm(vectors, axis=1, keepdims=True)
        return [
            np.hstack((summarize_segments(vectors, length), tolerance))
            for length in self._segments
        ]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Add candidates in tiles that start small, to establish pruning thresholds early."""
        while len(ids):
            tile_size = min(max(self._offered, _FIRST_TILE), _LARGEST_TILE, len(ids))
            summaries = self._summarize(vectors[:tile_size])
            queries_per_tile = _PAIRS_PER_TILE // tile_size
            for start in range(0, len(self._ids), queries_per_tile):
                query_idx, candidate_idx = self._survivors(
                    slice(start, start + queries_per_tile), summaries
                )
                self.work[1] += len(query_idx)
                self._keep_best(
                    query_idx,
                    ids[candidate_idx],
                    paired_products(self._queries, vectors, query_idx, candidate_idx),
                )
            ids = ids[tile_size:]
            vectors = vectors[tile_size:]
            self._offered += tile_size

    def _survivors(
        self, query_slice: slice, summaries: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of pairs that are not pruned at any level."""
        thresholds = self._scores[query_slice, -1] + 0.5
        active_mask = np.ones((len(thresholds), len(summaries[0])), bool)
        for length, query_summary, candidate_summary in zip(
            self._segments, self._summaries, summaries
        ):
            n_active = np.count_nonzero(active_mask)
            self.work[length] += n_active
            if n_active * _MATMUL_SPEEDUP > active_mask.size:
                active_mask &= (
                    query_summary[query_slice] @ candidate_summary.T
                    >= thresholds[:, None]
                )
            else:
                rows, cols = np.nonzero(active_mask)
                active_mask[rows, cols] = (
                    paired_products(
                        query_summary[query_slice], candidate_summary, rows, cols
                    )
                    >= thresholds[rows]
                )
        rows, cols = np.nonzero(active_mask)
        return rows + query_slice.start, cols

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_better = (scores > self._scores[query_idx, -1]) & (
            ids != self._ids[query_idx]
        )
        updated_queries = np.unique(query_idx[is_better])
        k = self._scores.shape[1]
        query_idx = np.append(np.repeat(updated_queries, k), query_idx[is_better])
        ids = np.append(self._found[updated_queries], ids[is_better])
        scores = np.append(self._scores[updated_queries], scores[is_better])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            spans(
                np.flatnonzero(run_start_mask(query_idx[order])),
                np.full(len(updated_queries), k),
            )
        ]
        self._found[updated_queries] = ids[top_k].reshape(-1, k)
        self._scores[updated_queries] = scores[top_k].reshape(-1, k)

    def results(self) -> dict[str, np.ndarray]:
        """Return the current matches as `query_id`, `vec_id` and `score` columns."""
        has_score = self._scores != _NO_SCORE
        return {
            "query_id": np.repeat(self._ids, has_score.sum(axis=1)),
            "vec_id": self._found[has_score],
            "score": self._scores[has_score],
        }
