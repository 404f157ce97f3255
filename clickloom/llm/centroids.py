"""The in-memory part of the vector index: balanced centroids and a proximity graph to search them.

All vectors are L2-normalized, so ranking by Euclidean distance and by cosine similarity agree.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple, Self

import numpy as np

from clickloom.llm import arrays

_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
_NUM_ENTRY_POINTS = 64
_LLOYD_ITERATIONS = 8
_MATRIX_CELLS_PER_CHUNK = 1 << 20
_VECTORS_PER_CHUNK = 128


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-6))


def find_nearest(
    vectors: np.ndarray, candidates: np.ndarray, k: int, bias: np.ndarray | float = 0
) -> np.ndarray:
    """Return the indices of each vector's top `k` candidates by cosine similarity plus `bias`."""
    results = []
    chunk_size = max(1, _MATRIX_CELLS_PER_CHUNK // len(candidates))
    for start in range(0, len(vectors), chunk_size):
        scores = vectors[start : start + chunk_size] @ candidates.T + bias
        best = (
            scores.argmax(axis=1)[:, None]
            if k == 1
            else np.argpartition(-scores, k - 1)
        )
        results.append(best[:, :k].copy())
    return np.concatenate(results)


def _bisect(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the means of equal-sized clusters found by recursive bisection."""
    if num_clusters == 1:
        yield vectors.mean(axis=0)
        return
    split_index = len(vectors) * (num_clusters // 2) // num_clusters
    direction = np.subtract(*vectors[rng.choice(len(vectors), 2, replace=False)])
    for _ in range(4):
        left, right = np.split(
            vectors[np.argpartition(vectors @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect(left, num_clusters // 2, rng)
    yield from _bisect(right, num_clusters - num_clusters // 2, rng)


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Initialize centroids by bisection, then refine with k-means that penalizes large clusters."""
    sample = np.unique(sample, axis=0)
    num_clusters = min(num_clusters, len(sample))
    centroids = unit(
        np.array(list(_bisect(sample, num_clusters, np.random.default_rng(0))))
    )
    bias = np.zeros(num_clusters, np.float32)
    for _ in range(_LLOYD_ITERATIONS):
        assignments = find_nearest(sample, centroids, 1, bias)[:, 0]
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        centroids = np.where(sizes[:, None] > 0, unit(sums), centroids)
        dispersion = 1 - np.linalg.norm(sums, axis=1) / np.maximum(sizes, 1)
        bias = (0.02 * dispersion * np.clip(1 - sizes / sizes.mean(), -2, 1)).astype(
            np.float32
        )
    return centroids


def find_centroid_neighbours(centroids: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the nearest neighbours of the centroids at `indices`, for use as graph edges."""
    return find_nearest(
        centroids[indices], centroids, min(_GRAPH_DEGREE + 1, len(centroids))
    )


class CentroidCandidates(NamedTuple):
    """Candidate (vector row, centroid) pairs, sorted by row and then by distance."""

    rows: np.ndarray
    nodes: np.ndarray
    distances: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(column[indices] for column in self))

    def over_row(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate `values` by row and repeat the result for each pair in that row."""
        row_starts = np.flatnonzero(arrays.run_start_mask(self.rows))
        return np.repeat(
            reducer.reduceat(values, row_starts),
            np.diff(row_starts, append=len(values)),
        )

    def count_before(self, mask: np.ndarray) -> np.ndarray:
        """For each pair, count the nearer pairs in the same row where `mask` is true."""
        prefix_counts = np.cumsum(mask) - mask
        return prefix_counts - self.over_row(np.minimum, prefix_counts)


class CentroidGraph:
    """An undirected graph of centroids with nearest-neighbour edges and long-range skip edges.

    Centroids are in bisection order, so the skip edges at offsets 1, 8, 64 and so on lead out of
    progressively larger clusters. A search only evaluates the nodes it visits.
    `is_home` flags primary centroids: those known to be the nearest centroid of some vector.
    """

    def __init__(self, centroids: np.ndarray, neighbours: np.ndarray):
        self.centroids = centroids
        num_nodes = len(centroids)
        self.is_home = np.ones(num_nodes, bool)
        skip_offsets = 1 << np.arange(0, num_nodes.bit_length(), 3)
        targets = np.hstack(
            (neighbours, (np.arange(num_nodes)[:, None] + skip_offsets) % num_nodes)
        )
        sources = np.repeat(np.arange(num_nodes), targets.shape[1])
        edges = _deduplicate_keys(
            np.append(
                sources * num_nodes + targets.ravel(),
                targets.ravel() * num_nodes + sources,
            )
        )
        self._targets = (edges % num_nodes).astype(np.int32)
        self._bounds = np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes)

    def _within(
        self,
        candidates: CentroidCandidates,
        ratio: float,
        min_probes: int,
        beam_width: int = 0,
    ) -> np.ndarray:
        """Return a mask of the candidates that survive pruning.

        Keeps those within `ratio` times the radius of the `min_probes` nearest primary centroids,
        and all candidates up to the `max(min_probes, beam_width)`-th primary centroid.
        """
        rank = candidates.count_before(self.is_home[candidates.nodes])
        radius = candidates.over_row(
            np.maximum, candidates.distances * (rank < min_probes)
        )
        return (candidates.distances <= ratio * radius) | (
            rank < max(min_probes, beam_width)
        )

    def _walk(
        self, vectors: np.ndarray, ratio: float, min_probes: int
    ) -> CentroidCandidates:
        """Run a batched best-first search, doubling the number of nodes expanded at each step."""
        num_nodes = len(self.centroids)
        entry_points = np.arange(0, num_nodes, -(-num_nodes // _NUM_ENTRY_POINTS))
        visited = frontier = (
            num_nodes * np.arange(len(vectors))[:, None] + entry_points
        ).ravel()
        candidates = CentroidCandidates(
            visited[:0], visited[:0], np.empty(0, np.float32)
        )
        pending = np.empty(0, bool)
        for step in count():
            rows, nodes = np.divmod(frontier, num_nodes)
            distances = _cosine_to_distance(
                arrays.paired_products(vectors, self.centroids, rows, nodes)
            )
            candidates = CentroidCandidates(
                *map(np.append, candidates, (rows, nodes, distances))
            )
            order = np.argsort(
                candidates.rows << 32 | candidates.distances.view(np.int32)
            )
            order = order[
                self._within(candidates.take(order), ratio, min_probes, _BEAM_WIDTH)
            ]
            candidates = candidates.take(order)
            pending = np.append(pending, rows >= 0)[order]
            if not pending.any():
                return candidates
            to_expand = pending & (
                candidates.count_before(pending) < min(1 << step, num_nodes)
            )
            pending ^= to_expand
            rows, nodes, _ = candidates.take(to_expand)
            degrees = self._bounds[nodes + 1] - self._bounds[nodes]
            targets = self._targets[arrays.spans(self._bounds[nodes], degrees)]
            frontier = _deduplicate_keys(num_nodes * np.repeat(rows, degrees) + targets)
            frontier = frontier[
                visited.take(np.searchsorted(visited, frontier), mode="clip")
                != frontier
            ]
            visited = np.sort(np.append(visited, frontier))

    def probe(
        self, vectors: np.ndarray, ratio: float, min_probes: int
    ) -> Iterator[CentroidCandidates]:
        """Yield the centroids to probe, one chunk of vectors at a time.

        Each vector gets its `min_probes` nearest primary centroids, plus any centroid at most
        `ratio` times as far away.
        """
        for start in range(0, len(vectors), _VECTORS_PER_CHUNK):
            candidates = self._walk(
                vectors[start : start + _VECTORS_PER_CHUNK], ratio, min_probes
            )
            candidates = candidates.take(self._within(candidates, ratio, min_probes))
            yield candidates._replace(rows=start + candidates.rows)

    def assign(
        self, vectors: np.ndarray, ratio: float, max_replicas: int
    ) -> np.ndarray:
        """Return each vector's assigned centroids, nearest first and padded with -1.

        A vector is replicated to centroids within `ratio` times the distance to its nearest one.
        A candidate is skipped if it is closer to an already assigned centroid than to the vector,
        since a search tends to probe both or neither.
        """
        candidates = CentroidCandidates(
            *map(np.concatenate, zip(*self.probe(vectors, 0, _BEAM_WIDTH)))
        )
        candidates = candidates.take(self._within(candidates, ratio, 1))
        ranks = candidates.count_before(candidates.rows >= 0)
        assignments = np.full((len(vectors), max_replicas), -1, np.int32)
        num_assigned = np.zeros(len(vectors), int)
        for rank in range(ranks.max() + 1):
            rows, nodes, distances = candidates.take(
                (ranks == rank) & (num_assigned[candidates.rows] < max_replicas)
            )
            cosines = np.einsum(
                "ijk,ik->ij", self.centroids[assignments[rows]], self.centroids[nodes]
            )
            accepted = ~(
                (_cosine_to_distance(cosines) < distances[:, None])
                & (assignments[rows] >= 0)
            ).any(axis=1)
            assignments[rows[accepted], num_assigned[rows[accepted]]] = nodes[accepted]
            num_assigned[rows[accepted]] += 1
        return assignments

    def ratios_needed(
        self, queries: np.ndarray, list_ids: np.ndarray, min_probes: int
    ) -> np.ndarray:
        """Return the smallest pruning ratio at which each query probes one of its `list_ids`."""
        base_probes = CentroidCandidates(
            *map(np.concatenate, zip(*self.probe(queries, 0, min_probes)))
        )
        row_starts = np.flatnonzero(arrays.run_start_mask(base_probes.rows))
        cosines = np.einsum("ijk,ik->ij", self.centroids[list_ids], queries)
        distances = _cosine_to_distance(np.where(list_ids < 0, -1, cosines).max(axis=1))
        return distances / np.maximum.reduceat(base_probes.distances, row_starts)


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[arrays.run_start_mask(keys)]
