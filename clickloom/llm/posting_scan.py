"""Score queries against the posting lists of a cell within a single task.

A boundary vector belongs to several lists, possibly in different cells. It is scored only in the
first of its lists that the query probes, so each query-vector pair is scored at most once.
"""

import numpy as np
import pyarrow as pa

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches

# `compared` holds the candidate count on a query's first result row in each cell, and 0 otherwise.
RESULT_SCHEMA = "query_id long, vec_id long, score double, compared long"

_EPSILON = 1e-9


def to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return embeddings as rows, each scaled by a power of two to keep its squares in range."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def pack_lists(lists: np.ndarray) -> bytes:
    return arrays.compress_ints(np.diff(np.sort(lists), prepend=0))


class _Cell:
    def __init__(self, postings: pa.RecordBatch, k: int, n_lists: int):
        postings = postings.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        vectors = to_scaled_matrix(postings["embedding"])
        list_ids = postings["list"].to_numpy()
        lists = postings["lists"].flatten().to_numpy().reshape(len(list_ids), -1)
        earlier_lists = np.where(
            np.cumsum(lists == list_ids[:, None], axis=1) == 0, lists, -1
        )
        # Keep the k + 1 smallest ids among duplicate postings: ties are broken by id, and one of
        # them may be the query itself.
        dedup_keys = np.column_stack((vectors, list_ids, earlier_lists))
        group_ids = np.unique(
            dedup_keys.view(f"V{dedup_keys.strides[0]}").ravel(), return_inverse=True
        )[1]
        order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        keep_rows = np.sort(order[rank_in_group <= k])
        self._k = k
        self._lists = list_ids[keep_rows].astype(np.int64)
        self._earlier = earlier_lists[keep_rows]
        self._ids = postings["vec_id"].to_numpy()[keep_rows]
        self._vectors = vectors[keep_rows]
        self._lengths = np.sqrt((self._vectors**2).sum(axis=1))
        # The extra entry is indexed by the -1 sentinel and is always False.
        self._probed = np.zeros(n_lists + 1, bool)

    def _candidates(self, query_id: int, probed_lists: np.ndarray) -> np.ndarray:
        local_lists = probed_lists[
            slice(*np.searchsorted(probed_lists, [self._lists[0], self._lists[-1] + 1]))
        ]
        starts, ends = np.searchsorted(self._lists, [local_lists, local_lists + 1])
        rows = arrays.spans(starts, ends - starts)
        self._probed[probed_lists] = True
        in_earlier_list = self._probed[self._earlier[rows]].any(axis=1)
        self._probed[probed_lists] = False
        return rows[~in_earlier_list & (self._ids[rows] != query_id)]

    def _best(
        self, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_norm = np.sqrt((query**2).sum())
        kth = -min(self._k, len(rows))
        approx_scores = (
            self._vectors.take(rows, axis=0)
            @ query
            / (query_norm * self._lengths[rows])
        )
        rows = rows[approx_scores >= np.partition(approx_scores, kth)[kth] - _EPSILON]
        # Rescore elementwise, since matmul may round identical vectors differently across rows.
        scores = (self._vectors[rows] * query).sum(axis=1) / (
            query_norm * self._lengths[rows]
        )
        top_k = np.lexsort((self._ids[rows], -scores))[: self._k]
        return self._ids[rows[top_k]], scores[top_k]

    def search(self, queries: pa.RecordBatch) -> Batches:
        results = []
        vectors = to_scaled_matrix(queries["embedding"])
        for query_id, query, packed_lists in zip(
            queries["vec_id"].tolist(), vectors, queries["probed"]
        ):
            rows = self._candidates(
                query_id, np.cumsum(arrays.decompress_ints(packed_lists.as_py()))
            )
            if len(rows):
                ids, scores = self._best(query, rows)
                n_compared = len(rows) * (np.arange(len(ids)) == 0)
                results.append((np.full(len(ids), query_id), ids, scores, n_compared))
        if results:
            columns = list(map(np.concatenate, zip(*results)))
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "compared"])


def scan(k: int, n_lists: int, batches: Batches) -> Batches:
    """Yield the top `k` matches for each query in each cell.

    Rows must be grouped by cell, postings before queries, so that queries can be streamed.
    """
    for _, cell_batches in arrays.iter_groups(batches, "cell"):
        cell = None
        for is_query, group_batches in arrays.iter_groups(cell_batches, "is_query"):
            if not is_query:
                cell = _Cell(pa.concat_batches(list(group_batches)), k, n_lists)
            elif cell is not None:
                for queries in group_batches:
                    yield from cell.search(queries)
