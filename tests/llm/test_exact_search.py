from itertools import pairwise

import numpy as np
import pytest

from clickloom.llm import exact_search, queries
from clickloom.llm.segment_bounds import TopK, default_segments, summarize_segments
from clickloom.llm.vectors import quantize
from tests.llm.samples import (
    INVALID_VECTORS,
    assert_matches_table_sql,
    create_embeddings_df,
)


def _brute_force_search(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    """Return each query's top k matches by inner product. Vector IDs are row indices."""
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def _found(table, query_stride: int, k: int, **options) -> list[tuple]:
    result_df = exact_search.search_top_k(
        table, table.filter(f"vec_id % {query_stride} = 0"), k, **options
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("dimensions", [1, 2, 7, 64, 100])
def test_lower_bounds_are_monotonic_and_never_exceed_distance(dimensions):
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 200, dimensions))
    bounds = [
        (
            (summarize_segments(left, length) - summarize_segments(right, length)) ** 2
        ).sum(axis=1)
        for length in default_segments(dimensions)
    ]
    for coarse, fine in pairwise([*bounds, ((left - right) ** 2).sum(axis=1)]):
        assert (coarse <= fine + 1e-6).all()


def test_coarse_levels_prune_most_pairs_of_smooth_vectors():
    vectors = np.random.default_rng(0).integers(-9, 10, (20_000, 64)).cumsum(axis=1)
    top_k = TopK(np.arange(40), vectors[:40], 5, default_segments(64))
    top_k.offer(np.arange(20_000), vectors)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in _brute_force_search(vectors, range(40), 5)
    ]
    assert list(zip(*top_k.results().values())) == expected
    comparisons = [top_k.work[length] for length in (64, 16, 4, 2, 1)]
    assert comparisons[0] == 800_000 and comparisons == sorted(
        comparisons, reverse=True
    )
    assert (
        comparisons[2] < 0.1 * comparisons[0]
        and comparisons[-1] < 0.01 * comparisons[0]
    )


def test_prunes_duplicate_vectors_that_can_only_tie():
    vectors = np.tile(np.random.default_rng(0).integers(-99, 99, 64), (5000, 1))
    top_k = TopK(np.arange(1), vectors[:1], 5, default_segments(64))
    top_k.offer(np.arange(5000), vectors)
    assert top_k.results()["vec_id"].tolist() == [1, 2, 3, 4, 5] and top_k.work[1] < 50


@pytest.mark.parametrize(
    ("low", "high", "options"),
    [
        (-1, 2, {}),
        (-200, 200, {"block_entries": 150, "stripe_rows": 200, "segments": [5, 3]}),
        (9 * 10**8, 9 * 10**8 + 2, {"stripe_rows": 500}),
    ],
)
def test_search_is_exact_with_ties_small_blocks_and_scores_beyond_double_precision(
    spark, low, high, options
):
    vectors = np.random.default_rng(1).integers(low, high, (900, 11))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()), "long")
    assert _found(embeddings_df, 20, 7, **options) == _brute_force_search(
        vectors, range(0, 900, 20), 7
    )


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(1, [1.0]), (2, [1.0])], []),
        (
            [
                (-50, [2.5, -0.5]),
                (-50, [2.5, -0.5]),
                (None, [9.0, 9.0]),
                (4, [-1.0, 1.0, 8.0]),
            ]
            + [(3, [0.0, 0.0]), (2, []), (1, [3.0])]
            + [
                (50 * n, v)
                for n, v in enumerate([*INVALID_VECTORS, [4e9, 0.0], [1e300]])
            ],
            [(-50, 1, 1, 6), (-50, 2, 2, 0), (-50, 3, 3, 0), (-50, 4, 4, -3)],
        ),
    ],
)
def test_search_handles_edge_cases(spark, rows, wanted):
    assert _found(quantize(create_embeddings_df(spark, rows), 1), 50, 5) == wanted


def test_best_scoring_embeddings_matches_sql_on_sample_data(spark, large_sample_dir):
    result_df = queries.best_scoring_embeddings(spark, large_sample_dir)
    assert_matches_table_sql(
        result_df, queries.BEST_SCORING_EMBEDDINGS_SQL, large_sample_dir, "embeddings"
    )
