from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.llm import arrays, centroids, neighbours, queries
from tests.compare import create_df

SCHEMA = "vec_id long, embedding array<double>, list long, score long"
RNG = np.random.default_rng(0)


def _create_vectors_df(spark, rows):
    return create_df(spark, [(*row, 0, 0) for row in rows], SCHEMA).repartition(3)


def _compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and scores, and return recall@5.

    Vector IDs are row indices. A result tied with the fifth nearest neighbour counts as a hit.
    """
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        matches = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        cosines = unit_vectors @ unit_vectors[query_id]
        assert [row.rank for row in matches] == [1, 2, 3, 4, 5]
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        assert len({query_id, *(row.vec_id for row in matches)}) == 6
        assert np.allclose(
            [row.score for row in matches],
            cosines[[row.vec_id for row in matches]],
            atol=1e-13,
            rtol=0,
        )
        hits += sum(
            row.score >= np.sort(np.delete(cosines, query_id))[-5] - 1e-12
            for row in matches
        )
    return hits / (5 * len(query_ids))


def test_clusters_are_balanced_on_skewed_data():
    dense_cluster = RNG.normal(size=(1, 16)) + 0.05 * RNG.normal(size=(2000, 16))
    vectors = centroids.unit(np.vstack((dense_cluster, RNG.normal(size=(4000, 16)))))
    fitted_centroids = centroids.fit_balanced_centroids(vectors, 60)
    assert (
        np.bincount(centroids.find_nearest(vectors, fitted_centroids, 1)[:, 0]).max()
        < 250
    )


def test_graph_finds_nearest_centroid_with_few_comparisons(monkeypatch):
    points, probes = (centroids.unit(RNG.normal(size=(n, 8))) for n in (3000, 300))
    graph = centroids.CentroidGraph(
        points, centroids.find_centroid_neighbours(points, np.arange(3000))
    )
    monkeypatch.setattr(
        arrays, "paired_products", products_spy := Mock(wraps=arrays.paired_products)
    )
    assert (
        graph.assign(probes, 1, 1) == centroids.find_nearest(probes, points, 1)
    ).mean() > 0.98
    assert (
        sum(len(call.args[2]) for call in products_spy.call_args_list)
        < 0.25 * 3000 * 300
    )


def test_index_handles_heavily_duplicated_vectors(spark):
    centres = RNG.normal(size=(30, 12))
    vectors = centres[RNG.integers(0, 30, 3000)] + 0.4 * RNG.normal(size=(3000, 12))
    vectors[::3] = vectors[0]
    vectors_df = _create_vectors_df(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(vectors_df, part_size=128, sample_size=1500)
    postings = index.by_length[12].postings.toPandas()
    assert postings.vec_id.nunique() == 3000 < len(postings) <= 4 * 3000
    assert postings.groupby(["list", "part"]).size().max() < 170
    results = index.search(vectors_df.where("vec_id % 25 = 0"), 5).collect()
    assert _compute_recall(results, vectors, range(0, 3000, 25)) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 75) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_recall_on_unclustered_training_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(12_000, 64))
    vectors_df = _create_vectors_df(spark, enumerate(vectors.tolist()))
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    assert (
        _compute_recall(
            index.search(queries_df, 5).collect(), vectors, range(0, 12_000, 50)
        )
        >= 0.93
    )
    assert index.comparisons(queries_df, 5) < 0.8 * 240 * 12_000


def test_splitting_full_posting_lists_reduces_scan_fraction_as_index_grows(spark):
    rng, scan_fractions = np.random.default_rng(2), []
    centres = rng.normal(size=(20, 8))
    for size in (2000, 16_000):
        vectors = centres[rng.integers(0, 20, size)] + 0.2 * rng.normal(size=(size, 8))
        columns = {"vec_id": np.arange(size), "embedding": list(vectors)}
        vectors_df = spark.createDataFrame(pa.table(columns))
        index = neighbours.build_index(vectors_df, sample_size=200)
        queries_df = vectors_df.where(f"vec_id % {size // 100} = 0")
        query_ids = range(0, size, size // 100)
        assert len(index.by_length[8].graph.centroids) > size / 64
        assert (
            _compute_recall(index.search(queries_df, 5).collect(), vectors, query_ids)
            >= 0.9
        )
        scan_fractions.append(index.comparisons(queries_df, 5) / (100 * size))
    assert scan_fractions[1] < 0.4 * scan_fractions[0] < 0.1


def test_vector_in_multiple_probed_lists_is_scored_once(spark):
    vectors_df = _create_vectors_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(300, 16)).tolist())
    )
    index = neighbours.build_index(vectors_df, part_size=40, graph_bytes=1000)
    assert len(index.by_length[16].graph.centroids) < 6
    assert index.by_length[16].postings.count() > 330
    assert index.comparisons(vectors_df.where("vec_id < 10"), 5) == 10 * 299


INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
    [1.0, 2.0, 3.0],
]


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([], []),
        ([(0, [1.0, 0.0])], []),
        (
            [
                (0, [1.0, 0.0]),
                (0, [1.0, 0.0]),
                (2, [0.0, 2.0]),
                (1, [0.0, -3.0]),
                (3, [-5.0, 0.0]),
                (None, [1.0, 0.0]),
            ]
            + [(50 * (1 + n), vector) for n, vector in enumerate(INVALID_VECTORS)],
            [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)],
        ),
        (
            [
                (0, [2.0]),
                (1, [-1.0]),
                (50, [1e200, 0.0]),
                (2, [1e-200, 0.0]),
                (3, [0.0, 5e-324]),
            ],
            [(0, 1, 1, -1.0), (50, 1, 2, 1.0), (50, 2, 3, 0.0)],
        ),
    ],
)
def test_search_handles_edge_cases(spark, rows, wanted):
    vectors_df = _create_vectors_df(spark, rows)
    result_df = neighbours.build_index(vectors_df).search(
        vectors_df.where("vec_id % 50 = 0"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == wanted


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_recall_on_sample_embeddings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, data_dir).collect()
    assert _compute_recall(results, vectors, range(0, len(vectors), 50)) >= 0.9
