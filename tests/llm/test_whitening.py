import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from clickloom.llm import queries, whitening
from clickloom.llm.bit_slices import scatter_matrix
from clickloom.llm.vectors import quantize
from tests.llm.samples import INVALID_VECTORS, create_embeddings_df

SHAPES = st.tuples(st.integers(1, 130), st.integers(1, 3))


@settings(deadline=None, database=None, max_examples=40)
@given(arrays(np.int64, SHAPES) | arrays(np.int64, SHAPES, elements=st.integers(-9, 9)))
def test_scatter_matrix_is_exact_for_any_int64_input(values):
    augmented = np.column_stack((values, np.ones(len(values), int))).astype(object)
    assert scatter_matrix(values).tolist() == (augmented.T @ augmented).tolist()


def _reference_whitening(
    values: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the SVD-whitened rows, explained variance ratios and per-row deviations."""
    exact_values = values.astype(object)
    n = len(values)
    centered = n * exact_values - exact_values.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(
        (centered / n).astype(float), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        u[:, :num_components] * n**0.5,
        variance_ratios[:num_components],
        (centered**2).sum(axis=1).tolist(),
    )


def _assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    assert np.allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8, rtol=0
    )


@pytest.mark.parametrize(("spread", "mean"), [(9, 0), (9, -(2**61)), (10**12, 10**15)])
def test_preserves_precision_with_extreme_mean_or_variance(spark, spread, mean):
    rng = np.random.default_rng(0)
    values = (spread * rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(
        int
    ) + mean
    values[::3] = values[0]
    embeddings_df = create_embeddings_df(spark, enumerate(values.tolist()), "long")
    model = whitening.fit(embeddings_df, 4)
    whitened_df = model.apply(embeddings_df)
    rows = whitened_df.orderBy("vec_id").collect()
    expected, variance_ratios, deviations = _reference_whitening(values, 4)
    _assert_close_up_to_sign(np.array([row.whitened for row in rows]), expected)
    assert np.allclose(model.explained, variance_ratios, rtol=1e-10)
    assert [row.deviation for row in rows] == deviations
    assert whitening.identity_error(whitened_df) < 1e-10
    assert np.array_equal(
        whitening.fit(embeddings_df.repartition(7), 4).axes, model.axes
    )


def test_identity_error_is_computed_from_input_rows(spark):
    rows = [(0, [7.0, 1.0]), (1, [3.0, 1.0]), (2, [7.0, -1.0]), (3, [3.0, -1.0])]
    high_variance_df = (
        create_embeddings_df(spark, rows)
        .select("vec_id", "embedding")
        .toDF("vec_id", "whitened")
    )
    assert whitening.identity_error(high_variance_df) == 3


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([], []),
        ([(1, [])], [(1, [], 0)]),
        ([(1, [2.5, 1.0]), (2, [2.5, 1.0])], [(1, [], 0), (2, [], 0)]),
        (
            [
                (1, [3.0, 4.0]),
                (1, [3.0, 4.0]),
                (1, [0.0, 9.0]),
                (2, [0.5]),
                (None, [7.0, 7.0]),
            ]
            + list(enumerate([*INVALID_VECTORS, [1e300, 0.0]], 3)),
            [(1, [1.0], 25), (2, [-1.0], 25)],
        ),
        ([(1, [4e18] * 2), (2, [-4e18] * 2)], [(1, [1.0], None), (2, [-1.0], None)]),
    ],
)
def test_handles_edge_case_rows(spark, rows, wanted):
    quantized_df = quantize(create_embeddings_df(spark, rows), 1)
    whitened_df = whitening.fit(quantized_df, 32).apply(quantized_df)
    actual = [
        (r.vec_id, np.round(r.whitened, 9).tolist(), r.deviation)
        for r in whitened_df.collect()
    ]
    assert sorted(actual) == wanted
    assert whitening.identity_error(whitened_df) < 1e-12


def test_whitens_components_with_equal_variance(spark):
    embeddings_df = create_embeddings_df(
        spark, enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]]), "int"
    )
    model = whitening.fit(embeddings_df, 2)
    assert model.explained.tolist() == [0.5, 0.5]
    assert whitening.identity_error(model.apply(embeddings_df)) < 1e-12


def test_fit_rejects_unquantized_embeddings(spark):
    with pytest.raises(TypeError, match="whole numbers"):
        whitening.fit(create_embeddings_df(spark, []), 2)


def test_empty_table_returns_empty_report(spark, tmp_path):
    create_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_whitened_embeddings_match_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    values = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(int) + 1_000_000
    )
    expected, variance_ratios, deviations = _reference_whitening(values, 32)
    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    assert actual.component.tolist() == list(range(1, 33)) * len(values)
    _assert_close_up_to_sign(actual.whitened.to_numpy().reshape(-1, 32), expected)
    assert np.allclose(
        actual.explained.to_numpy().reshape(-1, 32), variance_ratios, rtol=1e-10
    )
    assert actual.deviation.tolist() == np.repeat(deviations, 32).tolist()
    assert set(actual.n) == {len(values)} and actual.identity_error.max() < 1e-10
