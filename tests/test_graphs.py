"""Tests that compare the iterative algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.operators import graphs, markov
from clickloom.operators.cooccurrence import count_shared_visitors
from clickloom.queries import products, referrers, sql
from clickloom.session import IterationState, configured, new_scratch_path
from clickloom.sources.filesystem import HadoopPath
from tests.compare import count_rows, create_df, list_scratch_files, fetch_sql_rows


def _create_edges_df(spark, weights: dict):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return create_df(spark, rows, "source STRING, target STRING, weight LONG")


def _fetch_events_by_visitor(
    data_dir: str, columns: str, predicate: str = "true"
) -> dict[str, list]:
    query = f"WITH {sql.VISITOR_EVENTS} SELECT visitor, {columns} FROM events WHERE {predicate}"
    events_by_visitor = defaultdict(list)
    for visitor, *fields in fetch_sql_rows(
        f"{query} ORDER BY ts_ms, event_id", data_dir
    ):
        events_by_visitor[visitor].append(fields)
    return events_by_visitor


def _reference_page_rank(nodes: list, weights: Counter) -> dict:
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transitions
    return dict(zip(nodes, scores))


def _assert_product_rank(spark, data_dir: str) -> None:
    histories = _fetch_events_by_visitor(
        data_dir, "ts_ms, product", "product IS NOT NULL"
    ).values()
    weights = Counter(
        (source, target)
        for history in histories
        for (source_ts, source), (target_ts, target) in pairwise(history)
        if target_ts - source_ts <= 1_800_000 and source != target
    )
    nodes = sorted({product for history in histories for _, product in history})
    scores = dict(products.product_rank(spark, data_dir).collect())
    assert scores == pytest.approx(_reference_page_rank(nodes, weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_product_rank_on_sample_tables(spark, sample_dir):
    _assert_product_rank(spark, sample_dir)


def test_product_rank_on_dirty_data(spark, as_if_large, rough_dir):
    _assert_product_rank(spark, rough_dir)


def test_page_rank_converges_on_rank_sinks_chains_and_isolated_nodes(spark):
    nodes = [str(n) for n in range(40)]
    weights = Counter({**dict.fromkeys(pairwise(nodes[:20]), 1), ("19", "18"): 5})
    weights.update((node, "20") for node in nodes[21:35])
    edges_df = _create_edges_df(spark, weights)
    scores = graphs.page_rank(create_df(spark, zip(nodes), "node STRING"), edges_df)
    assert dict(scores.collect()) == pytest.approx(
        _reference_page_rank(nodes, weights), rel=1e-3
    )


def test_iteration_retains_only_latest_state(spark):
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    scratch_before = set(scratch_dir.children())
    iteration = IterationState()
    state = spark.range(4)
    for _ in range(3):
        state, metrics = iteration.advance(
            state.selectExpr("2 * id AS id"), total=F.sum("id")
        )
    assert metrics == {"total": 48} and sorted(count_rows(state)) == [
        (0,),
        (8,),
        (16,),
        (24,),
    ]
    assert len(set(scratch_dir.children()) - scratch_before) == 1


def test_connected_components_handles_long_chains(spark):
    nodes = [f"{n:04}" for n in range(700)]
    edges = [*pairwise(nodes[:500]), *((nodes[500], leaf) for leaf in nodes[501:690])]
    labels = graphs.connected_components(
        create_df(spark, zip(nodes), "node STRING"),
        create_df(spark, edges, "source STRING, target STRING"),
    )
    actual_df = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [
        ("0000", "0499", 500),
        ("0500", "0689", 190),
        *((n, n, 1) for n in nodes[690:]),
    ]
    assert count_rows(actual_df.drop("component")) == Counter(expected)


@pytest.mark.parametrize("needed", [1, 3])
def test_shared_visitors_with_many_large_baskets(spark, as_if_large, needed):
    rng = random.Random(needed)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 4, 5, 6])) for _ in range(150)
    ]
    baskets += [range(80), range(80), range(70, 85), range(75, 90)]
    basket_items = [
        (f"v{n}", f"p{p:02}") for n, basket in enumerate(baskets) for p in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    baskets = create_df(spark, basket_items, "visitor STRING, product STRING")
    actual_df = count_shared_visitors(baskets, lambda _: F.lit(needed))
    assert count_rows(actual_df.select("product_a", "product_b", "shared")) == Counter(
        (f"p{a:02}", f"p{b:02}", count)
        for (a, b), count in pair_counts.items()
        if count >= needed
    )


def _reference_conversion_probabilities(
    journeys: list[tuple[list[str], bool]],
) -> dict[str, float]:
    """Iteratively compute the conversion probability with each state removed from the chain."""
    states = sorted({state for path, _ in journeys for state in path})
    index = {state: n for n, state in enumerate([*states, None])}
    transitions = np.zeros((len(index), len(index)))
    conversions = np.zeros(len(index))
    visits = np.zeros(len(index))
    for path, converted in journeys:
        path_indices = [index[state] for state in (None, *path)]
        np.add.at(visits, path_indices, 1)
        np.add.at(transitions, (path_indices[:-1], path_indices[1:]), 1)
        conversions[path_indices[-1]] += converted
    probabilities = np.zeros((len(index), len(states)))
    for _ in range(400):
        probabilities = (conversions[:, None] + transitions @ probabilities) / visits[
            :, None
        ]
        np.fill_diagonal(probabilities, 0)
    return dict(zip(states, probabilities[-1]))


def _assert_removal_effects(spark, data_dir: str) -> None:
    journeys = []
    for history in _fetch_events_by_visitor(data_dir, "referrer, action").values():
        actions = [action for _, action in history]
        length = (
            actions.index("purchase") + 1 if "purchase" in actions else len(history)
        )
        path = [r for r, _ in history[:length] if r not in (None, "", "Internal")]
        journeys.append((path, "purchase" in actions))
    rows = referrers.referrer_removal_effect(spark, data_dir).collect()
    removal_probabilities = {row.referrer: row.buy_chance_without for row in rows}
    assert removal_probabilities == pytest.approx(
        _reference_conversion_probabilities(journeys), abs=1e-9
    )
    assert {row.referrer: row.journeys for row in rows} == Counter(
        referrer for path, _ in journeys for referrer in set(path)
    )
    assert {row.buy_chance for row in rows} == {
        sum(converted for _, converted in journeys) / len(journeys)
    }


def test_removal_effects_on_sample_tables(spark, sample_dir):
    _assert_removal_effects(spark, sample_dir)


def test_removal_effects_on_dirty_data(spark, as_if_large, rough_dir):
    _assert_removal_effects(spark, rough_dir)


@pytest.mark.parametrize("tile_size", [512, 100])
def test_removal_effects_with_a_long_tail_of_states(spark, tile_size):
    rng = random.Random(0)

    def sample_state() -> str:
        return (
            f"core{rng.randrange(4)}"
            if rng.random() < 0.7
            else f"rare{rng.randrange(600)}"
        )

    journeys = [
        ([sample_state() for _ in range(rng.randrange(7))], rng.random() < 0.3)
        for _ in range(900)
    ]
    transitions = Counter(
        step for path, _ in journeys for step in pairwise([None, *path])
    )
    conversions = Counter(
        path[-1] if path else None for path, converted in journeys if converted
    )
    conversions_df = create_df(spark, conversions.items(), "source STRING, weight LONG")
    actual_df = markov.compute_removal_probabilities(
        _create_edges_df(spark, transitions), conversions_df, len(journeys), tile_size
    )
    removal_probabilities = dict(actual_df.select("state", "without").collect())
    assert removal_probabilities == pytest.approx(
        _reference_conversion_probabilities(journeys), abs=1e-9
    )


def test_removal_effects_on_large_complete_graph(spark):
    """Each state has one incoming edge from the start and every other state, and one conversion."""
    size = 3001
    state_pairs_df = spark.range(-size, size * size).selectExpr(
        f"IF(id < 0, NULL, string(id div {size})) AS source",
        f"string(pmod(id, {size})) AS target",
    )
    transitions_df = state_pairs_df.filter("NOT source <=> target").withColumn(
        "weight", F.lit(1)
    )
    conversions_df = spark.range(size).selectExpr("string(id) AS source", "1 AS weight")
    actual = markov.compute_removal_probabilities(
        transitions_df, conversions_df, size
    ).collect()
    # With one state removed, a step converts or hits that state, each with probability 1 / size.
    assert [row.without for row in actual] == pytest.approx(
        [(size - 1) / size / 2] * size
    )


def test_shared_visitor_counts_are_exact_for_hundreds_of_large_baskets(spark):
    basket_matrix = np.random.default_rng(0).random((200, 600)) < 0.3
    basket_items = [
        (f"v{visitor}", f"p{product:03}")
        for visitor, product in np.argwhere(basket_matrix)
    ]
    pair_counts = np.triu(basket_matrix.T.astype(int) @ basket_matrix, 1)
    actual_df = count_shared_visitors(
        create_df(spark, basket_items, "visitor STRING, product STRING"),
        lambda _: F.lit(3),
    )
    assert tuple(actual_df.agg(F.count("*"), F.sum("shared")).first()) == (
        (pair_counts >= 3).sum(),
        pair_counts[pair_counts >= 3].sum(),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 200_000])
def test_shared_visitors_with_skewed_product_in_large_baskets(
    spark, as_if_large, broadcast_rows
):
    probabilities = [1, 0.5, 0.102, *[0.05] * 20, *[0.004] * 100]
    basket_matrix = (
        np.random.default_rng(0).random((6000, len(probabilities))) < probabilities
    )
    basket_matrix[:2] = True
    basket_items = [
        (f"v{visitor}", f"p{product:03}")
        for visitor, product in np.argwhere(basket_matrix)
    ]
    pair_counts = np.triu(basket_matrix.T.astype(int) @ basket_matrix, 1)
    min_support = basket_matrix.sum(axis=0) / 10
    scratch_before = list_scratch_files(spark)
    with configured(spark, {"spark.clickloom.broadcastRows": broadcast_rows}):
        baskets_df = create_df(spark, basket_items, "visitor STRING, product STRING")
        actual_df = count_shared_visitors(
            baskets_df, lambda audience_size: F.ceil(audience_size / 10)
        )
    expected_pairs = np.argwhere(
        pair_counts >= np.maximum.outer(min_support, min_support)
    )
    assert len(expected_pairs) > 10 and (basket_matrix.sum(axis=1) > 2).sum() > 3000
    assert count_rows(actual_df.select("product_a", "product_b", "shared")) == Counter(
        (f"p{a:03}", f"p{b:03}", pair_counts[a, b]) for a, b in expected_pairs
    )
    scratch_schemas = [
        pq.read_schema(file) for file in list_scratch_files(spark) - scratch_before
    ]
    assert not any(
        pa.types.is_nested(dtype)
        for schema in scratch_schemas
        for dtype in schema.types
    )
