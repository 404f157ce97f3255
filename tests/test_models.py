"""Tests comparing the models with simple baselines on a holdout week."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.time import DAY_MS, epoch_ms
from clickloom.models import anomalies, forecast, propensity, recommendations, segments
from clickloom.queries import predictions, sql
from clickloom.queries.predictions import CUTOFF
from clickloom.queries.visitors import HIGH_RATE_VISITORS_SQL
from clickloom.sources.tables import activity_events
from tests.compare import count_rows, create_df, fetch_sql_rows

BEFORE_CUTOFF = f"ts_ms < {epoch_ms(CUTOFF)}"
WEEK_AFTER_CUTOFF = f"NOT {BEFORE_CUTOFF} AND ts_ms < {epoch_ms(CUTOFF) + 7 * DAY_MS}"


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _query_dated_events(select_sql: str, data_dir: str) -> list[tuple]:
    return fetch_sql_rows(f"WITH {sql.DATED_EVENTS} {select_sql}", data_dir)


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    u_statistic = scores.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    return u_statistic / (labels.sum() * (~labels).sum())


def test_propensity_ranks_at_least_as_well_as_past_purchases(spark, data_dir):
    scores_pdf = (
        predictions.purchase_propensity(spark, data_dir).toPandas().set_index("visitor")
    )
    history_sql = f"""SELECT visitor, count(*) FILTER (action = 'purchase') FROM dated
               WHERE {BEFORE_CUTOFF} AND visitor NOT NULL GROUP BY ALL"""
    assert scores_pdf.past_purchases.to_dict() == dict(
        _query_dated_events(history_sql, data_dir)
    )
    buyers_sql = (
        f"SELECT visitor FROM dated WHERE {WEEK_AFTER_CUTOFF} AND action = 'purchase'"
    )
    buyers = _query_dated_events(buyers_sql, data_dir)
    labels = scores_pdf.index.to_series().isin({visitor for (visitor,) in buyers})
    baseline_auc = _roc_auc(scores_pdf.past_purchases, labels)
    assert _roc_auc(scores_pdf.score, labels) >= baseline_auc - 0.01
    assert 1 / 1.5 <= scores_pdf.score.mean() / labels.mean() <= 1.5
    assert scores_pdf.score.between(0, 1).all()


def _assert_complete_lists(rows: list, data_dir: str) -> dict[str, set]:
    histories = defaultdict(set)
    recs = defaultdict(dict)
    interactions_sql = f"""SELECT visitor, product FROM dated
                WHERE {BEFORE_CUTOFF} AND visitor NOT NULL AND product NOT NULL"""
    for visitor, product in _query_dated_events(interactions_sql, data_dir):
        histories[visitor].add(product)
    for visitor, rank_no, product in rows:
        recs[visitor][rank_no] = product
    catalog = set().union(*histories.values())
    assert recs.keys() <= histories.keys() and len(rows) == sum(map(len, recs.values()))
    for visitor, history in histories.items():
        recommended = set(recs[visitor].values())
        assert sorted(recs[visitor]) == list(
            range(1, min(10, len(catalog) - len(history)) + 1)
        )
        assert (
            len(recommended) == len(recs[visitor])
            and recommended <= catalog
            and not recommended & history
        )
    return histories


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    rows = predictions.product_recommendations(spark, data_dir).collect()
    histories = _assert_complete_lists(rows, data_dir)
    holdout = set(
        _query_dated_events(
            f"SELECT visitor, product FROM dated WHERE NOT {BEFORE_CUTOFF}", data_dir
        )
    )
    popularity = Counter(
        product for history in histories.values() for product in history
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = [
        (visitor, product)
        for visitor, history in histories.items()
        for product in [
            p for p in ranked_products[: len(history) + 10] if p not in history
        ][:10]
    ]
    hits = sum((row.visitor, row.product) in holdout for row in rows)
    assert hits > 1.5 * len(holdout.intersection(baseline))


def test_recommendation_lists_are_full_unless_catalog_is_exhausted(
    spark, as_if_large, rough_dir
):
    rows = predictions.product_recommendations(spark, rough_dir).collect()
    _assert_complete_lists(rows, rough_dir)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    daily_sql = """SELECT product, day, count(*) FROM dated
               WHERE action = 'page_view' AND product NOT NULL"""
    views = Counter(
        {
            (p, day): n
            for p, day, n in _query_dated_events(f"{daily_sql} GROUP BY ALL", data_dir)
        }
    )
    rows = predictions.demand_forecast(spark, data_dir).collect()
    known_products = {product for product, day in views if day < CUTOFF}
    assert sorted(row[:2] for row in rows) == sorted(
        (product, CUTOFF + timedelta(n)) for product in known_products for n in range(7)
    )
    assert all(
        row.week_before == views[row.product, row.day - timedelta(7)] for row in rows
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)
    model_sse, naive_sse = (
        sum((row[column] - views[row.product, row.day]) ** 2 for row in rows)
        for column in ("forecast", "week_before")
    )
    assert model_sse < naive_sse


@pytest.mark.parametrize(
    "predict",
    [
        propensity.purchase_propensity,
        recommendations.recommend,
        forecast.demand_forecast,
    ],
)
def test_no_data_leakage_from_holdout_period(spark, rough_dir, predict):
    events_df = activity_events(spark, rough_dir)
    with_holdout, without_holdout = (
        predict(df, CUTOFF).orderBy(1, 2).toPandas()
        for df in (events_df, events_df.where(BEFORE_CUTOFF))
    )
    assert len(without_holdout) > 0
    pd.testing.assert_frame_equal(with_holdout, without_holdout, rtol=1e-9)


def test_propensity_falls_back_to_base_rate_without_buyers(spark, rough_dir):
    events_df = activity_events(spark, rough_dir).where("action <> 'purchase'")
    scores = {
        row.score for row in propensity.purchase_propensity(events_df, CUTOFF).collect()
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.05


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "rough_dir"])
def test_segments_converge_and_beat_page_view_quintiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments_df = predictions.visitor_segments(spark, data_dir)
    expected_sql = f"""SELECT visitor, {sql.COUNTS_SQL}, count(DISTINCT product) FROM activity_events
                WHERE visitor NOT NULL GROUP BY ALL"""
    assert count_rows(segments_df.drop("segment")) == Counter(
        fetch_sql_rows(expected_sql, data_dir)
    )

    pdf = segments_df.toPandas().sort_values(
        ["page_view_count", "visitor"], ignore_index=True
    )
    features = np.log1p(pdf.iloc[:, 1:5])
    assert set(pdf.segment) == set(range(5))

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.segment).mean().to_numpy()
    nearest = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest == pdf.segment).mean() >= 0.95
    assert compute_inertia(pdf.segment) <= compute_inertia(pdf.index * 5 // len(pdf))


def test_identical_visitors_share_one_segment(spark):
    rows = [(n, None, None, "purchase", None, None, f"v{n}", None) for n in range(4)]
    segments_df = segments.visitor_segments(create_df(spark, rows, schemas.EVENTS))
    assert count_rows(segments_df.select("segment")) == {(0,): 4}


def test_slow_bots_score_above_every_real_visitor(spark, sample_dir):
    # Synthetic bots: one views a new product every five minutes, the other only adds to its cart.
    rng, start_ms = random.Random(0), epoch_ms(CUTOFF)
    rows = [
        (
            -n,
            start_ms + n * 300_000,
            "Feed",
            "page_view",
            " ",
            "Page-3",
            "walker",
            f"p{n}",
        )
        for n in range(1, 90)
    ]
    for n in range(100, 190):
        ts_ms = start_ms + rng.randrange(DAY_MS)
        rows.append(
            (-n, ts_ms, "Internal", "add_to_cart", "Page-1", "Page-13", "hoarder", "p")
        )
    events_df = activity_events(spark, sample_dir).unionByName(
        create_df(spark, rows, schemas.EVENTS)
    )
    scores = (
        anomalies.unusual_visitor_scores(events_df).orderBy(F.desc("score")).collect()
    )
    crawlers = {
        visitor for visitor, *_ in fetch_sql_rows(HIGH_RATE_VISITORS_SQL, sample_dir)
    }
    top_visitors = [row.visitor for row in scores if row.visitor not in crawlers][:2]
    assert set(top_visitors) == {"walker", "hoarder"}
    assert scores[-1].score >= 0


def _create_page_views_df(spark, visits: list[tuple[str, str, int]]):
    """Create page view events from (visitor, product, milliseconds before the cutoff) tuples."""
    rows = [
        (
            n,
            epoch_ms(CUTOFF) - age_ms,
            "Mail",
            "page_view",
            " ",
            "Page-0",
            visitor,
            product,
        )
        for n, (visitor, product, age_ms) in enumerate(visits)
    ]
    return create_df(spark, rows, schemas.EVENTS)


def test_recommends_neighbours_of_product_with_many_equal_weight_edges(spark):
    cliques = [[f"{prefix}{n:02}" for n in range(61)] for prefix in "abcd"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    visits = [(f"v{n}", pair[k], 9 - k) for n, pair in enumerate(pairs) for k in (0, 1)]
    recs_df = recommendations.recommend(
        _create_page_views_df(spark, [*visits, ("newcomer", "d00", 5)]), CUTOFF
    )
    visitor_recs = recs_df.where("visitor = 'newcomer'").collect()
    assert len(visitor_recs) == 10 and {row.product[0] for row in visitor_recs} == {"d"}


def test_old_views_contribute_to_forecast(spark):
    recent_views = [("v", "new", day * DAY_MS) for day in range(1, 15)]
    forecast_df = forecast.demand_forecast(
        _create_page_views_df(spark, [*recent_views, ("v", "old", 60 * DAY_MS)]), CUTOFF
    )
    forecasts = [row.forecast for row in forecast_df.where("product = 'old'").collect()]
    assert len(forecasts) == 7 and all(0 < views < 0.1 for views in forecasts)


def test_rare_pages_are_anomalous_despite_high_cardinality(spark):
    page_views = [
        (f"v{n % 500}", f"Page-{n // 500 + 40 * (n % 50)}") for n in range(20_000)
    ]
    page_views += [("usual", f"Page-{n}") for n in range(40)] + [
        ("odd", f"Hidden-{n}") for n in range(40)
    ]
    rows = [
        (n, epoch_ms(CUTOFF), "Mail", "page_view", " ", page, visitor, "p")
        for n, (visitor, page) in enumerate(page_views)
    ]
    scores_df = anomalies.unusual_visitor_scores(create_df(spark, rows, schemas.EVENTS))
    top_row = scores_df.orderBy(F.desc("score")).first()
    assert (top_row.visitor, top_row.main_reason) == ("odd", "page")
