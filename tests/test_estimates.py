"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickloom.analytics import estimates as sketches
from clickloom.analytics.visitors import sample_visitors
from clickloom.plans import reach
from clickloom.queries import estimates, sql
from clickloom.sources.tables import activity_events
from tests.compare import count_rows, fetch_sql_rows
from tests.rough_tables import START_MS

NON_NULL_EVENTS_CTE = f"WITH {sql.DATED_EVENTS}, kept AS (FROM dated WHERE product NOT NULL AND visitor NOT NULL)"


@pytest.fixture(params=["large_sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_estimates(rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that the last column is within tolerance and all other columns match exactly."""
    approx, exact = (
        {row[:-1]: row[-1] for row in table} for table in (rows, exact_rows)
    )
    assert len(rows) == len(approx) and approx.keys() == exact.keys()
    errors = [(abs(approx[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(5, 0.15 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_daily_visitors(spark, data_dir):
    exact_sql = f"{NON_NULL_EVENTS_CTE} SELECT product, day, count(*), count(DISTINCT visitor) FROM kept GROUP BY ALL"
    actual = estimates.approx_visitors_by_product(spark, data_dir).collect()
    _assert_estimates(actual, fetch_sql_rows(exact_sql, data_dir))


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    events = spark.range(60_000, numPartitions=1).select(
        F.lit(START_MS).alias("ts_ms"),
        F.lit("x").alias("product"),
        F.col("id").cast("string").alias("visitor"),
    )
    baseline, with_duplicates = (
        sketches.estimate_daily_visitors(df).first().approx_visitors
        for df in (events, events.union(events).repartition(5))
    )
    assert baseline == with_duplicates == pytest.approx(60_000, rel=0.05)


def test_reach_from_stored_summaries(spark, data_dir):
    exact_sql = f"""{NON_NULL_EVENTS_CTE}, periods AS (
        SELECT *, date_trunc(grain, day)::DATE AS start
        FROM (FROM kept SELECT *, unnest(['week', 'month']) AS grain))
        SELECT grain, start, product, count(DISTINCT day), count(DISTINCT visitor) FROM periods
        GROUP BY GROUPING SETS ((grain, start, product), (grain, start))"""
    actual = estimates.visitor_summary_merge(spark, data_dir).collect()
    _assert_estimates(actual, fetch_sql_rows(exact_sql, data_dir))


def test_upserting_overlapping_batches_matches_full_recompute(
    spark, rough_dir, tmp_path
):
    events = activity_events(spark, rough_dir)
    for predicate in ("event_id < 6000", "event_id > 4000"):
        reach.upsert_summaries(events.filter(predicate), str(tmp_path))
    summaries = reach.read_summaries(spark, str(tmp_path))
    assert summaries.count() == summaries.select("product", "day").distinct().count()
    expected_df = estimates.visitor_summary_merge(spark, rough_dir)
    assert count_rows(reach.weekly_and_monthly_reach(summaries)) == count_rows(
        expected_df
    )


def test_audience_overlap(spark, data_dir):
    top_products_sql = """SELECT product, list(DISTINCT visitor) FROM activity_events
                 WHERE product NOT NULL AND visitor NOT NULL
                 GROUP BY product ORDER BY count(*) DESC, product LIMIT 20"""
    audiences = {
        product: set(visitors)
        for product, visitors in fetch_sql_rows(top_products_sql, data_dir)
    }
    rows = estimates.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, approx_overlap, approx_union in rows:
        exact_union = len(audiences[a] | audiences[b])
        assert (
            0
            <= approx_overlap
            <= approx_union
            == pytest.approx(exact_union, abs=2 + 0.03 * exact_union)
        )
        assert approx_overlap == pytest.approx(
            len(audiences[a] & audiences[b]), abs=2 + 0.03 * exact_union
        )


def test_heavy_hitters(spark, data_dir):
    exact_sql = "SELECT visitor, count(*) FROM activity_events WHERE visitor NOT NULL GROUP BY ALL"
    exact = dict(fetch_sql_rows(exact_sql, data_dir))
    total = sum(exact.values())
    rows = estimates.heavy_hitter_visitors(spark, data_dir).collect()
    heavy_hitters = {
        visitor for visitor, count in exact.items() if count > 0.005 * total
    }
    assert {row.visitor for row in rows} >= heavy_hitters != set()
    for visitor, total_events, approx_events in rows:
        assert total_events == total and exact[visitor] >= 0.0025 * total
        assert abs(approx_events - exact[visitor]) <= 0.0025 * total


def test_dwell_quantiles(spark, as_if_large, data_dir):
    exact_sql = f"""WITH {sql.VISITOR_EVENTS}, dwells AS (
        SELECT *, lead(ts_ms) OVER ({sql.VISITOR_WINDOW}) - ts_ms AS dwell FROM events)
        SELECT page, list(dwell ORDER BY dwell) FROM dwells
        WHERE action = 'page_view' AND page NOT NULL AND dwell <= 1800000 GROUP BY page"""
    dwell_times = dict(fetch_sql_rows(exact_sql, data_dir))
    rows = estimates.approx_dwell_quantiles(spark, data_dir).collect()
    assert {row.page: row.samples for row in rows} == {
        page: len(d) for page, d in dwell_times.items()
    }
    for page, samples, *quantiles in rows:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(dwell_times[page], value) + 1
            max_rank = bisect_right(dwell_times[page], value)
            tolerance = 0.01 * samples + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * samples <= max_rank + tolerance
            )


def test_sampling_keeps_full_histories_and_lower_rate_yields_subset(spark, sample_dir):
    events = activity_events(spark, sample_dir)
    full_sample, sample_10pct, sample_5pct, reseeded = (
        count_rows(sample_visitors(events, rate, seed))
        for rate, seed in ((1, 0), (0.1, 0), (0.05, 0), (0.1, 1))
    )
    assert full_sample == count_rows(events.filter("visitor IS NOT NULL"))
    visitors, sampled_visitors = (
        {row[6] for row in rows} for rows in (full_sample, sample_10pct)
    )
    assert abs(len(sampled_visitors) - 0.1 * len(visitors)) <= 1.5 * math.sqrt(
        len(visitors)
    )
    assert sample_10pct == Counter(
        {row: n for row, n in full_sample.items() if row[6] in sampled_visitors}
    )
    assert sample_5pct < sample_10pct != reseeded
