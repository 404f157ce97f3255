"""Tests that every query with reference SQL returns exactly the same rows as that SQL."""

import pytest

from clickloom.queries.catalog import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql
from tests.rough_tables import write_tables

QUERIES_WITH_SPEC = [name for name in QUERIES if get_reference_sql(name)]
# Streaming queries are tested on the edge-case tables separately, with restarts between batches.
BATCH_QUERIES = [name for name in QUERIES_WITH_SPEC if not name.startswith("stream_")]
PER_VISITOR_QUERIES = [
    "visitor_sessions",
    "top_page_paths",
    "visitor_profiles",
    "high_rate_visitors",
    "purchase_attribution",
    "product_funnel",
    "abandoned_carts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", [*BATCH_QUERIES, "stream_job_archive"])
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, as_if_large, rough_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, rough_dir), get_reference_sql(name), rough_dir
    )


@pytest.mark.parametrize("name", PER_VISITOR_QUERIES)
def test_matches_sql_on_edge_cases_without_hot_key_splitting(spark, rough_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, rough_dir), get_reference_sql(name), rough_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "archive_drop_replays",
        "export_log_files",
        "heavy_hitter_visitors",
        "product_families",
        "product_rank",
        "referrer_removal_effect",
        "purchase_propensity",
        "visitor_segments",
        "demand_forecast",
        "stream_job",
        "stream_drop_resends",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).count() == 0
