import math
from collections import Counter
from dataclasses import replace

import pytest

from clickloom.operators.synthetic import TrafficConfig, generate_events
from clickloom.queries.logs import synthetic_activity_table
from tests.compare import count_rows, create_df, fetch_sql_rows


def _create_dictionary_df(spark, *entries: str):
    return create_df(spark, enumerate(entries), "idx LONG, entry STRING")


def _assert_matches_distribution(samples, weights: dict) -> None:
    counts = Counter(samples)
    total_weight = sum(weights.values())
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        probability = weight / total_weight
        stddev = math.sqrt(len(samples) * probability * (1 - probability))
        assert abs(counts[value] - len(samples) * probability) <= 5 * stddev


def test_synthetic_table_has_expected_rows_and_distributions(spark, sample_dir):
    events_pdf = (
        synthetic_activity_table(spark, sample_dir).toPandas().sort_values("row_no")
    )
    product_weights, referrer_weights = (
        Counter(
            line
            for (line,) in fetch_sql_rows(f"SELECT line FROM {table_name}", sample_dir)
        )
        for table_name in ("product_lines", "referrer_lines")
    )
    page_weights = {f"Page-{n}": 1 for n in range(15)}
    assert list(events_pdf.row_no) == list(range(100 * product_weights.total()))
    assert (events_pdf.ts_ms == 1704067200000 + 14_400 * events_pdf.row_no).all()
    _assert_matches_distribution(
        events_pdf.action, {"purchase": 2.745, "add_to_cart": 2.715, "page_view": 94.54}
    )
    _assert_matches_distribution(events_pdf["product"], product_weights)
    _assert_matches_distribution(events_pdf.referrer, referrer_weights)
    _assert_matches_distribution(events_pdf.page, page_weights)
    internal_pdf = events_pdf[events_pdf.referrer == "Internal"]
    _assert_matches_distribution(internal_pdf.prev_page, page_weights)
    _assert_matches_distribution(
        internal_pdf.prev_page == internal_pdf.page, {True: 1, False: 14}
    )
    assert set(events_pdf.prev_page[events_pdf.referrer != "Internal"]) == {" "}
    assert events_pdf.visitor.str.fullmatch(r"Visitor-\d{1,6}").all()
    assert events_pdf.visitor.nunique() > 0.97 * len(events_pdf)


def test_rows_depend_on_seed_but_not_on_execution_plan(spark, request):
    dictionaries = _create_dictionary_df(
        spark, "a", "", "a", "é"
    ), _create_dictionary_df(spark, "Internal", "Mail")
    config = TrafficConfig(rows=500, seed=7, visitors=3, pages=2, time_multiplier=1)
    baseline_rows = count_rows(generate_events(*dictionaries, config))
    assert {row[6] for row in baseline_rows} == {"Visitor-0", "Visitor-1", "Visitor-2"}
    assert (
        count_rows(generate_events(*dictionaries, replace(config, seed=8)))
        != baseline_rows
    )
    request.getfixturevalue("as_if_large")
    assert (
        count_rows(
            generate_events(*dictionaries, replace(config, rows=900)).where(
                "row_no < 500"
            )
        )
        == baseline_rows
    )


def test_rejects_empty_product_list(spark):
    with pytest.raises(ValueError, match="product list is empty"):
        generate_events(
            _create_dictionary_df(spark),
            _create_dictionary_df(spark, "Mail"),
            TrafficConfig(rows=1),
        )
