"""Hand-computed test cases with events exactly on a time boundary and one millisecond past it."""

from collections import Counter
from datetime import date

import pytest

from clickloom import schemas
from clickloom.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from clickloom.queries.catalog import QUERIES
from tests.compare import count_rows, create_df

T = epoch_ms(date(2024, 2, 1))
VIEW = "page_view"
CART = "add_to_cart"
BUY = "purchase"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on a list of events.

    Each event is (visitor, product, action, ms after T[, referrer]). IDs follow list order.
    """

    def run_query(query_name: str, events: list[tuple]) -> Counter:
        rows = [
            (
                event_id,
                T + offset_ms,
                referrer[0] if referrer else "Internal",
                action,
                " ",
                "p",
                visitor,
                product,
            )
            for event_id, (visitor, product, action, offset_ms, *referrer) in enumerate(
                events
            )
        ]
        create_df(spark, rows, schemas.EVENTS).write.parquet(
            str(tmp_path / "activity_events.parquet")
        )
        return count_rows(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def test_funnel_steps_may_be_simultaneous_but_not_reversed(run):
    events = [
        *(("at once", "x", action, 5) for action in (BUY, CART, VIEW)),
        *(
            ("cart first", "x", CART, 4),
            ("cart first", "x", VIEW, 5),
            ("cart first", "x", BUY, 6),
        ),
        *(
            ("early buy", "x", VIEW, 0),
            ("early buy", "x", BUY, 9),
            ("early buy", "x", CART, 10),
        ),
        *(
            ("slow", "x", VIEW, 0),
            ("slow", "x", CART, 1),
            ("slow", "x", BUY, 40 * DAY_MS),
        ),
        ("never looked", "y", BUY, 0),
    ]
    assert run("product_funnel", events) == Counter([("x", 4, 3, 2, 20.0 * DAY_MS)])


def test_cart_abandonment_window_is_exactly_one_day(run):
    events = [
        *(("just in time", "x", CART, 0), ("just in time", "x", BUY, DAY_MS)),
        *(("too late", "x", CART, 0), ("too late", "x", BUY, DAY_MS + 1)),
        *(("at once", "x", CART, 7), ("at once", "x", BUY, 7)),
        *(("bought before", "x", CART, 1), ("bought before", "x", BUY, 0)),
        *(("undecided", "x", CART, 2), ("undecided", "y", BUY, 3)),
    ]
    assert run("abandoned_carts", events) == Counter(
        [
            (2, "too late", "x", T, "abandoned"),
            (6, "bought before", "x", T + 1, "abandoned"),
            (8, "undecided", "x", T + 2, "open"),
        ]
    )


def test_attribution_lookback_window_is_exactly_seven_days(run):
    week_ms = 7 * DAY_MS
    events = [
        *(("a", "x", VIEW, -1, "Too old"), ("a", "x", VIEW, 0, "Mail")),
        *(
            ("a", "x", VIEW, 5, "Search"),
            ("a", "x", VIEW, 6, "Search"),
            ("a", "x", BUY, week_ms),
        ),
        *(
            ("a", "x", VIEW, week_ms, "Same moment"),
            ("a", "x", VIEW, week_ms + 1, "Afterwards"),
        ),
        *(("b", "x", BUY, 0), ("c", "x", BUY, 0, "Mail")),
    ]
    assert run("purchase_attribution", events) == Counter(
        [
            ("Mail", 2, 1, 1.25),
            ("Search", 0, 0, 0.5),
            ("Same moment", 0, 1, 0.25),
            (None, 1, 1, 1.0),
        ]
    )


def test_rolling_windows_extend_to_end_of_current_day(run):
    last_seen = {"a": 0, "b": 1, "c": 21, "d": 22, "e": 28}
    events = [(visitor, "x", VIEW, day * DAY_MS) for visitor, day in last_seen.items()]
    events += [("e", "x", VIEW, 29 * DAY_MS - 1), ("d", "x", VIEW, 2 * DAY_MS - 1)]
    assert run("rolling_visitors_by_product", events) == Counter(
        [
            ("x", date(2024, 2, 1), 1, 1, 1),
            ("x", date(2024, 2, 2), 2, 3, 3),
            ("x", date(2024, 2, 22), 1, 1, 4),
            ("x", date(2024, 2, 23), 1, 2, 4),
            ("x", date(2024, 2, 29), 1, 2, 4),
        ]
    )


def test_rate_uses_sliding_one_minute_window_with_exclusive_end(run):
    burst = [59_000 + n for n in range(29)]
    events = [
        ("inside", "x", VIEW, offset_ms)
        for offset_ms in (*burst, 59_000 + MINUTE_MS - 1)
    ]
    events += [
        ("outside", "x", VIEW, offset_ms) for offset_ms in (*burst, 59_000 + MINUTE_MS)
    ]
    events.append(("inside", "x", BUY, DAY_MS))
    assert run("high_rate_visitors", events) == Counter(
        [("inside", 30, T + 59_000, 31, 1)]
    )


def test_active_intervals_are_end_exclusive_and_span_hour_boundaries(run):
    visitor_minutes = [("a", 0), ("a", 3), ("b", 8), ("c", 58), ("d", 57), ("e", 175)]
    events = [
        (visitor, "x", VIEW, minute * MINUTE_MS) for visitor, minute in visitor_minutes
    ]
    assert run("peak_concurrent_visitors", events) == Counter(
        [
            (T, 2, T + 58 * MINUTE_MS, 18 / 60),
            (T + HOUR_MS, 2, T + HOUR_MS, 5 / 60),
            (T + 2 * HOUR_MS, 1, T + 175 * MINUTE_MS, 5 / 60),
        ]
    )


def test_same_day_purchase_is_not_counted_as_repeat(run):
    events = [
        *(("same day", "x", BUY, 0), ("same day", "y", BUY, DAY_MS - 1)),
        *(("next day", "x", BUY, DAY_MS - 1), ("next day", "y", BUY, DAY_MS)),
        *(("later", "x", BUY, 0), ("later", "x", BUY, 2 * DAY_MS)),
        *(("newcomer", "x", BUY, 2 * DAY_MS), ("browser", "x", VIEW, 3 * DAY_MS)),
    ]
    assert run("repeat_purchase_survival", events) == Counter(
        [("x", 1, 4, 1, 1, 0.75), ("x", 2, 2, 1, 0, 0.375), ("x", 3, 1, 0, 1, 0.375)]
    )
