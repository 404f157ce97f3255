"""Site navigation reports: landing pages, page transitions, paths and dwell time."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.analytics.visitors import sessions
from clickloom.functions.actions import NO_PAGE, PAGE_VIEW, sums, unique_visitors
from clickloom.functions.numbers import safe_divide
from clickloom.functions.time import utc_date
from clickloom.operators.skew import join_lookup
from clickloom.operators.timelines import (
    SESSION_GAP_MS,
    apply_per_visitor,
    with_previous,
)

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def landing_pages(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute bounce rate, purchase rate and mean session duration per landing page and start day."""
    day = utc_date(F.col("start_ms")).alias("day")

    def aggregate_sessions(sessions_df: DataFrame) -> DataFrame:
        return sessions_df.groupBy(F.col("entry_page").alias("landing_page"), day).agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("event_count") == 1).alias("bounces"),
            F.count_if(F.col("purchase_count") > 0).alias("buying_sessions"),
            F.sum((F.col("end_ms") - F.col("start_ms")).cast("double")).alias(
                "duration_ms"
            ),
        )

    return (
        sessions(events, gap_ms, condense=aggregate_sessions)
        .groupBy("landing_page", "day")
        .agg(*sums("sessions", "bounces", "buying_sessions", "duration_ms"))
        .select(
            "landing_page",
            "day",
            "sessions",
            "bounces",
            "buying_sessions",
            safe_divide("bounces", "sessions").alias("bounce_rate"),
            safe_divide("buying_sessions", "sessions").alias("purchase_rate"),
            safe_divide("duration_ms", "sessions").alias("mean_duration_ms"),
        )
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count `prev_page` to `page` transitions and each pair's share of those from `prev_page`."""
    transitions = events.filter(
        F.col("page").isNotNull() & ~F.col("prev_page").isin("", NO_PAGE)
    )
    pair_counts = transitions.groupBy("prev_page", "page").agg(
        F.count("*").alias("transitions"), unique_visitors()
    )
    outgoing_counts = transitions.groupBy("prev_page").agg(
        F.count("*").alias("leaving")
    )
    return (
        join_lookup(pair_counts, outgoing_counts, ["prev_page"])
        .withColumn("share", safe_divide("transitions", "leaving"))
        .drop("leaving")
    )


def top_paths(
    events: DataFrame, size: int = 100, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return the `size` most frequent three-page sequences within a session."""
    first_event = F.col("previous_2")
    second_event = F.col("previous_1")
    path_columns = {
        "page_1": first_event["page"],
        "page_2": second_event["page"],
        "page_3": F.col("page"),
    }
    sort_order = [F.desc("occurrences"), *path_columns]

    def count_visitor_paths(rows: DataFrame, busy: bool) -> DataFrame:
        return (
            with_previous(rows, busy, ["ts_ms", "page"], steps=2)
            .filter(F.col("ts_ms") - second_event["ts_ms"] <= gap_ms)
            .filter(second_event["ts_ms"] - first_event["ts_ms"] <= gap_ms)
            .withColumns(path_columns)
            .groupBy("visitor", *path_columns)
            .count()
        )

    frequent_paths = (
        apply_per_visitor(
            events.filter(F.col("page").isNotNull()), ["page"], count_visitor_paths
        )
        .groupBy(*path_columns)
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("unique_visitors"))
        .orderBy(*sort_order)
        .limit(size)
    )
    return frequent_paths.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def dwell_quantiles(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute approximate p50, p90 and p99 dwell time (page view to next event) per page."""
    add_previous = partial(with_previous, columns=["ts_ms", "action", "page"])
    previous = F.col("previous_1")
    quantiles = F.percentile_approx(
        "dwell_ms", list(_DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        apply_per_visitor(events, ["action", "page"], add_previous)
        .filter((previous["action"] == PAGE_VIEW) & previous["page"].isNotNull())
        .select(
            previous["page"].alias("page"),
            (F.col("ts_ms") - previous["ts_ms"]).alias("dwell_ms"),
        )
        .filter(F.col("dwell_ms") <= gap_ms)
        .groupBy("page")
        .agg(
            F.count("*").alias("samples"),
            *(quantiles[i].alias(name) for i, name in enumerate(_DWELL_QUANTILES)),
        )
    )
