"""Visitor analytics: sessions, profiles, cohort retention, bot detection and sampling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    COUNT_COLUMNS,
    PURCHASE,
    action_counts,
    count_action,
    is_action,
    sums,
)
from clickloom.functions.numbers import safe_divide
from clickloom.functions.time import MINUTE_MS, truncating_divide, utc_date
from clickloom.operators.skew import join_lookup
from clickloom.operators.timelines import (
    ORDER_COLUMNS,
    SESSION_GAP_MS,
    filter_valid_events,
    apply_per_visitor,
    with_day,
    with_session,
)

_SAMPLE_BUCKETS = 1 << 40


def sessions(
    events: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per session with its time range, action counts, and entry and exit pages.

    If given, `condense` is applied separately to the sessions of regular and skewed visitors, and
    the results are unioned. Callers that only need totals can use it to avoid materializing
    individual sessions.
    """
    sort_key = F.struct(*ORDER_COLUMNS)
    aggregations = [
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("event_count"),
        *action_counts(),
        F.count_distinct("product").alias("products"),
        F.min_by("referrer", sort_key).alias("entry_referrer"),
        F.min_by("page", sort_key).alias("entry_page"),
        F.max_by("page", sort_key).alias("exit_page"),
    ]

    def aggregate_sessions(df: DataFrame, is_skewed: bool) -> DataFrame:
        start = F.col("session_start").alias("start_ms")
        sessions_df = (
            with_session(df, is_skewed, gap_ms)
            .groupBy("visitor", start)
            .agg(*aggregations)
        )
        return condense(sessions_df) if condense else sessions_df

    return apply_per_visitor(
        events, ["action", "product", "referrer", "page"], aggregate_sessions
    )


def profiles(events: DataFrame) -> DataFrame:
    """Return one row per visitor with first and last seen times, action counts and top product."""
    ts_ms, product = F.col("ts_ms"), F.col("product")
    product_sort_key = F.when(product.isNotNull(), F.struct(-F.col("events"), product))

    def aggregate_profiles(df: DataFrame, _: bool) -> DataFrame:
        per_product = df.groupBy("visitor", product).agg(
            F.count("*").alias("events"),
            F.min(ts_ms).alias("first_ms"),
            F.max(ts_ms).alias("last_ms"),
            *action_counts(),
            F.max(F.when(is_action(PURCHASE), ts_ms)).alias("last_purchase_ms"),
        )
        summary = per_product.groupBy("visitor").agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *sums(*COUNT_COLUMNS),
            F.max("last_purchase_ms").alias("last_purchase_ms"),
            F.count(product).alias("products"),
            F.min(product_sort_key)["product"].alias("top_product"),
        )
        active_days = (
            with_day(df)
            .groupBy("visitor")
            .agg(F.count_distinct("day").alias("active_days"))
        )
        # Both sides are already co-partitioned; a broadcast join would collect one to the driver.
        return summary.join(active_days.hint("merge"), "visitor").select(
            "visitor", "first_ms", "last_ms", "active_days", *summary.columns[3:]
        )

    return apply_per_visitor(events, ["action", "product"], aggregate_profiles)


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of visitors by first-seen week (starting on Monday)."""
    week = F.trunc(utc_date(F.col("ts_ms")), "week")
    cohort_week = F.min("week").over(Window.partitionBy("visitor"))
    weeks_later = truncating_divide(F.datediff("week", "cohort_week"), 7).cast("int")
    # Every visitor is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_events(events, "visitor")
        .select("visitor", week.alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_visitors", "cohort_size"))
    )


def _compute_peak_rates(df: DataFrame, window_ms: int) -> DataFrame:
    """Compute each visitor's peak event count in a sliding window, and its earliest start time.

    A window starting at an event covers the rest of that event's fixed `window_ms` period and the
    start of the next. Aligning both periods by offset lets one running sum give the count for
    every start. Events are pre-aggregated per millisecond, so the period length bounds the number
    of rows sorted per window partition.
    """
    ts_ms = F.col("ts_ms")
    is_own_period = F.col("own")
    event_count = F.col("event_count")
    period_window = Window.partitionBy("visitor", "period").orderBy("offset_ms")
    preceding_frame = period_window.rangeBetween(Window.unboundedPreceding, -1)
    full_frame = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_change = F.coalesce(
        F.sum(F.when(is_own_period, -event_count).otherwise(event_count)).over(
            preceding_frame
        ),
        F.lit(0),
    )
    return (
        df.groupBy("visitor", ts_ms)
        .agg(
            F.count("*").alias("event_count"),
            count_action(PURCHASE).alias("purchase_count"),
        )
        .withColumn("own", F.explode(F.lit([True, False])))
        .withColumn(
            "period",
            truncating_divide(ts_ms, window_ms) - (~is_own_period).cast("long"),
        )
        .withColumn("offset_ms", ts_ms % window_ms)
        .withColumn(
            "in_span",
            F.sum(F.when(is_own_period, event_count)).over(full_frame) + net_change,
        )
        .filter(is_own_period)
        .groupBy("visitor")
        .agg(
            F.max("in_span").alias("peak_events"),
            F.max_by(ts_ms, F.struct("in_span", -ts_ms)).alias("peak_start_ms"),
            *sums("event_count", "purchase_count"),
        )
    )


def high_rate_visitors(
    events: DataFrame, min_events: int = 30, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Find visitors with at least `min_events` events in any sliding window of `window_ms`.

    A sliding window overlaps at most two fixed periods, one of which contains at least half of its
    events. Prefiltering on period counts means only a few candidates need their events sorted.
    """
    valid_events = filter_valid_events(events, "visitor")
    candidates = (
        valid_events.groupBy("visitor", truncating_divide(F.col("ts_ms"), window_ms))
        .count()
        .filter(2 * F.col("count") >= min_events)
        .select("visitor")
        .distinct()
    )
    candidate_events = join_lookup(valid_events, candidates, ["visitor"], "semi")
    peak_rates = apply_per_visitor(
        candidate_events, ["action"], lambda df, _: _compute_peak_rates(df, window_ms)
    )
    return peak_rates.filter(F.col("peak_events") >= min_events)


def sample_visitors(events: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a hash-based sample of visitors, keeping sessions and funnels intact.

    Sampling is deterministic for a given visitor ID and seed, and a lower rate yields a subset.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must be between 0 and 1")
    bucket = F.pmod(F.xxhash64(F.lit(str(seed)), "visitor"), F.lit(_SAMPLE_BUCKETS))
    return events.filter(
        F.col("visitor").isNotNull() & (bucket < int(rate * _SAMPLE_BUCKETS))
    )
