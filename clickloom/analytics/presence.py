"""Concurrent visitor counts for capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import HOUR_MS, MINUTE_MS, hour_start, truncating_divide
from clickloom.operators.ranking import with_running_total
from clickloom.operators.timelines import filter_valid_events
from clickloom.session import materialize


def _compute_concurrency_deltas(events: DataFrame, timeout_ms: int) -> DataFrame:
    """Return the net change (`step`) in concurrent visitors at each timestamp (`ms`).

    A visitor's events within one `timeout_ms` time bucket form a single interval, which can only
    overlap the next bucket's interval. Intervals can therefore be merged with a group-by, without
    sorting each visitor's events.
    """
    bucket = F.col("stretch")
    start_ms = F.col("arrives")
    end_ms = F.col("leaves")
    intervals = (
        filter_valid_events(events, "visitor")
        .groupBy(
            "visitor", truncating_divide(F.col("ts_ms"), timeout_ms).alias("stretch")
        )
        .agg(
            F.min("ts_ms").alias("since"), (F.max("ts_ms") + timeout_ms).alias("until")
        )
    )
    null_ms = F.lit(None).cast("long")
    endpoints = F.array(
        F.struct(
            bucket.alias("border"),
            F.col("since").alias("arrives"),
            null_ms.alias("leaves"),
        ),
        F.struct(
            (bucket + 1).alias("border"),
            null_ms.alias("arrives"),
            F.col("until").alias("leaves"),
        ),
    )
    deltas = F.array(
        *(
            F.struct(ts_ms.alias("ms"), F.lit(delta).alias("step"))
            for ts_ms, delta in ((start_ms, 1), (end_ms, -1))
        )
    )
    visitor_deltas = (
        intervals.select("visitor", F.inline(endpoints))
        .groupBy("visitor", "border")
        .agg(F.max(start_ms).alias("arrives"), F.max(end_ms).alias("leaves"))
        .filter(~F.coalesce(start_ms <= end_ms, F.lit(False)))
        .select(F.inline(deltas))
        .dropna()
    )
    # Add a zero delta at the start of every hour an interval spans, so carried-over visitors count.
    hours = F.sequence(
        hour_start(F.col("since")), hour_start(F.col("until")), F.lit(HOUR_MS)
    )
    hour_markers = intervals.select(F.explode(hours), F.lit(0))
    return (
        visitor_deltas.union(hour_markers)
        .groupBy("ms")
        .agg(F.sum("step").alias("step"))
    )


def count_concurrent_visitors(
    events: DataFrame, timeout_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute `peak_visitors`, the earliest `peak_ms` and `mean_visitors` for each active hour.

    Each event makes its visitor active over [`ts_ms`, `ts_ms` + `timeout_ms`). A visitor with
    overlapping intervals is counted once.
    """
    ts_ms = F.col("ms")
    delta = F.col("step")
    active_visitors = F.col("total")
    remaining_ms = HOUR_MS - ts_ms % HOUR_MS
    # The start-of-hour row counts all active visitors; each later delta applies to the rest of the hour.
    visitor_ms = (
        F.when(remaining_ms == HOUR_MS, active_visitors).otherwise(delta) * remaining_ms
    )
    return (
        with_running_total(
            materialize(_compute_concurrency_deltas(events, timeout_ms)), ["ms"], "step"
        )
        .groupBy(hour_start(ts_ms).alias("timestamp_hour"))
        .agg(
            F.max(active_visitors).alias("peak_visitors"),
            F.min(F.struct(-active_visitors, ts_ms))["ms"].alias("peak_ms"),
            (F.sum(visitor_ms) / HOUR_MS).alias("mean_visitors"),
        )
        .filter(F.col("peak_visitors") > 0)
    )
