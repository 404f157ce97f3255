"""Incremental sessionization in which late events can extend or merge visitor sessions.

Spark's streaming session window requires a watermark and drops events older than it. Instead, each
micro-batch is aggregated into short spans, which are merged with nearby stored sessions.
"""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.actions import PURCHASE, count_action, sums
from clickloom.functions.time import HOUR_MS, truncating_divide
from clickloom.operators.timelines import (
    SESSION_GAP_MS,
    filter_valid_events,
    sessionize_spans,
)
from clickloom.session import persisted
from clickloom.sources.store import ChangeSet, Store, Table
from clickloom.streaming.runner import RunOptions, start_store_sink

# The `shelf` partition column is a time bucket encoding a level and a period of 2**level hours.
# A session ends within its bucket's period and is no longer than that period. This allows partition
# pruning, since only a few buckets can contain sessions near a given time.
_NUM_LEVELS = 64
SESSIONS = Table(
    schemas.build_schema(
        visitor=schemas.TEXT,
        start_ms=schemas.LONG,
        end_ms=schemas.LONG,
        event_count=schemas.LONG,
        purchase_count=schemas.LONG,
        shelf=schemas.LONG,
    ),
    ("shelf",),
)


def _session_bucket() -> Column:
    duration_hours = truncating_divide(F.col("end_ms") - F.col("start_ms"), HOUR_MS)
    level = F.when(duration_hours == 0, 0).otherwise(F.length(F.bin(duration_hours)))
    period = F.call_function(
        "shiftright", truncating_divide(F.col("end_ms"), HOUR_MS), level
    )
    return period * _NUM_LEVELS + level


def find_nearby_buckets(
    buckets: list[int], epoch_hours: list[int], gap_ms: int
) -> list[int]:
    """Return the buckets that may contain a session within `gap_ms` of the sorted `epoch_hours`."""
    gap_hours = -(-gap_ms // HOUR_MS)
    nearby_buckets = []
    for bucket in buckets:
        period, level = divmod(bucket, _NUM_LEVELS)
        index = bisect_left(epoch_hours, ((period - 1) << level) - gap_hours)
        if (
            index < len(epoch_hours)
            and epoch_hours[index] < ((period + 1) << level) + gap_hours
        ):
            nearby_buckets.append(bucket)
    return nearby_buckets


def _aggregate_spans(activity_df: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate events into one span per visitor and tumbling window of `gap_ms`.

    A visitor's events within one window always belong to the same session.
    """
    return (
        activity_df.groupBy(
            "visitor", truncating_divide(F.col("ts_ms"), gap_ms).alias("stretch")
        )
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            F.count("*").alias("event_count"),
            count_action(PURCHASE).alias("purchase_count"),
        )
        .drop("stretch")
    )


def _merge_changed_sessions(
    stored_df: DataFrame, spans_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Return sessions containing a new span, with superseded stored sessions in `replaces`."""
    matched_df = stored_df.join(spans_df, "visitor", "semi")
    all_spans_df = matched_df.unionByName(spans_df, allowMissingColumns=True)
    is_stored = F.col("shelf").isNotNull()
    return (
        sessionize_spans(all_spans_df, "start_ms", "end_ms", gap_ms)
        .groupBy("visitor", F.col("session_start"))
        .agg(
            F.max("end_ms").alias("end_ms"),
            *sums("event_count", "purchase_count"),
            F.collect_list(F.when(is_stored, F.struct("start_ms", "shelf"))).alias(
                "replaces"
            ),
            F.bool_or(~is_stored).alias("changed"),
        )
        .filter("changed")
        .withColumnRenamed("session_start", "start_ms")
        .withColumn("shelf", _session_bucket())
    )


def start_sessions(
    events: DataFrame, path: str, options: RunOptions, gap_ms: int = SESSION_GAP_MS
) -> StreamingQuery:
    """Maintain a table of all visitor sessions, including open sessions."""

    def upsert_sessions(batch_df: DataFrame, _: int, changes: ChangeSet) -> None:
        store = changes.store
        with persisted(_aggregate_spans(batch_df, gap_ms)) as spans_df:
            span_hours = F.sequence(
                *(
                    truncating_divide(F.col(bound), HOUR_MS)
                    for bound in ("start_ms", "end_ms")
                )
            )
            epoch_hours = sorted(
                hour
                for (hour,) in spans_df.select(F.explode(span_hours))
                .distinct()
                .collect()
            )
            if not epoch_hours:
                return
            nearby_df = store.read(
                SESSIONS,
                find_nearby_buckets(store.partitions(SESSIONS), epoch_hours, gap_ms),
            )
            with persisted(
                _merge_changed_sessions(nearby_df, spans_df, gap_ms)
            ) as changed_df:
                superseded_df = changed_df.select("visitor", F.inline("replaces"))
                affected_partitions_df = store.read_partitions_of(
                    SESSIONS, superseded_df
                )
                unchanged_df = affected_partitions_df.join(
                    superseded_df, ["visitor", "start_ms"], "anti"
                )
                merged_df = unchanged_df.unionByName(
                    changed_df.select(*SESSIONS.schema.names)
                )
                changes.replace(SESSIONS, affected_partitions_df, merged_df)

    projected_df = filter_valid_events(events).select("visitor", "ts_ms", "action")
    return start_store_sink(projected_df, path, options, upsert_sessions)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(SESSIONS).drop("shelf")
