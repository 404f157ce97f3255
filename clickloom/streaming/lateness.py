"""Watermarked hourly counts and a side output for events that exceed the allowed lateness."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.actions import COUNT_COLUMNS, action_counts
from clickloom.functions.time import HOUR_MS
from clickloom.operators.lineage import POSITION_COLUMNS
from clickloom.operators.timelines import filter_valid_events
from clickloom.sources.store import ChangeSet, Store, Table
from clickloom.streaming.runner import (
    RunOptions,
    read_file_sink,
    start_file_sink,
    start_store_sink,
)

ALLOWED_LATENESS_MS = 2 * HOUR_MS

LATE_EVENTS = Table(
    schemas.build_schema(
        topic=schemas.TEXT,
        kafka_partition=schemas.LONG,
        kafka_offset=schemas.LONG,
        batch_no=schemas.LONG,
        ts_ms=schemas.LONG,
        action=schemas.TEXT,
        product=schemas.TEXT,
        behind_ms=schemas.LONG,
    ),
    name="late_events",
)
MAX_EVENT_TIME = Table(schemas.build_schema(newest_ms=schemas.LONG), name="clock")


def start_closed_hours(
    events: DataFrame,
    path: str,
    options: RunOptions,
    grace_ms: int = ALLOWED_LATENESS_MS,
) -> StreamingQuery:
    """Append each hourly window's counts once, when the max event time is `grace_ms` past its end.

    The window's state is then evicted, and any further events for that window are dropped.
    """
    hourly_counts_df = (
        filter_valid_events(events)
        .withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", f"{grace_ms} milliseconds")
        .groupBy("product", F.window("event_time", "1 hour"))
        .agg(*action_counts())
        .select(
            "product",
            F.unix_millis("window.start").alias("timestamp_hour"),
            *COUNT_COLUMNS,
        )
    )
    return start_file_sink(hourly_counts_df, path, options)


def read_closed_hours(spark: SparkSession, path: str) -> DataFrame:
    return read_file_sink(spark, path, schemas.HOURLY_COUNTS)


def start_diverting_late_events(
    events: DataFrame,
    path: str,
    options: RunOptions,
    grace_ms: int = ALLOWED_LATENESS_MS,
) -> StreamingQuery:
    """Append events that are more than `grace_ms` behind the max event time of earlier batches.

    The max event time is committed together with the batch's late events, so it survives a restart.
    `events` must include the `POSITION_COLUMNS` of the source messages.
    """

    def write_late_events(
        batch_df: DataFrame, batch_no: int, changes: ChangeSet
    ) -> None:
        previous_max_df = changes.store.read(MAX_EVENT_TIME)
        previous_max = previous_max_df.first()
        observation = Observation()
        observed_df = batch_df.observe(observation, F.max("ts_ms").alias("newest_ms"))
        if previous_max is None:
            observed_df.write.format("noop").mode("append").save()
        else:
            lateness_ms = F.lit(previous_max.newest_ms) - F.col("ts_ms")
            tagged_df = observed_df.withColumns(
                {"batch_no": F.lit(batch_no), "behind_ms": lateness_ms}
            )
            changes.append(LATE_EVENTS, tagged_df.filter(F.col("behind_ms") > grace_ms))
        batch_max_ms = observation.get["newest_ms"]
        if batch_max_ms is not None and (
            previous_max is None or batch_max_ms > previous_max.newest_ms
        ):
            new_max_df = batch_df.sparkSession.range(
                batch_max_ms, batch_max_ms + 1, numPartitions=1
            )
            changes.replace(
                MAX_EVENT_TIME, previous_max_df, new_max_df.toDF("newest_ms")
            )

    projected_df = filter_valid_events(events).select(
        *POSITION_COLUMNS, "ts_ms", "action", "product"
    )
    return start_store_sink(projected_df, path, options, write_late_events)


def read_late_events(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(LATE_EVENTS)
