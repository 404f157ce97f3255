"""Serving tables with one row per product and hour, updated incrementally from an event stream.

Each micro-batch is pre-aggregated and appended to the affected hourly partitions as small delta
files that are compacted later; uncompacted deltas are merged on read. The table itself holds the
running totals, so arbitrarily late events are counted and no watermark is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.actions import COUNT_COLUMNS, sums
from clickloom.functions.sketches import (
    merge_visitor_sketches,
    estimate_visitor_count,
    visitor_sketch_agg,
)
from clickloom.operators.rollups import KEY_COLUMNS, activity_by_product
from clickloom.sources.store import ChangeSet, Store, Table
from clickloom.streaming.resends import deduplicate_stream
from clickloom.streaming.runner import RunOptions, start_store_sink

_KEY_COLUMNS = {"product": schemas.TEXT, "timestamp_hour": schemas.LONG}
_PARTITION_COLUMNS = ("timestamp_hour",)

RUNNING_COUNTS = Table(schemas.HOURLY_COUNTS, _PARTITION_COLUMNS)
UNIQUE_VISITORS = Table(
    schemas.build_schema(**_KEY_COLUMNS, unique_visitors=schemas.LONG),
    _PARTITION_COLUMNS,
)
VISITOR_SKETCHES = Table(
    schemas.build_schema(**_KEY_COLUMNS, summary=schemas.BYTES), _PARTITION_COLUMNS
)


def start_running_counts(
    events: DataFrame, path: str, options: RunOptions
) -> StreamingQuery:
    """Maintain running totals of purchases, add-to-carts and page views."""

    def upsert(batch_df: DataFrame, _: int, changes: ChangeSet) -> None:
        changes.accumulate(
            RUNNING_COUNTS,
            activity_by_product(batch_df),
            KEY_COLUMNS,
            *sums(*COUNT_COLUMNS)
        )

    return start_store_sink(
        events.select(*KEY_COLUMNS, "action"), path, options, upsert
    )


def read_running_counts(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read_combined(
        RUNNING_COUNTS, KEY_COLUMNS, *sums(*COUNT_COLUMNS)
    )


def start_unique_visitors(
    events: DataFrame, path: str, options: RunOptions
) -> StreamingQuery:
    """Maintain exact unique visitor counts, with one state entry per product, hour and visitor."""

    def upsert(new_visitors_df: DataFrame, _: int, changes: ChangeSet) -> None:
        increments_df = new_visitors_df.groupBy(*KEY_COLUMNS).agg(
            F.count("*").alias("unique_visitors")
        )
        changes.accumulate(
            UNIQUE_VISITORS, increments_df, KEY_COLUMNS, *sums("unique_visitors")
        )

    unique_visitors_df = deduplicate_stream(events.select(*KEY_COLUMNS, "visitor"))
    return start_store_sink(unique_visitors_df, path, options, upsert)


def read_unique_visitors(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read_combined(
        UNIQUE_VISITORS, KEY_COLUMNS, *sums("unique_visitors")
    )


def start_approx_visitors(
    events: DataFrame, path: str, options: RunOptions
) -> StreamingQuery:
    """Maintain approximate visitor counts, with one bounded-size sketch per product and hour."""

    def upsert(batch_df: DataFrame, _: int, changes: ChangeSet) -> None:
        sketches_df = batch_df.groupBy(*KEY_COLUMNS).agg(
            visitor_sketch_agg().alias("summary")
        )
        changes.accumulate(
            VISITOR_SKETCHES,
            sketches_df,
            KEY_COLUMNS,
            merge_visitor_sketches("summary"),
        )

    return start_store_sink(
        events.select(*KEY_COLUMNS, "visitor"), path, options, upsert
    )


def read_approx_visitors(spark: SparkSession, path: str) -> DataFrame:
    sketches_df = Store(spark, path).read_combined(
        VISITOR_SKETCHES, KEY_COLUMNS, merge_visitor_sketches("summary")
    )
    return sketches_df.select(
        *KEY_COLUMNS, estimate_visitor_count(F.col("summary")).alias("approx_visitors")
    )
