"""Incremental batch job: each run merges only the newly arrived log files.

Spark's file stream source runs until it has caught up and tracks which files have been processed.
Distinct visitor counts are not additive across runs, so counts are also stored per visitor, and
the days affected by a run are re-aggregated from them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickloom import schemas
from clickloom.functions.actions import (
    COUNT_COLUMNS,
    action_counts,
    sums,
    unique_visitors,
)
from clickloom.functions.loglines import Layout
from clickloom.functions.time import partition_day
from clickloom.operators.codec import decode_lines
from clickloom.operators.rollups import KEY_COLUMNS
from clickloom.sources.store import ChangeSet, Store, Table
from clickloom.sources.textfiles import stream_lines
from clickloom.streaming.runner import RunOptions, start_store_sink

_DAY_FIELD = StructField("day_ms", schemas.LONG)
SUMMARY_TABLE = Table(
    StructType([*schemas.HOURLY_SUMMARY, _DAY_FIELD]), ("day_ms",), "hourly"
)
PER_VISITOR_TABLE = Table(
    StructType(
        [*schemas.HOURLY_COUNTS, StructField("visitor", schemas.TEXT), _DAY_FIELD]
    ),
    ("day_ms",),
    "per_visitor",
)


def _merge_batch(activity: DataFrame, _: int, change: ChangeSet) -> None:
    day = partition_day(F.col("timestamp_hour")).alias("day_ms")
    change.append(
        PER_VISITOR_TABLE,
        activity.groupBy(day, *KEY_COLUMNS, "visitor").agg(*action_counts()),
    )
    affected_days = change.staged_partitions(PER_VISITOR_TABLE)
    summary = (
        change.store.read(PER_VISITOR_TABLE, affected_days)
        .unionByName(change.staged(PER_VISITOR_TABLE))
        .groupBy("day_ms", *KEY_COLUMNS)
        .agg(*sums(*COUNT_COLUMNS), unique_visitors())
    )
    change.replace(
        SUMMARY_TABLE, change.store.read(SUMMARY_TABLE, affected_days), summary
    )


def run_incremental_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    layout: Layout = Layout.PAGE_FIRST,
    strict: bool = False,
    max_files_per_step: int | None = None,
) -> None:
    """Merge the unprocessed files under `input_path` into the hourly table.

    The job is idempotent: rerunning it or restarting it after an interruption never double-counts.
    """
    lines = stream_lines(spark, input_path, max_files_per_step)
    activity = decode_lines(lines, layout=layout, strict=strict)
    options = RunOptions(f"{output_path}/checkpoint", drain=True)
    start_store_sink(activity, output_path, options, _merge_batch).awaitTermination()


def read_hourly_summary(spark: SparkSession, output_path: str) -> DataFrame:
    return Store(spark, output_path).read(SUMMARY_TABLE).drop("day_ms")
