"""Streaming deduplication of events resent by producers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.time import partition_day
from clickloom.streaming.runner import RunOptions, read_file_sink, start_file_sink

EVENT_SCHEMA = schemas.build_schema(
    ts_ms=schemas.LONG, **dict.fromkeys(schemas.TEXT_FIELDS, schemas.TEXT)
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, with no limit on how late a duplicate may arrive.

    Spark's streaming deduplication has no map-side step, so all duplicates of a hot row would be
    shuffled to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def start_dropping_resends(
    events: DataFrame, path: str, options: RunOptions
) -> StreamingQuery:
    """Append deduplicated events, ignoring differences in message position, key and line ending."""
    deduplicated_df = deduplicate_stream(events.select(*EVENT_SCHEMA.names))
    with_day_df = deduplicated_df.withColumn("day_ms", partition_day(F.col("ts_ms")))
    return start_file_sink(with_day_df, path, options, "day_ms")


def read_clean_events(spark: SparkSession, path: str) -> DataFrame:
    return read_file_sink(spark, path, EVENT_SCHEMA)
