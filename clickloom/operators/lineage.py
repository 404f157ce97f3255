"""Offset ranges that track which part of the broker's log each micro-batch consumed.

A range runs from the minimum offset to the maximum offset plus one over all messages of a batch
in one topic partition, including malformed ones. Window functions in this module run over ranges
(one row per micro-batch and partition), never over events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.loglines import Layout
from clickloom.functions.offsets import lineage_columns, lineage_map, parse_offset
from clickloom.operators.codec import decode_messages
from clickloom.operators.skew import LookupTable

PARTITION_COLUMNS = ("topic", "kafka_partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "kafka_offset")


def offset_ranges(messages: DataFrame, *batch_columns: str) -> DataFrame:
    """Return one offset range per topic partition, also grouped by `batch_columns` if given."""
    return messages.groupBy(*batch_columns, *PARTITION_COLUMNS).agg(
        F.min("kafka_offset").alias("from_offset"),
        (F.max("kafka_offset") + 1).alias("until_offset"),
        F.count("*").alias("messages"),
    )


def consumption_report(recorded_messages: DataFrame) -> DataFrame:
    """Report each recorded batch's offset range and the offsets missing within and before it."""
    batch_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy("batch_no")
    from_offset = F.col("from_offset")
    until_offset = F.col("until_offset")
    return offset_ranges(recorded_messages, "batch_no").withColumns(
        {
            "missing_offsets": until_offset - from_offset - F.col("messages"),
            "gap_before": from_offset - F.lag(until_offset).over(batch_window),
        }
    )


def with_lineage(
    activity: DataFrame, ranges: LookupTable, *batch_columns: str
) -> DataFrame:
    """Set each event's `inputProps` to the `offset_ranges` entry for its batch and partition.

    The events must still have the `batch_columns` and `PARTITION_COLUMNS` of their messages.
    """
    lineage_props = lineage_map(
        *map(F.col, (*PARTITION_COLUMNS, "from_offset", "until_offset"))
    )
    return (
        ranges.join(activity, (*batch_columns, *PARTITION_COLUMNS))
        .withColumn("inputProps", lineage_props)
        .select(*schemas.ACTIVITY.names)
    )


def decode_with_lineage(
    messages: DataFrame, *batch_columns: str, layout: Layout = Layout.PAGE_FIRST
) -> DataFrame:
    """Decode stored messages, setting each event's `inputProps` to its batch's offset range."""
    activity = decode_messages(
        messages, *batch_columns, *PARTITION_COLUMNS, layout=layout
    )
    return with_lineage(
        activity,
        LookupTable.of(offset_ranges(messages, *batch_columns)),
        *batch_columns
    )


def flatten_lineage(activity: DataFrame) -> DataFrame:
    """Convert activity to the archive schema: drop `ts_ms`, flatten `inputProps` into columns."""
    return activity.select(
        "timestamp_hour", *schemas.TEXT_FIELDS, *lineage_columns(F.col("inputProps"))
    )


def resume_offsets(archive: DataFrame) -> DataFrame:
    """Return the next offset after the archived ranges for each `topic` and `kafkapartition`."""
    return (
        archive.select(
            "topic", "kafkapartition", parse_offset(F.col("untiloffset")).alias("until")
        )
        .dropna()
        .groupBy("topic", "kafkapartition")
        .agg(F.max("until").alias("resume_offset"))
    )


def _with_partition_string(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "kafkapartition", F.col("kafka_partition").cast("string")
    )


def _mark_pending(messages: DataFrame, resume_lookup: LookupTable) -> DataFrame:
    joined = resume_lookup.join(
        _with_partition_string(messages), ["topic", "kafkapartition"], "left"
    )
    is_pending = F.col("kafka_offset") >= F.col("resume_offset")
    return joined.withColumn("pending", F.coalesce(is_pending, F.lit(True)))


def filter_unarchived(messages: DataFrame, resume_lookup: LookupTable) -> DataFrame:
    """Keep messages at or after their partition's resume offset, or all of them if it has none."""
    return (
        _mark_pending(messages, resume_lookup)
        .filter("pending")
        .select(*messages.columns)
    )


def backlog_report(resume_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Report each partition's resume offset, pending messages and offsets dropped by the broker."""
    backlog = (
        _mark_pending(messages.select(*POSITION_COLUMNS), LookupTable.of(resume_df))
        .groupBy("topic", "kafkapartition")
        .agg(
            F.min("kafka_offset").alias("oldest_offset"),
            F.count_if("pending").alias("pending_messages"),
        )
    )
    offset_gap = F.col("oldest_offset") - F.col("resume_offset")
    return (
        resume_df.join(backlog, ["topic", "kafkapartition"], "full")
        .fillna({"pending_messages": 0})
        .withColumn("lost_offsets", F.when(offset_gap < 0, 0).otherwise(offset_gap))
    )
