"""Ingestion health metrics and a dead-letter table for rejected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from clickloom import schemas
from clickloom.functions.actions import COUNTED_ACTIONS
from clickloom.operators.codec import BAD_TIME, NULL_PAYLOAD, WRONG_FIELD_COUNT
from clickloom.operators.lineage import PARTITION_COLUMNS
from clickloom.session import persisted
from clickloom.sources.store import ChangeSet, Store, Table
from clickloom.streaming.runner import RunOptions, start_store_sink

_METRIC_COLUMNS = (
    "messages",
    "null_payloads",
    "wrong_shape",
    "bad_time",
    "valid_messages",
    "unknown_actions",
    "newest_ts_ms",
    "newest_append_ms",
)
HEALTH = Table(
    schemas.build_schema(
        batch_no=schemas.LONG,
        topic=schemas.TEXT,
        kafka_partition=schemas.LONG,
        **dict.fromkeys(_METRIC_COLUMNS, schemas.LONG),
    ),
    name="health",
)
DEAD_LETTERS = Table(
    StructType([*schemas.RECORDED_MESSAGES, StructField("reason", schemas.TEXT)]),
    name="dead_letters",
)


def _compute_health_metrics(parsed: DataFrame) -> DataFrame:
    reason = F.col("reason")
    is_unknown_action = reason.isNull() & ~F.col("action").isin(
        *COUNTED_ACTIONS.values()
    )
    return parsed.groupBy("batch_no", *PARTITION_COLUMNS).agg(
        F.count("*").alias("messages"),
        F.count_if(reason == NULL_PAYLOAD).alias("null_payloads"),
        F.count_if(reason == WRONG_FIELD_COUNT).alias("wrong_shape"),
        F.count_if(reason == BAD_TIME).alias("bad_time"),
        F.count_if(reason.isNull()).alias("valid_messages"),
        F.count_if(is_unknown_action).alias("unknown_actions"),
        F.max("ts_ms").alias("newest_ts_ms"),
        F.max("append_ms").alias("newest_append_ms"),
    )


def start_ingest_health(
    parsed: DataFrame, path: str, options: RunOptions
) -> StreamingQuery:
    """Append per-partition metrics and unmodified rejected messages for each micro-batch.

    Expects the output of `parse_messages`, which still includes malformed messages.
    """
    is_rejected = F.col("reason").isNotNull()

    def write_batch(batch_df: DataFrame, batch_no: int, changes: ChangeSet) -> None:
        with persisted(batch_df):
            tagged_df = batch_df.withColumn("batch_no", F.lit(batch_no))
            changes.append(HEALTH, _compute_health_metrics(tagged_df))
            changes.append(DEAD_LETTERS, tagged_df.filter(is_rejected))

    # Only dead letters need their payload, so null out the other payloads before caching.
    projected_df = parsed.select(*schemas.MESSAGES.names, "ts_ms", "action", "reason")
    pruned_df = projected_df.withColumn(
        "payload", F.when(is_rejected, F.col("payload"))
    )
    return start_store_sink(pruned_df, path, options, write_batch)


def read_ingest_health(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(HEALTH)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(DEAD_LETTERS)
