"""Helpers for starting streaming queries with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickloom.session import (
    configured,
    get_listing_settings,
    scratch_scope,
    get_shuffle_partitions,
)
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.store import ChangeSet, Store

BATCH_INTERVAL = "4 seconds"
ZERO_INTERVAL = "0 seconds"

# Use RocksDB to keep unbounded state on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """Trigger, checkpoint and state settings for a streaming query.

    The query triggers every `interval` until stopped or, with `drain`, stops after processing all
    available data. It resumes from `checkpoint` if one exists, and fails if it is unreadable.
    `state_partitions` defaults to the session's shuffle partition count. Each state partition adds
    overhead to every batch, and the count cannot change once a checkpoint exists.
    """

    checkpoint: str
    drain: bool = False
    interval: str = BATCH_INTERVAL
    state_partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    number: int
    commit_name: str
    """Idempotency key: unique per batch and checkpoint, and stable across replays."""


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, options: RunOptions
) -> StreamingQuery:
    checkpoint = HadoopPath(spark, options.checkpoint)
    if (checkpoint / "offsets").children() and not (checkpoint / "metadata").exists():
        raise RuntimeError(
            f"the checkpoint {checkpoint} has lost its metadata; use a new one"
        )
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    num_partitions = options.state_partitions or get_shuffle_partitions(spark)
    settings = _STATE_SETTINGS | get_listing_settings(spark)
    with configured(
        spark, {**settings, "spark.sql.shuffle.partitions": num_partitions}
    ):
        return (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )


def start_file_sink(
    stream_df: DataFrame, path: str, options: RunOptions, *partition_by: str
) -> StreamingQuery:
    """Append to a Parquet table using Spark's built-in exactly-once file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start_query(stream_df.sparkSession, writer, options)


def read_file_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the committed rows of a table written by `start_file_sink`."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def start_foreach_batch(
    stream_df: DataFrame,
    options: RunOptions,
    handler: Callable[[DataFrame, MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` for each micro-batch. The last batch is replayed after a crash.

    The handler's scratch tables are deleted after each batch, so the query can run indefinitely.
    """
    metadata_path = HadoopPath(stream_df.sparkSession, options.checkpoint) / "metadata"

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        query_id = json.loads(metadata_path.read_text())["id"]
        # Spark disables AQE for stateful streams. Re-enable it for the handler's batch queries.
        with configured(spark, {"spark.sql.adaptive.enabled": "true"}), scratch_scope(
            spark
        ):
            handler(batch_df, MicroBatch(batch_no, f"{query_id}-{batch_no}"))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, options)


def start_store_sink(
    stream_df: DataFrame,
    path: str,
    options: RunOptions,
    write_batch: Callable[[DataFrame, int, ChangeSet], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to the store at `path` as one commit, unless already committed."""
    store = Store.open(stream_df.sparkSession, path, long_running=True)

    def commit_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if store.has_commit(batch.commit_name):
            # Force evaluation: Spark only updates its state store if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch.commit_name) as changes:
            write_batch(batch_df, batch.number, changes)

    return start_foreach_batch(stream_df, options, commit_batch, output_mode)
