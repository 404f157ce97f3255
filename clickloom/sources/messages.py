"""Sources and sinks for messages (`schemas.MESSAGES`), backed by Kafka or Parquet files."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.session import configured, get_listing_settings
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.store import Store, Table
from clickloom.sources.textfiles import FILE_STREAM_OPTIONS

CONNECTOR = "kafka"
DEFAULT_TOPIC = "weblogs-text"
DEFAULT_CLIENT_ID = "WebLogProducer"

# Sentinel for a partition's earliest offset in the Kafka `startingOffsets` option.
_EARLIEST_OFFSET = -2


class StartPosition(StrEnum):
    """Starting position for a job with no checkpoint. A checkpoint always takes precedence."""

    EARLIEST = "earliest"
    LATEST = "latest"
    ARCHIVE = "archive"


@dataclass(frozen=True)
class KafkaTopic:
    """One or more comma-separated Kafka topics. Requires the `spark-sql-kafka-0-10` package.

    `partitions` maps each topic to its partition count, so a job resuming from its archive can seek
    to the right offsets. Without it, the job reads from the start and skips archived messages.
    """

    brokers: str
    topic: str = DEFAULT_TOPIC
    client_id: str = DEFAULT_CLIENT_ID
    max_messages_per_batch: int | None = None
    partitions: Mapping[str, int] = field(default_factory=dict)
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, starting_offsets: str = StartPosition.EARLIEST
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": str(starting_offsets),
        }
        if self.max_messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options | dict(self.extra_options)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            "kafka.client.id": self.client_id,
            "kafka.acks": "all",
            **self.extra_options,
        }

    def seek_offsets(self, resume_offsets_df: DataFrame) -> str:
        """Build the `startingOffsets` value that resumes each partition at its `resume_offset`."""
        if not self.partitions:
            return StartPosition.EARLIEST
        offsets = {
            topic: dict.fromkeys(map(str, range(num_partitions)), _EARLIEST_OFFSET)
            for topic, num_partitions in self.partitions.items()
        }
        for row in resume_offsets_df.filter(
            F.col("topic").isin(*offsets)
        ).toLocalIterator():
            if row.kafkapartition in offsets[row.topic]:
                offsets[row.topic][row.kafkapartition] = row.resume_offset
        return json.dumps(offsets)

    def stream(
        self, spark: SparkSession, starting_offsets: str = StartPosition.EARLIEST
    ) -> DataFrame:
        # Without `minPartitions`, each Kafka partition is read by one task regardless of skew.
        options = {"minPartitions": spark.sparkContext.defaultParallelism}
        options |= self.read_options(starting_offsets)
        reader = spark.readStream.format(CONNECTOR).options(**options)
        append_ms = F.unix_millis("timestamp")
        return reader.load().select(
            "topic",
            F.col("partition").cast("long").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            # Legacy message formats have no timestamp, which Kafka reports as -1.
            F.when(append_ms >= 0, append_ms).alias("append_ms"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
        )

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each `payload` without a key and wait for all in-sync replicas to acknowledge."""
        records_df = payloads_df.select(F.col("payload").alias("value"))
        records_df.write.format(CONNECTOR).options(**self.write_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class MessageFiles:
    """A message source backed by a Parquet file or a directory that may receive new files."""

    path: str
    max_bytes_per_batch: int | None = 64 * 1024**3

    def stream(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if HadoopPath(spark, path).is_file():
            # A file stream requires a directory or a glob, so convert the file name to a glob.
            directory, separator, name = path.rpartition("/")
            path = f"{directory}{separator}{{{name}}}"
        reader = spark.readStream.schema(schemas.MESSAGES).options(
            **FILE_STREAM_OPTIONS
        )
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        with configured(spark, get_listing_settings(spark)):
            return reader.parquet(path)


@dataclass(frozen=True)
class Outbox:
    """A table-backed sink used in place of a Kafka topic when no broker is available."""

    path: str
    topic: str = DEFAULT_TOPIC

    TABLE = Table(
        schemas.build_schema(
            topic=schemas.TEXT, msg_key=schemas.BYTES, payload=schemas.BYTES
        )
    )

    def publish(self, payloads_df: DataFrame) -> None:
        messages_df = payloads_df.withColumns(
            {"topic": F.lit(self.topic), "msg_key": F.lit(None).cast("binary")}
        )
        with Store.open(payloads_df.sparkSession, self.path).commit() as change_set:
            change_set.append(self.TABLE, messages_df)

    def read(self, spark: SparkSession) -> DataFrame:
        return Store(spark, self.path).read(self.TABLE)


MessageSource = KafkaTopic | MessageFiles
MessageSink = KafkaTopic | Outbox
