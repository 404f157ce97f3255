"""The event archive that the streaming job appends to."""

import time
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickloom import schemas
from clickloom.operators.lineage import flatten_lineage, resume_offsets
from clickloom.sources.store import Store, Table, create_empty_df

# Kafka events are partitioned by topic, Kafka partition and hour.
SOURCE_PARTITIONED = Table(
    schemas.ARCHIVE, ("topic", "kafkapartition", "timestamp_hour")
)
# Events from log files have no offsets, so they are partitioned by hour only.
HOUR_PARTITIONED = Table(schemas.ARCHIVE, ("timestamp_hour",))

# Aggregates of expired rows. They are stored inside the archive so that a single commit both writes
# them and removes the raw rows. `write_id` identifies the latest append among those rows.
EXPIRED_COUNTS = Table(
    StructType([*schemas.HOURLY_SUMMARY, StructField("write_id", schemas.LONG)]),
    name="_expired/counts",
)
EXPIRED_OFFSETS = Table(
    schemas.build_schema(
        topic=schemas.TEXT, kafkapartition=schemas.TEXT, resume_offset=schemas.LONG
    ),
    name="_expired/offsets",
)


def to_archive_rows(activity_df: DataFrame) -> DataFrame:
    """Convert activity to archive rows that share a `write_id`, the current time in microseconds."""
    return flatten_lineage(activity_df).withColumn(
        "write_id", F.lit(time.time_ns() // 1000)
    )


def read_archive(
    spark: SparkSession, path: str, layout: Table = SOURCE_PARTITIONED
) -> DataFrame:
    """Read the raw rows as `schemas.ARCHIVE`. The result supports partition pruning."""
    return Store(spark, path).read(layout)


@dataclass(frozen=True)
class Archive:
    """The full archive history: the raw `rows`, plus the counts and offsets of expired rows."""

    rows: DataFrame
    expired_counts: DataFrame
    expired_offsets: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, layout: Table = SOURCE_PARTITIONED
    ) -> Self:
        return cls(
            *map(Store(spark, path).read, (layout, EXPIRED_COUNTS, EXPIRED_OFFSETS))
        )

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Create an archive from `rows`, with no expired data."""
        tables = (EXPIRED_COUNTS, EXPIRED_OFFSETS)
        return cls(
            rows,
            *(create_empty_df(rows.sparkSession, table.schema) for table in tables)
        )

    def resume_offsets(self) -> DataFrame:
        """Return the next offset to archive for each `topic` and `kafkapartition`."""
        return (
            resume_offsets(self.rows)
            .unionByName(self.expired_offsets)
            .groupBy("topic", "kafkapartition")
            .agg(F.max("resume_offset").alias("resume_offset"))
        )
