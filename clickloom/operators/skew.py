"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which is not the case right after an aggregation. This module therefore detects hot keys by
sampling and salts them. The sample affects only how work is distributed, never the results.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from clickloom.session import (
    materialize_with_metrics,
    persisted,
    get_shuffle_partitions,
)

# Spark config keys and their defaults.
HOT_KEY_ROWS_CONF = ("spark.clickloom.hotKeyRows", "50000")
BROADCAST_ROWS_CONF = ("spark.clickloom.broadcastRows", "200000")

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALT_COLUMN = f"_salt_{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class HotKeys:
    """Values of `columns` that are too frequent for a single task, identified by hash.

    `ways` is the number of salt buckets, and `rows` is the estimated total row count of these keys.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    ways: int
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes) if self else F.lit(False)

    @property
    def join_columns(self) -> list[str]:
        return [*self.columns, _SALT_COLUMN] if self else list(self.columns)

    def scatter(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Assign each hot-key row to one of `ways` salt buckets.

        By default the salt is derived from the input partition ID. This also spreads identical
        rows and, unlike a random salt, is deterministic across task retries.
        """
        if not self:
            return df
        salt_source = F.spark_partition_id() if by is None else F.hash(by)
        return df.withColumn(
            _SALT_COLUMN,
            F.when(self.matches, F.pmod(salt_source, self.ways)).otherwise(0),
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self:
            return lookup
        max_salt = F.when(self.matches, self.ways - 1).otherwise(0)
        return lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed `df` with `lookup`, salting hot keys to spread them across tasks."""
        return (
            self.scatter(df)
            .join(self.replicate(lookup), self.join_columns, how)
            .drop(_SALT_COLUMN)
        )


def find_hot_keys(df: DataFrame, *columns: str, tasks: int = 0) -> HotKeys:
    """Find keys with more than a quarter of the average row count per shuffle partition.

    At most four keys per partition can be that frequent, which bounds what is collected to the
    driver. Setting `tasks` above the session's shuffle partition count lowers the threshold.
    """
    spark = df.sparkSession
    num_partitions = max(get_shuffle_partitions(spark), tasks)
    max_hot_keys = 4 * num_partitions
    min_rows = int(spark.conf.get(*HOT_KEY_ROWS_CONF))
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_counts = (
        df.select(*columns)
        .sample(sample_fraction, seed=0)
        .select(F.xxhash64(*columns).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") >= min_rows * sample_fraction)
        .orderBy(F.desc("sampled"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    total_sampled = top_counts[0].sampled if top_counts else 0
    hot_key_counts = [
        row
        for row in top_counts
        if row.key is not None and row.sampled * max_hot_keys > total_sampled
    ]
    estimated_rows = round(sum(row.sampled for row in hot_key_counts) / sample_fraction)
    return HotKeys(
        columns,
        tuple(row.key for row in hot_key_counts),
        num_partitions,
        estimated_rows,
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(df[field.name]), F.lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.coalesce(F.octet_length(F.to_json(df[field.name])), F.lit(0))
    return row_bytes


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per join key, computed once, with its size measured on the executors."""

    table: DataFrame
    rows: int
    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        materialized, metrics = materialize_with_metrics(
            table, rows=F.count("*"), bytes=F.sum(_estimate_row_bytes(table))
        )
        return cls._measured(materialized, metrics["rows"], metrics["bytes"])

    @classmethod
    @contextmanager
    def cached(cls, table: DataFrame) -> Iterator[Self]:
        """Yield a lookup table cached on the executors for the `with` block instead of written to files."""
        with persisted(table):
            (metrics,) = table.agg(
                F.count("*"), F.sum(_estimate_row_bytes(table))
            ).collect()
            yield cls._measured(table, *metrics)

    @classmethod
    def _measured(
        cls, table: DataFrame, row_count: int, size_bytes: int | None
    ) -> Self:
        max_rows = int(table.sparkSession.conf.get(*BROADCAST_ROWS_CONF))
        return cls(
            table,
            row_count,
            row_count <= max_rows and (size_bytes or 0) <= MAX_BROADCAST_BYTES,
        )

    def renamed(self, *columns: str) -> Self:
        return replace(self, table=self.table.toDF(*columns))

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df` with this table (`how`: inner, left, semi or anti).

        A small table is broadcast, which avoids shuffling `df`. A larger one uses a shuffle join,
        with the hot keys of `df` salted.
        """
        if self.small:
            return df.join(F.broadcast(self.table), list(on), how)
        return find_hot_keys(df, *on).join(df, self.table, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a single-use lookup table. See `LookupTable.join`."""
    return LookupTable.of(lookup).join(df, on, how)
