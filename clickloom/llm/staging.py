"""Intermediate tables and binary files, written through Spark to tolerate executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.session import configured, new_scratch_path, get_shuffle_partitions
from clickloom.sources.filesystem import HadoopPath, parallel_map

# Clean up a step's shuffle files as soon as its table is written. Rows can be megabytes wide, so
# Parquet must check its buffer size after every row.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")


class StagingArea:
    """A new subdirectory of the shared scratch path for one operator call's intermediate tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = HadoopPath(spark, new_scratch_path(spark, purpose))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back, truncating its lineage."""
        path = str(self._folder / uuid.uuid4().hex)
        with configured(self._spark, _WRITE_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Like `store`, but bucket by `key` so that later joins on it do not shuffle wide rows."""
        table_name = f"staging_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(get_shuffle_partitions(self._spark), key).format(
            "parquet"
        )
        with configured(self._spark, _WRITE_CONF):
            writer.option("path", str(self._folder / table_name)).saveAsTable(
                table_name
            )
        bucketed_df = self._spark.table(table_name)
        # The table is external, so dropping it only removes the catalog entry.
        self._spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def discard(self) -> None:
        self._folder.delete()


@contextmanager
def temporary_staging(spark: SparkSession, purpose: str) -> Iterator[StagingArea]:
    """Yield a staging area and delete its tables on exit."""
    staging = StagingArea(spark, purpose)
    try:
        yield staging
    finally:
        staging.discard()


def make_block_id(block_index: int) -> int:
    """Return an id for block `block_index` of the current task that is unique across partitions."""
    return TaskContext.get().partitionId() << 32 | block_index


def write_binary_files(
    chunks: DataFrame,
    output_dir: str,
    extension: str,
    separator: str,
    chunks_per_file: int,
) -> None:
    """Write the `chunk` column to a new directory, with `separator` after each value.

    Uses Spark's text writer because it passes bytes through unchanged, works on every file system
    and commits each task once. The part files are then renamed sequentially in row order.
    """
    writer = chunks.select(F.col("chunk").cast("string")).write.option(
        "compression", "none"
    )
    with configured(chunks.sparkSession, _WRITE_CONF):
        writer.option("maxRecordsPerFile", chunks_per_file).text(
            output_dir, lineSep=separator
        )
    output_path = HadoopPath(chunks.sparkSession, output_dir)
    part_files = sorted(
        (int(match[1]), int(match[2]), match[0])
        for match in map(_PART_FILE_PATTERN.fullmatch, output_path.children())
        if match
    )
    parallel_map(
        lambda i: (output_path / part_files[i][2]).move_to(
            output_path / f"{i:09d}{extension}"
        ),
        range(len(part_files)),
    )


def read_binary_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Return `path` and `content` for files with `extension`. Tasks load whole files in memory."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{extension}")
    return reader.load(path).select("path", "content")
