"""Event archive maintenance: replay deduplication, small-file compaction and retention.

Each job fully stages its new files before removing any old ones from the archive. Removed files
are retained in the store's `_history`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    COUNT_COLUMNS,
    action_counts,
    sums,
    unique_visitors,
)
from clickloom.functions.time import HOUR_MS, truncating_divide
from clickloom.operators.lineage import resume_offsets
from clickloom.operators.replays import (
    mark_superseded,
    find_replayed_ranges,
    without_replays,
)
from clickloom.operators.rollups import KEY_COLUMNS
from clickloom.operators.skew import join_lookup
from clickloom.session import materialize, get_shuffle_partitions
from clickloom.sources.archive import (
    SOURCE_PARTITIONED,
    EXPIRED_COUNTS,
    EXPIRED_OFFSETS,
    Archive,
)
from clickloom.sources.store import Store, Table

ROWS_PER_FILE = 1_000_000
FILES_PER_COMMIT = 20_000
RETENTION_HOURS = 48


def _batch_file_groups(groups: DataFrame, files_per_commit: int) -> Iterator[list[Row]]:
    """Stream rows with a `files` array to the driver in batches of about `files_per_commit` files."""
    batch, file_count = [], 0
    for group in materialize(groups).toLocalIterator():
        batch.append(group)
        file_count += len(group.files)
        if file_count >= files_per_commit:
            yield batch
            batch, file_count = [], 0
    if batch:
        yield batch


def _flatten_files(groups: list[Row]) -> list[str]:
    return [file for group in groups for file in group.files]


def iter_file_batches(groups: DataFrame, files_per_commit: int) -> Iterator[list[str]]:
    """Iterate over all `files` in batches of about `files_per_commit`, never splitting a group."""
    return map(_flatten_files, _batch_file_groups(groups, files_per_commit))


def write_without_replays(archive: DataFrame, path: str) -> None:
    """Overwrite the archive at `path` with the rows of `archive` that are not superseded.

    `path` may also be the source of `archive`: it stays readable until the new files are complete.
    """
    store = Store.open(archive.sparkSession, path)
    with store.commit() as txn:
        txn.replace(
            SOURCE_PARTITIONED, store.read(SOURCE_PARTITIONED), without_replays(archive)
        )


def drop_replays(
    spark: SparkSession, path: str, files_per_commit: int = FILES_PER_COMMIT
) -> int:
    """Remove superseded rows from a stored archive, rewriting only the files that contain them.

    Returns the number of files rewritten.
    """
    store = Store.open(spark, path)
    replayed_ranges = materialize(find_replayed_ranges(store.read(SOURCE_PARTITIONED)))
    marked_rows = mark_superseded(store.read_files(SOURCE_PARTITIONED), replayed_ranges)
    affected_files = (
        marked_rows.filter("superseded")
        .select(F.array("file").alias("files"))
        .distinct()
    )
    num_rewritten = 0
    for files in iter_file_batches(affected_files, files_per_commit):
        live_rows = mark_superseded(
            store.read_files(SOURCE_PARTITIONED, files), replayed_ranges
        ).filter("NOT superseded")
        with store.commit() as txn:
            txn.append(SOURCE_PARTITIONED, live_rows)
            txn.retire(files)
        num_rewritten += len(files)
    return num_rewritten


def _plan_compaction_groups(
    df: DataFrame, table: Table, rows_per_file: int
) -> DataFrame:
    """Bin-pack each partition's files into groups of two or more totaling about `rows_per_file` rows."""
    preceding_window = (
        Window.partitionBy(*table.partition_by)
        .orderBy(F.desc("row_count"), "file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.coalesce(F.sum("row_count").over(preceding_window), F.lit(0))
    return (
        df.groupBy(*table.partition_by, "file")
        .agg(F.count("*").alias("row_count"))
        .withColumn("slot", truncating_divide(rows_before, rows_per_file))
        .groupBy(*table.partition_by, "slot")
        .agg(F.collect_list("file").alias("files"), *sums("row_count"))
        .filter(F.size("files") > 1)
    )


def _compact_groups(store: Store, table: Table, groups: list[Row]) -> None:
    spark = store.spark
    group_id_by_file = {
        file: group_id for group_id, group in enumerate(groups) for file in group.files
    }
    files = list(group_id_by_file)
    targets = spark.createDataFrame(
        pa.table({"file": files, "target": list(group_id_by_file.values())})
    )
    num_partitions = min(len(groups), get_shuffle_partitions(spark))
    df = join_lookup(store.read_files(table, files), targets, ["file"])
    with store.commit() as txn:
        txn.append(table, df.repartition(num_partitions, "target"), rebalance=False)
        expected_count = sum(group.row_count for group in groups)
        written_count = txn.staged(table).count()
        if written_count != expected_count:
            raise RuntimeError(
                f"compaction wrote {written_count} of {expected_count} rows; nothing changed"
            )
        txn.retire(files)


def compact(
    spark: SparkSession,
    path: str,
    table: Table = SOURCE_PARTITIONED,
    rows_per_file: int = ROWS_PER_FILE,
    files_per_commit: int = FILES_PER_COMMIT,
) -> int:
    """Compact each partition to at most ceil(row count / `rows_per_file`) files.

    Files that are already full are not rewritten, and large partitions are rewritten in parallel.
    Returns the number of input files compacted.
    """
    store = Store.open(spark, path)
    compaction_groups = _plan_compaction_groups(
        store.read_files(table), table, rows_per_file
    )
    num_compacted = 0
    for groups in _batch_file_groups(compaction_groups, files_per_commit):
        _compact_groups(store, table, groups)
        num_compacted += len(_flatten_files(groups))
    return num_compacted


def folder_report(
    spark: SparkSession, path: str, table: Table = SOURCE_PARTITIONED
) -> DataFrame:
    """Return row, write, unique visitor and data file counts for each archive partition."""
    return (
        Store.open(spark, path)
        .read_files(table)
        .groupBy(*table.partition_by)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("write_id").alias("writes"),
            unique_visitors(),
            F.count_distinct("file").alias("data_files"),
        )
    )


def expire(
    spark: SparkSession,
    path: str,
    table: Table = SOURCE_PARTITIONED,
    keep_hours: int = RETENTION_HOURS,
    now_ms: int | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> int:
    """Replace the raw rows of hours older than `keep_hours` with hourly counts per product.

    Age is measured from `now_ms`, which defaults to the archive's latest hour. Pass the wall-clock
    time if client clock skew can produce future timestamps. The highest offset of each topic
    partition is retained so that streams can still resume. Replayed rows are included in the
    counts, so run `drop_replays` first. Returns the number of files expired.
    """
    store = Store.open(spark, path)
    df = store.read_files(table)
    if now_ms is None:
        now_ms = df.agg(F.max("timestamp_hour")).first()[0] or 0
    expired_rows = df.filter(
        F.col("timestamp_hour") < max(now_ms - keep_hours * HOUR_MS, -(2**63))
    )
    files_by_hour = expired_rows.groupBy("timestamp_hour").agg(
        F.collect_set("file").alias("files")
    )
    num_expired = 0
    for files in iter_file_batches(files_by_hour, files_per_commit):
        batch_df = store.read_files(table, files)
        latest_write_id = F.max("write_id").alias("write_id")
        with store.commit() as txn:
            counts = batch_df.groupBy(*KEY_COLUMNS).agg(
                *action_counts(), unique_visitors(), latest_write_id
            )
            txn.append(EXPIRED_COUNTS, counts)
            txn.append(EXPIRED_OFFSETS, resume_offsets(batch_df))
            txn.retire(files)
        num_expired += len(files)
    return num_expired


def read_hourly_history(
    spark: SparkSession, path: str, table: Table = SOURCE_PARTITIONED
) -> DataFrame:
    """Return counts and unique visitors for every hour, whether it is `expired` or still has `raw_rows`.

    Visitors in late events for an expired hour cannot be deduplicated against those already
    counted, so `unique_visitors` is then an upper bound.
    """
    archive = Archive.at(spark, path, table)
    raw_counts = archive.rows.groupBy(*KEY_COLUMNS)
    raw_counts = raw_counts.agg(
        *action_counts(), unique_visitors(), F.count("*").alias("raw_rows")
    )
    expired_counts = archive.expired_counts.drop("write_id").withColumn(
        "raw_rows", F.lit(0)
    )
    return (
        raw_counts.unionByName(expired_counts)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *sums(*COUNT_COLUMNS, "unique_visitors"),
            F.bool_or(F.col("raw_rows") == 0).alias("expired"),
            *sums("raw_rows"),
        )
    )
