"""Plain partitioned Parquet tables with crash-safe, replay-safe commits.

Spark's append mode duplicates rows when a batch is replayed, and its overwrite mode deletes old
files before the new ones are in place. Jobs use this commit protocol instead:

1. Spark writes the new files to `_staging/<id>`, which readers ignore.
2. An atomic rename to `_pending/<name>` commits the change.
3. The new files are moved into the tables, and then the files they replace are moved out. If this
   is interrupted, the next job that opens the store completes it. Until then, `Store.read` returns
   the committed state by excluding the replaced files and including the pending ones.
4. The directory is renamed to `_history/<name>`. It holds the replaced files and serves as the
   commit marker for that name.

Files from earlier runs are never deleted; expire `_history` with storage lifecycle rules.
Like streaming checkpoints, this protocol requires a file system with atomic renames.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clickloom.session import configured, get_listing_settings, persisted
from clickloom.sources.filesystem import HadoopPath, parallel_map

_REPLACED_MANIFEST = "_replaced.json"
_REPLACED_DIR = "_replaced"
_COMPACTION_FILE_THRESHOLD = 8
_NON_DATA_NAMES = {_REPLACED_MANIFEST, _REPLACED_DIR, "_SUCCESS"}

# In partition paths, empty strings and Spark's null placeholder are indistinguishable from null.
# Escape these values with a prefix that no Kafka topic can start with.
_ESCAPE_CHAR = "~"
_AMBIGUOUS_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")

# File-open overhead dominates small writes, so use all cores even when there is little data.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8KB"}


@dataclass(frozen=True)
class Table:
    """A table located at the store root, or in the subdirectory `name` of a multi-table store."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    name: str = ""

    @property
    def text_partitions(self) -> list[str]:
        return [
            c
            for c in self.partition_by
            if isinstance(self.schema[c].dataType, StringType)
        ]


def _escape(value: Column) -> Column:
    needs_escape = value.isin(*_AMBIGUOUS_PARTITION_VALUES) | value.startswith(
        _ESCAPE_CHAR
    )
    return F.when(needs_escape, F.concat(F.lit(_ESCAPE_CHAR), value)).otherwise(value)


def _unescape(value: Column) -> Column:
    return F.when(value.startswith(_ESCAPE_CHAR), F.substr(value, F.lit(2))).otherwise(
        value
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _scan(
    spark: SparkSession,
    table: Table,
    base_path: HadoopPath,
    paths: list[HadoopPath],
    *extra_columns: Column,
) -> DataFrame:
    if not paths:
        null_metadata = F.lit(None).cast("struct<file_path:string>")
        df = create_empty_df(spark, table.schema).withColumn("_metadata", null_metadata)
    else:
        with configured(spark, get_listing_settings(spark)):
            reader = spark.read.schema(table.schema).option("basePath", str(base_path))
            df = reader.parquet(*map(str, paths))
    columns = [
        (
            _unescape(F.col(name)).alias(name)
            if name in table.text_partitions
            else F.col(name)
        )
        for name in table.schema.names
    ]
    return df.select(*columns, *extra_columns)


def _list_partitions(table_dir: HadoopPath, table: Table) -> list[int]:
    prefix = f"{table.partition_by[0]}="
    return [
        int(name.removeprefix(prefix))
        for name in table_dir.children()
        if name.startswith(prefix)
    ]


class ChangeSet:
    """The files added and replaced by a single commit."""

    def __init__(self, store: "Store", staging: HadoopPath):
        self.store = store
        self.staging = staging
        self.replaced: list[str] = []
        self.replacements: list[str] = []

    def append(self, table: Table, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows. Rebalancing avoids small files and splits skewed partitions across tasks."""
        rows = rows.select(*table.schema.names).to(table.schema)
        rows = rows.withColumns(
            {name: _escape(F.col(name)) for name in table.text_partitions}
        )
        settings = {}
        if rebalance and table.partition_by:
            rows = rows.hint("rebalance", *table.partition_by)
            settings = _WRITE_SETTINGS
        with configured(rows.sparkSession, settings):
            writer = rows.write.mode("append").partitionBy(*table.partition_by)
            writer.parquet(str(self.staging / table.name))

    def staged(self, table: Table) -> DataFrame:
        """Read the rows staged so far from their files."""
        table_dir = self.staging / table.name
        return _scan(self.store.spark, table, table_dir, [table_dir])

    def staged_partitions(self, table: Table) -> list[int]:
        """List the values of the first partition column in the staged rows."""
        return _list_partitions(self.staging / table.name, table)

    def retire(self, files: list[str]) -> None:
        """Mark data files, given as URIs, for removal from their table."""
        self.replaced += self.store.root.relative(files)

    def replace(self, table: Table, existing_df: DataFrame, rows: DataFrame) -> None:
        """Replace the input files of `existing_df`, a result of `Store.read`, with `rows`."""
        self.append(table, rows)
        self.retire(existing_df.inputFiles())
        if self.store.long_running:
            self.replacements += self.staging.relative(self.staged(table).inputFiles())

    def merge(
        self, table: Table, rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> None:
        """Upsert `rows`, which must be unique by `keys`, rewriting only the affected partitions.

        When a key already exists, `agg_exprs` combine the existing and new rows.
        """
        with persisted(rows):
            existing_df = self.store.read_partitions_of(table, rows)
            if existing_df.inputFiles():
                rows = existing_df.unionByName(rows).groupBy(*keys).agg(*agg_exprs)
            self.replace(table, existing_df, rows)

    def accumulate(
        self, table: Table, rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> None:
        """Upsert `rows` into a merge-on-read table, which is read with `Store.read_combined`.

        Rows are appended to avoid the rewrite cost of `merge`. A partition is compacted to one row
        per key only once it reaches the file threshold. Requires a single integer partition column.
        """
        self.append(table, rows)
        affected_files = self.store.read(
            table, self.staged_partitions(table)
        ).inputFiles()
        file_counts = Counter(
            path.split("/")[-2] for path in self.store.root.relative(affected_files)
        )
        to_compact = [
            d.partition("=")[2]
            for d, n in file_counts.items()
            if n >= _COMPACTION_FILE_THRESHOLD
        ]
        existing_df = self.store.read(table, to_compact)
        if to_compact:
            self.append(table, existing_df.groupBy(*keys).agg(*agg_exprs))
            self.retire(existing_df.inputFiles())
        if self.store.long_running:
            self.replacements += self.staging.relative(self.staged(table).inputFiles())


class Store:
    """A directory of one or more tables that are committed together. Allows one writer at a time.

    A `long_running` writer, such as a stream, deletes its own obsolete files instead of letting
    them accumulate in `_history`.
    """

    def __init__(self, spark: SparkSession, root: str, long_running: bool = False):
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self.long_running = long_running
        self._own_files: set[str] = set()
        self._own_receipt: HadoopPath | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, long_running: bool = False
    ) -> "Store":
        """Open the store for writing, first completing any interrupted commits."""
        store = cls(spark, root, long_running)
        for name in (store.root / "_pending").children():
            store._publish(name)
        return store

    def _as_committed(
        self, table: Table, scan: Callable[[HadoopPath], DataFrame]
    ) -> DataFrame:
        """Read a consistent snapshot of the table with `scan`, including pending commits.

        Files are listed eagerly. If a writer moves one before it is read, the read fails rather
        than returning a mix of old and new rows.
        """
        pending_dir = self.root / "_pending"
        history_dir = self.root / "_history"
        while True:
            commit_state = history_dir.modified_ms(), pending_dir.children()
            pending_dfs = [
                scan(pending_dir / name / table.name) for name in commit_state[1]
            ]
            manifests = [
                pending_dir / name / _REPLACED_MANIFEST for name in commit_state[1]
            ]
            replaced = {
                path
                for manifest in manifests
                for path in json.loads(manifest.read_text())
            }
            published_df = scan(self.root / table.name)
            if replaced:
                active_files = [
                    path
                    for path in self.root.relative(published_df.inputFiles())
                    if path not in replaced
                ]
                published_df = _scan(
                    self.spark,
                    table,
                    self.root / table.name,
                    [self.root / f for f in active_files],
                )
            if commit_state == (history_dir.modified_ms(), pending_dir.children()):
                return reduce(
                    lambda acc, df: acc.unionByName(df), pending_dfs, published_df
                )

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, optionally pruned on its first partition column."""
        names = (
            [""]
            if partitions is None
            else [f"{table.partition_by[0]}={v}" for v in partitions]
        )

        def scan(table_dir: HadoopPath) -> DataFrame:
            paths = [table_dir / name for name in names]
            existing_paths = compress(paths, parallel_map(HadoopPath.exists, paths))
            return _scan(self.spark, table, table_dir, list(existing_paths))

        return self._as_committed(table, scan)

    def read_combined(
        self, table: Table, keys: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Read a table written with `ChangeSet.accumulate`, aggregating to one row per key."""
        return self.read(table).groupBy(*keys).agg(*agg_exprs)

    def read_partitions_of(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` belong to. Collects one value per partition."""
        partition_values = rows.select(table.partition_by[0]).distinct().collect()
        return self.read(table, [value for (value,) in partition_values])

    def read_files(self, table: Table, files: list[str] | None = None) -> DataFrame:
        """Read the table or selected files, adding each row's file URI as `file`. For writers."""
        table_dir = self.root / table.name
        if files is None:
            paths = [table_dir] if table_dir.exists() else []
        else:
            paths = [table_dir / path for path in table_dir.relative(files)]
        return _scan(
            self.spark,
            table,
            table_dir,
            paths,
            F.col("_metadata.file_path").alias("file"),
        )

    def partitions(self, table: Table) -> list[int]:
        """List the stored values of the table's first partition column, which must be an integer."""
        return _list_partitions(self.root / table.name, table)

    def set_aside(self) -> list[str]:
        """Return globs for replaced and orphaned files, safe to delete while no job is writing."""
        return [f"{self.root}/_history/*/{_REPLACED_DIR}", f"{self.root}/_staging/*"]

    def has_commit(self, name: str) -> bool:
        return (self.root / "_history" / name).exists()

    @contextmanager
    def commit(self, name: str | None = None) -> Iterator[ChangeSet]:
        """Yield a change set and commit it atomically, or roll it back if the block raises."""
        if name is not None and self.has_commit(name):
            raise ValueError(f"{self.root} already has a commit named {name}")
        attempt_id = uuid.uuid4().hex
        name = name or attempt_id
        change_set = ChangeSet(self, self.root / "_staging" / attempt_id)
        try:
            yield change_set
            (change_set.staging / _REPLACED_MANIFEST).write_text(
                json.dumps(change_set.replaced)
            )
        except BaseException:
            change_set.staging.delete()
            raise
        change_set.staging.move_to((self.root / "_pending").make_folder() / name)
        holds_older_files = not self._own_files.issuperset(change_set.replaced)
        commit_dir = self._publish(name)
        if self.long_running:
            self._own_files = self._own_files.difference(change_set.replaced).union(
                change_set.replacements
            )
            # Only a stream's latest batch can be replayed, so only its commit marker is needed.
            if self._own_receipt is not None:
                self._own_receipt.delete()
            self._own_receipt = None if holds_older_files else commit_dir

    def _publish(self, name: str) -> HadoopPath:
        pending_dir = self.root / "_pending" / name
        _merge_directories(pending_dir, self.root)
        replaced_dir = pending_dir / _REPLACED_DIR
        replaced = json.loads((pending_dir / _REPLACED_MANIFEST).read_text())
        if replaced:
            replaced_dir.make_folder()

        def move_replaced_file(index: int) -> None:
            if (self.root / replaced[index]).exists():
                (self.root / replaced[index]).move_to(replaced_dir / str(index))

        parallel_map(move_replaced_file, range(len(replaced)))
        commit_dir = (self.root / "_history").make_folder() / name
        pending_dir.move_to(commit_dir)
        return commit_dir


def _merge_directories(source: HadoopPath, target: HadoopPath) -> None:
    """Merge `source` into `target` breadth-first, moving each new directory in a single rename."""

    def list_entries(directory: str) -> list[str]:
        names = (
            name
            for name in (source / directory).children()
            if name not in _NON_DATA_NAMES
        )
        return [f"{directory}/{name}".lstrip("/") for name in names]

    def move_or_descend(path: str) -> list[str]:
        if (target / path).exists():
            return list_entries(path)
        (source / path).move_to(target / path)
        return []

    level = list_entries("")
    while level:
        level = [
            path for entries in parallel_map(move_or_descend, level) for path in entries
        ]
