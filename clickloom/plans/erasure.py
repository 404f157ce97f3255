"""Process erasure requests by deleting the listed visitors from the archive and the raw logs.

Only files containing a listed visitor are rewritten, with one commit per batch, so an interrupted
or repeated run neither loses nor duplicates rows. As with every commit, replaced files are retired
rather than deleted: an erasure is final once its `to_purge` paths are removed, which
`find_unerased_files` verifies. The job's intermediate tables contain the visitor names and are
deleted when it ends.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.operators.lineage import resume_offsets
from clickloom.operators.skew import LookupTable
from clickloom.plans.archive_upkeep import FILES_PER_COMMIT, iter_file_batches
from clickloom.session import (
    configured,
    get_listing_settings,
    materialize,
    materialize_and_cleanup,
    scratch_scope,
)
from clickloom.sources.archive import SOURCE_PARTITIONED, EXPIRED_OFFSETS
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.store import ChangeSet, Store, Table

# Raw log lines, valid or not. `file_name` and `line_no` identify a line.
RAW_LOGS_TABLE = Table(schemas.LOG_LINES)

_REPORT_COUNT_COLUMNS = ("kept_rows", "erased_rows", "erased_visitors")
# Suffixes of marker and manifest files, and the magic bytes that end a complete Parquet file.
_BOOKKEEPING = ("_SUCCESS", ".json")
_PARQUET_END = b"PAR1"


@dataclass(frozen=True)
class ErasureResult:
    """The report of an erasure run and the paths that still need to be purged.

    `report` has `kept_rows`, `erased_rows` and `erased_visitors` per `store` and `unit` (an archive
    hour or a log file). `to_purge` lists path patterns for files that are invisible to readers but
    may still contain erased rows, including files left by earlier compactions and failed writes.
    """

    report: DataFrame
    to_purge: list[str]


@dataclass(frozen=True)
class _ErasureTarget:
    """A table to erase from. Rows with the same `key` share `names` and are erased together."""

    label: str
    store: Store
    table: Table
    unit: str
    key: tuple[str, ...]
    names: Column
    preserve: Callable[[ChangeSet, DataFrame], None] = lambda change, replaced: None

    def rows(self, files: list[str] | None = None) -> DataFrame:
        unit_col = F.col(self.unit).cast("string")
        return self.store.read_files(self.table, files).withColumn("unit", unit_col)

    def mentions(self, listed: LookupTable) -> DataFrame:
        """Return at least one row for each listed `name` found in each stored row."""
        names_df = self.rows().select(
            "unit", *self.key, F.explode(self.names).alias("name")
        )
        return listed.join(names_df, ["name"], "semi")


def _split_fields_and_words(line: Column) -> Column:
    """Split a line into its tab-separated fields and their words, possibly with duplicates.

    Splitting on a single literal character avoids regular expression matching.
    """
    words = F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " ")
    return F.concat(F.split(line, "\t"), words)


def _preserve_resume_offsets(change: ChangeSet, replaced: DataFrame) -> None:
    change.append(EXPIRED_OFFSETS, resume_offsets(replaced))


def _rewrite_files(
    target: _ErasureTarget,
    keys_to_erase: LookupTable,
    erased_counts_df: DataFrame,
    files: list[str],
) -> None:
    stored_df = target.rows(files)
    rows_per_file_df = stored_df.groupBy("file").count()
    erased_per_file_df = erased_counts_df.groupBy("file").agg(
        F.sum("erased_rows").alias("going")
    )
    kept_count_col = F.col("count") - F.coalesce("going", F.lit(0))
    (expected_count,) = (
        rows_per_file_df.join(erased_per_file_df, "file", "left")
        .agg(F.sum(kept_count_col))
        .first()
    )
    with target.store.commit() as change:
        change.append(target.table, keys_to_erase.join(stored_df, target.key, "anti"))
        written_count = change.staged(target.table).count()
        if written_count != expected_count:
            raise RuntimeError(
                f"erasure kept {written_count} of {expected_count} rows; these files stay"
            )
        target.preserve(change, stored_df)
        change.retire(files)


def _erase_from_target(
    target: _ErasureTarget, listed: LookupTable, files_per_commit: int
) -> DataFrame:
    matches_df = materialize(target.mentions(listed))
    keys_to_erase = LookupTable.of(matches_df.select(*target.key).distinct())
    visitor_counts_df = materialize(
        matches_df.groupBy("unit").agg(
            F.count_distinct("name").alias("erased_visitors")
        )
    )
    erased_counts_df = materialize(
        keys_to_erase.join(target.rows(), target.key, "semi")
        .groupBy("unit", "file")
        .agg(F.count("*").alias("erased_rows"))
    )
    affected_files_df = erased_counts_df.select(
        F.array("file").alias("files")
    ).distinct()
    for files in iter_file_batches(affected_files_df, files_per_commit):
        _rewrite_files(target, keys_to_erase, erased_counts_df, files)
    if not target.mentions(listed).isEmpty():
        raise RuntimeError(f"{target.store.root} still holds a listed visitor")

    kept_counts_df = target.rows().groupBy("unit").agg(F.count("*").alias("kept_rows"))
    return (
        kept_counts_df.unionByName(
            erased_counts_df.drop("file"), allowMissingColumns=True
        )
        .unionByName(visitor_counts_df, allowMissingColumns=True)
        .groupBy(F.lit(target.label).alias("store"), "unit")
        .agg(
            *(
                F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)
                for col_name in _REPORT_COUNT_COLUMNS
            )
        )
    )


def _build_name_lookup(visitors: DataFrame) -> LookupTable:
    return LookupTable.of(
        visitors.select(F.col("visitor").alias("name")).dropna().distinct()
    )


def erase_visitors(
    visitors: DataFrame,
    archive_path: str,
    logs_path: str,
    layout: Table = SOURCE_PARTITIONED,
    files_per_commit: int = FILES_PER_COMMIT,
) -> ErasureResult:
    """Erase the visitors in the `visitor` column from an archive and a `RAW_LOGS_TABLE` table.

    An archived event is deleted if its visitor is listed. A log line is deleted if any field, or
    any word in a field, is listed, since the visitor can appear anywhere in a malformed line.
    Names must match exactly; null names are ignored. Each partition's resume offset is preserved
    even if its latest rows are deleted. Both tables are rescanned afterwards, and a `RuntimeError`
    is raised if a listed name remains.
    """
    spark = visitors.sparkSession
    archive_target = _ErasureTarget(
        label="archive",
        store=Store.open(spark, archive_path),
        table=layout,
        unit="timestamp_hour",
        key=("visitor",),
        names=F.array("visitor"),
        preserve=_preserve_resume_offsets,
    )
    logs_target = _ErasureTarget(
        label="logs",
        store=Store.open(spark, logs_path),
        table=RAW_LOGS_TABLE,
        unit="file_name",
        key=("file_name", "line_no"),
        names=_split_fields_and_words(F.col("line")),
    )

    def erase_from_targets() -> DataFrame:
        erase = partial(
            _erase_from_target,
            listed=_build_name_lookup(visitors),
            files_per_commit=files_per_commit,
        )
        return erase(archive_target).union(erase(logs_target))

    report_df = materialize_and_cleanup(spark, erase_from_targets)
    return ErasureResult(
        report_df, [*archive_target.store.set_aside(), *logs_target.store.set_aside()]
    )


def _find_unerased_in_folder(root: HadoopPath, listed: LookupTable) -> list[str]:
    spark = listed.table.sparkSession

    def collect_file_paths(df: DataFrame) -> set[str]:
        return set(
            root.relative([row.file for row in df.select("file").distinct().collect()])
        )

    def read(files: set[str], **load_options: str) -> DataFrame:
        reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        with configured(spark, get_listing_settings(spark)):
            df = reader.load([str(root / file) for file in files], **load_options)
        return df.withColumn("file", F.col("_metadata.file_path"))

    data_files = {file for file in root.files() if not file.endswith(_BOOKKEEPING)}
    if not data_files:
        return []
    stored_df = read(data_files, format="parquet", schema="visitor string, line string")
    names_col = F.coalesce(_split_fields_and_words(F.col("line")), F.array("visitor"))
    unerased_files = collect_file_paths(
        listed.join(
            stored_df.withColumn("name", F.explode(names_col)), ["name"], "semi"
        )
    )
    if empty_or_corrupt_files := data_files - collect_file_paths(stored_df):
        is_truncated = ~F.endswith("content", F.lit(_PARQUET_END))
        unerased_files |= collect_file_paths(
            read(empty_or_corrupt_files, format="binaryFile").filter(is_truncated)
        )
    return sorted(str(root / file) for file in unerased_files)


def find_unerased_files(visitors: DataFrame, *folders: str) -> list[str]:
    """Return the files under `folders` that contain a listed visitor, visible to readers or not.

    Replaced, pending and orphaned files are scanned along with live ones. Files truncated by a
    failed write cannot be scanned, so they are also returned. No data is modified.
    """
    spark = visitors.sparkSession
    with scratch_scope(spark):
        name_lookup = _build_name_lookup(visitors)
        return [
            file
            for path in folders
            for file in _find_unerased_in_folder(HadoopPath(spark, path), name_lookup)
        ]
