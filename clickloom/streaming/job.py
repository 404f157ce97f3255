"""Streaming job that archives every event and emits action counts per micro-batch.

Counts are computed per micro-batch, so the job is stateless and never drops late data: a late event
produces another row for its event-time hour. Summing across batches gives the hourly totals.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from clickloom import schemas
from clickloom.functions.loglines import Layout
from clickloom.operators import lineage, rollups
from clickloom.operators.codec import (
    decode_lines,
    parse_messages,
    select_valid_activity,
)
from clickloom.operators.skew import LookupTable
from clickloom.plans.views import register_views
from clickloom.session import persisted
from clickloom.sources.archive import (
    HOUR_PARTITIONED,
    SOURCE_PARTITIONED,
    Archive,
    to_archive_rows,
)
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.messages import KafkaTopic, MessageSource, StartPosition
from clickloom.sources.store import Store, Table
from clickloom.sources.textfiles import stream_lines
from clickloom.streaming.runner import MicroBatch, RunOptions, start_foreach_batch

PREVIEW_ROWS = 10

BATCH_COUNTS = Table(
    StructType([StructField("batch_no", schemas.LONG), *schemas.HOURLY_COUNTS]),
    ("batch_no",),
)

BatchListener = Callable[[DataFrame, int], None]
"""Callback that receives a micro-batch's counts as (`key`, `value`) pairs and the batch number.

The last batch may be replayed after a restart. The batch's SQL views are registered in the
SparkSession of the DataFrame passed to the callback.
"""


@dataclass(frozen=True)
class JobOutputs:
    """Job sinks: the event archive, an optional counts store and an optional counts listener."""

    archive_path: str
    counts_path: str | None = None
    listener: BatchListener | None = None


def preview(num_rows: int = PREVIEW_ROWS) -> BatchListener:
    """Return a listener that prints the first `num_rows` rows of each micro-batch's counts."""

    def show_batch(counts_df: DataFrame, batch_no: int) -> None:
        print(f"Batch {batch_no}")
        counts_df.show(num_rows, truncate=False)

    return show_batch


class _BatchWriter:
    """Writes the decoded events of each micro-batch to all configured sinks."""

    def __init__(self, spark: SparkSession, outputs: JobOutputs, archive_layout: Table):
        self._layout = archive_layout
        self._listener = outputs.listener
        self._archive = Store.open(spark, outputs.archive_path, long_running=True)
        self._counts = outputs.counts_path and Store.open(
            spark, outputs.counts_path, long_running=True
        )

    def write(self, activity_df: DataFrame, batch: MicroBatch) -> None:
        with persisted(rollups.activity_by_product(activity_df)) as counts_df:
            self._store(activity_df, counts_df, batch)
            if self._listener:
                register_views(activity_df)
                self._listener(rollups.to_key_value(counts_df), batch.number)

    def _store(
        self, activity_df: DataFrame, counts_df: DataFrame, batch: MicroBatch
    ) -> None:
        writes = [(self._archive, self._layout, to_archive_rows(activity_df))]
        if self._counts:
            batch_counts_df = counts_df.withColumn("batch_no", F.lit(batch.number))
            writes.append((self._counts, BATCH_COUNTS, batch_counts_df))
        for store, table, df in writes:
            if not store.has_commit(batch.commit_name):
                with store.commit(batch.commit_name) as changes:
                    changes.append(table, df)


def _skip_backlog(stream_df: DataFrame, options: RunOptions) -> None:
    """Mark existing files as processed without reading them. Used on a job's first start."""
    start_foreach_batch(
        stream_df, replace(options, drain=True), lambda *_: None
    ).awaitTermination()


def _open_source(
    spark: SparkSession,
    source: MessageSource,
    start: StartPosition,
    resume_offsets: LookupTable | None,
    options: RunOptions,
) -> DataFrame:
    if isinstance(source, KafkaTopic):
        return source.stream(
            spark,
            (
                start
                if resume_offsets is None
                else source.seek_offsets(resume_offsets.table)
            ),
        )
    stream_df = source.stream(spark)
    start_marker = HadoopPath(spark, options.checkpoint) / "started"
    if not start_marker.exists():
        if start is StartPosition.LATEST:
            _skip_backlog(stream_df, options)
        start_marker.write_text(start)
    return stream_df


def _load_resume_offsets(
    spark: SparkSession, archive_path: str, options: RunOptions
) -> DataFrame:
    """Return the archive's end offsets as of checkpoint creation, saving them for restarts."""
    store = Store.open(spark, f"{options.checkpoint}/resume")
    offsets_df = Archive.at(spark, archive_path).resume_offsets()
    table = Table(offsets_df.schema)
    if not store.has_commit("start"):
        with store.commit("start") as changes:
            changes.append(table, offsets_df)
    return store.read(table)


def start_message_job(
    spark: SparkSession,
    source: MessageSource,
    outputs: JobOutputs,
    options: RunOptions,
    start: StartPosition = StartPosition.EARLIEST,
    layout: Layout = Layout.PAGE_FIRST,
) -> StreamingQuery:
    """Run the job on broker messages, tagging each event with its micro-batch's offset range.

    Use `StartPosition.ARCHIVE` to recover from a lost checkpoint: with a new checkpoint, each
    partition resumes from its end offset in the archive.
    """
    writer = _BatchWriter(spark, outputs, SOURCE_PARTITIONED)
    resume_offsets = None
    if start is StartPosition.ARCHIVE:
        resume_offsets = LookupTable.of(
            _load_resume_offsets(spark, outputs.archive_path, options)
        )

    def process_batch(messages_df: DataFrame, batch: MicroBatch) -> None:
        if resume_offsets is not None:
            messages_df = lineage.filter_unarchived(messages_df, resume_offsets)
        with persisted(messages_df), LookupTable.cached(
            lineage.offset_ranges(messages_df)
        ) as ranges:
            activity_df = select_valid_activity(messages_df, *lineage.PARTITION_COLUMNS)
            writer.write(lineage.with_lineage(activity_df, ranges), batch)

    # Keep malformed messages in the stream because the offset ranges must include them.
    parsed_df = parse_messages(
        _open_source(spark, source, start, resume_offsets, options), layout
    )
    projected_df = parsed_df.select(
        *lineage.POSITION_COLUMNS, "ts_ms", *schemas.TEXT_FIELDS
    )
    return start_foreach_batch(projected_df, options, process_batch)


def start_log_folder_job(
    spark: SparkSession,
    log_dir: str,
    outputs: JobOutputs,
    options: RunOptions,
    max_files_per_batch: int | None = None,
    layout: Layout = Layout.PAGE_FIRST,
) -> StreamingQuery:
    """Run the job on log files as they arrive in `log_dir`, without a broker."""
    writer = _BatchWriter(spark, outputs, HOUR_PARTITIONED)

    def process_batch(activity_df: DataFrame, batch: MicroBatch) -> None:
        with persisted(activity_df):
            writer.write(activity_df, batch)

    lines_df = stream_lines(spark, log_dir, max_files_per_batch)
    return start_foreach_batch(
        decode_lines(lines_df, layout=layout), options, process_batch
    )


def read_batch_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the stored counts of every micro-batch. Batch numbers reset with a new checkpoint."""
    return Store(spark, counts_path).read(BATCH_COUNTS)
