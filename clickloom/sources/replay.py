"""Replay recorded messages to a streaming job, preserving the original micro-batch boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import new_scratch_path
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.messages import MessageFiles

# A batch is usually contiguous in the recording, so split it into files that all cores can read.
_FILES_PER_CORE = 8
_MIN_ROWS_PER_FILE = 10_000


class BatchReplayer:
    """Stages `schemas.RECORDED_MESSAGES` in one directory per batch and delivers them in order.

    Each batch is delivered by renaming its directory, so all its files appear atomically.
    """

    def __init__(self, recorded_df: DataFrame):
        spark = recorded_df.sparkSession
        replay_dir = HadoopPath(spark, new_scratch_path(spark, "replay"))
        self._waiting = replay_dir / "waiting"
        self._inbox = (replay_dir / "inbox").make_folder()
        num_files = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
        rows_per_file = max(recorded_df.count() // num_files, _MIN_ROWS_PER_FILE)
        writer = recorded_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy("batch_no").parquet(str(self._waiting))
        batch_dirs = (
            name for name in self._waiting.children() if name.startswith("batch_no=")
        )
        self.batch_numbers = sorted(
            int(name.removeprefix("batch_no=")) for name in batch_dirs
        )
        self._delivered = 0
        # Disable the size limit so that micro-batches follow the recorded boundaries.
        self.source = MessageFiles(str(self._inbox), max_bytes_per_batch=None)

    @property
    def remaining(self) -> int:
        return len(self.batch_numbers) - self._delivered

    def deliver(self, batches: int = 1) -> None:
        """Make up to `batches` more batches visible to the job."""
        for batch_no in self.batch_numbers[self._delivered : self._delivered + batches]:
            (self._waiting / f"batch_no={batch_no}").move_to(
                self._inbox / f"batch-{batch_no}"
            )
            self._delivered += 1

    def play(self, query: StreamingQuery, batches: int | None = None) -> None:
        """Replay batches one at a time (all remaining by default), then stop the query."""
        try:
            query.processAllAvailable()
            for _ in range(
                self.remaining if batches is None else min(batches, self.remaining)
            ):
                self.deliver()
                query.processAllAvailable()
        finally:
            query.stop()

    def recorded_number(self, batch_no: Column) -> Column:
        """Map the `batch_no` assigned by a job during `play` to the recorded batch number."""
        return F.get(
            F.lit(self.batch_numbers).cast("array<long>"), batch_no.cast("int")
        )
