from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.operators import replays, rollups
from clickloom.session import materialize
from clickloom.sources.archive import HOUR_PARTITIONED, read_archive
from clickloom.sources.messages import MessageFiles, StartPosition
from clickloom.streaming import job
from clickloom.streaming.runner import RunOptions, start_foreach_batch
from tests import golden
from tests.compare import count_rows, data_files, list_scratch_files
from tests.golden import BATCHES, HOUR_0, HOUR_1, SOAP

EXPECTED_OFFSET_RANGES = Counter(
    {("0", "0", "3"): 3, ("1", "0", "3"): 2, ("0", "3", "4"): 1, ("1", "3", "4"): 1}
)


class JobHarness:
    """Run the streaming job on a directory of message files until all available input is processed."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.outputs = job.JobOutputs(
            str(base_dir / "archive"), str(base_dir / "counts")
        )

    def deliver(self, line_numbers: range) -> None:
        golden.deliver(self.folder / "inbox", line_numbers)

    def run(
        self,
        start_position=StartPosition.EARLIEST,
        checkpoint="checkpoint",
        listener=None,
        max_bytes=None,
    ):
        source = MessageFiles(str(self.folder / "inbox"), max_bytes)
        options = RunOptions(str(self.folder / checkpoint), drain=True)
        outputs = replace(self.outputs, listener=listener)
        job.start_message_job(
            self.spark, source, outputs, options, start_position
        ).awaitTermination()

    @property
    def archive(self):
        return read_archive(self.spark, self.outputs.archive_path)

    @property
    def ranges(self) -> Counter:
        return count_rows(
            self.archive.select("kafkapartition", "fromoffset", "untiloffset")
        )

    @property
    def counts(self):
        return job.read_batch_counts(self.spark, self.outputs.counts_path)


@pytest.fixture
def stream(spark, tmp_path) -> JobHarness:
    return JobHarness(spark, tmp_path)


def test_each_batch_is_archived_counted_and_emitted(stream, tmp_path):
    emitted_batches = []

    def record_batch(pairs_df, batch_no):
        view_row_count = pairs_df.sparkSession.sql(
            "SELECT count(*) FROM activity"
        ).first()[0]
        emitted_batches.append((batch_no, view_row_count, count_rows(pairs_df)))

    for batch in BATCHES:
        stream.deliver(batch)
        stream.run(listener=record_batch)
    assert count_rows(stream.counts) == golden.BATCH_COUNTS
    assert stream.ranges == EXPECTED_OFFSET_RANGES
    assert emitted_batches[1:] == [
        (1, 2, Counter([((SOAP, HOUR_0), (SOAP, HOUR_0, 2, 0, 0))]))
    ]
    assert {str(path.parent) for path in data_files(tmp_path / "archive")} == {
        f"topic=weblogs-text/kafkapartition={partition}/timestamp_hour={hour}"
        for partition in (0, 1)
        for hour in (HOUR_0, HOUR_1)
    }


def test_batch_replay_after_crash_is_idempotent(stream):
    def crash(_, batch_no):
        raise RuntimeError("crash")

    stream.deliver(BATCHES[0])
    stream.run()
    stream.deliver(BATCHES[1])
    with pytest.raises(StreamingQueryException, match="crash"):
        stream.run(listener=crash)
    replayed_batches = []
    stream.run(listener=lambda _, batch_no: replayed_batches.append(batch_no))
    assert replayed_batches == [1]
    assert count_rows(stream.counts) == golden.BATCH_COUNTS
    assert stream.ranges == EXPECTED_OFFSET_RANGES


@pytest.mark.parametrize("damaged", ["offsets/0", "metadata"])
def test_corrupt_checkpoint_fails_without_reprocessing(stream, tmp_path, damaged):
    stream.deliver(BATCHES[0])
    stream.run()
    (tmp_path / "checkpoint" / damaged).write_text("made-up damage")
    with pytest.raises(Exception, match="(?i)checksum|malformed|token"):
        stream.run()
    assert stream.archive.count() == 5


def test_start_from_latest_skips_only_initial_backlog(stream):
    stream.deliver(BATCHES[0])
    stream.run(StartPosition.LATEST)
    assert stream.archive.count() == 0
    stream.deliver(BATCHES[1])
    stream.run(StartPosition.LATEST)
    assert count_rows(rollups.merge_counts(stream.counts)) == Counter(
        [(SOAP, HOUR_0, 2, 0, 0)]
    )


def test_resumes_from_archived_offsets_after_checkpoint_loss(stream):
    stream.deliver(range(3))
    stream.run(checkpoint="lost")
    for line_numbers in (range(3, 7), range(7, 8)):
        stream.deliver(line_numbers)
        stream.run(StartPosition.ARCHIVE, checkpoint="new")
    assert (
        count_rows(rollups.summary_by_product(stream.archive)) == golden.HOURLY_SUMMARY
    )
    assert count_rows(rollups.merge_counts(stream.counts)) == golden.HOURLY_COUNTS
    assert {
        row.gap_before for row in replays.audit_ranges(stream.archive).collect()
    } <= {None, 0}


def test_replays_after_checkpoint_reset_can_be_deduplicated(stream):
    for checkpoint, batch in zip(("lost", "new"), BATCHES):
        stream.deliver(batch)
        stream.run(checkpoint=checkpoint)
    assert stream.archive.count() == 12
    assert count_rows(
        rollups.summary_by_product(replays.without_replays(stream.archive))
    ) == (golden.HOURLY_SUMMARY)


def test_running_job_ingests_new_log_files(spark, tmp_path, capsys):
    golden.write_log(tmp_path / "logs" / "a.log", golden.LINES[:6])
    outputs = job.JobOutputs(
        str(tmp_path / "archive"), str(tmp_path / "counts"), job.preview(2)
    )
    options = RunOptions(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = job.start_log_folder_job(spark, str(tmp_path / "logs"), outputs, options)
    try:
        query.processAllAvailable()
        golden.write_log(tmp_path / "b.log", golden.LINES[6:])
        (tmp_path / "b.log").rename(tmp_path / "logs" / "b.log")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        count_rows(job.read_batch_counts(spark, outputs.counts_path))
        == golden.BATCH_COUNTS
    )
    archive_df = read_archive(spark, outputs.archive_path, HOUR_PARTITIONED)
    hourly_counts = count_rows(archive_df.select("timestamp_hour", "fromoffset"))
    assert hourly_counts == {(HOUR_0, None): 5, (HOUR_1, None): 2}
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_scratch_files_and_cached_rdds_do_not_accumulate_across_batches(spark, stream):
    stream.deliver(range(1))
    stream.run(checkpoint="lost")
    for batch_no in range(1, 50):
        stream.deliver(range(2 * batch_no, 2 * batch_no + 1))
    snapshots = []
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    stream.run(
        StartPosition.ARCHIVE,
        listener=lambda *_: snapshots.append(list_scratch_files(spark)),
        max_bytes=1,
    )
    assert len(snapshots) == 50 and snapshots[0] == snapshots[-1] == list_scratch_files(
        spark
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count


def test_tables_materialized_by_handler_are_cleaned_up_after_batch(
    spark, stream, tmp_path
):
    def process_batch(batch_df, batch):
        assert materialize(batch_df).count() == len(BATCHES[0])
        assert list_scratch_files(spark) > files_before

    stream.deliver(BATCHES[0])
    files_before = list_scratch_files(spark)
    options = RunOptions(str(tmp_path / "checkpoint"), drain=True)
    messages_df = MessageFiles(str(tmp_path / "inbox")).stream(spark)
    start_foreach_batch(messages_df, options, process_batch).awaitTermination()
    assert list_scratch_files(spark) == files_before
