import os
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from clickloom import schemas
from clickloom.operators import log_quality
from clickloom.plans import intake, producer, views
from clickloom.plans.batch_job import run_batch_job
from clickloom.plans.incremental_job import read_hourly_summary, run_incremental_job
from clickloom.session import configured
from clickloom.sources import tables, textfiles
from clickloom.sources.archive import Archive
from clickloom.sources.store import Store
from tests import golden
from tests.compare import count_rows, data_files, create_df
from tests.golden import GUM, SOAP, write_log

FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def logs(tmp_path):
    write_log(tmp_path / "logs" / "a.log", golden.LINES[:6])
    write_log(tmp_path / "logs" / "later" / "b.log", golden.LINES[6:])
    return str(tmp_path / "logs")


def test_batch_job_writes_date_shifted_counts_and_registers_views(
    spark, logs, tmp_path, capsys
):
    result = run_batch_job(spark, logs, str(tmp_path / "out"), preview_rows=2)
    expected = Counter([(SOAP, FEBRUARY, 3, 1, 2), (GUM, FEBRUARY, 0, 0, 0)])
    assert (
        count_rows(result.stored_counts)
        == count_rows(spark.table("activityByProduct"))
        == expected
    )
    assert count_rows(result.visitors) == Counter(
        [(SOAP, FEBRUARY, 2), (GUM, FEBRUARY, 1)]
    )
    assert (
        spark.sql("SELECT count(*) FROM activity WHERE prevPage = ' '").first()[0] == 6
    )
    assert {path.parts[0] for path in data_files(tmp_path / "out")} == {
        "timestamp_hour=2024-02-01"
    }
    stdout = capsys.readouterr().out
    assert "only showing top 2 rows" in stdout
    assert "unique_visitors" in stdout and "page_view_count" in stdout


def test_batch_job_appends_unless_run_id_is_reused(spark, logs, tmp_path):
    for run_id, expected_copies in (("monday", 1), ("monday", 1), (None, 2)):
        result = run_batch_job(spark, logs, str(tmp_path / "out"), None, run_id=run_id)
        assert count_rows(result.stored_counts) == Counter(
            [*golden.HOURLY_COUNTS] * expected_copies
        )


def test_unique_visitors_are_counted_after_date_shift(spark, tmp_path):
    day_starts_ms = [1706486400000 + n * 86_400_000 for n in range(3)]
    write_log(
        tmp_path / "log",
        [f"{ms}\tr\tpurchase\t \tp\tsame\tx" for ms in [*day_starts_ms, 2**62]],
    )
    result = run_batch_job(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    assert count_rows(result.visitors) == Counter([("x", date(2024, 2, 29), 1)])


def test_strict_mode_fails_without_writing_on_invalid_timestamp(spark, logs, tmp_path):
    write_log(tmp_path / "logs" / "c.log", ["junk", golden.BAD_TIME_LINE])
    lines_df = textfiles.read_numbered_lines(spark, logs)
    invalid_files = (
        log_quality.file_report(lines_df).filter("NOT passes_strict").collect()
    )
    assert [(row.file_name[-5:], row.first_bad_time) for row in invalid_files] == [
        ("c.log", 1)
    ]
    with pytest.raises(PySparkException, match="bad time"):
        run_batch_job(spark, logs, str(tmp_path / "out"), strict=True)
    with pytest.raises(PySparkException, match="bad time"):
        intake.load_lines(lines_df, str(tmp_path / "out"), strict=True)
    assert not data_files(tmp_path / "out")


def test_every_line_is_loaded_or_quarantined(spark, rough_dir, tmp_path):
    lines_df = tables.weblog_lines(spark, rough_dir)
    path = str(tmp_path)
    intake.load_lines(lines_df, path)
    event_keys, quarantined_keys, input_keys = (
        count_rows(df.select("file_name", "line_no"))
        for df in (
            intake.read_events(spark, path),
            intake.read_quarantine(spark, path),
            lines_df,
        )
    )
    assert (
        event_keys and quarantined_keys and event_keys + quarantined_keys == input_keys
    )


def test_incremental_job_does_not_double_count_on_retry(spark, tmp_path, monkeypatch):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    other_day_line = "86400000\tr\tpurchase\t \tp\tv\tx"
    write_log(log_dir / "a.log", [*golden.LINES[:6], other_day_line])
    run_incremental_job(spark, str(log_dir), output_dir)
    unaffected_files = data_files(tmp_path / "out/hourly/day_ms=86400000")

    write_log(log_dir / "b.log", golden.LINES[6:])
    os.utime(log_dir / "b.log", (0, 0))
    original_publish = Store._publish

    def publish_then_crash(store: Store, name: str):
        original_publish(store, name)
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_publish", publish_then_crash)
        run_incremental_job(spark, str(log_dir), output_dir)
    for _ in range(2):
        run_incremental_job(spark, str(log_dir), output_dir)
    expected = golden.HOURLY_SUMMARY + Counter([("x", 86400000, 1, 0, 0, 1)])
    assert count_rows(read_hourly_summary(spark, output_dir)) == expected
    assert data_files(tmp_path / "out/hourly/day_ms=86400000") == unaffected_files


def test_exported_files_respect_line_limit_and_load_in_batch_job(spark, tmp_path):
    rows = [(n, n, "r", "purchase", " ", "p", f"v{n % 3}", "x\ty") for n in range(250)]
    events_df = create_df(spark, rows, schemas.EVENTS).coalesce(1)
    producer.export_events(events_df, str(tmp_path / "logs"), lines_per_file=100)
    files = [tmp_path / "logs" / path for path in data_files(tmp_path / "logs")]
    assert sorted(len(path.read_bytes().splitlines()) for path in files) == [
        50,
        100,
        100,
    ]
    result = run_batch_job(spark, str(tmp_path / "logs"), str(tmp_path / "out"), None)
    assert count_rows(result.stored_counts) == Counter([("x y", 0, 250, 0, 0)])


def test_read_dictionary_preserves_line_order_across_file_splits(spark, tmp_path):
    entries = [f'{n % 7},"é" {n % 300}' if n % 11 else "" for n in range(2000)]
    line_endings = ["\n", "\r\n", "\r"]
    text = "".join(
        e + (line_endings[n % 3] if (n + 1) % 11 else "\n")
        for n, e in enumerate(entries)
    )
    (tmp_path / "list.txt").write_bytes(text.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        dictionary_df = textfiles.read_dictionary(spark, str(tmp_path / "list.txt"))
    assert sorted(count_rows(dictionary_df).elements()) == list(enumerate(entries))


def test_serving_view_can_be_queried_by_name(spark, rough_dir):
    archive_df = tables.activity_archive(spark, rough_dir)
    messages_df = tables.weblog_messages(spark, rough_dir)
    serving_df = views.serving_view(Archive.of(archive_df), messages_df, "live")
    assert count_rows(spark.sql("SELECT * FROM live")) == count_rows(serving_df)
