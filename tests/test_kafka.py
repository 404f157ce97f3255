"""Tests for the Kafka reader and writer, using a fake connector that records its options."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from clickloom import schemas
from clickloom.operators import rollups
from clickloom.plans.producer import publish_events
from clickloom.sources.archive import read_archive
from clickloom.sources.messages import KafkaTopic, StartPosition
from clickloom.streaming import job
from clickloom.streaming.runner import RunOptions
from tests import golden
from tests.compare import count_rows, create_df


@pytest.fixture
def broker(spark, tmp_path, monkeypatch) -> Path:
    """Register a fake connector that streams the golden log and writes messages to a directory."""
    lines, output_dir = list(golden.LINES), tmp_path

    class FakeReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(lines)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            timestamp = datetime(2024, 1, 1, tzinfo=UTC)
            indices = range(start["next"], end["next"])
            return iter(
                [
                    (None, lines[n].encode(), "logs", n % 2, n // 2, timestamp)
                    for n in indices
                ]
            )

    class FakeWriter(DataSourceWriter):
        def write(self, rows):
            with open(output_dir / "sent", "ab") as sent_file:
                sent_file.writelines(bytes(row.value) for row in rows)
            return WriterCommitMessage()

    class FakeConnector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return """key BINARY, value BINARY, topic STRING, partition INT, offset LONG,
                      timestamp TIMESTAMP"""

        def simpleStreamReader(self, schema):
            (output_dir / "options").write_text(json.dumps(dict(self.options)))
            return FakeReader()

        def writer(self, schema, overwrite):
            (output_dir / "options").write_text(
                json.dumps({**self.options, "columns": schema.names})
            )
            return FakeWriter()

    spark.dataSource.register(FakeConnector)
    monkeypatch.setattr("clickloom.sources.messages.CONNECTOR", FakeConnector.name())
    return output_dir


def test_job_subscribes_and_archives_records(spark, broker):
    topic = KafkaTopic("broker.example:9092", "logs", max_messages_per_batch=500)
    outputs = job.JobOutputs(str(broker / "archive"))
    options = RunOptions(str(broker / "checkpoint"))
    query = job.start_message_job(spark, topic, outputs, options, StartPosition.LATEST)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert json.loads((broker / "options").read_text()) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "logs",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "500",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }
    archive_df = read_archive(spark, outputs.archive_path)
    assert count_rows(rollups.summary_by_product(archive_df)) == golden.HOURLY_SUMMARY
    offset_ranges_df = archive_df.select("topic", "fromoffset", "untiloffset")
    assert count_rows(offset_ranges_df) == Counter({("logs", "0", "4"): 7})


def test_publishes_events_without_key_and_with_acks_all(spark, broker):
    events_df = create_df(
        spark, [(1, 5, "r", "a", None, "p", "v", "ü")], schemas.EVENTS
    )
    publish_events(events_df, KafkaTopic("broker.example:9092", client_id="loader"))
    assert (broker / "sent").read_bytes() == "5\tr\ta\t\tp\tv\tü\n".encode()
    assert json.loads((broker / "options").read_text()) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "weblogs-text",
        "kafka.client.id": "loader",
        "kafka.acks": "all",
        "columns": ["value"],
    }


def test_resuming_seeks_each_known_partition(spark):
    rows = [("logs", "1", 2**40), ("logs", "9", 5), ("other", "0", 7)]
    offsets_df = create_df(
        spark, rows, "topic STRING, kafkapartition STRING, resume_offset LONG"
    )
    assert KafkaTopic("b", "logs").seek_offsets(offsets_df) == "earliest"
    offsets_json = KafkaTopic("b", "logs", partitions={"logs": 2}).seek_offsets(
        offsets_df
    )
    assert json.loads(offsets_json) == {"logs": {"0": -2, "1": 2**40}}
