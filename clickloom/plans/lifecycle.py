"""Scheduled archive jobs: ingest new messages, expire old hours and serve complete counts.

The archive and its view are the only state kept between runs, and runs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import COUNT_COLUMNS
from clickloom.operators.rollups import KEY_COLUMNS
from clickloom.plans import archive_upkeep, batch_views
from clickloom.session import new_scratch_path
from clickloom.sources.archive import Archive, read_archive
from clickloom.sources.messages import MessageSource, StartPosition
from clickloom.streaming import job
from clickloom.streaming.runner import RunOptions


def expire_and_refresh(
    spark: SparkSession,
    archive_path: str,
    view_path: str,
    keep_hours: int = archive_upkeep.RETENTION_HOURS,
) -> None:
    """Replace the rows of expired hours with aggregated counts, then refresh the hourly view."""
    archive_upkeep.expire(spark, archive_path, keep_hours=keep_hours)
    batch_views.refresh_view(Archive.at(spark, archive_path), view_path)


def catch_up(
    spark: SparkSession,
    source: MessageSource,
    archive_path: str,
    view_path: str,
    keep_hours: int = archive_upkeep.RETENTION_HOURS,
) -> None:
    """Ingest all unarchived messages into the archive, then run `expire_and_refresh`."""
    options = RunOptions(new_scratch_path(spark, "checkpoint"), drain=True)
    outputs = job.JobOutputs(archive_path)
    job.start_message_job(
        spark, source, outputs, options, StartPosition.ARCHIVE
    ).awaitTermination()
    expire_and_refresh(spark, archive_path, view_path, keep_hours)


def read_hourly_counts(
    spark: SparkSession, archive_path: str, view_path: str
) -> DataFrame:
    """Return the view's counts per product and hour, with the number of `raw_rows` still stored."""
    raw_counts = (
        read_archive(spark, archive_path)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("raw_rows"))
    )
    view_counts = batch_views.read_refreshed_view(spark, view_path).select(
        *KEY_COLUMNS, *COUNT_COLUMNS
    )
    return view_counts.join(raw_counts, list(KEY_COLUMNS), "left").fillna(
        {"raw_rows": 0}
    )
