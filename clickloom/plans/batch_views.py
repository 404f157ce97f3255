"""Hourly materialized views of the event archive, including expired hours.

Late events for an expired hour are added to its counts. Their visitors cannot be deduplicated
against those already counted, so `unique_visitors` is then an upper bound.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickloom import schemas
from clickloom.functions.actions import COUNT_COLUMNS, sums
from clickloom.operators.replays import without_replays
from clickloom.operators.rollups import KEY_COLUMNS, summary_by_product
from clickloom.sources.archive import Archive
from clickloom.sources.store import Store, Table

CLEAN_VIEW = Table(schemas.HOURLY_SUMMARY, ("timestamp_hour",))
# `as_of_write` is the archive's latest write ID at the time the row's hour was computed.
REFRESHED_VIEW = Table(
    StructType([*schemas.HOURLY_SUMMARY, StructField("as_of_write", schemas.LONG)]),
    ("timestamp_hour",),
)


def _build_summary(events: DataFrame, expired_counts: DataFrame) -> DataFrame:
    combined_counts = summary_by_product(events).unionByName(
        expired_counts.drop("write_id")
    )
    return combined_counts.groupBy(*KEY_COLUMNS).agg(
        *sums(*COUNT_COLUMNS, "unique_visitors")
    )


def rebuild_clean_view(archive: Archive, path: str) -> None:
    """Recompute counts and visitors with replayed batches deduplicated, and overwrite the view."""
    store = Store.open(archive.rows.sparkSession, path)
    with store.commit() as txn:
        summary = _build_summary(without_replays(archive.rows), archive.expired_counts)
        txn.replace(CLEAN_VIEW, store.read(CLEAN_VIEW), summary)


def read_clean_view(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(CLEAN_VIEW)


def refresh_view(archive: Archive, path: str) -> list[int]:
    """Incrementally recompute the hours with new writes since the last refresh, and return them.

    The first call builds the full view. Other hours' files are left unchanged, and if the archive
    is partitioned by hour, only the affected partitions are read.
    """
    store = Store.open(archive.rows.sparkSession, path)
    high_watermark = store.read(REFRESHED_VIEW).agg(F.max("as_of_write")).first()[0]
    sources = archive.rows, archive.expired_counts
    raw_df, expired_df = (
        source.select("timestamp_hour", "write_id") for source in sources
    )
    new_writes = raw_df.union(expired_df).fillna({"write_id": 0})
    if high_watermark is not None:
        new_writes = new_writes.filter(F.col("write_id") > high_watermark)
    latest_write_by_hour = dict(
        new_writes.groupBy("timestamp_hour").agg(F.max("write_id")).collect()
    )
    if not latest_write_by_hour:
        return []

    hours = sorted(latest_write_by_hour)
    latest_write_id = max(latest_write_by_hour.values())
    raw_df, expired_df = (
        source.filter(F.col("timestamp_hour").isin(hours)) for source in sources
    )
    summary = _build_summary(
        raw_df.filter(F.col("write_id") <= latest_write_id), expired_df
    )
    summary = summary.withColumn("as_of_write", F.lit(latest_write_id).cast("long"))
    with store.commit() as txn:
        txn.replace(REFRESHED_VIEW, store.read(REFRESHED_VIEW, hours), summary)
    return hours


def read_refreshed_view(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(REFRESHED_VIEW)
