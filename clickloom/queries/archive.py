"""Queries that audit the event archive and derive views from it."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import lineage, replays
from clickloom.plans import archive_upkeep, batch_views, views
from clickloom.queries import sql
from clickloom.session import new_scratch_path
from clickloom.sources.archive import Archive, read_archive
from clickloom.sources.tables import activity_archive, weblog_messages


def archive_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly action and visitor counts with replays deduplicated, and read them back."""
    path = new_scratch_path(spark, "batch-view")
    batch_views.rebuild_clean_view(Archive.of(activity_archive(spark, data_dir)), path)
    return batch_views.read_clean_view(spark, path)


ARCHIVE_BATCH_VIEWS_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT product, timestamp_hour, {sql.COUNTS_SQL}, {sql.UNIQUE_VISITORS}
    FROM archive WHERE NOT superseded GROUP BY ALL
"""


def archive_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive with replayed batches deduplicated, and read it back."""
    path = new_scratch_path(spark, "clean-archive")
    archive_upkeep.write_without_replays(activity_archive(spark, data_dir), path)
    return read_archive(spark, path)


ARCHIVE_DROP_REPLAYS_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT * EXCLUDE (from_offset, until_offset, superseded) FROM archive WHERE NOT superseded
"""


def archive_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archived offset range for gaps, overlaps and duplicate writes."""
    return replays.audit_ranges(activity_archive(spark, data_dir))


ARCHIVE_OFFSET_AUDIT_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT topic, kafkapartition, from_offset, until_offset,
           count(DISTINCT write_id) AS writes, count(*) AS stored_rows,
           stored_rows > until_offset - from_offset AS overfull,
           from_offset - max(until_offset) OVER (
               PARTITION BY topic, kafkapartition ORDER BY from_offset, until_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_before
    FROM bounded
    WHERE topic IS NOT NULL AND kafkapartition IS NOT NULL
      AND from_offset IS NOT NULL AND until_offset IS NOT NULL
    GROUP BY topic, kafkapartition, from_offset, until_offset
"""


def archive_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's resume offset, pending messages and lost offsets."""
    resume_offsets = lineage.resume_offsets(activity_archive(spark, data_dir))
    return lineage.backlog_report(resume_offsets, weblog_messages(spark, data_dir))


ARCHIVE_RESUME_OFFSETS_SQL = f"""
    WITH {sql.RESUME_OFFSETS}, positions AS (
        SELECT topic, kafka_partition::VARCHAR AS kafkapartition, kafka_offset FROM weblog_messages
    )
    SELECT topic, kafkapartition, resume_offset, min(kafka_offset) AS oldest_offset,
           count(kafka_offset) FILTER (resume_offset IS NULL OR kafka_offset >= resume_offset)
               AS pending_messages,
           CASE WHEN oldest_offset > resume_offset THEN oldest_offset - resume_offset
                WHEN oldest_offset <= resume_offset THEN 0 END AS lost_offsets
    FROM resume FULL JOIN positions USING (topic, kafkapartition)
    GROUP BY topic, kafkapartition, resume_offset
"""


def reconcile_speed_and_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming and deduplicated counts for each product and hour inflated by replays."""
    return replays.replay_inflation(activity_archive(spark, data_dir))


RECONCILE_SPEED_AND_BATCH_SQL = f"""
    WITH {sql.ARCHIVE}
    SELECT product, timestamp_hour, count(*) FILTER (superseded) AS superseded_rows,
           count(*) FILTER (action = 'purchase') AS speed_purchases,
           count(*) FILTER (action = 'add_to_cart') AS speed_carts,
           count(*) FILTER (action = 'page_view') AS speed_views,
           count(*) FILTER (action = 'purchase' AND NOT superseded) AS batch_purchases,
           count(*) FILTER (action = 'add_to_cart' AND NOT superseded) AS batch_carts,
           count(*) FILTER (action = 'page_view' AND NOT superseded) AS batch_views
    FROM archive GROUP BY ALL HAVING superseded_rows > 0
"""


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current hourly counts by merging the archive with the unarchived messages."""
    archive = Archive.of(activity_archive(spark, data_dir))
    return views.serving_view(archive, weblog_messages(spark, data_dir))


SERVING_VIEW_SQL = f"""
    WITH {sql.RESUME_OFFSETS}, {sql.DECODED_MESSAGES}, merged AS (
        SELECT product, timestamp_hour, action, false AS recent FROM activity_archive
        UNION ALL
        SELECT product, timestamp_hour, action, true
        FROM activity a
        LEFT JOIN resume r ON r.topic = a.topic AND r.kafkapartition = a.kafka_partition::VARCHAR
        WHERE resume_offset IS NULL OR kafka_offset >= resume_offset
    )
    SELECT product, timestamp_hour, {sql.COUNTS_SQL}, count(*) FILTER (recent) AS recent_events
    FROM merged GROUP BY ALL
"""
