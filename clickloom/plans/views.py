"""Temporary views that let analysts query the jobs' data in SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import COUNT_COLUMNS, action_counts, sums
from clickloom.operators import lineage, rollups
from clickloom.operators.codec import decode_messages
from clickloom.operators.skew import LookupTable
from clickloom.sources.archive import Archive

ACTIVITY_VIEW = "activity"
COUNTS_VIEW = "activityByProduct"
SERVING_VIEW = "servingActivityByProduct"

# The hour with the most page views per product; ties go to the earliest hour. Visitors are
# aggregated before the join, so both sides have one row per join key.
BUSIEST_HOURS_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY product ORDER BY page_view_count DESC, timestamp_hour) AS rank_no
        FROM {COUNTS_VIEW}
    ), reach AS (
        SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors
        FROM {ACTIVITY_VIEW}
        GROUP BY product, timestamp_hour
    )
    SELECT product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count,
           unique_visitors
    FROM ranked JOIN reach USING (product, timestamp_hour)
    WHERE rank_no = 1
"""


def register_views(activity: DataFrame) -> None:
    """Register the events as `activity` and their action counts as `activityByProduct`.

    The views are scoped to the DataFrame's session, which in a stream is the micro-batch session.
    The previous page is exposed as both `prev_page` and `prevPage`.
    """
    activity.withColumn("prevPage", F.col("prev_page")).createOrReplaceTempView(
        ACTIVITY_VIEW
    )
    rollups.activity_by_product(activity).createOrReplaceTempView(COUNTS_VIEW)


def run_sql(activity: DataFrame, sql: str) -> DataFrame:
    register_views(activity)
    return activity.sparkSession.sql(sql)


def serving_view(
    archive: Archive, messages: DataFrame, view_name: str = SERVING_VIEW
) -> DataFrame:
    """Return up-to-date hourly counts from the archive and the unarchived messages.

    `recent_events` counts each row's events from unarchived messages. The result is also
    registered as a view; the offsets that separate the two sources are fixed at call time.
    """
    unarchived = lineage.filter_unarchived(
        messages, LookupTable.of(archive.resume_offsets())
    )
    recent_counts = (
        decode_messages(unarchived)
        .groupBy(*rollups.KEY_COLUMNS)
        .agg(*action_counts(), F.count("*").alias("recent_events"))
    )
    expired_counts = archive.expired_counts.select(*rollups.KEY_COLUMNS, *COUNT_COLUMNS)
    archived_counts = rollups.activity_by_product(archive.rows).unionByName(
        expired_counts
    )
    archived_counts = archived_counts.withColumn("recent_events", F.lit(0))
    merged = (
        archived_counts.unionByName(recent_counts)
        .groupBy(*rollups.KEY_COLUMNS)
        .agg(*sums(*COUNT_COLUMNS, "recent_events"))
    )
    merged.createOrReplaceTempView(view_name)
    return merged
