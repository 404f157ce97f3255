"""Referrer performance and purchase attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import referrers
from clickloom.queries import sql
from clickloom.sources.tables import activity_events, referrer_lines


def referrer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic, action counts and visitors per referrer, flagging unlisted ones."""
    return referrers.compute_referrer_performance(
        activity_events(spark, data_dir), referrer_lines(spark, data_dir)
    )


REFERRER_PERFORMANCE_SQL = f"""
    WITH {sql.DATED_EVENTS}
    SELECT referrer, day, count(*) AS event_count, {sql.COUNTS_SQL}, {sql.UNIQUE_VISITORS},
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS traffic_share,
           coalesce(referrer IN (SELECT line FROM referrer_lines), false) AS listed
    FROM dated GROUP BY referrer, day
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to external referrers within a 7-day lookback window.

    Reports first-touch, last-touch and linear attribution.
    """
    return referrers.attribute_purchases(activity_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, credited AS (
        SELECT t.referrer, count(*) OVER (PARTITION BY p.event_id) AS touches,
               row_number() OVER (PARTITION BY p.event_id ORDER BY t.ts_ms, t.event_id) AS place
        FROM events p
        LEFT JOIN (SELECT * FROM events WHERE referrer NOT IN ('', 'Internal')) t
            ON t.visitor = p.visitor AND t.ts_ms BETWEEN p.ts_ms - 7 * 86400000::BIGINT AND p.ts_ms
        WHERE p.action = 'purchase'
    )
    SELECT referrer, count(*) FILTER (place = 1) AS first_touch,
           count(*) FILTER (place = touches) AS last_touch, sum(1 / touches) AS linear_credit
    FROM credited GROUP BY referrer
"""


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase probability with and without each referrer using Markov attribution."""
    return referrers.compute_removal_effect(activity_events(spark, data_dir))
