"""Visitor, session and site navigation queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import loyalty, navigation, presence, visitors
from clickloom.queries import sql
from clickloom.sources.tables import activity_events


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session. A session ends after more than 30 minutes of inactivity."""
    return visitors.sessions(activity_events(spark, data_dir))


VISITOR_SESSIONS_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, {sql.build_session_ctes("events")}
    SELECT visitor, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS event_count,
           {sql.COUNTS_SQL}, count(DISTINCT product) AS products,
           first(referrer ORDER BY ts_ms, event_id) AS entry_referrer,
           first(page ORDER BY ts_ms, event_id) AS entry_page,
           last(page ORDER BY ts_ms, event_id) AS exit_page
    FROM in_session GROUP BY visitor, session_no
"""


def landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce rate, purchase rate and mean session duration per landing page and day."""
    return navigation.landing_pages(activity_events(spark, data_dir))


LANDING_PAGE_BOUNCE_SQL = f"""
    SELECT entry_page AS landing_page, {sql.ms_to_date("start_ms")} AS day, count(*) AS sessions,
           count(*) FILTER (event_count = 1) AS bounces,
           count(*) FILTER (purchase_count > 0) AS buying_sessions,
           bounces / sessions AS bounce_rate, buying_sessions / sessions AS purchase_rate,
           avg(end_ms - start_ms) AS mean_duration_ms
    FROM ({VISITOR_SESSIONS_SQL}) GROUP BY landing_page, day
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions for each pair of source and destination pages."""
    return navigation.count_page_transitions(activity_events(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
    SELECT prev_page, page, count(*) AS transitions, {sql.UNIQUE_VISITORS},
           count(*) / sum(count(*)) OVER (PARTITION BY prev_page) AS share
    FROM activity_events WHERE page IS NOT NULL AND prev_page NOT IN ('', ' ')
    GROUP BY prev_page, page
"""


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent three-page paths within sessions."""
    return navigation.top_paths(activity_events(spark, data_dir))


TOP_PAGE_PATHS_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, {sql.build_session_ctes("(SELECT * FROM events WHERE page IS NOT NULL)")},
    paths AS (
        SELECT visitor, page AS page_1, lead(page) OVER session AS page_2,
               lead(page, 2) OVER session AS page_3
        FROM in_session
        WINDOW session AS (PARTITION BY visitor, session_no ORDER BY ts_ms, event_id)
    )
    SELECT (row_number() OVER (ORDER BY count(*) DESC, page_1, page_2, page_3))::INT AS rank_no,
           page_1, page_2, page_3, count(*) AS occurrences, {sql.UNIQUE_VISITORS}
    FROM paths WHERE page_3 IS NOT NULL GROUP BY page_1, page_2, page_3 QUALIFY rank_no <= 100
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping visitors by the week they were first seen."""
    return visitors.compute_weekly_retention(activity_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, cohorts AS (
        SELECT visitor, date_trunc('week', min(day))::DATE AS cohort_week,
               count(*) OVER (PARTITION BY cohort_week) AS cohort_size
        FROM events GROUP BY visitor
    )
    SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_later,
           count(DISTINCT visitor) AS active_visitors, cohort_size,
           active_visitors / cohort_size AS retention
    FROM events JOIN cohorts USING (visitor) GROUP BY cohort_week, weeks_later, cohort_size
"""


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visitor with first and last event times, action counts and top product."""
    return visitors.profiles(activity_events(spark, data_dir))


VISITOR_PROFILES_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, favourites AS (
        SELECT visitor, product AS top_product FROM events WHERE product IS NOT NULL
        GROUP BY visitor, product
        QUALIFY row_number() OVER (PARTITION BY visitor ORDER BY count(*) DESC, product) = 1
    )
    SELECT visitor, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
           count(DISTINCT day) AS active_days, {sql.COUNTS_SQL},
           max(ts_ms) FILTER (action = 'purchase') AS last_purchase_ms,
           count(DISTINCT product) AS products, top_product
    FROM events LEFT JOIN favourites USING (visitor) GROUP BY visitor, top_product
"""


def high_rate_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely crawlers: visitors with at least 30 events in any 60-second window."""
    return visitors.high_rate_visitors(activity_events(spark, data_dir))


HIGH_RATE_VISITORS_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, spans AS (
        SELECT *, count(*) OVER (PARTITION BY visitor ORDER BY ts_ms
                                 RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_span
        FROM events
    )
    SELECT visitor, max(in_span) AS peak_events,
           first(ts_ms ORDER BY in_span DESC, ts_ms) AS peak_start_ms,
           count(*) AS event_count, count(*) FILTER (action = 'purchase') AS purchase_count
    FROM spans GROUP BY visitor HAVING peak_events >= 30
"""


def sample_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event history for a deterministic 10% sample of visitors."""
    return visitors.sample_visitors(activity_events(spark, data_dir))


def peak_concurrent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and mean concurrent visitors per hour, with the time of the peak."""
    return presence.count_concurrent_visitors(activity_events(spark, data_dir))


PEAK_CONCURRENT_VISITORS_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, stays AS (
        SELECT ts_ms AS since,
               least(ts_ms + 300000, lead(ts_ms) OVER ({sql.VISITOR_WINDOW})) AS until
        FROM events
    ), changes AS (
        SELECT since AS ms, 1 AS step FROM stays
        UNION ALL SELECT until, -1 FROM stays
        UNION ALL SELECT until // 3600000 * 3600000, 0 FROM stays
    ), levels AS (
        SELECT ms, ms // 3600000 * 3600000 AS timestamp_hour,
               sum(sum(step)) OVER (ORDER BY ms)::BIGINT AS present,
               lead(ms) OVER (ORDER BY ms) - ms AS lasts
        FROM changes GROUP BY ms
    )
    SELECT timestamp_hour, max(present) AS peak_visitors,
           first(ms ORDER BY present DESC, ms) AS peak_ms,
           sum(present * lasts) / 3600000 AS mean_visitors
    FROM levels WHERE present > 0 GROUP BY timestamp_hour
"""


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves of days to repeat purchase, by first product bought."""
    return loyalty.repeat_purchase_survival(activity_events(spark, data_dir))


REPEAT_PURCHASE_SURVIVAL_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, kept AS (FROM events WHERE product IS NOT NULL), firsts AS (
        SELECT visitor, first(product ORDER BY ts_ms, event_id) AS product, min(day) AS since
        FROM kept WHERE action = 'purchase' GROUP BY visitor
    ), buyers AS (
        SELECT *, (SELECT min(day) FROM kept k
                   WHERE k.visitor = f.visitor AND action = 'purchase' AND day > since) AS back
        FROM firsts f
    ), durations AS (
        SELECT product, (coalesce(back, (SELECT max(day) FROM kept)) - since)::INT AS days,
               count(back) AS returned, count(*) - count(back) AS censored
        FROM buyers GROUP BY ALL
    ), risks AS (
        SELECT *, sum(returned + censored) OVER (PARTITION BY product ORDER BY days DESC)::BIGINT
                      AS at_risk
        FROM durations
    )
    SELECT product, days, at_risk, returned, censored,
           product(1 - returned / at_risk) OVER (PARTITION BY product ORDER BY days) AS survival
    FROM risks
"""
