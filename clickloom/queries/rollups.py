"""Time-based rollups of action counts and unique visitors per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.analytics import trends
from clickloom.functions.time import shift_months, utc_date, format_utc
from clickloom.operators import rollups
from clickloom.queries import sql
from clickloom.sources.tables import activity_events


def activity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, add-to-cart events and page views per product and hour."""
    return rollups.activity_by_product(
        rollups.with_hour(activity_events(spark, data_dir))
    )


ACTIVITY_BY_PRODUCT_SQL = f"""
    SELECT product, {sql.HOUR} AS timestamp_hour, {sql.COUNTS_SQL} FROM activity_events GROUP BY ALL
"""


def visitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts per product and hour."""
    return rollups.visitors_by_product(
        rollups.with_hour(activity_events(spark, data_dir))
    )


VISITORS_BY_PRODUCT_SQL = f"""
    SELECT product, {sql.HOUR} AS timestamp_hour, {sql.UNIQUE_VISITORS} FROM activity_events GROUP BY ALL
"""


def shift_activity_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its hour bucket, formatted hour and date shifted one month ahead."""
    hour = F.col("timestamp_hour")
    return rollups.with_hour(activity_events(spark, data_dir)).select(
        "event_id",
        hour,
        format_utc(hour).alias("hour_text"),
        shift_months(utc_date(hour), 1).alias("shifted_date"),
        *schemas.TEXT_FIELDS,
    )


SHIFT_ACTIVITY_MONTH_SQL = f"""
    WITH hours AS (
        SELECT *, {sql.HOUR} AS timestamp_hour, {sql.ms_to_date("timestamp_hour")} AS day
        FROM activity_events
    )
    SELECT event_id, timestamp_hour,
           CASE WHEN day IS NOT NULL
                THEN strftime(epoch_ms(timestamp_hour), '%Y-%m-%d %H:%M:%S') END AS hour_text,
           {sql.add_month("day")} AS shifted_date, {sql.TEXT_FIELDS}
    FROM hours
"""


def activity_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up action counts and exact unique visitors, per product and site-wide.

    Includes hourly, daily, monthly and all-time totals.
    """
    return trends.compute_time_rollup(activity_events(spark, data_dir))


ACTIVITY_TIME_ROLLUP_SQL = f"""
    WITH {sql.DATED_EVENTS}, bucketed AS (
        SELECT *, unnest(['hour', 'day', 'month', 'all']) AS grain,
               unnest([timestamp_hour, epoch_ms(day), epoch_ms(date_trunc('month', day)), NULL])
                   AS bucket_ms
        FROM dated WHERE product IS NOT NULL
    )
    SELECT grain, bucket_ms, product, {sql.COUNTS_SQL}, {sql.UNIQUE_VISITORS}
    FROM bucketed GROUP BY GROUPING SETS ((grain, bucket_ms, product), (grain, bucket_ms))
"""


def rolling_visitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts per product over rolling 1-, 7- and 28-day windows."""
    return trends.count_rolling_visitors(activity_events(spark, data_dir))


ROLLING_VISITORS_BY_PRODUCT_SQL = f"""
    WITH {sql.DATED_EVENTS}, visits AS (
        SELECT DISTINCT product, day, visitor FROM dated
        WHERE product IS NOT NULL AND visitor IS NOT NULL
    )
    SELECT d.product, d.day,
           count(DISTINCT visitor) FILTER (v.day = d.day) AS visitors_1d,
           count(DISTINCT visitor) FILTER (v.day > d.day - 7) AS visitors_7d,
           count(DISTINCT visitor) AS visitors_28d
    FROM (SELECT DISTINCT product, day FROM visits) d
    JOIN visits v ON v.product = d.product AND v.day BETWEEN d.day - 27 AND d.day
    GROUP BY ALL
"""


def month_over_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily purchases and page views month over month."""
    return trends.compare_month_over_month(activity_events(spark, data_dir))


MONTH_OVER_MONTH_ACTIVITY_SQL = f"""
    WITH {sql.DATED_EVENTS}, kept AS (SELECT * FROM dated WHERE product IS NOT NULL), both_dates AS (
        SELECT product, action, day, false AS shifted FROM kept
        UNION ALL
        SELECT product, action, {sql.add_month("day")}, true FROM kept
    )
    SELECT product, day,
           count(*) FILTER (action = 'purchase' AND NOT shifted) AS purchases,
           count(*) FILTER (action = 'page_view' AND NOT shifted) AS page_views,
           count(*) FILTER (action = 'purchase' AND shifted) AS prior_purchases,
           count(*) FILTER (action = 'page_view' AND shifted) AS prior_page_views,
           purchases / nullif(prior_purchases, 0) AS purchase_ratio
    FROM both_dates WHERE day <= (SELECT max(day) FROM kept) GROUP BY product, day
"""


def top_products_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each hour."""
    return trends.top_products_by_hour(activity_events(spark, data_dir))


TOP_PRODUCTS_BY_HOUR_SQL = f"""
    WITH {sql.DATED_EVENTS}, hourly AS (
        SELECT timestamp_hour, product, {sql.COUNTS_SQL} FROM dated
        WHERE product IS NOT NULL GROUP BY ALL
    )
    SELECT timestamp_hour,
           (row_number() OVER (PARTITION BY timestamp_hour ORDER BY purchase_count DESC,
               add_to_cart_count DESC, page_view_count DESC, product))::INT AS rank_no,
           * EXCLUDE (timestamp_hour)
    FROM hourly QUALIFY rank_no <= 10
"""


def product_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's page views exceed three times the preceding 14-day average."""
    return trends.detect_demand_spikes(activity_events(spark, data_dir))


PRODUCT_DEMAND_SPIKES_SQL = f"""
    WITH {sql.DATED_EVENTS}, daily AS (
        SELECT product, day, count(*) AS page_views FROM dated
        WHERE product IS NOT NULL AND action = 'page_view' GROUP BY ALL
    ), compared AS (
        SELECT *, (SELECT coalesce(sum(page_views), 0) FROM daily p
                   WHERE p.product = d.product AND p.day BETWEEN d.day - 14 AND d.day - 1) AS before
        FROM daily d
    )
    SELECT product, day, page_views, before / 14 AS baseline,
           page_views / nullif(baseline, 0) AS ratio
    FROM compared
    WHERE page_views >= 10 AND page_views * 14 > 3 * before
      AND day >= (SELECT min(day) + 14 FROM daily)
"""
