"""Data quality checks for input problems that distort the counts."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import drift, quality
from clickloom.operators import log_quality
from clickloom.queries import sql
from clickloom.sources import tables


def resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or truncated duplicate log files and match them to their originals."""
    return log_quality.find_resent_files(tables.weblog_lines(spark, data_dir))


RESENT_LOG_FILES_SQL = """
    WITH sized AS (
        SELECT *, count(*) OVER (PARTITION BY file_name) AS line_count FROM weblog_lines
    ), traced AS (
        SELECT *, first(file_name) OVER (
            PARTITION BY line_no, line ORDER BY line_count DESC, file_name) AS origin
        FROM sized
    )
    SELECT file_name, line_count, arg_max(origin, line_no) AS original
    FROM traced GROUP BY file_name, line_count HAVING bool_and(origin <> file_name)
"""


def broken_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with null or out-of-range timestamps, with corrected values where possible."""
    invalid_events = quality.find_invalid_timestamps(
        tables.activity_events(spark, data_dir)
    )
    return invalid_events.select("event_id", "visitor", "ts_ms", "fault", "repaired_ms")


BROKEN_CLOCKS_SQL = f"""
    SELECT event_id, visitor, ts_ms,
           CASE WHEN ts_ms IS NULL THEN 'missing'
                WHEN ts_ms >= epoch(DATE '2000-01-01') AND ts_ms < epoch(DATE '2100-01-01')
                THEN 'seconds'
                WHEN ts_ms >= epoch_us(DATE '2000-01-01') AND ts_ms < epoch_us(DATE '2100-01-01')
                THEN 'microseconds'
                ELSE 'unknown' END AS fault,
           CASE fault WHEN 'seconds' THEN ts_ms * 1000 WHEN 'microseconds' THEN ts_ms // 1000 END
               AS repaired_ms
    FROM activity_events WHERE ({sql.VALID_TIME_RANGE}) IS NOT TRUE
"""


def misspelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted spelling variants of catalog products and count the affected events."""
    events = tables.activity_events(spark, data_dir)
    return quality.find_misspelled_products(
        events, tables.product_lines(spark, data_dir)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of event-to-broker latency per topic."""
    return quality.compute_arrival_delays(tables.weblog_messages(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
    WITH {sql.DECODED_MESSAGES}, banded AS (
        SELECT topic, list_min([ms FOR ms IN {list(quality.DELAY_BANDS_MS)}
                                IF append_ms <= ts_ms + ms])::BIGINT AS within_ms
        FROM activity WHERE append_ms IS NOT NULL AND {sql.VALID_TIME_RANGE}
    )
    SELECT topic, within_ms, count(*) AS event_count,
           sum(count(*)) OVER (PARTITION BY topic ORDER BY within_ms NULLS LAST)
               / sum(count(*)) OVER (PARTITION BY topic) AS share_within
    FROM banded GROUP BY topic, within_ms
"""


def daily_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in each field's value distribution against the preceding week."""
    return drift.compute_daily_drift(tables.activity_events(spark, data_dir))


DAILY_FIELD_DRIFT_SQL = f"""
    WITH texts AS (
        SELECT epoch_ms(ts_ms)::DATE AS day, unnest({list(drift.DRIFT_FIELDS)}) AS field,
               unnest([{", ".join(drift.DRIFT_FIELDS)}]) AS value
        FROM activity_events WHERE {sql.VALID_TIME_RANGE}
    ), counts AS (
        SELECT field, days.day, value, count(*) FILTER (texts.day = days.day) AS own,
               count(*) FILTER (texts.day < days.day) AS baseline
        FROM (SELECT DISTINCT day FROM texts) AS days
        JOIN texts ON texts.day BETWEEN days.day - {drift.BASELINE_DAYS} AND days.day
        GROUP BY ALL
    ), shifts AS (
        SELECT *, sum(own) OVER same AS events, sum(baseline) OVER same AS earlier,
               own * earlier - baseline * events AS shift
        FROM counts WINDOW same AS (PARTITION BY field, day)
    )
    SELECT field, day, events::BIGINT AS event_count, earlier::BIGINT AS baseline_count,
           count(*) FILTER (baseline = 0) AS new_values,
           sum(abs(shift)) / (2 * events * earlier) AS distance,
           first(value ORDER BY abs(shift) DESC, value NULLS FIRST) AS top_value,
           first(shift ORDER BY abs(shift) DESC, value NULLS FIRST) / (events * earlier)
               AS top_shift
    FROM shifts WHERE earlier > 0 GROUP BY field, day, events, earlier
"""
