"""Queries that decode, validate and produce log lines and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import action_counts, unique_visitors
from clickloom.operators import codec, lineage, log_quality, rollups
from clickloom.operators.ranking import with_row_index
from clickloom.operators.synthetic import TrafficConfig, generate_events
from clickloom.plans import intake, producer, views
from clickloom.queries import sql
from clickloom.session import new_scratch_path
from clickloom.sources import tables
from clickloom.sources.messages import Outbox
from clickloom.sources.textfiles import read_lines

SYNTHETIC_ROWS_PER_PRODUCT = 100


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid log line into a typed row with its source file and line number."""
    lines = tables.weblog_lines(spark, data_dir)
    return codec.decode_lines(lines, "file_name", "line_no").drop("inputProps")


DECODE_LOG_LINES_SQL = f"""
    WITH {sql.DECODED_LINES}
    SELECT file_name, line_no, ts_ms, timestamp_hour, {sql.TEXT_FIELDS} FROM activity
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid stored message into a typed row with its topic, partition and offset."""
    messages = tables.weblog_messages(spark, data_dir)
    return codec.decode_messages(messages, *lineage.POSITION_COLUMNS).drop("inputProps")


DECODE_MESSAGES_SQL = f"""
    WITH {sql.DECODED_MESSAGES}
    SELECT topic, kafka_partition, kafka_offset, ts_ms, timestamp_hour, {sql.TEXT_FIELDS}
    FROM activity
"""


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines into the events and quarantine tables, and return the quarantined rows."""
    path = new_scratch_path(spark, "intake")
    intake.load_lines(tables.weblog_lines(spark, data_dir), path)
    return intake.read_quarantine(spark, path)


QUARANTINE_LOG_LINES_SQL = f"""
    WITH {sql.DECODED_LINES}
    SELECT file_name, line_no, line, field_count::INT AS field_count,
           CASE WHEN field_count = 7 THEN 'bad_time' ELSE 'field_count' END AS reason
    FROM parsed WHERE ts_ms IS NULL
"""


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's invalid line counts by reason and whether it passes a strict load."""
    return log_quality.file_report(tables.weblog_lines(spark, data_dir))


VALIDATE_LOG_FILES_SQL = f"""
    WITH {sql.DECODED_LINES}
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (field_count <> 7) AS wrong_shape,
           count(*) FILTER (field_count = 7 AND ts_ms IS NULL) AS bad_time,
           count(ts_ms) AS valid_lines,
           min(line_no) FILTER (field_count = 7 AND ts_ms IS NULL) AS first_bad_time,
           min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms,
           bad_time = 0 AS passes_strict
    FROM parsed GROUP BY file_name
"""


def repair_producer_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logs in legacy and current layouts by hour, counting events with swapped fields."""
    activity = log_quality.decode_mixed_layouts(tables.weblog_lines(spark, data_dir))
    return activity.groupBy(*rollups.KEY_COLUMNS).agg(
        *action_counts(),
        unique_visitors(),
        F.count_if("swapped").alias("swapped_events"),
    )


REPAIR_PRODUCER_LOGS_SQL = f"""
    WITH {sql.DECODED_LINES}, layouts AS (
        SELECT file_name, count(*) FILTER (starts_with(page, 'Visitor-'))
                          > count(*) FILTER (starts_with(page, 'Page-')) AS older
        FROM activity GROUP BY file_name
    ), repaired AS (
        SELECT product, timestamp_hour, older, if(older, page, visitor) AS visitor,
               if(action = 'pageview', 'page_view', action) AS action
        FROM activity JOIN layouts USING (file_name)
    )
    SELECT product, timestamp_hour, {sql.COUNTS_SQL}, {sql.UNIQUE_VISITORS},
           count(*) FILTER (older) AS swapped_events
    FROM repaired GROUP BY ALL
"""


def sql_over_activity_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's busiest hour by running SQL on views over the decoded logs."""
    activity = codec.decode_lines(tables.weblog_lines(spark, data_dir))
    return views.run_sql(activity, views.BUSIEST_HOURS_SQL)


SQL_OVER_ACTIVITY_VIEWS_SQL = f"""
    WITH {sql.DECODED_LINES}, hourly AS (
        SELECT product, timestamp_hour, {sql.COUNTS_SQL}, {sql.UNIQUE_VISITORS} FROM activity GROUP BY ALL
    )
    SELECT * FROM hourly
    QUALIFY row_number() OVER (
        PARTITION BY product ORDER BY page_view_count DESC, timestamp_hour) = 1
"""


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range that each micro-batch consumed from each topic partition."""
    return lineage.consumption_report(tables.weblog_messages(spark, data_dir))


OFFSET_RANGES_SQL = """
    SELECT batch_no, topic, kafka_partition,
           min(kafka_offset) AS from_offset, max(kafka_offset) + 1 AS until_offset,
           count(*) AS messages, until_offset - from_offset - messages AS missing_offsets,
           from_offset - lag(until_offset)
               OVER (PARTITION BY topic, kafka_partition ORDER BY batch_no) AS gap_before
    FROM weblog_messages GROUP BY batch_no, topic, kafka_partition
"""


def offset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive rows for a stored backlog in one batch instead of replaying it."""
    messages = tables.weblog_messages(spark, data_dir)
    return lineage.flatten_lineage(lineage.decode_with_lineage(messages, "batch_no"))


OFFSET_LINEAGE_SQL = f"""
    WITH {sql.DECODED_MESSAGES}
    SELECT {sql.HOUR} AS timestamp_hour, {sql.TEXT_FIELDS}, topic,
           kafka_partition::VARCHAR AS kafkapartition,
           (min(kafka_offset) OVER batch)::VARCHAR AS fromoffset,
           (max(kafka_offset) OVER batch + 1)::VARCHAR AS untiloffset
    FROM parsed
    WINDOW batch AS (PARTITION BY batch_no, topic, kafka_partition)
    QUALIFY ts_ms IS NOT NULL
"""

_ENCODED_LINE = """
    array_to_string(
        [translate(coalesce(field, ''), chr(9) || chr(10) || chr(13), '   ')
         FOR field IN [ts_ms::VARCHAR, referrer, action, prev_page, page, visitor, product]],
        chr(9))"""


def export_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as log files, and read the lines back."""
    folder = new_scratch_path(spark, "logs")
    producer.export_events(tables.activity_events(spark, data_dir), folder)
    return read_lines(spark, folder).select("line")


EXPORT_LOG_FILES_SQL = f"SELECT {_ENCODED_LINE} AS line FROM activity_events"


def publish_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events to an outbox table instead of the topic, and read the messages back."""
    outbox = Outbox(new_scratch_path(spark, "outbox"))
    producer.publish_events(tables.activity_events(spark, data_dir), outbox)
    return outbox.read(spark).withColumn("payload", F.col("payload").cast("string"))


PUBLISH_LOG_MESSAGES_SQL = f"""
    SELECT 'weblogs-text' AS topic, NULL::BLOB AS msg_key, {_ENCODED_LINE} || chr(10) AS payload
    FROM activity_events
"""


def synthetic_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 100 synthetic events per product list entry, sampling products and referrers."""

    def build_dictionary(lines: DataFrame) -> DataFrame:
        return with_row_index(lines, "line_no").withColumnRenamed("line", "entry")

    products = tables.product_lines(spark, data_dir)
    config = TrafficConfig(rows=SYNTHETIC_ROWS_PER_PRODUCT * products.count())
    referrers = tables.referrer_lines(spark, data_dir)
    return generate_events(
        build_dictionary(products), build_dictionary(referrers), config
    )
