"""Queries that run the streaming jobs until all recorded messages are processed.

Jobs whose results depend on micro-batch boundaries replay the recorded batches one at a time.
The other jobs stream directly from the table's files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.codec import decode_messages, parse_messages
from clickloom.operators.lineage import POSITION_COLUMNS
from clickloom.queries import sql
from clickloom.queries.logs import OFFSET_LINEAGE_SQL
from clickloom.session import new_scratch_path, get_shuffle_partitions
from clickloom.sources.archive import read_archive
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.messages import MessageFiles
from clickloom.sources.replay import BatchReplayer
from clickloom.sources.tables import table_path, weblog_messages
from clickloom.streaming import (
    conversions,
    health,
    job,
    lateness,
    resends,
    serving,
    sessions,
    trending,
)
from clickloom.streaming.runner import ZERO_INTERVAL, RunOptions

StartJob = Callable[[DataFrame, str, RunOptions], StreamingQuery]

_INPUT_BYTES_PER_PARTITION = 16 * 1024**2


def _prepare_run(
    spark: SparkSession, data_dir: str, drain: bool
) -> tuple[str, RunOptions]:
    """Return a new scratch path and run options with state partitions scaled to the input size."""
    run_dir = new_scratch_path(spark, "stream")
    input_bytes = HadoopPath(
        spark, table_path(data_dir, "weblog_messages")
    ).size_in_bytes()
    target_partitions = max(
        input_bytes // _INPUT_BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    return run_dir, RunOptions(
        f"{run_dir}/checkpoint", drain, ZERO_INTERVAL, num_partitions
    )


def _decode_events(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, *POSITION_COLUMNS)


def _run_available_now(spark: SparkSession, data_dir: str, start: StartJob) -> str:
    run_dir, options = _prepare_run(spark, data_dir, drain=True)
    messages = MessageFiles(table_path(data_dir, "weblog_messages")).stream(spark)
    start(_decode_events(messages), f"{run_dir}/output", options).awaitTermination()
    return f"{run_dir}/output"


def _replay(
    spark: SparkSession,
    data_dir: str,
    start: StartJob,
    decode: Callable[[DataFrame], DataFrame] = _decode_events,
) -> tuple[str, BatchReplayer]:
    run_dir, options = _prepare_run(spark, data_dir, drain=False)
    replayer = BatchReplayer(weblog_messages(spark, data_dir))
    replayer.play(
        start(decode(replayer.source.stream(spark)), f"{run_dir}/output", options)
    )
    return f"{run_dir}/output", replayer


def _replay_main_job(
    spark: SparkSession,
    data_dir: str,
    store_counts: bool,
    listener: job.BatchListener | None = None,
) -> tuple[job.JobOutputs, BatchReplayer]:
    run_dir, options = _prepare_run(spark, data_dir, drain=False)
    replayer = BatchReplayer(weblog_messages(spark, data_dir))
    outputs = job.JobOutputs(
        f"{run_dir}/archive", f"{run_dir}/counts" if store_counts else None, listener
    )
    replayer.play(job.start_message_job(spark, replayer.source, outputs, options))
    return outputs, replayer


def _restore_batch_numbers(rows: DataFrame, replayer: BatchReplayer) -> DataFrame:
    return rows.withColumn("batch_no", replayer.recorded_number(F.col("batch_no")))


def stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with previews and return the counts for every micro-batch."""
    outputs, replayer = _replay_main_job(
        spark, data_dir, store_counts=True, listener=job.preview()
    )
    return _restore_batch_numbers(
        job.read_batch_counts(spark, outputs.counts_path), replayer
    )


STREAM_JOB_SQL = f"""
    WITH {sql.DECODED_MESSAGES}
    SELECT batch_no, product, timestamp_hour, {sql.COUNTS_SQL} FROM activity GROUP BY ALL
"""


def stream_job_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return each archived event with its micro-batch's offset range."""
    outputs, _ = _replay_main_job(spark, data_dir, store_counts=False)
    return read_archive(spark, outputs.archive_path).drop("write_id")


STREAM_JOB_ARCHIVE_SQL = OFFSET_LINEAGE_SQL


def stream_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of running action counts per product and hour."""
    path, _ = _replay(spark, data_dir, serving.start_running_counts)
    return serving.read_running_counts(spark, path)


STREAM_ROLLUP_UPSERT_SQL = f"""
    WITH {sql.DECODED_MESSAGES} SELECT product, timestamp_hour, {sql.COUNTS_SQL} FROM activity GROUP BY ALL
"""


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of exact unique visitor counts per product and hour."""
    path = _run_available_now(spark, data_dir, serving.start_unique_visitors)
    return serving.read_unique_visitors(spark, path)


STREAM_UNIQUE_VISITORS_SQL = f"""
    WITH {sql.DECODED_MESSAGES} SELECT product, timestamp_hour, {sql.UNIQUE_VISITORS} FROM activity GROUP BY ALL
"""


def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table of approximate unique visitor counts per product and hour."""
    path = _run_available_now(spark, data_dir, serving.start_approx_visitors)
    return serving.read_approx_visitors(spark, path)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    path = _run_available_now(spark, data_dir, trending.start_trending_products)
    return trending.read_trending_products(spark, path)


STREAM_TRENDING_PRODUCTS_SQL = f"""
    WITH {sql.DECODED_MESSAGES}, windows AS (
        SELECT (ts_ms // 900000 - unnest([0, 1, 2, 3])) * 900000 AS window_start_ms, product
        FROM activity WHERE action = 'page_view' AND {sql.VALID_TIME_RANGE}
    )
    SELECT window_start_ms,
           (row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, product))::INT
               AS rank_no,
           product, count(*) AS page_views
    FROM windows GROUP BY window_start_ms, product QUALIFY rank_no <= 5
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and return the distinct events."""
    return resends.read_clean_events(
        spark, _run_available_now(spark, data_dir, resends.start_dropping_resends)
    )


STREAM_DROP_RESENDS_SQL = f"""
    WITH {sql.DECODED_MESSAGES} SELECT DISTINCT ts_ms, {sql.TEXT_FIELDS} FROM activity
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all visitor sessions at the end of the stream, including open sessions."""
    return sessions.read_sessions(
        spark, _run_available_now(spark, data_dir, sessions.start_sessions)
    )


STREAM_SESSIONS_SQL = f"""
    WITH {sql.DECODED_MESSAGES},
    {sql.build_session_ctes(f"(SELECT * FROM activity WHERE {sql.VALID_TIME_RANGE})", order="ts_ms")}
    SELECT visitor, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS event_count,
           count(*) FILTER (action = 'purchase') AS purchase_count
    FROM in_session GROUP BY visitor, session_no
"""


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join add-to-cart events to matching purchases made within the next hour."""
    path = _run_available_now(spark, data_dir, conversions.start_cart_matching)
    return conversions.read_cart_matches(spark, path)


STREAM_CART_TO_PURCHASE_SQL = f"""
    WITH {sql.DECODED_MESSAGES}, kept AS (SELECT * FROM activity WHERE {sql.VALID_TIME_RANGE})
    SELECT DISTINCT visitor, product, c.ts_ms AS cart_ms, p.ts_ms AS purchase_ms,
           p.ts_ms - c.ts_ms AS wait_ms
    FROM kept c JOIN kept p USING (visitor, product)
    WHERE c.action = 'add_to_cart' AND p.action = 'purchase'
      AND p.ts_ms - c.ts_ms BETWEEN 0 AND 3600000
"""

# `clocked` CTE: events with valid timestamps, plus `clock`, the max event time of earlier batches.
_CLOCKED = f"""
    {sql.DECODED_MESSAGES}, clocked AS (
        SELECT *, max(ts_ms) OVER (ORDER BY batch_no
                                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM activity WHERE {sql.VALID_TIME_RANGE}
    )"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts, each emitted once when the two-hour watermark reaches the hour's end."""
    path, _ = _replay(spark, data_dir, lateness.start_closed_hours)
    return lateness.read_closed_hours(spark, path)


STREAM_CLOSED_HOURS_SQL = f"""
    WITH {_CLOCKED}
    SELECT product, timestamp_hour, {sql.COUNTS_SQL} FROM clocked
    WHERE timestamp_hour + 3 * 3600000 <= (SELECT max(ts_ms) FROM clocked)
      AND (clock IS NULL OR timestamp_hour + 3 * 3600000 > clock)
    GROUP BY ALL
"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events more than two hours behind the maximum event time of earlier batches."""
    path, replayer = _replay(spark, data_dir, lateness.start_diverting_late_events)
    return _restore_batch_numbers(lateness.read_late_events(spark, path), replayer)


STREAM_LATE_EVENTS_SQL = f"""
    WITH {_CLOCKED}
    SELECT topic, kafka_partition, kafka_offset, batch_no, ts_ms, action, product,
           clock - ts_ms AS behind_ms
    FROM clocked WHERE clock - ts_ms > 2 * 3600000
"""


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid messages and rejections by reason for each micro-batch and Kafka partition."""
    path, replayer = _replay(
        spark, data_dir, health.start_ingest_health, parse_messages
    )
    return _restore_batch_numbers(health.read_ingest_health(spark, path), replayer)


STREAM_INGEST_HEALTH_SQL = f"""
    WITH {sql.DECODED_MESSAGES}
    SELECT batch_no, topic, kafka_partition, count(*) AS messages,
           count(*) FILTER (payload IS NULL) AS null_payloads,
           count(*) FILTER (field_count <> 7) AS wrong_shape,
           count(*) FILTER (field_count = 7 AND ts_ms IS NULL) AS bad_time,
           count(ts_ms) AS valid_messages,
           count(ts_ms) FILTER (action NOT IN ('purchase', 'add_to_cart', 'page_view'))
               AS unknown_actions,
           max(ts_ms) AS newest_ts_ms, max(append_ms) AS newest_append_ms
    FROM parsed GROUP BY ALL
"""
