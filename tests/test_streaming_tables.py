"""Test the derived streaming tables on dirty input, with a crash, a batch replay and a restart."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.time import MINUTE_MS
from clickloom.operators.codec import decode_messages, parse_messages
from clickloom.operators.lineage import POSITION_COLUMNS
from clickloom.queries import streams
from clickloom.sources.replay import BatchReplayer
from clickloom.sources.tables import weblog_messages
from clickloom.streaming import (
    conversions,
    health,
    lateness,
    resends,
    serving,
    sessions,
    trending,
)
from clickloom.streaming.runner import ZERO_INTERVAL, RunOptions
from tests.compare import assert_matches_sql, count_rows, create_df, fetch_sql_rows
from tests.rough_tables import START_MS

JOBS = {
    "counts": (
        serving.start_running_counts,
        serving.read_running_counts,
        streams.STREAM_ROLLUP_UPSERT_SQL,
    ),
    "visitors": (
        serving.start_unique_visitors,
        serving.read_unique_visitors,
        streams.STREAM_UNIQUE_VISITORS_SQL,
    ),
    "trending": (
        trending.start_trending_products,
        trending.read_trending_products,
        streams.STREAM_TRENDING_PRODUCTS_SQL,
    ),
    "resends": (
        resends.start_dropping_resends,
        resends.read_clean_events,
        streams.STREAM_DROP_RESENDS_SQL,
    ),
    "sessions": (
        sessions.start_sessions,
        sessions.read_sessions,
        streams.STREAM_SESSIONS_SQL,
    ),
    "matches": (
        conversions.start_cart_matching,
        conversions.read_cart_matches,
        streams.STREAM_CART_TO_PURCHASE_SQL,
    ),
    "closed": (
        lateness.start_closed_hours,
        lateness.read_closed_hours,
        streams.STREAM_CLOSED_HOURS_SQL,
    ),
    "late": (
        lateness.start_diverting_late_events,
        lateness.read_late_events,
        streams.STREAM_LATE_EVENTS_SQL,
    ),
}


def _delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_no = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_no}*"):
        path.unlink()


def _decode_events(messages):
    return decode_messages(messages, *POSITION_COLUMNS)


def _run_with_crash_recovery(
    spark, recorded_df, base_dir: Path, start_query, read_table, decode=_decode_events
):
    replayer = BatchReplayer(recorded_df)
    table_path = str(base_dir / "table")
    options = RunOptions(
        str(base_dir / "checkpoint"), interval=ZERO_INTERVAL, state_partitions=2
    )
    replayer.play(
        start_query(decode(replayer.source.stream(spark)), table_path, options),
        batches=2,
    )
    _delete_last_commit(base_dir / "checkpoint")
    replayer.play(
        start_query(decode(replayer.source.stream(spark)), table_path, options)
    )
    result_df = read_table(spark, table_path)
    if "batch_no" in result_df.columns:
        return result_df.withColumn(
            "batch_no", replayer.recorded_number(F.col("batch_no"))
        )
    return result_df


@pytest.mark.parametrize("name", JOBS)
def test_final_table_matches_reference_sql(spark, rough_dir, tmp_path, name):
    start_query, read_table, sql = JOBS[name]
    result_df = _run_with_crash_recovery(
        spark, weblog_messages(spark, rough_dir), tmp_path, start_query, read_table
    )
    assert_matches_sql(result_df, sql, rough_dir)


def test_state_partitions_are_applied_and_session_conf_is_preserved(
    spark, rough_dir, tmp_path
):
    conf_before = spark.conf.getAll
    start_query, read_table, _ = JOBS["resends"]
    _run_with_crash_recovery(
        spark, weblog_messages(spark, rough_dir), tmp_path, start_query, read_table
    )
    state_store_dirs = (tmp_path / "checkpoint" / "state" / "0").iterdir()
    assert {path.name for path in state_store_dirs if path.name.isdigit()} == {"0", "1"}
    assert spark.conf.getAll == conf_before


def test_rejected_messages_are_reported_and_dead_lettered_unchanged(
    spark, rough_dir, tmp_path
):
    messages_df = weblog_messages(spark, rough_dir)
    start_query = health.start_ingest_health
    read_table = health.read_ingest_health
    report_df = _run_with_crash_recovery(
        spark, messages_df, tmp_path, start_query, read_table, parse_messages
    )
    assert_matches_sql(report_df, streams.STREAM_INGEST_HEALTH_SQL, rough_dir)
    dead_letters_df = health.read_dead_letters(spark, str(tmp_path / "table"))
    totals = report_df.agg(
        *map(F.sum, ("null_payloads", "wrong_shape", "bad_time"))
    ).first()
    counts_by_reason = dict(zip(("null_payload", "field_count", "bad_time"), totals))
    assert dict(dead_letters_df.groupBy("reason").count().collect()) == counts_by_reason
    columns = schemas.MESSAGES.names
    assert (
        dead_letters_df.select(*columns).exceptAll(messages_df.select(*columns)).count()
        == 0
    )


def test_approx_counts_deduplicate_visitors_across_batches(spark, rough_dir, tmp_path):
    estimates_df = _run_with_crash_recovery(
        spark,
        weblog_messages(spark, rough_dir),
        tmp_path,
        serving.start_approx_visitors,
        serving.read_approx_visitors,
    )
    assert count_rows(estimates_df) == Counter(
        fetch_sql_rows(streams.STREAM_UNIQUE_VISITORS_SQL, rough_dir)
    )


def test_late_event_merges_two_stored_sessions(spark, tmp_path):
    arrivals = [(0, 0), (0, 600), (1, 60), (1, 90), (1, 120), (2, 30), (3, 631)]
    rows = [
        (
            "t",
            0,
            offset,
            None,
            None,
            f"{START_MS + minute * MINUTE_MS}\tr\tpurchase\t \tp\t\tx".encode(),
            batch_no,
        )
        for offset, (batch_no, minute) in enumerate(arrivals)
    ]
    recorded_df = create_df(spark, rows, schemas.RECORDED_MESSAGES)
    start_query = sessions.start_sessions
    read_table = sessions.read_sessions
    sessions_df = _run_with_crash_recovery(
        spark, recorded_df, tmp_path, start_query, read_table
    )
    assert count_rows(sessions_df) == Counter(
        (
            "",
            START_MS + start_minute * MINUTE_MS,
            START_MS + end_minute * MINUTE_MS,
            count,
            count,
        )
        for start_minute, end_minute, count in (
            (0, 120, 5),
            (600, 600, 1),
            (631, 631, 1),
        )
    )


def test_session_lookup_for_old_event_prunes_distant_buckets():
    """Check pruning over a year of buckets for sessions lasting up to 1, 2 and 64 hours."""
    buckets = [
        (hour >> level) * 64 + level for level in (0, 1, 6) for hour in range(8760)
    ]
    nearby_buckets = sessions.find_nearby_buckets(
        sorted(set(buckets)), [100], 30 * MINUTE_MS
    )
    assert sorted(divmod(bucket, 64)[::-1] for bucket in nearby_buckets) == [
        *((0, hour) for hour in range(99, 103)),
        *((1, period) for period in range(49, 52)),
        *((6, period) for period in (1, 2)),
    ]


def test_main_job_previews_every_batch(spark, rough_dir, capsys):
    batch_count = (
        streams.stream_job(spark, rough_dir).select("batch_no").distinct().count()
    )
    assert capsys.readouterr().out.count("|key") >= batch_count > 1
