"""Command-line interface: `python -m clickloom <job> ...`.

Cluster settings are configured through `spark-submit` or `spark-defaults.conf`, not this module.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.functions.loglines import Layout
from clickloom.operators import codec, lineage, log_quality, replays
from clickloom.operators.synthetic import TrafficConfig
from clickloom.plans import (
    archive_upkeep,
    batch_views,
    erasure,
    intake,
    producer,
    views,
    warehouse,
)
from clickloom.plans.batch_job import run_batch_job
from clickloom.plans.incremental_job import run_incremental_job
from clickloom.queries.catalog import QUERIES
from clickloom.session import session_builder
from clickloom.sources import archive, messages, textfiles
from clickloom.sources.store import Table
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
from clickloom.streaming.runner import BATCH_INTERVAL, RunOptions

Arguments = argparse.Namespace

# Derived tables that the `maintain` command can update from an event stream.
STREAM_TABLES = {
    "running-counts": serving.start_running_counts,
    "unique-visitors": serving.start_unique_visitors,
    "approx-visitors": serving.start_approx_visitors,
    "trending-products": trending.start_trending_products,
    "clean-events": resends.start_dropping_resends,
    "sessions": sessions.start_sessions,
    "cart-matches": conversions.start_cart_matching,
    "closed-hours": lateness.start_closed_hours,
    "late-events": lateness.start_diverting_late_events,
}


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_message_source(args: Arguments) -> messages.MessageSource:
    if args.messages:
        return messages.MessageFiles(args.messages)
    partitions = (
        dict.fromkeys(args.topic.split(","), args.partitions) if args.partitions else {}
    )
    return messages.KafkaTopic(
        args.brokers,
        args.topic,
        max_messages_per_batch=args.max_messages,
        partitions=partitions,
    )


def _build_run_options(args: Arguments) -> RunOptions:
    return RunOptions(args.checkpoint, args.drain, args.interval)


def _get_archive_layout(args: Arguments) -> Table:
    return archive.HOUR_PARTITIONED if args.by_hour else archive.SOURCE_PARTITIONED


def _send(events: DataFrame, args: Arguments) -> None:
    if args.to_logs:
        producer.export_events(events, args.to_logs, args.layout, args.lines_per_file)
    elif args.to_outbox:
        producer.publish_events(
            events, messages.Outbox(args.to_outbox, args.topic), args.layout
        )
    else:
        topic = messages.KafkaTopic(args.brokers, args.topic, args.client_id)
        producer.publish_events(events, topic, args.layout)


def _cmd_batch(spark: SparkSession, args: Arguments) -> None:
    """Append the action counts of log files to a table, and report their unique visitors."""
    result = run_batch_job(
        spark,
        args.input,
        args.counts,
        None if args.hourly else args.shift_months,
        layout=args.layout,
        strict=args.strict,
        run_id=args.run_id,
        preview_rows=args.preview,
    )
    _output_result(result.visitors, args)


def _cmd_incremental(spark: SparkSession, args: Arguments) -> None:
    """Merge the log files that are new since the last run into an hourly table."""
    run_incremental_job(
        spark, args.input, args.table, layout=args.layout, strict=args.strict
    )


def _cmd_validate(spark: SparkSession, args: Arguments) -> None:
    """Report per log file how many lines are bad and whether a strict load would take it."""
    _output_result(
        log_quality.file_report(textfiles.read_numbered_lines(spark, args.input)), args
    )


def _cmd_load(spark: SparkSession, args: Arguments) -> None:
    """Load log files into an event table, and their rejected lines into a quarantine table."""
    lines = textfiles.read_numbered_lines(spark, args.input)
    if args.skip_resent:
        lines = log_quality.drop_resent_files(lines)
    intake.load_lines(lines, args.tables, layout=args.layout, strict=args.strict)


def _cmd_sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL against the views `activity` and `activityByProduct` over log files."""
    lines = textfiles.read_lines(spark, args.input)
    activity = codec.decode_lines(lines, layout=args.layout, strict=args.strict)
    _output_result(views.run_sql(activity, args.statement), args)


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Archive streamed events and emit each micro-batch's action counts."""
    listener = job.preview(args.preview) if args.preview else None
    outputs = job.JobOutputs(args.archive, args.counts, listener)
    options = _build_run_options(args)
    if args.logs:
        if args.start is not messages.StartPosition.EARLIEST:
            raise SystemExit("a log folder is always read from its earliest file")
        query = job.start_log_folder_job(
            spark, args.logs, outputs, options, layout=args.layout
        )
    else:
        source = _build_message_source(args)
        query = job.start_message_job(
            spark, source, outputs, options, args.start, args.layout
        )
    query.awaitTermination()


def _cmd_maintain(spark: SparkSession, args: Arguments) -> None:
    """Keep a derived table current from the message stream."""
    stream = _build_message_source(args).stream(spark)
    events = codec.decode_messages(
        stream, *lineage.POSITION_COLUMNS, layout=args.layout
    )
    STREAM_TABLES[args.kind](
        events, args.table, _build_run_options(args)
    ).awaitTermination()


def _cmd_health(spark: SparkSession, args: Arguments) -> None:
    """Count valid and rejected messages per micro-batch, and keep the rejected ones."""
    parsed = codec.parse_messages(_build_message_source(args).stream(spark))
    health.start_ingest_health(
        parsed, args.tables, _build_run_options(args)
    ).awaitTermination()


def _cmd_generate(spark: SparkSession, args: Arguments) -> None:
    """Make synthetic events and send them to a topic or to log files."""
    traffic_config = TrafficConfig(
        rows=args.events,
        seed=args.seed,
        visitors=args.visitors,
        pages=args.pages,
        start_ms=args.start_ms,
        time_multiplier=args.time_multiplier,
    )
    _send(
        producer.generate_from_lists(
            spark, args.products, args.referrers, traffic_config
        ),
        args,
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send a Parquet table of events to a topic or to log files."""
    _send(spark.read.schema(schemas.EVENTS).parquet(args.input), args)


def _cmd_audit(spark: SparkSession, args: Arguments) -> None:
    """List the archive's offset ranges with their gaps, overlaps and repeated writes."""
    _output_result(
        replays.audit_ranges(archive.read_archive(spark, args.archive)), args
    )


def _cmd_drop_replays(spark: SparkSession, args: Arguments) -> None:
    """Take the rows of replayed batches out of the archive."""
    archive_upkeep.drop_replays(spark, args.archive)


def _cmd_compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the archive's small files."""
    merged_count = archive_upkeep.compact(
        spark, args.archive, _get_archive_layout(args), args.rows_per_file
    )
    print(f"merged {merged_count} files")


def _cmd_expire(spark: SparkSession, args: Arguments) -> None:
    """Replace the archive's old events by their hourly counts."""
    layout = _get_archive_layout(args)
    expired_count = archive_upkeep.expire(
        spark, args.archive, layout, args.keep_hours, args.now_ms
    )
    print(f"expired {expired_count} files")


def _read_visitor_list(spark: SparkSession, args: Arguments) -> DataFrame:
    lines = textfiles.read_lines(spark, args.visitors).filter("line != ''")
    return lines.withColumnRenamed("line", "visitor")


def _cmd_erase(spark: SparkSession, args: Arguments) -> None:
    """Take listed visitors out of the archive and a table of raw log lines."""
    visitors = _read_visitor_list(spark, args)
    result = erasure.erase_visitors(
        visitors, args.archive, args.logs, _get_archive_layout(args)
    )
    _output_result(result.report, args)
    print(
        "The erasure is final only once these are deleted:", *result.to_purge, sep="\n"
    )


def _cmd_verify_erasure(spark: SparkSession, args: Arguments) -> None:
    """Search all files below some folders, hidden ones too, and fail on a listed visitor."""
    if files := erasure.find_unerased_files(
        _read_visitor_list(spark, args), *args.folders
    ):
        raise SystemExit(
            "\n".join(["These files may still hold a listed visitor:", *files])
        )
    print("no file holds a listed visitor")


def _cmd_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Add a Parquet table of events to a star schema of facts and dimensions."""
    events = spark.read.schema(schemas.EVENTS).parquet(args.input)
    print(f"added {warehouse.load_events(events, args.warehouse)} events")


def _cmd_view(spark: SparkSession, args: Arguments) -> None:
    """Bring a stored hourly view of the archive up to date."""
    event_archive = archive.Archive.at(spark, args.archive, _get_archive_layout(args))
    if args.without_replays:
        batch_views.rebuild_clean_view(event_archive, args.view)
    else:
        print(
            f"refreshed {len(batch_views.refresh_view(event_archive, args.view))} hours"
        )


def _cmd_query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    _output_result(QUERIES[args.name](spark, args.data_dir), args)


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print otherwise")


def _add_layout_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--layout", type=Layout, choices=list(Layout), default=Layout.PAGE_FIRST
    )


def _add_log_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="a log file, or a folder of them")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a line with a bad time"
    )
    _add_layout_option(parser)


def _add_stream_options(
    parser: argparse.ArgumentParser, with_logs: bool = False
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--messages", help="Parquet files of messages, instead of Kafka"
    )
    if with_logs:
        source_group.add_argument(
            "--logs", help="a folder of log files, instead of Kafka"
        )
    parser.add_argument("--topic", default=messages.DEFAULT_TOPIC)
    parser.add_argument(
        "--max-messages", type=int, help="most Kafka messages per micro-batch"
    )
    parser.add_argument(
        "--partitions", type=int, help="per topic; lets a resumed job seek"
    )
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--interval", default=BATCH_INTERVAL)
    parser.add_argument("--drain", action="store_true", help="stop once caught up")


def _add_send_options(parser: argparse.ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--brokers", help="Kafka bootstrap servers")
    sink_group.add_argument("--to-logs", help="a folder of log files, instead of Kafka")
    sink_group.add_argument("--to-outbox", help="a table of messages, instead of Kafka")
    parser.add_argument("--topic", default=messages.DEFAULT_TOPIC)
    parser.add_argument("--client-id", default=messages.DEFAULT_CLIENT_ID)
    parser.add_argument("--lines-per-file", type=int, default=textfiles.LINES_PER_FILE)
    _add_layout_option(parser)


def _add_archive_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("archive")
    parser.add_argument(
        "--by-hour", action="store_true", help="the archive came from log files"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Clickstream jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    batch = add_command("batch", _cmd_batch, _add_log_options, _add_report_options)
    batch.add_argument("counts", help="the table to append the counts to")
    grain_group = batch.add_mutually_exclusive_group()
    grain_group.add_argument(
        "--shift-months", type=int, default=1, help="count by date, this much later"
    )
    grain_group.add_argument(
        "--hourly", action="store_true", help="count by true hour instead"
    )
    batch.add_argument(
        "--run-id", help="repeating a run with the same id appends nothing"
    )
    batch.add_argument(
        "--preview", type=int, default=0, help="lines and rollup rows to print"
    )

    add_command("incremental", _cmd_incremental, _add_log_options).add_argument("table")
    add_command("validate", _cmd_validate, _add_report_options).add_argument("input")
    load = add_command("load", _cmd_load, _add_log_options)
    load.add_argument("tables")
    load.add_argument(
        "--skip-resent", action="store_true", help="leave out copies of other files"
    )
    add_command("sql", _cmd_sql, _add_log_options, _add_report_options).add_argument(
        "statement"
    )

    stream = add_command("stream", _cmd_stream, _add_layout_option)
    _add_stream_options(stream, with_logs=True)
    stream.add_argument("--archive", required=True)
    stream.add_argument("--counts", help="also store each micro-batch's counts here")
    stream.add_argument(
        "--start",
        type=messages.StartPosition,
        choices=list(messages.StartPosition),
        default="earliest",
    )
    stream.add_argument(
        "--preview", type=int, default=job.PREVIEW_ROWS, help="rows per batch"
    )

    maintain = add_command(
        "maintain", _cmd_maintain, _add_stream_options, _add_layout_option
    )
    maintain.add_argument("kind", choices=STREAM_TABLES)
    maintain.add_argument("table")
    add_command("health", _cmd_health, _add_stream_options).add_argument("tables")

    generate = add_command("generate", _cmd_generate, _add_send_options)
    generate.add_argument("events", type=int, help="how many events to make")
    generate.add_argument(
        "--products", required=True, help="list file, one product per line"
    )
    generate.add_argument(
        "--referrers", required=True, help="list file, one referrer per line"
    )
    for name in ("seed", "visitors", "pages", "start_ms", "time_multiplier"):
        option = f"--{name.replace('_', '-')}"
        generate.add_argument(option, type=int, default=getattr(TrafficConfig, name))

    add_command("publish", _publish, _add_send_options).add_argument("input")

    add_command("audit", _cmd_audit, _add_report_options).add_argument("archive")
    add_command("drop-replays", _cmd_drop_replays).add_argument("archive")
    compact = add_command("compact", _cmd_compact, _add_archive_options)
    compact.add_argument(
        "--rows-per-file", type=int, default=archive_upkeep.ROWS_PER_FILE
    )
    expire = add_command("expire", _cmd_expire, _add_archive_options)
    expire.add_argument(
        "--keep-hours", type=int, default=archive_upkeep.RETENTION_HOURS
    )
    expire.add_argument("--now-ms", type=int, help="default: the archive's newest hour")
    erase = add_command("erase", _cmd_erase, _add_archive_options, _add_report_options)
    erase.add_argument("logs", help="Parquet table of file_name, line_no and line")
    erase.add_argument(
        "--visitors", required=True, help="list file, one visitor per line"
    )
    verify = add_command("verify-erasure", _cmd_verify_erasure)
    verify.add_argument(
        "folders", nargs="+", help="archives and tables of raw log lines"
    )
    verify.add_argument(
        "--visitors", required=True, help="list file, one visitor per line"
    )
    warehouse_parser = add_command("warehouse", _cmd_warehouse)
    warehouse_parser.add_argument("input")
    warehouse_parser.add_argument("warehouse")
    view = add_command("view", _cmd_view, _add_archive_options)
    view.add_argument("view")
    view.add_argument(
        "--without-replays", action="store_true", help="rebuild, undoing replays"
    )

    query = add_command("query", _cmd_query, _add_report_options)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(session_builder(f"clickloom {args.job}").getOrCreate(), args)
