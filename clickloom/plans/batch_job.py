"""Batch job that aggregates log files into stored action counts and a unique visitor report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from clickloom import schemas
from clickloom.functions.loglines import Layout
from clickloom.operators import rollups
from clickloom.operators.codec import decode_lines
from clickloom.plans.views import register_views
from clickloom.session import materialize
from clickloom.sources.store import Store, Table
from clickloom.sources.textfiles import read_lines

HOURLY_TABLE = Table(schemas.HOURLY_COUNTS, ("timestamp_hour",))
DAILY_TABLE = Table(
    schemas.build_schema(
        product=schemas.TEXT, timestamp_hour=DateType(), **schemas.COUNT_COLUMNS
    ),
    ("timestamp_hour",),
)


@dataclass(frozen=True)
class BatchResult:
    stored_counts: DataFrame
    """All counts in the output table, including those from earlier runs."""
    visitors: DataFrame
    """Unique visitors per product and time bucket in this run's input."""


def run_batch_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    shift_months: int | None = 1,
    *,
    layout: Layout = Layout.PAGE_FIRST,
    strict: bool = False,
    run_id: str | None = None,
    preview_rows: int = 0,
) -> BatchResult:
    """Decode log files, append their action counts to `output_path` and count unique visitors.

    Time buckets are UTC dates shifted by `shift_months`, or unshifted hours if it is None. The
    events and counts are also registered as SQL views. With `strict`, an invalid timestamp fails
    the job and nothing is written. Reruns with the same `run_id` are idempotent.
    """
    lines = read_lines(spark, input_path)
    activity = decode_lines(lines, layout=layout, strict=strict)
    table = HOURLY_TABLE
    if shift_months is not None:
        activity = rollups.shift_to_dates(activity, shift_months)
        table = DAILY_TABLE
    register_views(activity)

    summary = materialize(rollups.summary_by_product(activity))
    counts = summary.select(*table.schema.names)
    visitors = summary.select(*rollups.KEY_COLUMNS, "unique_visitors")

    store = Store.open(spark, output_path)
    if run_id is None or not store.has_commit(run_id):
        with store.commit(run_id) as txn:
            txn.append(table, counts)

    if preview_rows > 0:
        for preview_df in (lines.select("line"), visitors, counts):
            preview_df.show(preview_rows, truncate=False)
    return BatchResult(store.read(table), visitors)
