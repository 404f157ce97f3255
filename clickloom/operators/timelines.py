"""Per-visitor, time-ordered window operations that scale even if one visitor has a third of all events.

Regular visitors are shuffled once and processed with plain window functions. The events of a hot
(`busy`) visitor are range-partitioned into similarly sized slices that are sorted by separate tasks.
State from earlier slices is computed from a few rows per slice and added as carry-over rows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.time import (
    MINUTE_MS,
    is_plausible,
    truncating_divide,
    utc_date,
)
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.skew import find_hot_keys
from clickloom.session import (
    configured,
    limit_scan_size,
    materialize,
    get_shuffle_partitions,
    repartition_by_row_count,
    get_repartition_settings,
    estimate_num_tasks,
)

ORDER_COLUMNS = ("ts_ms", "event_id")
SESSION_GAP_MS = 30 * MINUTE_MS

# Slices are hash-partitioned across tasks, which is balanced only with several slices per task.
_SLICES_PER_TASK = 4


def filter_valid_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return events with a plausible timestamp and no nulls in `required_columns`."""
    valid_events = events.filter(is_plausible(F.col("ts_ms")))
    for name in required_columns:
        valid_events = valid_events.filter(F.col(name).isNotNull())
    return valid_events


def with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", utc_date(F.col("ts_ms")))


def _sort_and_deduplicate(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort each visitor's timestamped `rows` by event time and drop redelivered duplicates.

    Duplicates are adjacent after sorting, and downstream windows reuse the sort order. `distinct`
    would additionally hold all of a task's rows in two hash tables.
    """
    sort_columns = [*ORDER_COLUMNS, *columns]
    window = Window.partitionBy("visitor").orderBy(*sort_columns)
    is_duplicate = reduce(
        and_,
        (F.col(name).eqNullSafe(F.lag(name).over(window)) for name in sort_columns),
    )
    return (
        rows.withColumn("_resent", is_duplicate)
        .filter(~F.col("_resent"))
        .drop("_resent")
    )


def apply_per_visitor(
    events: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, busy)` to regular visitors and any hot visitors, and union the results.

    `rows` holds deduplicated events with a valid timestamp and a non-null visitor, projected to
    `visitor`, `ts_ms`, `event_id` and `columns`. Regular rows are already partitioned by visitor,
    so per-visitor windows and aggregations need no further shuffle. In both cases the task count
    scales with the row count, which bounds memory per task. Forward `busy` to the functions below.
    The output of `transform` may be materialized, so it should hold only what the caller needs.
    """
    rows = filter_valid_events(events, "visitor").select(
        "visitor", *ORDER_COLUMNS, *columns
    )
    spark, row_count = rows.sparkSession, rows.count()
    hot_keys = find_hot_keys(
        rows, "visitor", tasks=estimate_num_tasks(spark, row_count)
    )
    regular_df = _sort_and_deduplicate(
        repartition_by_row_count(rows.filter(~hot_keys.matches), row_count, "visitor"),
        columns,
    )
    regular_df = limit_scan_size(transform(regular_df, False), row_count)
    if not hot_keys:
        return regular_df
    # Materialize now: a lazy plan executed later would use the session's shuffle partition count.
    with configured(
        spark, get_repartition_settings(spark, hot_keys.rows, scanned=row_count)
    ):
        return regular_df.unionByName(
            materialize(transform(rows.filter(hot_keys.matches).distinct(), True))
        )


def _with_range_slice(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a `slice` ID that is non-decreasing when a visitor's rows are sorted by `order`.

    Slices are ranges of the full sort key rather than time alone, so events with identical
    timestamps are split too. Range bounds are sampled, so the result is materialized to keep them
    consistent for all consumers.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(num_slices, "visitor", *order)
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def with_previous(
    rows: DataFrame, busy: bool, columns: Sequence[str], steps: int = 1
) -> DataFrame:
    """Add `previous_1` to `previous_<steps>`: structs of `columns` from the visitor's preceding events."""
    lag_offsets = range(1, steps + 1)

    def add_lag_columns(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(*ORDER_COLUMNS)
        event_struct = F.struct(*columns)
        return df.withColumns(
            {f"previous_{n}": F.lag(event_struct, n).over(window) for n in lag_offsets}
        )

    if not busy:
        return add_lag_columns(rows, "visitor")

    sliced = _with_range_slice(rows, ORDER_COLUMNS)
    slice_tails = top_n_per_group(
        sliced, ["visitor", "slice"], [F.desc(key) for key in ORDER_COLUMNS], steps
    )
    visitor_window = Window.partitionBy("visitor").orderBy(*ORDER_COLUMNS)
    target_slices = F.array_distinct(
        F.array(*(F.lead("slice", n).over(visitor_window) for n in lag_offsets))
    )
    carryover_rows = (
        slice_tails.withColumns({"borrowers": target_slices, "lender": F.col("slice")})
        .select(*rows.columns, "lender", F.explode("borrowers").alias("slice"))
        .filter(F.col("slice") != F.col("lender"))
    )
    return (
        add_lag_columns(
            sliced.unionByName(carryover_rows, allowMissingColumns=True),
            "visitor",
            "slice",
        )
        .filter(F.col("lender").isNull())
        .drop("slice", "lender")
    )


def with_running_sums(
    rows: DataFrame, busy: bool, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `<column>_so_far`: the per-visitor cumulative sum of each column, including the current row."""

    def add_running_sums(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.withColumns(
            {f"{name}_so_far": F.sum(name).over(window) for name in columns}
        )

    if not busy:
        return add_running_sums(rows, "visitor")

    sliced = _with_range_slice(rows, order)
    preceding_window = (
        Window.partitionBy("visitor")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Carry-over rows have nulls in the `order` columns, so each sorts first in its slice.
    carryover_rows = (
        sliced.groupBy("visitor", "slice")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns({name: F.sum(name).over(preceding_window) for name in columns})
    )
    return (
        add_running_sums(
            sliced.unionByName(carryover_rows, allowMissingColumns=True),
            "visitor",
            "slice",
        )
        .filter(F.col(order[0]).isNotNull())
        .drop("slice")
    )


def sessionize_spans(
    spans: DataFrame, start_column: str, end_column: str, gap_ms: int
) -> DataFrame:
    """Add `session_start` to each visitor's time spans. A gap of more than `gap_ms` ends a session."""
    window = Window.partitionBy("visitor").orderBy(start_column)
    max_previous_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_previous_end.isNull() | (
        F.col(start_column) - max_previous_end > gap_ms
    )
    return spans.withColumn(
        "session_start", F.when(is_new_session, F.col(start_column))
    ).withColumn("session_start", F.max("session_start").over(window))


def with_session(
    rows: DataFrame, busy: bool, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add `session_start`, the timestamp of the first event in each event's session."""
    if gap_ms < MINUTE_MS:
        raise ValueError("the session gap must be at least one minute")
    if not busy:
        return sessionize_spans(rows, "ts_ms", "ts_ms", gap_ms)

    # Events in the same minute always share a session, so one span per slice and minute is enough.
    span_keys = ["visitor", "slice", "minute"]
    sliced = _with_range_slice(rows, ORDER_COLUMNS).withColumn(
        "minute", truncating_divide(F.col("ts_ms"), MINUTE_MS)
    )
    spans = sliced.groupBy(*span_keys).agg(
        F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )
    sessions = sessionize_spans(spans, "first_ms", "last_ms", gap_ms)
    return sliced.join(sessions, span_keys).select(*rows.columns, "session_start")
