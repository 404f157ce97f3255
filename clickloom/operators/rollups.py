"""Aggregations by product and time bucket, shared by the batch and streaming jobs.

The bucket is the `timestamp_hour` column: an hour in epoch milliseconds, or a date after
`shift_to_dates`. Counts are partially aggregated before the shuffle, and distinct counts shuffle
by visitor first, so a hot product or hour is never concentrated in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    COUNT_COLUMNS,
    action_counts,
    sums,
    unique_visitors,
)
from clickloom.functions.time import hour_start, shift_months, utc_date

KEY_COLUMNS = ("product", "timestamp_hour")


def with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("timestamp_hour", hour_start(F.col("ts_ms")))


def shift_to_dates(activity: DataFrame, months: int) -> DataFrame:
    """Replace each hour with its UTC date shifted by `months`, dropping rows without a valid date.

    Shift before counting visitors: several days can map to the same month end, and distinct counts
    are not additive.
    """
    day = utc_date(F.col("timestamp_hour"))
    return activity.filter(day.isNotNull()).withColumn(
        "timestamp_hour", shift_months(day, months)
    )


def activity_by_product(activity: DataFrame) -> DataFrame:
    """Count purchases, add-to-carts and page views. Groups with only other actions get zero counts."""
    return activity.groupBy(*KEY_COLUMNS).agg(*action_counts())


def visitors_by_product(activity: DataFrame) -> DataFrame:
    """Return the exact count of distinct non-null visitors, regardless of action."""
    return activity.groupBy(*KEY_COLUMNS).agg(unique_visitors())


def summary_by_product(activity: DataFrame) -> DataFrame:
    """Compute action counts and unique visitors in a single pass."""
    return activity.groupBy(*KEY_COLUMNS).agg(*action_counts(), unique_visitors())


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial action counts, such as those from several micro-batches."""
    return counts.groupBy(*KEY_COLUMNS).agg(*sums(*COUNT_COLUMNS))


def to_key_value(counts: DataFrame) -> DataFrame:
    """Convert each row to a `key` struct (product, hour) and a `value` struct with the full record."""
    return counts.select(
        F.struct(*KEY_COLUMNS).alias("key"),
        F.struct(*KEY_COLUMNS, *COUNT_COLUMNS).alias("value"),
    )
