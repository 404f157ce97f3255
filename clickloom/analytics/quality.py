"""Data quality checks for issues that cause reports to drop events or count them separately."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.numbers import safe_divide
from clickloom.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    is_plausible,
    truncating_divide,
)
from clickloom.operators.codec import decode_messages
from clickloom.operators.timelines import filter_valid_events

DELAY_BANDS_MS = (
    0,
    4000,
    MINUTE_MS,
    15 * MINUTE_MS,
    HOUR_MS,
    2 * HOUR_MS,
    12 * HOUR_MS,
    DAY_MS,
)


def find_invalid_timestamps(events: DataFrame) -> DataFrame:
    """Return events with a null or implausible timestamp, adding `fault` and `repaired_ms`.

    `repaired_ms` is set only if the timestamp is plausible when read as seconds or microseconds.
    """
    ts_ms = F.col("ts_ms")
    from_seconds = F.try_multiply(ts_ms, F.lit(1000))
    from_micros = truncating_divide(ts_ms, 1000)
    is_seconds = is_plausible(from_seconds)
    is_micros = is_plausible(from_micros)
    fault = (
        F.when(ts_ms.isNull(), "missing")
        .when(is_seconds, "seconds")
        .when(is_micros, "microseconds")
        .otherwise("unknown")
    )
    repaired_ms = F.when(is_seconds, from_seconds).when(is_micros, from_micros)
    invalid_events = events.filter(ts_ms.isNull() | ~is_plausible(ts_ms))
    return invalid_events.withColumns({"fault": fault, "repaired_ms": repaired_ms})


def _spelling(column: str) -> Column:
    return F.collate(F.regexp_replace(column, r"(?U)\s", ""), "UNICODE_CI")


def find_misspelled_products(events: DataFrame, product_list: DataFrame) -> DataFrame:
    """Find unlisted products that differ from a listed one only in case, whitespace or Unicode form.

    Returns each product's `event_count` and its `listed_product` (the first by name if several match).
    """
    listed_products = product_list.groupBy(_spelling("line").alias("spelling")).agg(
        F.min("line").alias("listed_product")
    )
    return (
        events.groupBy("product")
        .agg(F.count("*").alias("event_count"))
        .join(product_list, F.col("product") == F.col("line"), "anti")
        .join(listed_products, _spelling("product") == F.col("spelling"))
        .select("product", "listed_product", "event_count")
    )


def compute_arrival_delays(
    messages: DataFrame, bands_ms: tuple[int, ...] = DELAY_BANDS_MS
) -> DataFrame:
    """Compute a per-topic histogram of event-to-broker latency, for choosing a grace period.

    `within_ms` is the smallest band that covers an event's delay, or null if it exceeds them all.
    `share_within` is the cumulative share of the topic's events up to and including that band.
    """
    append_ms = F.col("append_ms")
    bands = (
        F.when(append_ms <= F.col("ts_ms") + band_ms, band_ms)
        for band_ms in sorted(bands_ms)
    )
    topic_window = Window.partitionBy("topic")
    cumulative_count = F.sum("event_count").over(
        topic_window.orderBy(F.asc_nulls_last("within_ms"))
    )
    return (
        filter_valid_events(
            decode_messages(
                messages.filter(append_ms.isNotNull()), "topic", "append_ms"
            )
        )
        .groupBy("topic", F.coalesce(*bands).cast("long").alias("within_ms"))
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "share_within",
            safe_divide(cumulative_count, F.sum("event_count").over(topic_window)),
        )
    )
