"""Encoding and decoding between log lines or broker messages and typed activity rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.loglines import (
    FIELD_COUNT,
    Layout,
    format_line,
    parse_time,
    decode_payload,
    split_fields,
)
from clickloom.functions.time import hour_start

# Rejection reasons for a line or message.
NULL_PAYLOAD = "null_payload"
WRONG_FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"


def _evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that it is evaluated only once per row.

    Catalyst would otherwise inline the expression into every filter and column that uses it, which
    makes decoding more than twice as slow. The generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def parse_lines(lines: DataFrame, layout: Layout = Layout.PAGE_FIRST) -> DataFrame:
    """Add `ts_ms`, the six text fields, `field_count` and `reason` without dropping any rows.

    `reason` is null for a valid line, and only valid lines have a `ts_ms`.
    """
    fields = F.col("_fields")
    has_expected_field_count = F.size(fields) == FIELD_COUNT
    reason = (
        F.when(fields.isNull(), NULL_PAYLOAD)
        .when(~has_expected_field_count, WRONG_FIELD_COUNT)
        .when(F.col("ts_ms").isNull(), BAD_TIME)
    )
    text_columns = {
        name: F.get(fields, i) for i, name in enumerate(layout.text_fields, start=1)
    }
    return (
        lines.withColumn("_fields", _evaluate_once(split_fields(F.col("line"))))
        .withColumn(
            "ts_ms",
            _evaluate_once(
                F.when(has_expected_field_count, parse_time(F.get(fields, 0)))
            ),
        )
        .withColumns({**text_columns, "field_count": F.size(fields), "reason": reason})
        .drop("_fields")
    )


def parse_messages(
    messages: DataFrame, layout: Layout = Layout.PAGE_FIRST
) -> DataFrame:
    lines = messages.withColumn("line", decode_payload(F.col("payload")))
    return parse_lines(lines, layout).drop("line")


def select_valid_activity(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid parsed rows as `extra_columns` followed by `schemas.ACTIVITY`."""
    return parsed.filter(F.col("ts_ms").isNotNull()).select(
        *extra_columns,
        "ts_ms",
        hour_start(F.col("ts_ms")).alias("timestamp_hour"),
        *schemas.TEXT_FIELDS,
        F.create_map().cast(schemas.SOURCE_PROPERTIES).alias("inputProps"),
    )


def decode_lines(
    lines: DataFrame,
    *extra_columns: str,
    layout: Layout = Layout.PAGE_FIRST,
    strict: bool = False
) -> DataFrame:
    """Decode the `line` column into activity rows, dropping lines without exactly seven fields.

    Lines with an invalid timestamp are also dropped, or fail the job if `strict` is set.
    """
    parsed = parse_lines(lines, layout)
    if strict:
        error = F.raise_error(F.concat(F.lit("bad time in log line: "), F.col("line")))
        validated_ts = F.when(F.col("reason") == BAD_TIME, error).otherwise(
            F.col("ts_ms")
        )
        parsed = parsed.withColumn("ts_ms", _evaluate_once(validated_ts))
    return select_valid_activity(parsed, *extra_columns)


def decode_messages(
    messages: DataFrame, *extra_columns: str, layout: Layout = Layout.PAGE_FIRST
) -> DataFrame:
    """Decode a batch or streaming `payload` column into activity rows, dropping malformed ones."""
    return select_valid_activity(parse_messages(messages, layout), *extra_columns)


def encode_lines(events: DataFrame, layout: Layout = Layout.PAGE_FIRST) -> DataFrame:
    return events.select(format_line(layout).alias("line"))


def encode_messages(events: DataFrame, layout: Layout = Layout.PAGE_FIRST) -> DataFrame:
    """Encode each event as a `payload` containing its newline-terminated log line in UTF-8."""
    return events.select(
        F.concat(format_line(layout), F.lit("\n")).cast("binary").alias("payload")
    )
