"""Tests for decoding and encoding. All lines and payloads, even corrupt ones, are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions import time
from clickloom.functions.loglines import Layout
from clickloom.operators import codec, lineage, rollups
from tests import golden
from tests.compare import count_rows, create_df


def test_parse_lines_reports_field_count_and_rejection_reason(spark):
    expected = {
        "1\ta\tb\tc\td\te\tf": (7, None),
        "1\ta\tb\t\td\te\tf": (7, None),
        "1\ta\tb\tc\td\te\tf\t\t": (7, None),
        "-9223372036854775808\ta\tb\tc\td\te\tf": (7, None),
        "+007\ta\tb\tc\td\te\tf": (7, None),
        "1\ta\tb\tc\td\te\t": (6, "field_count"),
        "1\ta\tb\tc\td\te\tf\tg": (8, "field_count"),
        "": (1, "field_count"),
        "\t\t": (0, "field_count"),
        **{
            f"{invalid_ts}\ta\tb\tc\td\te\tf": (7, "bad_time")
            for invalid_ts in (
                "",
                "x",
                "1.5",
                " 12 ",
                "12\n",
                "9223372036854775808",
                "１２",
            )
        },
    }
    parsed = codec.parse_lines(create_df(spark, zip(expected), "line STRING")).collect()
    assert {row.line: (row.field_count, row.reason) for row in parsed} == expected


def test_decode_lines_returns_activity_schema_with_empty_input_props(spark):
    activity = codec.decode_lines(create_df(spark, zip(golden.LINES), "line STRING"))
    assert activity.schema.simpleString() == schemas.ACTIVITY.simpleString()
    assert [row.inputProps for row in activity.collect()] == [{}] * 7
    assert count_rows(rollups.summary_by_product(activity)) == golden.HOURLY_SUMMARY


def test_strict_decoding_raises_on_invalid_timestamp_but_not_wrong_field_count(spark):
    def count_decoded(lines):
        return codec.decode_lines(
            create_df(spark, zip(lines), "line STRING"), strict=True
        ).count()

    assert count_decoded(golden.LINES) == 7
    with pytest.raises(PySparkException, match="bad time in log line: noon"):
        count_decoded([*golden.LINES, golden.BAD_TIME_LINE])


def _reference_decode(payload: bytes) -> tuple | None:
    line = re.sub(r"\r?\n\Z", "", payload.decode(errors="replace"))
    fields = line.rstrip("\t").split("\t")
    if len(fields) == 7 and re.fullmatch("[+-]?[0-9]+", fields[0]):
        if -(2**63) <= int(fields[0]) < 2**63:
            return int(fields[0]), *fields[1:]
    return None


_FIELD = st.binary(max_size=5) | st.text(max_size=3).map(str.encode)
_PAYLOAD = st.builds(
    lambda ts_ms, fields, ending: b"\t".join([ts_ms, *fields]) + ending,
    st.integers(-(2**64), 2**64).map(lambda n: str(n).encode()) | _FIELD,
    st.lists(_FIELD, min_size=5, max_size=7),
    st.sampled_from([b"", b"\n", b"\r\n", b"\r", b"\n\n", b"\t\n"]),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(_PAYLOAD, min_size=40, max_size=60))
def test_decode_messages_matches_reference_implementation(spark, payloads):
    activity = codec.decode_messages(
        create_df(spark, zip([*payloads, None]), "payload BINARY")
    )
    expected = Counter(filter(None, map(_reference_decode, payloads)))
    assert count_rows(activity.select("ts_ms", *schemas.TEXT_FIELDS)) == expected


@pytest.mark.parametrize("layout", Layout)
def test_encode_decode_round_trip(spark, layout):
    fields = (-5, 'a "b",', "", " ", "Page-1", "Visitor-2", "ü\\n ")
    unsanitized_row = (2, 7, None, "a\tb", "c\r\nd", "", None, "p")
    events = create_df(spark, [(1, *fields), unsanitized_row], schemas.EVENTS)
    expected = Counter([fields, (7, "", "a b", "c  d", "", "", "p")])
    for activity in (
        codec.decode_lines(codec.encode_lines(events, layout), layout=layout),
        codec.decode_messages(codec.encode_messages(events, layout), layout=layout),
    ):
        assert count_rows(activity.select("ts_ms", *schemas.TEXT_FIELDS)) == expected


def test_legacy_layout_encodes_visitor_before_page(spark):
    events = create_df(
        spark, [(1, 5, "r", "a", " ", "page", "visitor", "p")], schemas.EVENTS
    )
    line = codec.encode_lines(events, Layout.VISITOR_FIRST).first().line
    assert line == "5\tr\ta\t \tvisitor\tpage\tp"


def test_offset_range_includes_malformed_messages(spark):
    rows = [
        ("t", n % 2, n // 2, line.encode()) for n, line in enumerate(golden.LINES[:6])
    ]
    schema = "topic STRING, kafka_partition LONG, kafka_offset LONG, payload BINARY"
    messages = create_df(spark, rows, schema)
    input_props = [
        row.inputProps for row in lineage.decode_with_lineage(messages).collect()
    ]
    expected = {"topic": "t", "fromoffset": "0", "untiloffset": "3"}
    assert sorted(input_props, key=lambda props: props["kafkapartition"]) == [
        {**expected, "kafkapartition": partition} for partition in "00011"
    ]


def test_hours_truncate_toward_zero_and_dates_ignore_session_timezone(
    spark, as_if_large
):
    expected = {
        1704070799999: (1704067200000, "2024-01-01 00:59:59"),
        1325246400000: (1325246400000, "2011-12-30 12:00:00"),
        -1: (0, "1969-12-31 23:59:59"),
        -3600001: (-3600000, "1969-12-31 22:59:59"),
        -(2**63): (-9223372036854000000, None),
    }
    ts_ms = F.col("ts_ms")
    timestamps_df = create_df(spark, zip(expected), "ts_ms LONG")
    rows = timestamps_df.select(
        ts_ms, time.hour_start(ts_ms), time.format_utc(ts_ms)
    ).collect()
    assert {ms: (hour, text) for ms, hour, text in rows} == expected


def test_shift_months_preserves_end_of_month(spark):
    expected = {
        date(2024, 1, 15): date(2024, 2, 15),
        date(2024, 1, 30): date(2024, 2, 29),
        date(2024, 1, 31): date(2024, 2, 29),
        date(2024, 2, 28): date(2024, 3, 28),
        date(2024, 2, 29): date(2024, 3, 31),
        date(2023, 2, 28): date(2023, 3, 31),
        date(2024, 4, 30): date(2024, 5, 31),
    }
    days = create_df(spark, zip(expected), "day DATE")
    assert (
        dict(days.select("day", time.shift_months(F.col("day"), 1)).collect())
        == expected
    )
