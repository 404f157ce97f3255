"""Parse and format log lines: a timestamp and six text fields, tab-separated.

The format has no quoting or escaping.
"""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 7
SEPARATOR = "\t"


class Layout(StrEnum):
    """Field order of a log line. Legacy producers write the visitor before the page."""

    PAGE_FIRST = "page_first"
    VISITOR_FIRST = "visitor_first"

    @property
    def text_fields(self) -> tuple[str, ...]:
        middle_fields = (
            ("page", "visitor") if self is Layout.PAGE_FIRST else ("visitor", "page")
        )
        return ("referrer", "action", "prev_page", *middle_fields, "product")


def split_fields(line: Column) -> Column:
    """Split a line on tabs, dropping trailing empty fields.

    An empty line yields one empty field, and a line containing only tabs yields an empty array.
    """
    trimmed = F.rtrim(line, F.lit(SEPARATOR))
    return (
        F.when(~line.endswith(SEPARATOR), F.split(line, SEPARATOR))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR))
    )


def parse_time(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; return null if invalid or out of range.

    The regex check is needed because the cast alone would accept surrounding whitespace.
    """
    return F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("long"))


def decode_payload(payload: Column) -> Column:
    """Decode a message payload into a log line.

    Strips one trailing LF or CRLF and replaces invalid UTF-8 with U+FFFD.
    """
    newline_length = (
        F.when(F.endswith(payload, F.lit(b"\r\n")), 2)
        .when(F.endswith(payload, F.lit(b"\n")), 1)
        .otherwise(0)
    )
    body = F.substring(payload, 1, F.length(payload) - newline_length)
    return F.make_valid_utf8(body.cast("string"))


def format_line(layout: Layout = Layout.PAGE_FIRST) -> Column:
    """Serialize an event as a log line with exactly seven fields and no line terminator.

    Nulls become empty fields, and each tab, CR or LF inside a value becomes a space.
    """
    fields = [F.col("ts_ms").cast("string")]
    fields += [F.regexp_replace(name, r"[\t\r\n]", " ") for name in layout.text_fields]
    return F.concat_ws(SEPARATOR, *(F.coalesce(field, F.lit("")) for field in fields))
