"""Explicit schemas for all job inputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
TEXT = StringType()
BYTES = BinaryType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT_FIELDS = ("referrer", "action", "prev_page", "page", "visitor", "product")
_TEXT_COLUMNS = dict.fromkeys(TEXT_FIELDS, TEXT)

# Event source metadata: empty for log files, the offset range for broker messages.
SOURCE_PROPERTIES = MapType(TEXT, TEXT)

# Raw typed events. A resent event is an exact duplicate row, including `event_id`.
EVENTS = build_schema(event_id=LONG, ts_ms=LONG, **_TEXT_COLUMNS)

# Decoded log lines or messages.
ACTIVITY = build_schema(
    ts_ms=LONG, timestamp_hour=LONG, **_TEXT_COLUMNS, inputProps=SOURCE_PROPERTIES
)

LOG_LINES = build_schema(file_name=TEXT, line_no=LONG, line=TEXT)
LIST_LINES = build_schema(line_no=LONG, line=TEXT)

# Consumed Kafka messages, uniquely identified by topic, partition and offset.
MESSAGES = build_schema(
    topic=TEXT,
    kafka_partition=LONG,
    kafka_offset=LONG,
    append_ms=LONG,
    msg_key=BYTES,
    payload=BYTES,
)

# Messages recorded with the number of the micro-batch that delivered them.
RECORDED_MESSAGES = StructType([*MESSAGES, StructField("batch_no", LONG)])

# Archived events. `write_id` increases with each append. The last four columns hold the offset
# range of the event's entire micro-batch, with offsets as decimal strings (end exclusive).
ARCHIVE = build_schema(
    write_id=LONG,
    timestamp_hour=LONG,
    **_TEXT_COLUMNS,
    topic=TEXT,
    kafkapartition=TEXT,
    fromoffset=TEXT,
    untiloffset=TEXT,
)

COUNT_COLUMNS = {
    "purchase_count": LONG,
    "add_to_cart_count": LONG,
    "page_view_count": LONG,
}
HOURLY_COUNTS = build_schema(product=TEXT, timestamp_hour=LONG, **COUNT_COLUMNS)
HOURLY_SUMMARY = StructType([*HOURLY_COUNTS, StructField("unique_visitors", LONG)])
