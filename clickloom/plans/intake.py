"""Ingest raw log lines, quarantining invalid ones so that nothing is silently dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from clickloom import schemas
from clickloom.functions.loglines import Layout
from clickloom.operators.codec import decode_lines, parse_lines
from clickloom.operators.log_quality import select_rejected_lines
from clickloom.sources.store import Store, Table

_POSITION_FIELDS = schemas.LOG_LINES.fields[:2]
EVENTS_TABLE = Table(StructType([*_POSITION_FIELDS, *schemas.ACTIVITY]), name="events")
QUARANTINE_TABLE = Table(
    StructType(
        [
            *schemas.LOG_LINES,
            StructField("field_count", IntegerType()),
            StructField("reason", schemas.TEXT),
        ]
    ),
    name="quarantine",
)


def load_lines(
    lines: DataFrame,
    path: str,
    *,
    layout: Layout = Layout.PAGE_FIRST,
    strict: bool = False
) -> None:
    """Append valid lines to `<path>/events` and rejected ones to `<path>/quarantine`.

    Both tables are updated in one atomic commit. With `strict`, an invalid timestamp fails the
    load. Lines are parsed once per table, which is cheaper than caching them and needs no shuffle.
    """
    with Store.open(lines.sparkSession, path).commit() as change:
        events = decode_lines(
            lines, "file_name", "line_no", layout=layout, strict=strict
        )
        change.append(EVENTS_TABLE, events)
        change.append(
            QUARANTINE_TABLE, select_rejected_lines(parse_lines(lines, layout))
        )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(EVENTS_TABLE)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(QUARANTINE_TABLE)
