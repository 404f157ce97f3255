"""Readers for tables in a data directory, each stored as `<name>.parquet` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "activity_events", schemas.EVENTS)


def watched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from pages that contain a hidden link."""
    return _read(spark, data_dir, "watched_events", schemas.EVENTS)


def weblog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "weblog_lines", schemas.LOG_LINES)


def weblog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "weblog_messages", schemas.RECORDED_MESSAGES)


def activity_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "activity_archive", schemas.ARCHIVE)


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "product_lines", schemas.LIST_LINES)


def referrer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "referrer_lines", schemas.LIST_LINES)
