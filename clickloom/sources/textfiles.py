"""Read and write log files and list files: UTF-8 text with LF, CRLF or CR line endings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.ranking import with_row_index
from clickloom.operators.skew import join_lookup
from clickloom.session import configured, get_listing_settings
from clickloom.sources.store import Store

LINES_PER_FILE = 50_000

# By default a file stream ignores files that are a week older than the newest it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def _line_column() -> Column:
    return F.make_valid_utf8("value").alias("line")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    with configured(spark, get_listing_settings(spark)):
        return spark.read.option("recursiveFileLookup", "true").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as (`file_name`, `line`) rows."""
    return _read_text(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"), _line_column()
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `schemas.LOG_LINES`, with a zero-based `line_no` within each file.

    Large files are still read in parallel splits.
    """
    lines_df = _read_in_order(spark, path)
    file_starts_df = lines_df.groupBy("file_name").agg(F.min("idx").alias("first_idx"))
    return join_lookup(lines_df, file_starts_df, ["file_name"]).select(
        "file_name", (F.col("idx") - F.col("first_idx")).alias("line_no"), "line"
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a list file as one (`idx`, `entry`) row per line, keeping duplicate and empty lines.

    A directory is read as a single list, ordered by file name.
    """
    lines_df = _read_in_order(spark, path)
    return lines_df.select("idx", F.col("line").alias("entry"))


def _read_in_order(spark: SparkSession, path: str) -> DataFrame:
    lines_df = _read_text(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        _line_column(),
    )
    return with_row_index(lines_df, "file_name", "split", "read_order")


def stream_lines(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from files under `input_dir`, at most `max_files` files per micro-batch."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    with configured(spark, get_listing_settings(spark)):
        return reader.text(input_dir).select(_line_column())


def write_lines(
    lines_df: DataFrame, output_dir: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Append the `line` column to `output_dir` as text files. Each file appears atomically."""
    if lines_per_file < 1:
        raise ValueError("lines_per_file must be positive")
    with Store.open(lines_df.sparkSession, output_dir).commit() as change_set:
        writer = lines_df.select("line").write.option(
            "maxRecordsPerFile", lines_per_file
        )
        writer.text(str(change_set.staging))
