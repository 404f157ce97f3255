"""Data quality checks and repairs for raw log lines (`schemas.LOG_LINES`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import PAGE_VIEW, is_action
from clickloom.operators.codec import (
    BAD_TIME,
    WRONG_FIELD_COUNT,
    decode_lines,
    parse_lines,
)
from clickloom.operators.skew import join_lookup
from clickloom.session import materialize

# Id prefixes, and the legacy writer's spelling of the page view action.
VISITOR_PREFIX = "Visitor-"
PAGE_PREFIX = "Page-"
LEGACY_PAGE_VIEW = "pageview"


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that decoding drops, verbatim and with the rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "field_count", "reason"
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by outcome, time range and whether it passes a strict load."""
    is_bad_time = F.col("reason") == BAD_TIME
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("reason") == WRONG_FIELD_COUNT).alias("wrong_shape"),
            F.count_if(is_bad_time).alias("bad_time"),
            F.count("ts_ms").alias("valid_lines"),
            F.min(F.when(is_bad_time, F.col("line_no"))).alias("first_bad_time"),
            F.min("ts_ms").alias("min_ts_ms"),
            F.max("ts_ms").alias("max_ts_ms"),
        )
        .withColumn("passes_strict", F.col("bad_time") == 0)
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Return duplicate files with their `line_count` and the `original` file of their last line.

    Each line is attributed to the longest file that contains it at that line number, with ties
    broken by file name. A file with no lines attributed to it is a duplicate, regardless of its
    name. Files are never compared pairwise, so a header shared by all of them adds no cost.
    """
    line_key = ("line_no", "digest")
    digests = lines.select(
        "file_name", "line_no", F.unhex(F.md5("line")).alias("digest")
    )
    file_stats = materialize(
        lines.groupBy("file_name").agg(
            F.count("*").alias("line_count"), F.max("line_no").alias("last_line_no")
        )
    )
    precedence = F.struct(-F.col("line_count"), "file_name")
    is_last_line = F.col("line_no") == F.col("last_line_no")
    digests_with_stats = join_lookup(digests, file_stats, ["file_name"])
    line_origins = digests_with_stats.groupBy(*line_key).agg(
        F.min(precedence)["file_name"].alias("original")
    )
    line_origins = materialize(line_origins)
    original_files = line_origins.select(
        F.col("original").alias("file_name")
    ).distinct()
    return (
        digests_with_stats.filter(is_last_line)
        .join(original_files, "file_name", "anti")
        .join(line_origins, list(line_key))
        .select("file_name", "line_count", "original")
    )


def drop_resent_files(lines: DataFrame) -> DataFrame:
    return join_lookup(
        lines, find_resent_files(lines).select("file_name"), ["file_name"], "anti"
    )


def decode_mixed_layouts(lines: DataFrame) -> DataFrame:
    """Decode files from both legacy and current writers, adding the boolean column `swapped`.

    A file is treated as visitor-first if its page field contains more visitor ids than page ids.
    The legacy spelling of the page view action is normalized in every file.
    """
    activity = decode_lines(lines, "file_name")
    page = F.col("page")
    visitor = F.col("visitor")
    swapped = F.col("swapped")
    is_visitor_first = F.count_if(page.startswith(VISITOR_PREFIX)) > F.count_if(
        page.startswith(PAGE_PREFIX)
    )
    legacy_files = (
        activity.groupBy("file_name")
        .agg(is_visitor_first.alias("swapped"))
        .filter(swapped)
    )
    return join_lookup(activity, legacy_files, ["file_name"], "left").withColumns(
        {
            "page": F.when(swapped, visitor).otherwise(page),
            "visitor": F.when(swapped, page).otherwise(visitor),
            "action": F.when(is_action(LEGACY_PAGE_VIEW), PAGE_VIEW).otherwise(
                F.col("action")
            ),
            "swapped": swapped.isNotNull(),
        }
    )
