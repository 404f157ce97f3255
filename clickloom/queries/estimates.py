"""Approximate queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import estimates, navigation
from clickloom.plans import reach
from clickloom.session import new_scratch_path
from clickloom.sources.tables import activity_events


def approx_visitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily unique visitors per product."""
    return estimates.estimate_daily_visitors(activity_events(spark, data_dir))


def visitor_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches, then merge them to estimate weekly and monthly reach."""
    path = new_scratch_path(spark, "visitor-summaries")
    reach.upsert_summaries(activity_events(spark, data_dir), path)
    return reach.weekly_and_monthly_reach(reach.read_summaries(spark, path))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap for each pair of the 20 busiest products."""
    return estimates.estimate_audience_overlap(activity_events(spark, data_dir))


def heavy_hitter_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visitors that each account for more than 0.5% of all events."""
    return estimates.find_heavy_hitters(activity_events(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time per page."""
    return navigation.dwell_quantiles(activity_events(spark, data_dir))
