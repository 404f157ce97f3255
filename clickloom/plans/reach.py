"""Compact visitor sketches per product and day, merged to estimate reach over longer periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from clickloom import schemas
from clickloom.functions.sketches import (
    merge_visitor_sketches,
    estimate_visitor_count,
    visitor_sketch_agg,
)
from clickloom.functions.time import utc_date
from clickloom.operators.timelines import filter_valid_events
from clickloom.sources.store import Store, Table

SUMMARIES_TABLE = Table(
    schemas.build_schema(product=schemas.TEXT, day=DateType(), summary=schemas.BYTES),
    ("day",),
)


def upsert_summaries(events: DataFrame, path: str) -> None:
    """Merge events into the stored sketches. Reloading the same events does not change estimates."""
    store = Store.open(events.sparkSession, path)
    new_summaries = (
        filter_valid_events(events, "product", "visitor")
        .groupBy("product", utc_date(F.col("ts_ms")).alias("day"))
        .agg(visitor_sketch_agg().alias("summary"))
    )
    with store.commit() as change:
        change.merge(
            SUMMARIES_TABLE,
            new_summaries,
            ["product", "day"],
            merge_visitor_sketches("summary"),
        )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(SUMMARIES_TABLE)


def weekly_and_monthly_reach(summaries: DataFrame) -> DataFrame:
    """Estimate unique visitors per product for each week (starting Monday) and month.

    Rows with a null `product` hold the site-wide estimates.
    """
    scopes = F.explode(F.array("product", F.lit(None))).alias("product")
    periods = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(grain).alias("grain"),
                    F.trunc("day", grain).alias("period_start"),
                )
                for grain in ("week", "month")
            )
        )
    )
    return (
        summaries.select(scopes, "day", "summary")
        .select("*", periods)
        .groupBy("grain", "period_start", "product")
        .agg(
            F.size(F.collect_set("day")).cast("long").alias("active_days"),
            estimate_visitor_count(merge_visitor_sketches("summary")).alias(
                "approx_visitors"
            ),
        )
    )
