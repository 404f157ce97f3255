"""Single-pass, sketch-based estimates with bounded memory regardless of visitor cardinality."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.sketches import visitor_hash
from clickloom.operators.timelines import filter_valid_events, with_day

# Theta sketches keep the smallest 2**lg_k hashes. They are exact below that cardinality, support
# intersection, and are unaffected by row order or duplicates.
_DAILY_SKETCH_LG_K = 12
_OVERLAP_SKETCH_LG_K = 15


def estimate_daily_visitors(events: DataFrame) -> DataFrame:
    """Return exact event counts and approximate visitors (~1.6% error) per product and day."""
    sketch = F.theta_sketch_agg(visitor_hash(), _DAILY_SKETCH_LG_K)
    return (
        with_day(filter_valid_events(events, "product", "visitor"))
        .groupBy("product", "day")
        .agg(
            F.count("*").alias("event_count"),
            F.theta_sketch_estimate(sketch).alias("approx_visitors"),
        )
    )


def estimate_audience_overlap(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate visitor intersection and union sizes for each pair of the `top_n` most visited products."""
    visits = events.select("product", "visitor").dropna()
    top_products = (
        visits.groupBy("product")
        .count()
        .orderBy(F.desc("count"), "product")
        .limit(top_n)
    )
    indexed_products = top_products.select(
        "product", F.row_number().over(Window.orderBy("product")).alias("place")
    )
    sketches = (
        visits.join(F.broadcast(indexed_products), "product")
        .groupBy("product", "place")
        .agg(F.theta_sketch_agg(visitor_hash(), _OVERLAP_SKETCH_LG_K).alias("sketch"))
    )
    left_sketches = sketches.toDF("product_a", "place_a", "sketch_a")
    right_sketches = sketches.filter(F.col("place") > 1).select(
        F.col("product").alias("product_b"),
        F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place_a"),
        F.col("sketch").alias("sketch_b"),
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _OVERLAP_SKETCH_LG_K)
    )
    return left_sketches.join(right_sketches, "place_a").select(
        "product_a",
        "product_b",
        F.least(intersection_size, union_size).alias("shared_visitors"),
        union_size.alias("either_visitors"),
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Return every visitor with over `share` of all events, and none with under `share` / 2.

    A frequent-items sketch with 16 / `share` counters has an error below `share` / 4.
    """
    num_counters = math.ceil(16 / share)
    max_results = math.ceil(2 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("visitor"), F.lit(max_results), F.lit(num_counters)
    )
    return (
        events.filter(F.col("visitor").isNotNull())
        .agg(F.count("*").alias("total_events"), top_k.alias("top"))
        .select("total_events", F.inline("top"))
        .filter(F.col("count") > 0.75 * share * F.col("total_events"))
        .select("item", "total_events", "count")
        .toDF("visitor", "total_events", "approx_events")
    )
