"""Mergeable HyperLogLog sketches of distinct visitors: at most 8 KB each, with about 1.2% error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HLL_LG_K = 13


def visitor_hash() -> Column:
    """Hash the visitor ID for use as sketch input, because HLL sketches ignore empty strings."""
    return F.xxhash64("visitor")


def visitor_sketch_agg() -> Column:
    return F.hll_sketch_agg(visitor_hash(), _HLL_LG_K)


def merge_visitor_sketches(sketch_col: str) -> Column:
    return F.hll_union_agg(sketch_col).alias(sketch_col)


def estimate_visitor_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)
