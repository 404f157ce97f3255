"""Product affinity analysis based on visitor co-occurrence."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import ADD_TO_CART, PURCHASE
from clickloom.functions.numbers import global_aggregate, safe_divide
from clickloom.functions.time import truncating_divide
from clickloom.operators.cooccurrence import count_shared_visitors
from clickloom.operators.graphs import connected_components, page_rank
from clickloom.operators.skew import join_lookup
from clickloom.operators.timelines import (
    SESSION_GAP_MS,
    filter_valid_events,
    apply_per_visitor,
    with_previous,
)
from clickloom.session import materialize


def _visitor_product_pairs(events: DataFrame, *actions: str) -> DataFrame:
    pairs = events.filter(F.col("action").isin(*actions)).select("visitor", "product")
    return materialize(pairs.dropna().distinct())


def find_copurchase_pairs(events: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Return product pairs with at least `min_buyers` shared buyers, with confidence and lift."""
    visitor_products = _visitor_product_pairs(events, PURCHASE)
    total_buyers = global_aggregate(visitor_products, F.count_distinct("visitor"))
    shared_buyers = F.col("shared").cast("double")
    lift_denominator = F.col("audience_a").cast("double") * F.col("audience_b")
    return count_shared_visitors(visitor_products, lambda _: F.lit(min_buyers)).select(
        "product_a",
        "product_b",
        F.col("shared").alias("buyers"),
        safe_divide(shared_buyers, "audience_a").alias("confidence_a"),
        safe_divide(shared_buyers, "audience_b").alias("confidence_b"),
        safe_divide(shared_buyers * total_buyers, lift_denominator).alias("lift"),
    )


def cluster_similar_products(
    events: DataFrame, min_shared: int = 2, jaccard_denominator: int = 10
) -> DataFrame:
    """Cluster products into connected components of the audience similarity graph.

    Two products are similar if at least `min_shared` visitors carted or bought both, and the
    Jaccard similarity of their audiences is at least 1 / `jaccard_denominator`. Each cluster is
    labeled with its smallest product name.
    """
    visitor_products = _visitor_product_pairs(events, ADD_TO_CART, PURCHASE)
    shared = F.col("shared")
    edges = (
        count_shared_visitors(
            visitor_products,
            lambda size: F.greatest(
                F.lit(min_shared),
                truncating_divide(size + jaccard_denominator - 1, jaccard_denominator),
            ),
        )
        .filter(
            shared * jaccard_denominator
            >= F.col("audience_a") + F.col("audience_b") - shared
        )
        .select(F.col("product_a").alias("source"), F.col("product_b").alias("target"))
    )
    nodes = visitor_products.select(F.col("product").alias("node")).distinct()
    components = materialize(connected_components(nodes, edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("family"), F.count("*").alias("family_size")
    )
    return join_lookup(components, clusters, ["component"]).select(
        F.col("node").alias("product"), "family", "family_size"
    )


def count_product_transitions(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Count in-session transitions between products as (`source`, `target`, `weight`) edges."""
    add_previous = partial(with_previous, columns=["ts_ms", "product"])
    previous = F.col("previous_1")
    return (
        apply_per_visitor(
            events.filter(F.col("product").isNotNull()), ["product"], add_previous
        )
        .filter(F.col("ts_ms") - previous["ts_ms"] <= gap_ms)
        .filter(F.col("product") != previous["product"])
        .groupBy(previous["product"].alias("source"), F.col("product").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def product_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each product's PageRank over the graph from `count_product_transitions`."""
    nodes = (
        filter_valid_events(events, "product", "visitor")
        .select(F.col("product").alias("node"))
        .distinct()
    )
    return page_rank(nodes, count_product_transitions(events), damping).toDF(
        "product", "score"
    )
