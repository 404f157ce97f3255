"""Next-product recommendations for each visitor."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.analytics.affinity import count_product_transitions
from clickloom.functions.numbers import global_aggregate
from clickloom.functions.time import epoch_ms
from clickloom.operators.ranking import with_row_index, top_n_per_group
from clickloom.operators.skew import join_lookup
from clickloom.operators.timelines import filter_valid_events
from clickloom.session import (
    materialize,
    materialize_with_metrics,
    repartition_by_row_count,
)

# The affinity of product A with B is the fraction of A's transitions, in either direction, that
# involve B. This smoothing term is added to the denominator so a single click has little effect.
_DAMPING_TRANSITIONS = 10
# Weight of global popularity relative to the visitor's own history.
_POPULARITY_WEIGHT = 0.3
_CHUNK_SIZE = 10_000
# Candidate lists up to this length are shuffled as one array instead of one row per product.
_MAX_ARRAY_DEPTH = 64


def _build_catalog(interactions: DataFrame) -> DataFrame:
    """Return each `product` with its `popularity` and 0-based popularity rank as `item`."""
    audiences = interactions.groupBy("product").agg(F.count("*").alias("audience"))
    share = F.col("audience") / global_aggregate(interactions, F.count("*"))
    return materialize(
        with_row_index(audiences, F.desc("audience"), "product").select(
            "product", F.col("idx").alias("item"), share.alias("popularity")
        )
    )


def _popularity_score() -> Column:
    return _POPULARITY_WEIGHT * F.col("popularity")


def _encode_product_index(df: DataFrame, column: str, catalog: DataFrame) -> DataFrame:
    """Replace the product in `column` with its integer index, which is far cheaper to shuffle."""
    item_ids = catalog.select(
        F.col("product").alias(column), F.col("item").alias("_item")
    )
    return (
        join_lookup(df, item_ids, [column])
        .withColumn(column, F.col("_item"))
        .drop("_item")
    )


def _compute_item_affinities(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute (`item`, `related`, `affinity`) from in-session transitions in either direction."""
    transitions = materialize(count_product_transitions(events))
    for endpoint in ("source", "target"):
        transitions = materialize(_encode_product_index(transitions, endpoint, catalog))
    both_directions = F.array(
        F.struct(F.col("source").alias("item"), F.col("target").alias("related")),
        F.struct(F.col("target").alias("item"), F.col("source").alias("related")),
    )
    edges = materialize(
        transitions.select(F.inline(both_directions), "weight")
        .groupBy("item", "related")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = edges.groupBy("item").agg(F.sum("weight").alias("total"))
    affinity = F.col("weight") / (F.col("total") + _DAMPING_TRANSITIONS)
    return materialize(
        join_lookup(edges, totals, ["item"]).select(
            "item", "related", affinity.alias("affinity")
        )
    )


def _explode_range(df: DataFrame, first: Column, count: Column, name: str) -> DataFrame:
    """Explode each row over `count` integers from `first`, splitting long ranges across tasks."""
    last, start = first + count - 1, F.col("_start")
    return (
        df.withColumn("_start", F.explode(F.sequence(first, last, F.lit(_CHUNK_SIZE))))
        .repartition("visitor", "_start")
        .withColumn(
            name, F.explode(F.sequence(start, F.least(start + _CHUNK_SIZE - 1, last)))
        )
    )


def _ranking_key(score: Column, item: Column) -> Column:
    """Build a sort key that orders by descending score, breaking ties by popularity."""
    return F.struct((-score).alias("order"), item.alias("item"))


def _top_items_from_arrays(
    history: DataFrame,
    row_count: int,
    affinities: DataFrame,
    catalog: DataFrame,
    size: int,
) -> DataFrame:
    """Return (`visitor`, `rank_no`, `item`) for histories with `depth` up to `_MAX_ARRAY_DEPTH`.

    `row_count` is the number of rows in `history`. Each row carries its product's top related
    items as an array, so candidates are never shuffled as individual rows, and a visitor has fewer
    than `_MAX_ARRAY_DEPTH` squared of them.
    """
    top_related = (
        top_n_per_group(
            affinities, ["item"], [F.desc("affinity"), "related"], _MAX_ARRAY_DEPTH
        )
        .groupBy("item")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank_no", "related", "affinity"))
            ).alias("head")
        )
        .select("item", "head.related", "head.affinity")
    )
    related_by_product = catalog.select("product", "item").join(
        top_related, "item", "left"
    )
    history_with_related = join_lookup(history, related_by_product, ["product"]).select(
        "visitor",
        "item",
        "depth",
        "interest",
        *(
            F.slice(name, 1, F.col("depth")).alias(name)
            for name in ("related", "affinity")
        ),
    )
    similar = F.zip_with(
        "affinity", "related", lambda a, item: _ranking_key(a * F.col("interest"), item)
    )
    popular = global_aggregate(
        catalog.filter(F.col("item") < _MAX_ARRAY_DEPTH),
        F.sort_array(F.collect_list(_ranking_key(_popularity_score(), F.col("item")))),
    )
    candidates = F.concat(F.flatten("similar"), F.slice(popular, 1, F.col("depth")))
    top_items = F.slice(
        F.array_except(F.sort_array(candidates)["item"], "seen"), 1, size
    )
    return (
        repartition_by_row_count(history_with_related, row_count, "visitor")
        .groupBy("visitor", "depth")
        .agg(
            F.collect_list("item").alias("seen"),
            F.collect_list(similar).alias("similar"),
        )
        .select("visitor", top_items.alias("best"))
        .select("visitor", F.posexplode("best").alias("place", "item"))
        .select("visitor", (F.col("place") + 1).alias("rank_no"), "item")
    )


def _top_items_from_rows(
    history: DataFrame, affinities: DataFrame, catalog: DataFrame, size: int
) -> DataFrame:
    """Return (`visitor`, `rank_no`, `item`) for histories of any depth, such as a crawler's.

    Candidates are kept as rows so that the work is distributed across all tasks.
    """
    items = materialize(
        _encode_product_index(history, "product", catalog).withColumnRenamed(
            "product", "item"
        )
    )
    affinities = with_row_index(affinities, "item", F.desc("affinity"), "related")
    depth = F.col("depth")
    index_ranges = affinities.groupBy("item").agg(
        F.min("idx").alias("first"), F.count("*").alias("length")
    )
    history_ranges = join_lookup(items, index_ranges, ["item"]).drop("item")
    lookup_keys = _explode_range(
        history_ranges, F.col("first"), F.least(depth, "length"), "idx"
    )
    lookup_keys = materialize(lookup_keys.select("visitor", "idx", "interest"))
    similar = join_lookup(lookup_keys, affinities.drop("item"), ["idx"]).select(
        "visitor",
        F.col("related").alias("item"),
        (F.col("affinity") * F.col("interest")).alias("score"),
    )
    visitors = items.select("visitor", "depth").distinct()
    popular = join_lookup(
        _explode_range(visitors, F.lit(0), depth, "item").select("visitor", "item"),
        catalog.select("item", _popularity_score().alias("score")),
        ["item"],
    )
    candidates = (
        similar.unionByName(popular)
        .unionByName(items.select("visitor", "item"), allowMissingColumns=True)
        .groupBy("visitor", "item")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("seen"),
        )
        .filter(~F.col("seen"))
    )
    ranked = top_n_per_group(candidates, ["visitor"], [F.desc("score"), "item"], size)
    return ranked.select("visitor", "rank_no", "item")


def recommend(events: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Return each visitor's top `size` unseen products as (`visitor`, `rank_no`, `product`).

    A product's score is the maximum of its weighted popularity and its affinities with products
    in the visitor's history, each weighted by interaction frequency. Only events before `cutoff`
    are used, and no product affinities are pruned. Each candidate list is truncated to the
    visitor's product count plus `size`, since later entries cannot rank in the top `size` unseen.
    """
    past_events = filter_valid_events(events, "visitor", "product").filter(
        F.col("ts_ms") < epoch_ms(cutoff)
    )
    interactions = materialize(
        past_events.groupBy("visitor", "product").agg(F.count("*").alias("events"))
    )
    catalog = _build_catalog(interactions)
    visitors = interactions.groupBy("visitor").agg(
        (F.count("*") + size).alias("depth"), F.sum("events").alias("all_events")
    )
    interest = F.col("events") / F.col("all_events")
    is_shallow = F.col("depth") <= _MAX_ARRAY_DEPTH
    history, row_counts = materialize_with_metrics(
        join_lookup(interactions, visitors, ["visitor"]).select(
            "visitor", "product", "depth", interest.alias("interest")
        ),
        shallow=F.count_if(is_shallow),
        deep=F.count_if(~is_shallow),
    )
    affinities = _compute_item_affinities(past_events, catalog)
    ranked = _top_items_from_arrays(
        history.filter(is_shallow), row_counts["shallow"], affinities, catalog, size
    )
    if row_counts["deep"]:
        ranked = ranked.unionByName(
            _top_items_from_rows(history.filter(~is_shallow), affinities, catalog, size)
        )
    # Materialize first: joining a large catalog scans the join keys, which would rerun the ranking.
    with_products = join_lookup(
        materialize(ranked), catalog.select("item", "product"), ["item"]
    )
    return with_products.select("visitor", "rank_no", "product")
