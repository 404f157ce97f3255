"""Exact shared-visitor counts for product pairs, without a full self-join of very wide baskets.

A pair that must share at least t baskets shares one that is not among either product's t - 1
widest (the prefix filter of set-similarity joins). Each product therefore defers up to that many
of its wide baskets: they generate no candidate pairs and are only joined with the candidates from
other baskets. Products whose audiences differ too much in size are never paired (the length
filter).

The baskets to defer are chosen from a per-product histogram of basket levels rather than by
sorting, and are kept as rows. As a result, no task or row grows with a popular product's audience.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.skew import LookupTable, join_lookup
from clickloom.session import materialize, get_shuffle_partitions

# Session config key and default: a basket with more products than this is considered wide.
WIDE_BASKET_CONF = ("spark.clickloom.wideBasket", "100")

_PAIR_COLUMNS = ["product_a", "product_b"]
_WIDTHS_PER_DOUBLING, _LEVELS_PER_WIDTH = 8, 128
_LEVEL_UPPER_BOUND = 64 * _WIDTHS_PER_DOUBLING * _LEVELS_PER_WIDTH


def _hash_slice(column: str, num_slices: Column) -> Column:
    return F.pmod(F.xxhash64(column), num_slices).alias("slice")


def _explode_slices(num_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice")


def _find_wide_baskets(basket_items: DataFrame, wide_threshold: int) -> DataFrame:
    """Return the `visitor`, number of `slices` and `level` of each wide basket.

    `level` increases with the log-bucketed basket width, with ties broken by visitor hash.
    """
    width = F.col("count")
    width_bucket = F.floor(_WIDTHS_PER_DOUBLING * F.log2(width))
    level = width_bucket * _LEVELS_PER_WIDTH + F.pmod(
        F.hash("visitor"), _LEVELS_PER_WIDTH
    )
    wide_baskets = (
        basket_items.groupBy("visitor").count().filter(width > wide_threshold)
    )
    return wide_baskets.select(
        "visitor", F.ceil(width / wide_threshold).alias("slices"), level.alias("level")
    )


def _compute_product_cutoffs(
    basket_items: DataFrame, min_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Compute each product's `audience`, minimum overlap (`needs`) and `cutoff` level.

    Baskets at or above `cutoff` are deferred, and `held` is their count.
    """
    product_window = Window.partitionBy("product")
    histogram = basket_items.groupBy("product", "level").count()
    cumulative = histogram.withColumns(
        {
            "audience": F.sum("count").over(product_window),
            "so_far": F.sum("count").over(
                product_window.orderBy(F.desc_nulls_last("level"))
            ),
        }
    )
    required_overlap = min_overlap(F.col("audience"))
    is_deferred = F.col("level").isNotNull() & (F.col("so_far") < required_overlap)
    return (
        cumulative.filter(F.col("audience") >= required_overlap)
        .groupBy("product", "audience")
        .agg(
            F.sum(F.when(is_deferred, F.col("count")).otherwise(0)).alias("held"),
            F.min(
                F.when(is_deferred, F.col("level")).otherwise(_LEVEL_UPPER_BOUND)
            ).alias("cutoff"),
        )
        .withColumn("needs", required_overlap)
    )


def _count_candidate_pairs(prefix_items: DataFrame) -> DataFrame:
    """Count the baskets that generate each candidate pair.

    The self-join is salted: a task joins one slice of a basket with the whole basket.
    """
    join_keys = ["visitor", "slice"]
    num_slices = F.coalesce("slices", F.lit(1))

    def select_side(suffix: str, slice_column: Column) -> DataFrame:
        product_columns = (
            F.col(c).alias(f"{c}_{suffix}") for c in ("product", "audience", "needs")
        )
        return prefix_items.select("visitor", slice_column, *product_columns)

    return (
        select_side("a", _hash_slice("product", num_slices))
        .repartition(get_shuffle_partitions(prefix_items.sparkSession), *join_keys)
        .join(select_side("b", _explode_slices(num_slices)), join_keys)
        .filter(
            "product_a < product_b AND audience_a >= needs_b AND audience_b >= needs_a"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _find_deferred_matches(
    pairs: DataFrame, wide_items: DataFrame, slice_size: int
) -> DataFrame:
    """Return one row per pair and basket that contains both products and was deferred by either.

    The product with the lower cutoff defers all such baskets, so its baskets are joined in slices.
    """

    def pick_by_lower_cutoff(name: str, if_a: str = "a", if_b: str = "b") -> Column:
        a_is_lower = F.col("cutoff_a") <= F.col("cutoff_b")
        return F.when(a_is_lower, F.col(f"{name}_{if_a}")).otherwise(
            F.col(f"{name}_{if_b}")
        )

    sliced_pairs = pairs.filter(pick_by_lower_cutoff("held") > 0).select(
        *_PAIR_COLUMNS,
        pick_by_lower_cutoff("product").alias("holder"),
        pick_by_lower_cutoff("product", "b", "a").alias("product"),
        _explode_slices(F.ceil(pick_by_lower_cutoff("held") / slice_size)),
    )
    deferred = wide_items.filter("level >= cutoff").select(
        F.col("product").alias("holder"),
        _hash_slice("visitor", F.ceil(wide_items.held / slice_size)),
        "visitor",
    )
    probes = join_lookup(sliced_pairs.hint("rebalance"), deferred, ["holder", "slice"])
    return join_lookup(
        probes, wide_items.select("visitor", "product"), ["visitor", "product"], "semi"
    )


def count_shared_visitors(
    basket_items: DataFrame, min_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Return pairs `product_a` < `product_b` with `shared` visitors, `audience_a` and `audience_b`.

    `basket_items` must contain distinct (visitor, product) rows and is read several times.
    `min_overlap` maps a product's audience size to the minimum number of shared visitors that a
    pair needs to be included.
    """
    wide_threshold = int(basket_items.sparkSession.conf.get(*WIDE_BASKET_CONF))
    basket_items = join_lookup(
        basket_items,
        _find_wide_baskets(basket_items, wide_threshold),
        ["visitor"],
        "left",
    )
    products = LookupTable.of(_compute_product_cutoffs(basket_items, min_overlap))
    basket_items = materialize(products.join(basket_items, ["product"]))
    pairs = _count_candidate_pairs(
        basket_items.filter("level IS NULL OR level < cutoff")
    )
    for side in "ab":
        side_lookup = products.renamed(
            *(f"{name}_{side}" for name in products.table.columns)
        )
        pairs = side_lookup.join(pairs, [f"product_{side}"])
    required_overlap = F.greatest("needs_a", "needs_b")
    pairs = materialize(
        pairs.filter(
            F.col("shared") + F.greatest("held_a", "held_b") >= required_overlap
        )
    )
    deferred_matches = _find_deferred_matches(
        pairs, basket_items.filter("level IS NOT NULL"), wide_threshold
    )
    return (
        pairs.join(
            deferred_matches.groupBy(*_PAIR_COLUMNS).count(), _PAIR_COLUMNS, "left"
        )
        .withColumn("shared", F.col("shared") + F.coalesce("count", F.lit(0)))
        .filter(F.col("shared") >= required_overlap)
        .select(*_PAIR_COLUMNS, "shared", "audience_a", "audience_b")
    )
