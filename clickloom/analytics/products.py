"""Product and brand performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    ADD_TO_CART,
    COUNT_COLUMNS,
    PAGE_VIEW,
    PURCHASE,
    action_counts,
    is_action,
    sums,
    unique_visitors,
)
from clickloom.functions.numbers import global_aggregate, safe_divide
from clickloom.functions.time import DAY_MS, truncating_divide
from clickloom.operators.skew import find_hot_keys, join_lookup
from clickloom.operators.timelines import filter_valid_events, with_day

_VISITOR_PRODUCT_KEYS = ("visitor", "product")


def compute_conversion_rates(events: DataFrame) -> DataFrame:
    """Compute each product's carts and purchases per page view, and share of visitors who bought."""
    has_visitor = F.col("visitor").isNotNull()
    return (
        events.filter(F.col("product").isNotNull())
        .groupBy(*_VISITOR_PRODUCT_KEYS)
        .agg(*action_counts())
        .groupBy("product")
        .agg(
            *sums(*COUNT_COLUMNS),
            F.count_if(has_visitor).alias("unique_visitors"),
            F.count_if(has_visitor & (F.col("purchase_count") > 0)).alias("buyers"),
        )
        .withColumns(
            {
                "cart_rate": safe_divide("add_to_cart_count", "page_view_count"),
                "purchase_rate": safe_divide("purchase_count", "page_view_count"),
                "buyer_share": safe_divide("buyers", "unique_visitors"),
            }
        )
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count the visitors at each step of the ordered view, cart, purchase funnel, per product.

    Each step uses the visitor's earliest matching action at or after their previous step.
    """
    valid_events = filter_valid_events(events, *_VISITOR_PRODUCT_KEYS)
    hot_keys = find_hot_keys(
        valid_events.filter(is_action(ADD_TO_CART) | is_action(PURCHASE)),
        *_VISITOR_PRODUCT_KEYS,
    )

    def add_funnel_step(funnel_df: DataFrame, action: str, step_name: str) -> DataFrame:
        previous_steps = funnel_df.columns[len(_VISITOR_PRODUCT_KEYS) :]
        candidates = valid_events.filter(is_action(action)).select(
            *_VISITOR_PRODUCT_KEYS, "ts_ms"
        )
        eligible_ts = F.when(
            F.col("ts_ms") >= F.col(previous_steps[-1]), F.col("ts_ms")
        )
        return (
            hot_keys.join(candidates, funnel_df, "right")
            .groupBy(*_VISITOR_PRODUCT_KEYS)
            .agg(
                *(F.min(step).alias(step) for step in previous_steps),
                F.min(eligible_ts).alias(step_name),
            )
        )

    first_views = (
        valid_events.filter(is_action(PAGE_VIEW))
        .groupBy(*_VISITOR_PRODUCT_KEYS)
        .agg(F.min("ts_ms").alias("viewed"))
    )
    funnel_steps = add_funnel_step(
        add_funnel_step(first_views, ADD_TO_CART, "carted"), PURCHASE, "bought"
    )
    return funnel_steps.groupBy("product").agg(
        *(F.count(step).alias(step) for step in ("viewed", "carted", "bought")),
        F.avg(F.col("bought") - F.col("viewed")).alias("mean_ms_to_buy"),
    )


def abandoned_carts(events: DataFrame, timeout_ms: int = DAY_MS) -> DataFrame:
    """Return carts with no purchase within `timeout_ms`, marked `open` if the data ends sooner.

    Events are bucketed into periods of `timeout_ms`. Each cart is checked only against the last
    purchase in its period and the first in the next, avoiding a many-to-many join with purchases.
    """
    valid_events = filter_valid_events(events, *_VISITOR_PRODUCT_KEYS)
    ts_ms, cart_ms = F.col("ts_ms"), F.col("cart_ms")
    event_period = truncating_divide(ts_ms, timeout_ms)
    is_same_period = F.col("period") == event_period
    purchases = (
        valid_events.filter(is_action(PURCHASE))
        .withColumn("period", F.explode(F.array(event_period - 1, event_period)))
        .groupBy(*_VISITOR_PRODUCT_KEYS, "period")
        .agg(
            F.max(F.when(is_same_period, ts_ms)).alias("last_in_period"),
            F.min(F.when(~is_same_period, ts_ms)).alias("first_in_next"),
        )
    )
    carts = valid_events.filter(is_action(ADD_TO_CART)).select(
        "event_id",
        *_VISITOR_PRODUCT_KEYS,
        ts_ms.alias("cart_ms"),
        event_period.alias("period"),
    )
    deadline = cart_ms + timeout_ms
    is_converted = (F.col("last_in_period") >= cart_ms) | (
        F.col("first_in_next") <= deadline
    )
    status = F.when(
        deadline > global_aggregate(valid_events, F.max(ts_ms)), "open"
    ).otherwise("abandoned")
    return (
        find_hot_keys(carts, *_VISITOR_PRODUCT_KEYS, "period")
        .join(carts, purchases, "left")
        .filter(~F.coalesce(is_converted, F.lit(False)))
        .select("event_id", *_VISITOR_PRODUCT_KEYS, "cart_ms")
        .distinct()
        .withColumn("status", status)
    )


def aggregate_brand_activity(events: DataFrame, product_list: DataFrame) -> DataFrame:
    """Aggregate daily counts per brand: the product name up to its first comma, or null if unlisted."""
    listed_products = product_list.select(
        F.col("line").alias("product"), F.lit(True).alias("listed")
    )
    valid_events = with_day(filter_valid_events(events, "product")).select(
        "product", "day", "visitor", "action"
    )
    brand = F.when(F.col("listed"), F.substring_index("product", ",", 1))
    return (
        join_lookup(valid_events, listed_products.distinct(), ["product"], "left")
        .groupBy(brand.alias("brand"), "day")
        .agg(
            *action_counts(),
            F.count_distinct("product").alias("products"),
            unique_visitors(),
        )
    )


def catalog_coverage(events: DataFrame, product_list: DataFrame) -> DataFrame:
    """Classify every listed or visited product as `active`, `unvisited` or `unlisted`."""
    visits = events.filter(F.col("product").isNotNull()).select(
        "product", F.lit(False).alias("is_entry"), "ts_ms"
    )
    catalog_entries = product_list.select(
        F.col("line").alias("product"), F.lit(True).alias("is_entry")
    )
    status = (
        F.when(F.col("list_entries") == 0, "unlisted")
        .when(F.col("event_count") == 0, "unvisited")
        .otherwise("active")
    )
    return (
        visits.unionByName(catalog_entries, allowMissingColumns=True)
        .groupBy("product")
        .agg(
            F.count_if("is_entry").alias("list_entries"),
            F.count_if(~F.col("is_entry")).alias("event_count"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
        .withColumn("status", status)
    )
