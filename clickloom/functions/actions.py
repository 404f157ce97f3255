"""Constants and expressions for the three tracked actions. Matching is exact and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"

# Maps each count column to the action it counts.
COUNTED_ACTIONS = {
    "purchase_count": PURCHASE,
    "add_to_cart_count": ADD_TO_CART,
    "page_view_count": PAGE_VIEW,
}
COUNT_COLUMNS = tuple(COUNTED_ACTIONS)

# Sentinel values: the referrer for on-site links, and the previous page for all other events.
INTERNAL_REFERRER = "Internal"
NO_PAGE = " "


def is_action(action: str) -> Column:
    """Return whether the event's action equals `action`. A null action yields false, not null."""
    return F.col("action").eqNullSafe(action)


def count_action(action: str) -> Column:
    return F.count_if(is_action(action))


def action_counts() -> list[Column]:
    """Return aggregate expressions that compute the three action counts in a single pass."""
    return [
        count_action(action).alias(name) for name, action in COUNTED_ACTIONS.items()
    ]


def sums(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum partial counts, preserving the column names."""
    return [F.sum(name).alias(name) for name in columns]


def unique_visitors() -> Column:
    return F.count_distinct("visitor").alias("unique_visitors")


def is_external_referral() -> Column:
    """Return whether the event has a non-empty referrer other than the site itself."""
    return F.col("referrer").isNotNull() & ~F.col("referrer").isin(
        "", INTERNAL_REFERRER
    )
