"""Referrer traffic and purchase attribution reports."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    PURCHASE,
    action_counts,
    is_action,
    is_external_referral,
    sums,
    unique_visitors,
)
from clickloom.functions.numbers import safe_divide
from clickloom.functions.time import DAY_MS
from clickloom.operators.markov import compute_removal_probabilities
from clickloom.operators.timelines import (
    ORDER_COLUMNS,
    filter_valid_events,
    apply_per_visitor,
    with_day,
    with_previous,
    with_running_sums,
)
from clickloom.session import materialize

_JOURNEY_COLUMNS = ("referrer", "purchase")


def compute_referrer_performance(
    events: DataFrame, referrer_list: DataFrame
) -> DataFrame:
    """Compute daily traffic per referrer, its share of the day's total, and a `listed` flag."""
    valid_events = with_day(filter_valid_events(events))
    # Safe to broadcast: one row per day, spanning at most a century.
    daily_totals = F.broadcast(
        valid_events.groupBy("day").agg(F.count("*").alias("day_total"))
    )
    listed_referrers = referrer_list.select(
        F.col("line").alias("referrer"), F.lit(True).alias("listed")
    )
    daily_counts = valid_events.groupBy("referrer", "day").agg(
        F.count("*").alias("event_count"), *action_counts(), unique_visitors()
    )
    return (
        daily_counts.join(daily_totals, "day")
        .join(listed_referrers.distinct(), "referrer", "left")
        .select(
            *daily_counts.columns,
            safe_divide("event_count", "day_total").alias("traffic_share"),
            F.col("listed").isNotNull().alias("listed"),
        )
    )


def _select_journey_events(events: DataFrame) -> DataFrame:
    """Select external referrals and purchases, setting `referrer` to null unless it is external."""
    return events.filter(is_external_referral() | is_action(PURCHASE)).withColumns(
        {
            "referrer": F.when(is_external_referral(), F.col("referrer")),
            "purchase": is_action(PURCHASE).cast("int"),
        }
    )


def _number_touches(rows: DataFrame, busy: bool, lookback_ms: int) -> DataFrame:
    """Number each visitor's touches from 1 and find the range in each purchase's lookback window.

    Returns one row per event: touches have `referrer` and `touch_no`, and purchases have `first_no`
    and `last_no`, derived from the running touch count at the start and end of the window.
    """
    ts_ms = F.col("ts_ms")
    is_purchase = F.col("purchase") == 1
    window_start, touch, window_end = range(3)

    def build_marker(kind: int, condition: Column, marker_ms: Column) -> Column:
        return F.when(
            condition, F.struct(marker_ms.alias("ts_ms"), F.lit(kind).alias("kind"))
        )

    markers = F.array(
        build_marker(window_start, is_purchase, ts_ms - lookback_ms),
        build_marker(touch, F.col("referrer").isNotNull(), ts_ms),
        build_marker(window_end, is_purchase, ts_ms),
    )
    marker_rows = (
        rows.select("visitor", "event_id", "referrer", F.inline(markers))
        .filter(F.col("kind").isNotNull())
        .withColumn("touches", (F.col("kind") == touch).cast("long"))
    )
    running_counts = with_running_sums(
        marker_rows, busy, ["touches"], ["ts_ms", "kind", "event_id"]
    )

    def touch_count_at(kind: int) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("touches_so_far")))

    return running_counts.groupBy("visitor", "event_id", "referrer").agg(
        touch_count_at(touch).alias("touch_no"),
        (touch_count_at(window_start) + 1).alias("first_no"),
        touch_count_at(window_end).alias("last_no"),
    )


def _credit_touches(rows: DataFrame, busy: bool, lookback_ms: int) -> DataFrame:
    """Compute `first_touch`, `last_touch` and `share_so_far` for each touch in a lookback window.

    Uses a difference array to avoid joining purchases to touches: each purchase adds its share at
    its first touch and subtracts it after its last, and a running sum gives each touch's credit.
    """
    numbered_touches = _number_touches(rows, busy, lookback_ms)

    # Touch number 0 is a sentinel for "no touch".
    has_touches = F.col("last_no") >= F.col("first_no")
    first_no, last_no = (
        F.col(name) * has_touches.cast("long") for name in ("first_no", "last_no")
    )
    share = 1 / (last_no - first_no + 1)
    defaults = {
        "referrer": F.lit(None).cast("string"),
        "first_touch": F.lit(0),
        "last_touch": F.lit(0),
        "purchases": F.lit(0),
        "share": F.lit(0.0),
    }

    def build_entry(touch_no: Column, **overrides: Column) -> Column:
        fields = {"touch_no": touch_no, **defaults, **overrides}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    entries = F.array(
        build_entry(F.col("touch_no"), referrer=F.col("referrer")),
        build_entry(first_no, first_touch=F.lit(1), purchases=F.lit(1), share=share),
        build_entry(last_no, last_touch=F.lit(1)),
        build_entry(last_no + 1, purchases=F.lit(-1), share=-share),
    )
    touch_deltas = (
        numbered_touches.select("visitor", F.inline(entries))
        .filter(F.col("touch_no").isNotNull())
        .groupBy("visitor", "touch_no")
        .agg(
            F.max("referrer").alias("referrer"),
            *sums("first_touch", "last_touch", "purchases", "share"),
        )
    )
    touch_credits = with_running_sums(
        touch_deltas, busy, ["purchases", "share"], ["touch_no"]
    )
    return touch_credits.filter(F.col("purchases_so_far") > 0)


def attribute_purchases(events: DataFrame, lookback_ms: int = 7 * DAY_MS) -> DataFrame:
    """Attribute purchases to external referrers using first-touch, last-touch and linear models.

    Purchases with no touch in the preceding `lookback_ms` are attributed to the null referrer.
    """
    assign_credit = partial(_credit_touches, lookback_ms=lookback_ms)
    return (
        apply_per_visitor(
            _select_journey_events(events), _JOURNEY_COLUMNS, assign_credit
        )
        .groupBy("referrer")
        .agg(
            *sums("first_touch", "last_touch"),
            F.sum("share_so_far").alias("linear_credit"),
        )
    )


def _build_journey_transitions(rows: DataFrame, busy: bool) -> DataFrame:
    """Return events through each visitor's first purchase, with the previous referrer as `source`."""
    journeys = (
        with_running_sums(rows, busy, ["purchase"], ORDER_COLUMNS)
        .filter(F.col("purchase_so_far") == F.col("purchase"))
        .drop("purchase_so_far")
    )
    return with_previous(journeys, busy, ["referrer"]).select(
        "visitor", F.col("previous_1.referrer").alias("source"), *_JOURNEY_COLUMNS
    )


def compute_removal_effect(events: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each referrer (Markov removal effect).

    A journey is a visitor's sequence of external referrers up to their first purchase. The
    transitions of all journeys form a Markov chain, which is solved exactly, not simulated.
    """
    journey_events = _select_journey_events(events)
    transitions = materialize(
        apply_per_visitor(journey_events, _JOURNEY_COLUMNS, _build_journey_transitions)
    )
    touches = transitions.filter(F.col("referrer").isNotNull())
    transition_counts = touches.groupBy(
        "source", F.col("referrer").alias("target")
    ).agg(F.count("*").alias("weight"))
    conversion_counts = (
        transitions.filter(F.col("purchase") == 1)
        .groupBy(F.coalesce("referrer", "source").alias("source"))
        .agg(F.count("*").alias("weight"))
    )
    visitor_count = (
        filter_valid_events(events, "visitor").select("visitor").distinct().count()
    )
    probabilities = compute_removal_probabilities(
        transition_counts, conversion_counts, visitor_count
    ).toDF("referrer", "buy_chance", "buy_chance_without")
    journey_counts = touches.groupBy("referrer").agg(
        F.count_distinct("visitor").alias("journeys")
    )
    return journey_counts.join(probabilities, "referrer")
