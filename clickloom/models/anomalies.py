"""Detect visitors with anomalous browsing behaviour, such as bots that stay under rate limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import COUNTED_ACTIONS, INTERNAL_REFERRER
from clickloom.functions.numbers import global_aggregate
from clickloom.operators.skew import join_lookup
from clickloom.operators.timelines import (
    filter_valid_events,
    apply_per_visitor,
    with_previous,
)
from clickloom.session import materialize

# Cap each visitor's total weight at this many events, so a bot cannot dominate the baseline.
_MAX_INFLUENCE = 50
# Smooth each visitor's distribution with this many baseline pseudo-events, so a short history
# cannot produce an extreme score.
_PRIOR_EVENTS = 30
# Visitors are bucketed into peer groups by the bit length of their event count, up to this cap.
_MAX_DIGITS = 7
_MIN_PEERS = 20


def _feature_columns() -> dict[str, Column]:
    """Return the per-event feature expressions, keyed by name."""
    prev_event = F.col("previous_1")
    return {
        "action": F.array_position(
            F.lit(list(COUNTED_ACTIONS.values())), F.col("action")
        ),
        "pace": F.floor(F.log2(1 + (F.col("ts_ms") - prev_event["ts_ms"]) / 1000)),
        "page": F.col("page"),
        "product": F.col("product") == prev_event["product"],
        "referrer": F.col("referrer") == INTERNAL_REFERRER,
    }


def _count_feature_values(rows: DataFrame, busy: bool) -> DataFrame:
    """Count events per visitor, feature (`trait`) and `value`, adding the total `event_count`."""
    # Encode as JSON so that nulls stay distinct from every string and can be used as join keys.
    values = F.array(
        *(F.to_json(F.array(feature)) for feature in _feature_columns().values())
    )
    counts = (
        with_previous(rows, busy, ["ts_ms", "product"])
        .select("visitor", F.posexplode(values).alias("trait", "value"))
        .groupBy("visitor", "trait", "value")
        .count()
    )
    if busy:
        totals = rows.groupBy("visitor").agg(F.count("*").alias("event_count"))
        return counts.join(F.broadcast(totals), "visitor")
    feature_window = Window.partitionBy("visitor", "trait")
    return counts.withColumn("event_count", F.sum("count").over(feature_window))


def _compute_divergences(events: DataFrame) -> DataFrame:
    """Return each visitor's `event_count`, KL `divergence` in nats, and `main_reason`."""
    value_counts = materialize(
        apply_per_visitor(
            events, ["referrer", "action", "page", "product"], _count_feature_values
        )
    )
    count = F.col("count")
    total = F.col("event_count")
    weight = F.col("weight")
    baseline_prob = F.col("normal")
    weights = materialize(
        value_counts.groupBy("trait", "value").agg(
            F.sum(count * F.least(F.lit(1), _MAX_INFLUENCE / total)).alias("weight")
        )
    )
    # Every event has exactly one value per feature, so all features have the same total weight.
    normalized_weight = weight / global_aggregate(
        weights.filter("trait = 0"), F.sum(weight)
    )
    baseline = weights.select("trait", "value", normalized_weight.alias("normal"))

    visitor_prob = (count + _PRIOR_EVENTS * baseline_prob) / (total + _PRIOR_EVENTS)
    prior_weight = _PRIOR_EVENTS / (total + _PRIOR_EVENTS)

    def kl_divergence(feature_index: int) -> Column:
        is_feature = F.col("trait") == feature_index
        unseen_term = (
            (1 - F.sum(F.when(is_feature, baseline_prob)))
            * prior_weight
            * F.log(prior_weight)
        )
        return F.round(
            F.sum(
                F.when(is_feature, visitor_prob * F.log(visitor_prob / baseline_prob))
            )
            + unseen_term,
            12,
        )

    feature_names = list(_feature_columns())
    divergences = [F.col(name) for name in feature_names]
    indexed_divergences = (
        F.struct(d.alias("part"), F.lit(i).alias("trait"))
        for i, d in enumerate(divergences)
    )
    return (
        join_lookup(value_counts, baseline, ["trait", "value"])
        .groupBy("visitor", "event_count")
        .agg(*(kl_divergence(i).alias(name) for i, name in enumerate(feature_names)))
        .select(
            "visitor",
            "event_count",
            F.round(sum(divergences), 12).alias("divergence"),
            F.get(
                F.lit(feature_names), F.greatest(*indexed_divergences)["trait"]
            ).alias("main_reason"),
        )
    )


def unusual_visitor_scores(events: DataFrame) -> DataFrame:
    """Return each visitor's `event_count`, non-negative anomaly `score` and `main_reason`.

    The baseline is the site-wide distribution of each feature: time since the previous event, page,
    action, whether the referrer was internal, and whether the product was unchanged. Each visitor
    is scored by their Kullback-Leibler divergence from the baseline, and `main_reason` names the
    feature that contributes most. The expected divergence depends on history length, so the median
    for visitors with a similar event count is subtracted. The score is the exponential of the
    difference, so a typical visitor scores 1.
    """
    bit_length = F.least(F.length(F.bin("event_count")), F.lit(_MAX_DIGITS))
    visitors = materialize(
        _compute_divergences(events).withColumn("digits", bit_length)
    )
    # An exact median stores one count per distinct value, so round to keep cardinality low.
    peer_medians = (
        visitors.groupBy("digits")
        .agg(
            F.median(F.round("divergence", 3)).alias("ordinary"),
            F.count("*").alias("peers"),
        )
        .filter(F.col("peers") >= _MIN_PEERS)
    )
    score = F.exp(F.col("divergence") - F.coalesce("ordinary", F.lit(0.0)))
    return visitors.join(F.broadcast(peer_medians), "digits", "left").select(
        "visitor", "event_count", score.alias("score"), "main_reason"
    )


def scores_with_honeypot_label(events: DataFrame, hidden_page: str) -> DataFrame:
    """Return `unusual_visitor_scores` with a `followed_link` label for evaluation.

    Events on the honeypot page (`hidden_page`) only set the label. They are excluded from the
    baseline and the counts, so visitors with no other events are omitted.
    """
    is_honeypot = F.col("page").eqNullSafe(hidden_page)
    honeypot_visitors = filter_valid_events(events.filter(is_honeypot)).select(
        "visitor", F.lit(True).alias("followed_link")
    )
    scores = unusual_visitor_scores(events.filter(~is_honeypot))
    return scores.join(honeypot_visitors.distinct(), "visitor", "left").fillna(
        {"followed_link": False}
    )
