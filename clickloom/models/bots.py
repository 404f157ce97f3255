"""Bot detection using positive-unlabeled learning, with labels from a hidden honeypot link.

The link alone is a noisy signal: some bots never follow it, and some browsers prefetch it. It is
therefore used only for labels, and a random forest is trained on visitors' other behaviour.
P(follows link) = P(bot) * P(follows link | bot), and the last factor is estimated as the mean
prediction for visitors who followed the link (Elkan and Noto, "Learning classifiers from only
positive and unlabeled data", 2008).
"""

from functools import reduce
from math import tau

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    ADD_TO_CART,
    COUNTED_ACTIONS,
    INTERNAL_REFERRER,
    PURCHASE,
    action_counts,
    is_action,
)
from clickloom.functions.time import DAY_MS
from clickloom.operators.skew import join_lookup
from clickloom.operators.timelines import (
    SESSION_GAP_MS,
    apply_per_visitor,
    with_previous,
)
from clickloom.session import (
    materialize,
    materialize_with_metrics,
    repartition_by_row_count,
)

HONEYPOT_PAGE = "Page-trap"
BOT_THRESHOLD = 0.5

_NUM_FOLDS = 2
_RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 8,
    "minInstancesPerNode": 3,
    "seed": 0,
}
# Consecutive inter-event gaps within this relative tolerance suggest timer-driven requests.
_STEADY_TOLERANCE = 0.02
# Sentinel for a feature that a visitor has too few events to compute. Real values are non-negative.
_MISSING_VALUE = -1.0


def _feature_aggregates() -> dict[str, Column]:
    """Return per-visitor feature aggregates. Input rows must include their two previous events."""
    lag_1 = F.col("previous_1")
    lag_2 = F.col("previous_2")
    gap_ms = F.col("ts_ms") - lag_1["ts_ms"]
    prev_gap_ms = lag_1["ts_ms"] - lag_2["ts_ms"]
    in_session = gap_ms <= SESSION_GAP_MS
    time_of_day_angle = F.col("ts_ms") % DAY_MS * (tau / DAY_MS)

    def fraction_where(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    return {
        "events": F.count("*"),
        "variety": F.count_distinct("product") / F.count("*"),
        "carts": fraction_where(is_action(ADD_TO_CART)),
        "purchases": fraction_where(is_action(PURCHASE)),
        "internal": fraction_where(F.col("referrer") == INTERNAL_REFERRER),
        "same_product": fraction_where(F.col("product") == lag_1["product"]),
        "same_page": fraction_where(F.col("page") == lag_1["page"]),
        "in_session": fraction_where(in_session),
        "steady": fraction_where(
            F.abs(gap_ms - prev_gap_ms) <= _STEADY_TOLERANCE * gap_ms
        ),
        "pace": F.avg(F.when(in_session, F.log1p(gap_ms))),
        "pace_spread": F.stddev_pop(F.log1p(gap_ms)),
        "time_of_day_focus": F.hypot(
            F.avg(F.cos(time_of_day_angle)), F.avg(F.sin(time_of_day_angle))
        ),
    }


def _extract_features(rows: DataFrame, busy: bool) -> DataFrame:
    features = [
        F.coalesce(value.cast("double"), F.lit(_MISSING_VALUE))
        for value in _feature_aggregates().values()
    ]
    return (
        with_previous(rows, busy, ["ts_ms", "product", "page"], steps=2)
        .groupBy("visitor")
        .agg(F.count("*").alias("event_count"), F.array(*features).alias("features"))
    )


def _build_labelled_examples(events: DataFrame, hidden_page: str) -> DataFrame:
    """Build each visitor's label and features, excluding honeypot events from the features."""
    is_honeypot = F.col("page").eqNullSafe(hidden_page)
    visitor_features = apply_per_visitor(
        events.filter(~is_honeypot),
        ["referrer", "action", "page", "product"],
        _extract_features,
    )
    honeypot_visitors = events.filter(is_honeypot).select(
        "visitor", F.lit(True).alias("followed_link")
    )
    return visitor_features.join(
        honeypot_visitors.dropna().distinct(), "visitor", "full"
    ).select(
        "visitor",
        F.coalesce("event_count", F.lit(0)).alias("event_count"),
        F.coalesce("followed_link", F.lit(False)).alias("followed_link"),
        F.pmod(F.xxhash64("visitor"), _NUM_FOLDS).alias("fold"),
        *(
            F.coalesce(F.col("features")[i], F.lit(_MISSING_VALUE)).alias(name)
            for i, name in enumerate(_feature_aggregates())
        ),
    )


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    """Train on the other folds and predict P(follows link) for this fold's visitors as `chance`."""
    assembled = VectorAssembler(
        inputCols=list(_feature_aggregates()), outputCol="features"
    ).transform(examples)
    training = assembled.filter(F.col("fold") != fold)
    held_out = assembled.filter(F.col("fold") == fold)
    probability = F.lit(0.0)
    if training.select("followed_link").distinct().count() == 2:
        labelled = training.select(
            "features", F.col("followed_link").cast("double").alias("label")
        )
        # A regressor trained on 0/1 labels predicts a probability. Spark's classifier would too,
        # but its training summary references the session, which cannot always be serialized for
        # tasks.
        held_out = (
            RandomForestRegressor(**_RANDOM_FOREST_PARAMS)
            .fit(labelled)
            .transform(held_out)
        )
        probability = F.col("prediction")
    return held_out.select(
        "visitor", "event_count", "followed_link", probability.alias("chance")
    )


def bot_scores(events: DataFrame, hidden_page: str = HONEYPOT_PAGE) -> DataFrame:
    """Return each visitor's `event_count`, `followed_link`, `score` in [0, 1] and `is_bot`.

    Predictions are out-of-fold: no visitor is scored by a model trained on their own label, so a
    human whose browser prefetched the link is still scored on behaviour. `event_count` excludes
    honeypot events, duplicate events and events with implausible timestamps. If no visitors or all
    visitors followed the link, no model is trained and all scores are 0.
    """
    examples = materialize(_build_labelled_examples(events, hidden_page))
    fold_predictions = [_predict_fold(examples, fold) for fold in range(_NUM_FOLDS)]
    predictions, metrics = materialize_with_metrics(
        reduce(lambda acc, df: acc.union(df), fold_predictions),
        mean_chance=F.avg(F.when(F.col("followed_link"), F.col("chance"))),
    )
    score = F.least(F.col("chance") / (metrics["mean_chance"] or 1.0), F.lit(1.0))
    return predictions.select(
        "visitor",
        "event_count",
        "followed_link",
        score.alias("score"),
        (score >= BOT_THRESHOLD).alias("is_bot"),
    )


def bot_inflation(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Return action counts per product, with the number attributed to bots in `bot_<count>`.

    `scores` is the output of `bot_scores`. Events are deduplicated, and those with a null visitor
    count as human traffic.
    """
    actions = events.select("event_id", "visitor", "product", "action")
    deduplicated = repartition_by_row_count(
        actions, actions.count(), "event_id", "visitor"
    ).distinct()
    bots = scores.filter("is_bot").select("visitor", "is_bot")
    flagged = join_lookup(deduplicated, bots, ["visitor"], "left")
    bot_counts = [
        F.count_if(F.col("is_bot") & is_action(action)).alias(f"bot_{name}")
        for name, action in COUNTED_ACTIONS.items()
    ]
    return flagged.groupBy("product").agg(*action_counts(), *bot_counts)
