"""Predict each visitor's probability of purchasing within a given horizon."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import COUNT_COLUMNS, action_counts
from clickloom.functions.time import epoch_ms
from clickloom.operators.timelines import filter_valid_events, with_day
from clickloom.session import materialize_with_metrics, persisted

HORIZON_DAYS = 7
TRAINING_PERIODS = 3
_HALF_LIFE_DAYS = 21
_RIDGE_PENALTY = 1e-3
_FEATURES = (*COUNT_COLUMNS, "active_days", "recent_days", "idle_days")


def _build_snapshots(
    events: DataFrame, cutoff: date, horizon_days: int, periods: int
) -> DataFrame:
    """Build point-in-time visitor features at the cutoff and at whole horizons before it.

    `periods_back` is 0 at the cutoff. Earlier snapshots are labelled with whether the visitor
    `bought` within the next horizon. Counts decay exponentially with age, so that snapshots with
    different history lengths are comparable.
    """
    daily_counts = (
        with_day(
            filter_valid_events(events, "visitor").filter(
                F.col("ts_ms") < epoch_ms(cutoff)
            )
        )
        .groupBy("visitor", "day")
        .agg(*action_counts())
    )
    age = F.datediff(F.lit(cutoff), "day") - F.col("periods_back") * horizon_days
    in_feature_window = age > 0
    in_label_window = age.between(1 - horizon_days, 0)

    def decayed_sum(value: Column) -> Column:
        return F.sum(
            F.when(in_feature_window, value * F.pow(0.5, age / _HALF_LIFE_DAYS))
        )

    feature_aggs = [
        *(decayed_sum(F.col(name)) for name in COUNT_COLUMNS),
        decayed_sum(F.lit(1)),
        F.count_if(age.between(1, horizon_days)),
        F.min(F.when(in_feature_window, age)),
    ]
    return (
        daily_counts.withColumn(
            "periods_back", F.explode(F.lit(list(range(periods + 1))))
        )
        .groupBy("visitor", "periods_back")
        .agg(
            F.sum(F.when(in_feature_window, F.col("purchase_count"))).alias(
                "past_purchases"
            ),
            F.max(
                (in_label_window & (F.col("purchase_count") > 0)).cast("double")
            ).alias("bought"),
            *(F.log1p(agg).alias(name) for name, agg in zip(_FEATURES, feature_aggs)),
        )
        .filter(F.col("past_purchases").isNotNull())
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Uses iteratively reweighted least squares (IRLS), which needs only a few passes over the data.
    """
    model = GeneralizedLinearRegression(
        family="binomial", labelCol="bought", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
            examples
        )
    )
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def purchase_propensity(
    events: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Score each visitor seen before `cutoff` by their purchase probability in the next horizon.

    Training labels are limited to whether the visitor purchased in each of the last
    `training_periods` horizons before the cutoff. Features use all earlier events and none after
    the cutoff. If the labels do not include both classes, every visitor's `score` is the smoothed
    base rate.
    """
    is_training = F.col("periods_back") > 0
    snapshots, metrics = materialize_with_metrics(
        _build_snapshots(events, cutoff, horizon_days, training_periods),
        examples=F.count_if(is_training),
        buyers=F.count_if(is_training & (F.col("bought") == 1)),
    )
    if 0 < metrics["buyers"] < metrics["examples"]:
        with persisted(
            snapshots.filter(is_training).select("bought", *_FEATURES)
        ) as examples:
            score = _fit_logistic_regression(examples)
    else:
        score = F.lit((metrics["buyers"] + 1) / (metrics["examples"] + 2))
    return snapshots.filter(~is_training).select(
        "visitor", "past_purchases", score.alias("score")
    )
