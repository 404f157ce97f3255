"""Forecast daily page views per product for the coming week."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import PAGE_VIEW, is_action
from clickloom.functions.time import epoch_ms
from clickloom.operators.timelines import filter_valid_events, with_day

DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 35
# Shrinkage strength: at this many views per weekday, a product's own weekly seasonality has the
# same weight as the site-wide seasonality.
_PATTERN_VIEWS = 1000


def _decay_weight(age: int) -> float:
    return 0.5 ** (age / _HALF_LIFE_DAYS)


def _decay_weighted_median(views_by_age: dict[int, int]) -> float:
    """Return the weighted median of daily views, with weights decaying exponentially by age."""
    ages = sorted(views_by_age, key=views_by_age.get)
    cum_weights = list(accumulate(map(_decay_weight, ages)))
    return next(
        (
            views_by_age[age]
            for age, cum_weight in zip(ages, cum_weights)
            if 2 * cum_weight >= cum_weights[-1]
        ),
        0.0,
    )


def demand_forecast(events: DataFrame, cutoff: date) -> DataFrame:
    """Forecast daily views for the week starting at `cutoff`, for each product viewed before it.

    Returns one row per product and day, with the `forecast` and the actual views on the same
    weekday a week earlier (`week_before`). The forecast is the site's median traffic for that
    weekday, times the product's recent share of all views, times the product's seasonal factor for
    that weekday. All earlier views are used, weighted by exponential decay with a five-week
    half-life.
    """
    views = filter_valid_events(events, "product").filter(is_action(PAGE_VIEW))
    views = with_day(views.filter(F.col("ts_ms") < epoch_ms(cutoff))).select(
        "product", F.datediff(F.lit(cutoff), "day").alias("age")
    )
    age = F.col("age")
    site_views_by_age = dict(views.groupBy("age").count().collect())
    weight = F.pow(0.5, age / _HALF_LIFE_DAYS)

    # Index n of these lists covers the weekday that falls n days after the cutoff.
    days = range(DAYS_PER_WEEK)
    weekday_history = [
        {a: n for a, n in site_views_by_age.items() if -a % DAYS_PER_WEEK == day}
        for day in days
    ]
    median_views = [float(_decay_weighted_median(by_age)) for by_age in weekday_history]
    weighted_views = [
        sum(n * _decay_weight(a) for a, n in h.items()) for h in weekday_history
    ]

    product_stats = views.groupBy("product").agg(
        *(
            F.sum(weight * (F.pmod(-age, DAYS_PER_WEEK) == d).cast("int")).alias(
                f"seen_{d}"
            )
            for d in days
        ),
        *(F.count_if(age == DAYS_PER_WEEK - d).alias(f"week_before_{d}") for d in days),
    )
    view_share = sum(F.col(f"seen_{day}") for day in days) / (sum(weighted_views) or 1)

    def forecast_day(day: int):
        seasonal_factor = (F.col(f"seen_{day}") + _PATTERN_VIEWS) / (
            view_share * weighted_views[day] + _PATTERN_VIEWS
        )
        return F.struct(
            F.date_add(F.lit(cutoff), day).alias("day"),
            F.col(f"week_before_{day}").alias("week_before"),
            (median_views[day] * view_share * seasonal_factor).alias("forecast"),
        )

    return product_stats.select("product", F.inline(F.array(*map(forecast_day, days))))
