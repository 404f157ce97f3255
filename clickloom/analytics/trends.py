"""Time series reports. Windows run over daily or hourly rows, so the date range bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    COUNT_COLUMNS,
    PAGE_VIEW,
    PURCHASE,
    action_counts,
    count_action,
    is_action,
    sums,
)
from clickloom.functions.numbers import global_aggregate, safe_divide
from clickloom.functions.time import date_start_ms, hour_start, shift_months, utc_date
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.rollups import activity_by_product, with_hour
from clickloom.operators.timelines import filter_valid_events, with_day


def compute_time_rollup(events: DataFrame) -> DataFrame:
    """Roll up action counts and exact unique visitors by hour, day, month and all time.

    Rows with a null product are site-wide totals. A visitor is counted only in the first hour they
    appear in each bucket. This makes the distinct counts additive, so all grains are summed from
    one hourly table.
    """
    hour = F.col("hour")
    bucket_starts = {
        "hour": hour,
        "day": date_start_ms(utc_date(hour)),
        "month": date_start_ms(F.trunc(utc_date(hour), "month")),
        "all": F.lit(None).cast("long"),
    }
    visitor_window = Window.partitionBy("product", "visitor").orderBy(hour)
    previous_hour = F.col("previous_hour")
    is_new_by_grain = {
        grain: F.col("visitor").isNotNull()
        & (previous_hour.isNull() | (previous_hour < start))
        for grain, start in bucket_starts.items()
    }
    hourly_counts = (
        filter_valid_events(events, "product")
        .withColumn("product", F.explode(F.array("product", F.lit(None))))
        .groupBy("product", "visitor", hour_start(F.col("ts_ms")).alias("hour"))
        .agg(*action_counts())
        .withColumn("previous_hour", F.lag(hour).over(visitor_window))
        .groupBy("product", "hour")
        .agg(
            *sums(*COUNT_COLUMNS),
            *(
                F.count_if(is_new).alias(f"new_{g}")
                for g, is_new in is_new_by_grain.items()
            ),
        )
    )
    grains = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.alias("bucket_ms"),
            F.col(f"new_{grain}").alias("unique_visitors"),
        )
        for grain, start in bucket_starts.items()
    ]
    return (
        hourly_counts.select("product", *COUNT_COLUMNS, F.inline(F.array(*grains)))
        .groupBy("grain", "bucket_ms", "product")
        .agg(*sums(*COUNT_COLUMNS, "unique_visitors"))
    )


def count_rolling_visitors(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Count exact unique visitors per product over trailing `window_days`, for each day with events.

    Each visit emits +1 on its day and -1 when it leaves the window or the visitor returns. A running
    sum of these deltas needs only a few rows per visit, regardless of window length.
    """
    visitor_columns = [f"visitors_{days}d" for days in window_days]
    day = F.col("day")

    def build_delta(effective_day, increments: list[int], visited: bool):
        delta_columns = (
            F.lit(increment).alias(name)
            for increment, name in zip(increments, visitor_columns)
        )
        return F.struct(
            effective_day.alias("day"), F.lit(visited).alias("visited"), *delta_columns
        )

    deltas = [build_delta(day, [1] * len(window_days), True)] + [
        build_delta(
            F.least(F.date_add(day, days), "next_day"),
            [-(d == days) for d in window_days],
            False,
        )
        for days in window_days
    ]
    cumulative_window = Window.partitionBy("product").orderBy("day")
    return (
        with_day(filter_valid_events(events, "product", "visitor"))
        .select("product", "visitor", "day")
        .distinct()
        .withColumn(
            "next_day",
            F.lead(day).over(Window.partitionBy("product", "visitor").orderBy(day)),
        )
        .select("product", F.inline(F.array(*deltas)))
        .groupBy("product", "day")
        .agg(F.bool_or("visited").alias("visited"), *sums(*visitor_columns))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in visitor_columns}
        )
        .filter("visited")
        .drop("visited")
    )


def compare_month_over_month(events: DataFrame) -> DataFrame:
    """Compare each product's daily purchases and page views with the same date a month earlier."""
    valid_events = with_day(filter_valid_events(events, "product"))
    daily_counts = valid_events.groupBy("product", "day").agg(
        count_action(PURCHASE).alias("purchases"),
        count_action(PAGE_VIEW).alias("page_views"),
    )
    is_prior = F.col("prior")

    def sum_for_period(column: str, prior_month: bool):
        return F.sum(F.when(is_prior == prior_month, F.col(column)).otherwise(0))

    return (
        daily_counts.withColumn("prior", F.explode(F.lit([False, True])))
        .withColumn(
            "day",
            F.when(is_prior, shift_months(F.col("day"), 1)).otherwise(F.col("day")),
        )
        .filter(
            F.col("day") <= global_aggregate(valid_events, utc_date(F.max("ts_ms")))
        )
        .groupBy("product", "day")
        .agg(
            sum_for_period("purchases", False).alias("purchases"),
            sum_for_period("page_views", False).alias("page_views"),
            sum_for_period("purchases", True).alias("prior_purchases"),
            sum_for_period("page_views", True).alias("prior_page_views"),
        )
        .withColumn("purchase_ratio", safe_divide("purchases", "prior_purchases"))
    )


def top_products_by_hour(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's `top_n` products by purchases, breaking ties by carts, views, then name."""
    hourly_counts = activity_by_product(
        with_hour(filter_valid_events(events, "product"))
    )
    sort_order = [*(F.desc(name) for name in COUNT_COLUMNS), "product"]
    ranked = top_n_per_group(hourly_counts, ["timestamp_hour"], sort_order, top_n)
    return ranked.select("timestamp_hour", "rank_no", "product", *COUNT_COLUMNS)


def detect_demand_spikes(
    events: DataFrame, history_days: int = 14, factor: int = 3, min_views: int = 10
) -> DataFrame:
    """Find days when a product's views exceed `factor` times their trailing `history_days` mean.

    Days without views count as zero. The first `history_days` of the data produce no rows.
    """
    views = with_day(
        filter_valid_events(events, "product").filter(is_action(PAGE_VIEW))
    )
    product_window = Window.partitionBy("product").orderBy(F.unix_date("day"))
    history_window = product_window.rangeBetween(-history_days, -1)
    daily_views = F.col("page_views")
    trailing_views = F.col("views_before")
    first_day = global_aggregate(views, utc_date(F.min("ts_ms")))
    return (
        views.groupBy("product", "day")
        .agg(F.count("*").alias("page_views"))
        .withColumn(
            "views_before",
            F.coalesce(F.sum(daily_views).over(history_window), F.lit(0)),
        )
        .filter(
            (daily_views >= min_views)
            & (daily_views * history_days > trailing_views * factor)
        )
        .filter(F.datediff("day", first_day) >= history_days)
        .select(
            "product",
            "day",
            daily_views,
            (trailing_views / history_days).alias("baseline"),
        )
        .withColumn("ratio", safe_divide("page_views", "baseline"))
    )
