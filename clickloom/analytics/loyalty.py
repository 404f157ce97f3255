"""Repeat-purchase survival analysis by first purchased product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import PURCHASE, is_action
from clickloom.functions.numbers import global_aggregate
from clickloom.operators.timelines import filter_valid_events, with_day


def repeat_purchase_survival(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of `days` to repeat purchase, per first purchased product.

    A buyer counts as `returned` on the first later date on which they buy any product. Buyers with
    no repeat purchase are `censored` at the last date in the data and count as `at_risk` only up to
    that date. `survival` is the estimated share of buyers who have not returned within `days`.
    Each window partition has at most one row per day.
    """
    valid_events = with_day(filter_valid_events(events, "visitor", "product"))
    first_purchase = F.min(F.struct("ts_ms", "event_id", "product", "day")).alias(
        "first"
    )
    buyers = (
        valid_events.filter(is_action(PURCHASE))
        .groupBy("visitor")
        .agg(first_purchase, F.get(F.sort_array(F.collect_set("day")), 1).alias("back"))
    )
    duration_days = F.datediff(
        F.coalesce("back", global_aggregate(valid_events, F.max("day"))), "first.day"
    )
    product_window = Window.partitionBy("product")
    returned = F.col("returned")
    at_risk = F.sum(returned + F.col("censored")).over(
        product_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - returned / F.col("at_risk")).over(
        product_window.orderBy("days")
    )
    return (
        buyers.select("first.product", duration_days.alias("days"), "back")
        .groupBy("product", "days")
        .agg(
            F.count("back").alias("returned"),
            F.count_if(F.isnull("back")).alias("censored"),
        )
        .select("product", "days", at_risk.alias("at_risk"), "returned", "censored")
        .withColumn("survival", survival)
    )
