"""Data drift detection: find silent feed changes, such as a renamed action, in value distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.timelines import filter_valid_events, with_day
from clickloom.session import materialize

DRIFT_FIELDS = ("referrer", "action", "prev_page", "page", "product")
BASELINE_DAYS = 7


def _add_baseline_counts(
    daily_counts: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Return each key's count per `day` (`own`) and over the preceding `days` days (`baseline`)."""
    day_offset, count = F.col("later"), F.col("count")
    return (
        daily_counts.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(*keys, F.date_add("day", day_offset).alias("day"))
        .agg(
            F.sum(F.when(day_offset == 0, count).otherwise(0)).alias("own"),
            F.sum(F.when(day_offset > 0, count).otherwise(0)).alias("baseline"),
        )
    )


def compute_daily_drift(
    events: DataFrame,
    fields: Sequence[str] = DRIFT_FIELDS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Measure distribution drift per `field` and UTC `day` against a trailing baseline.

    A value's shift is its share of the day's `event_count` minus its share of `baseline_count`.
    `distance` is the total variation distance (0 to 1): half the sum of the absolute shifts.
    `top_value` has the largest absolute shift, reported with its sign as `top_shift`; ties go to
    null, then to the smallest value. `new_values` counts the day's distinct values that are absent
    from the baseline.

    Values are not normalized, and null counts as a value. Events with an invalid timestamp are
    skipped, rows are not deduplicated, and days with no events or no baseline are omitted.
    """
    if baseline_days < 1:
        raise ValueError("the baseline needs at least one day")
    field_values = with_day(filter_valid_events(events)).unpivot(
        "day", list(fields), "field", "value"
    )
    daily_counts = materialize(field_values.groupBy("field", "value", "day").count())
    totals = (
        _add_baseline_counts(
            daily_counts.filter(F.col("field") == fields[0]), [], baseline_days
        )
        .toDF("day", "event_count", "baseline_count")
        .filter("event_count > 0 AND baseline_count > 0")
    )
    # Repartition by value before exploding over the baseline window to avoid a larger shuffle.
    repartitioned = daily_counts.repartition("field", "value")
    counts = _add_baseline_counts(repartitioned, ["field", "value"], baseline_days)

    # Scaling a shift by both totals makes it an integer, so ties compare exactly.
    current, baseline = (
        F.col(name).cast("decimal(18)") for name in ("own", "baseline")
    )
    scaled_shift = current * F.col("baseline_count") - baseline * F.col("event_count")
    scale = F.col("event_count").cast("double") * F.col("baseline_count")
    largest_shift = F.min(
        F.struct(-F.abs(scaled_shift), "value", scaled_shift.alias("shift"))
    )
    # Safe to broadcast: totals has one row per day and spans at most a century.
    return (
        counts.join(F.broadcast(totals), "day")
        .groupBy("field", "day", "event_count", "baseline_count")
        .agg(
            F.count_if(baseline == 0).alias("new_values"),
            (F.sum(F.abs(scaled_shift)) / (2 * scale)).alias("distance"),
            largest_shift["value"].alias("top_value"),
            (largest_shift["shift"] / scale).alias("top_shift"),
        )
    )
