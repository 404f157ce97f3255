"""Time bucketing and date conversion for epoch-millisecond timestamps.

All functions use integer or date arithmetic in UTC, so the session time zone has no effect.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(day: date) -> int:
    """Return midnight UTC on the given date as epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


# Timestamps outside this range indicate a bad client clock and are excluded from behaviour reports.
PLAUSIBLE_RANGE_MS = (epoch_ms(date(2000, 1, 1)), epoch_ms(date(2100, 1, 1)) - 1)
# Timestamps whose dates are formatted consistently by all readers, even after a date shift.
CALENDAR_RANGE_MS = (epoch_ms(date(1900, 1, 1)), epoch_ms(date(9999, 1, 1)) - 1)


def is_plausible(ts_ms: Column) -> Column:
    return ts_ms.between(*PLAUSIBLE_RANGE_MS)


def truncating_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def bucket_start(ts_ms: Column, width_ms: int) -> Column:
    """Truncate toward zero to a multiple of `width_ms`. Never overflows for a 64-bit timestamp."""
    return ts_ms - ts_ms % width_ms


def hour_start(ts_ms: Column) -> Column:
    return bucket_start(ts_ms, HOUR_MS)


def partition_day(ts_ms: Column) -> Column:
    """Return the start of the UTC day as a partition value, or 0 for implausible timestamps.

    Otherwise, clients reporting microseconds would create a new partition about every 90 seconds.
    """
    return F.when(is_plausible(ts_ms), bucket_start(ts_ms, DAY_MS)).otherwise(0)


def utc_date(ts_ms: Column) -> Column:
    """Return the UTC date of a timestamp, or null outside the years 1900 to 9998."""
    epoch_days = truncating_divide(ts_ms - F.pmod(ts_ms, DAY_MS), DAY_MS)
    return F.when(
        ts_ms.between(*CALENDAR_RANGE_MS), F.date_from_unix_date(epoch_days.cast("int"))
    )


def date_start_ms(day: Column) -> Column:
    return F.unix_date(day).cast("long") * DAY_MS


def format_utc(ts_ms: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, or return null if `utc_date` is null."""
    ms_of_day = F.pmod(ts_ms, DAY_MS)
    parts = (
        truncating_divide(ms_of_day, HOUR_MS),
        truncating_divide(ms_of_day, MINUTE_MS) % 60,
        truncating_divide(ms_of_day, 1000) % 60,
    )
    time_of_day = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in parts)
    )
    return F.concat(utc_date(ts_ms).cast("string"), F.lit(" "), time_of_day)


def shift_months(day: Column, months: int) -> Column:
    """Shift a date by whole months, mapping month-end dates to the end of the target month."""
    shifted = F.add_months(day, months)
    return F.when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)
