"""Small arithmetic helpers for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the entire DataFrame as a scalar subquery."""
    return df.agg(agg_expr).scalar()
