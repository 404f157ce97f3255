"""Ranking and row numbering that never shuffle a whole table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.session import materialize

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank_no`.

    Spark also applies the limit map-side, so at most `n` rows per group and task are shuffled
    regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def _range_partition_with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, Column, Column]:
    """Range-partition and sort `df`, returning it with partition id and offset expressions.

    A partition's offset is the total `weight` of all preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("idx", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("idx", _ROW_BITS).cast("int")
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    offsets = [
        0,
        *accumulate(totals.get(i) or 0 for i in range(max(totals, default=0) + 1)),
    ]
    return (
        sorted_df,
        partition_id,
        F.get(F.lit(offsets).cast("array<long>"), partition_id),
    )


def with_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `idx`, each row's 0-based position in the global sort order."""
    sorted_df, _, offset = _range_partition_with_offsets(df, order_by, F.lit(1))
    return sorted_df.withColumn("idx", offset + F.col("idx") % (1 << _ROW_BITS))


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], column: str
) -> DataFrame:
    """Add `total`, the cumulative sum of the integer `column` through the current row."""
    sorted_df, partition_id, offset = _range_partition_with_offsets(
        df, order_by, F.col(column)
    )
    window = (
        Window.partitionBy(partition_id)
        .orderBy("idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumn("total", offset + F.sum(column).over(window)).drop(
        "idx"
    )
