"""Detect duplicate archive rows written by replayed micro-batches.

Identical rows can be distinct events, so replays are detected by offset range instead: a row is
superseded if a later write covers its whole range in the same topic partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    count_action,
    is_action,
)
from clickloom.functions.offsets import LINEAGE_KEYS, parse_offset
from clickloom.operators.rollups import KEY_COLUMNS
from clickloom.operators.skew import join_lookup
from clickloom.session import materialize_with_metrics

PARTITION_COLUMNS = ("topic", "kafkapartition")
OFFSET_COLUMNS = ("from_offset", "until_offset")


def _with_offset_bounds(df: DataFrame) -> DataFrame:
    """Add numeric offset bounds, dropping rows without a valid offset range."""
    bounds = [parse_offset(F.col("fromoffset")), parse_offset(F.col("untiloffset"))]
    return df.withColumns(dict(zip(OFFSET_COLUMNS, bounds))).dropna(
        subset=[*PARTITION_COLUMNS, *OFFSET_COLUMNS]
    )


def _grid_cells(level: Column) -> Column:
    """Explode a range of at most 2**level offsets into the one or two cells of that width it overlaps."""
    cells = (
        F.call_function("shiftright", F.col(bound), level) for bound in OFFSET_COLUMNS
    )
    return F.explode(F.array_distinct(F.array(*cells)))


def _find_overlap_candidates(ranges: DataFrame, levels: list[int]) -> DataFrame:
    """Return candidate (`shorter`, `longer`) range pairs, a superset of all overlapping pairs.

    This is a binned range join: each range is indexed at the grid level that fits its length, and
    probes that level and all coarser ones. It is therefore compared only with nearby ranges, not
    with every other range in its topic partition.
    """
    range_struct = F.struct(*ranges.columns)
    indexed_ranges = ranges.select(
        *PARTITION_COLUMNS,
        "level",
        _grid_cells(F.col("level")).alias("cell"),
        range_struct.alias("longer"),
    )
    probe_levels = F.filter(
        F.lit(levels).cast("array<int>"), lambda level: level >= F.col("level")
    )
    probe_ranges = ranges.select(
        *PARTITION_COLUMNS,
        *OFFSET_COLUMNS,
        F.explode(probe_levels).alias("level"),
        range_struct.alias("shorter"),
    ).select(
        *PARTITION_COLUMNS,
        "level",
        _grid_cells(F.col("level")).alias("cell"),
        "shorter",
    )
    return probe_ranges.join(indexed_ranges, [*PARTITION_COLUMNS, "level", "cell"])


def find_replayed_ranges(archive: DataFrame) -> DataFrame:
    """Return the ranges with superseded rows, each with `live_from`, its first non-superseded write."""
    writes = archive.groupBy(*LINEAGE_KEYS).agg(
        F.min("write_id").alias("first_write"), F.max("write_id").alias("last_write")
    )
    length = F.abs(F.col("until_offset") - F.col("from_offset"))
    ranges, metrics = materialize_with_metrics(
        _with_offset_bounds(writes).withColumn("level", F.length(F.bin(length))),
        levels=F.collect_set("level"),
    )
    # Check both directions: a malformed range that ends before it starts can be covered by a shorter one.
    both_directions = F.array(
        F.struct(F.col("shorter").alias("inner"), F.col("longer").alias("outer")),
        F.struct(F.col("longer").alias("inner"), F.col("shorter").alias("outer")),
    )
    return (
        _find_overlap_candidates(ranges, metrics["levels"])
        .select(F.inline(both_directions))
        .filter(F.col("outer.from_offset") <= F.col("inner.from_offset"))
        .filter(F.col("outer.until_offset") >= F.col("inner.until_offset"))
        .filter(F.col("outer.last_write") > F.col("inner.first_write"))
        .groupBy(*(F.col("inner")[key].alias(key) for key in LINEAGE_KEYS))
        .agg(F.max("outer.last_write").alias("live_from"))
    )


def mark_superseded(
    archive: DataFrame, replayed_ranges: DataFrame | None = None
) -> DataFrame:
    """Add a boolean `superseded` column, which is false for rows without a valid offset range.

    If `archive` is only a subset, pass the result of `find_replayed_ranges` on the full archive.
    """
    replayed_ranges = (
        find_replayed_ranges(archive) if replayed_ranges is None else replayed_ranges
    )
    return (
        join_lookup(archive, replayed_ranges, LINEAGE_KEYS, "left")
        .withColumn(
            "superseded",
            F.coalesce(F.col("write_id") < F.col("live_from"), F.lit(False)),
        )
        .select(*archive.columns, "superseded")
    )


def without_replays(archive: DataFrame) -> DataFrame:
    return mark_superseded(archive).filter(~F.col("superseded")).drop("superseded")


def replay_inflation(archive: DataFrame) -> DataFrame:
    """Return streamed (`speed_`) and deduplicated (`batch_`) counts for product hours with replays."""
    actions = {"purchases": PURCHASE, "carts": ADD_TO_CART, "views": PAGE_VIEW}
    is_live = ~F.col("superseded")
    return (
        mark_superseded(archive)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count_if("superseded").alias("superseded_rows"),
            *(
                count_action(action).alias(f"speed_{name}")
                for name, action in actions.items()
            ),
            *(
                F.count_if(is_live & is_action(action)).alias(f"batch_{name}")
                for name, action in actions.items()
            ),
        )
        .filter(F.col("superseded_rows") > 0)
    )


def audit_ranges(archive: DataFrame) -> DataFrame:
    """Return one row per archived range with its write count and the gap or overlap before it."""
    rows_per_write = archive.groupBy(*LINEAGE_KEYS, "write_id").agg(
        F.count("*").alias("stored_rows")
    )
    preceding_window = (
        Window.partitionBy(*PARTITION_COLUMNS)
        .orderBy(*OFFSET_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_offset, until_offset = map(F.col, OFFSET_COLUMNS)
    return (
        _with_offset_bounds(rows_per_write)
        .groupBy(*PARTITION_COLUMNS, *OFFSET_COLUMNS)
        .agg(
            F.count_distinct("write_id").alias("writes"),
            F.sum("stored_rows").alias("stored_rows"),
        )
        .withColumn("overfull", F.col("stored_rows") > until_offset - from_offset)
        .withColumn(
            "gap_before", from_offset - F.max(until_offset).over(preceding_window)
        )
    )
