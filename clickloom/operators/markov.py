"""Exact removal effects in an absorbing Markov chain defined by transition counts.

Let A be the diagonal matrix of each state's incoming transition count, minus the matrix of
transition counts between states, and let G be its inverse. Given W paths, the probability of ever
visiting state s is 1 / (W * G[s, s]), and the probability of converting from there is
(G @ conversions)[s]. Removing s reduces the conversion probability by their product, so a single
inverse covers all states.

The matrix is stored as a DataFrame of square tiles. Each pass joins every tile with the pivot row
and column of tiles (block Gauss-Jordan elimination), so no task holds more than four at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.numbers import global_aggregate
from clickloom.functions.time import truncating_divide
from clickloom.operators.ranking import with_row_index
from clickloom.operators.skew import LookupTable
from clickloom.session import IterationState, materialize, ship_package

TILE_SIZE = 512

_EPSILON = 1e-13
_TILE_SCHEMA = "i long, j long, tile binary"


def _serialize_tile(key: tuple[pa.Scalar, pa.Scalar], tile: np.ndarray) -> pa.Table:
    return pa.table(
        {"i": [key[0].as_py()], "j": [key[1].as_py()], "tile": [tile.tobytes()]}
    )


def _build_tiles(entries: DataFrame, size: int) -> DataFrame:
    """Build the non-empty tiles from (`row`, `col`, `value`) entries, summing duplicates."""

    def fill_tile(key: tuple, group: pa.Table) -> pa.Table:
        rows, cols, values = (
            group[name].to_numpy() for name in ("row", "col", "value")
        )
        return _serialize_tile(
            key, np.bincount(rows % size * size + cols % size, values, size * size)
        )

    tile_indices = {
        "i": truncating_divide(F.col("row"), size),
        "j": truncating_divide(F.col("col"), size),
    }
    return (
        entries.withColumns(tile_indices)
        .groupBy("i", "j")
        .applyInArrow(fill_tile, _TILE_SCHEMA)
    )


def _run_elimination_step(
    tiles: DataFrame, step: int, num_steps: int, size: int
) -> DataFrame:
    """Run one of the `num_steps` passes that invert the matrix. Missing tiles count as zero."""
    i = F.col("i")
    j = F.col("j")
    all_indices = F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1)))

    def select_operands(
        role: str, condition: Column, *replicate_axes: str
    ) -> DataFrame:
        selected = tiles.filter(condition)
        for axis in replicate_axes:
            selected = selected.withColumn(axis, all_indices)
        return selected.select(
            i.cast("long"), j.cast("long"), F.lit(role).alias("role"), "tile"
        )

    def update_tile(key: tuple, group: pa.Table) -> pa.Table:
        matrices = (
            np.frombuffer(tile).reshape(size, size)
            for tile in group["tile"].to_pylist()
        )
        operands = dict(zip(group["role"].to_pylist(), matrices))
        in_pivot_row, in_pivot_column = (index.as_py() == step for index in key)
        left = -np.eye(size) if in_pivot_row else operands.get("column")
        right = np.eye(size) if in_pivot_column else operands.get("row")
        result = None if in_pivot_row or in_pivot_column else operands.get("own")
        if left is not None and right is not None:
            result = (0 if result is None else result) - left @ np.linalg.solve(
                operands["pivot"], right
            )
        return _serialize_tile(key, np.empty(0) if result is None else result)

    return (
        select_operands("own", F.lit(True))
        .union(select_operands("column", j == step, "j"))
        .union(select_operands("row", i == step, "i"))
        .union(select_operands("pivot", (i == step) & (j == step), "i", "j"))
        .groupBy("i", "j")
        .applyInArrow(update_tile, _TILE_SCHEMA)
        .filter(F.length("tile") > 0)
    )


def _extract_diagonal_and_column(
    tiles: DataFrame, conversion_idx: int, size: int
) -> DataFrame:
    """Return each row `idx` with its `diagonal` entry and its entry in column `conversion_idx`."""

    def extract_entries(key: tuple, group: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in key)
        tile = np.frombuffer(group["tile"][0].as_py()).reshape(size, size)
        return pa.table(
            {
                "idx": i * size + np.arange(size),
                "diagonal": tile.diagonal() * (i == j),
                "win_from_here": tile[:, conversion_idx % size]
                * (j == conversion_idx // size),
            }
        )

    return (
        tiles.filter(
            (F.col("i") == F.col("j")) | (F.col("j") == conversion_idx // size)
        )
        .groupBy("i", "j")
        .applyInArrow(
            extract_entries, "idx long, diagonal double, win_from_here double"
        )
        .groupBy("idx")
        .agg(*(F.sum(name).alias(name) for name in ("diagonal", "win_from_here")))
    )


def compute_removal_probabilities(
    transitions: DataFrame,
    conversions: DataFrame,
    num_paths: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the conversion probability overall (`chance`) and `without` each `state`.

    `transitions` (source, target, weight) counts transitions into states and `conversions`
    (source, weight) counts transitions into the conversion state; a null source is the start
    state. Unlisted transitions end without converting. Time is cubic in the number of states, and
    storage is quadratic.
    """
    spark = transitions.sparkSession
    weight = F.col("weight").cast("double")
    ship_package(spark)
    transitions = materialize(transitions)
    incoming_counts = transitions.groupBy(F.col("target").alias("state")).agg(
        F.sum(weight).alias("entries")
    )
    # Order rare states first to delay fill-in, keeping most tiles empty for as long as possible.
    states = materialize(with_row_index(incoming_counts, "entries", "state"))
    state_index = LookupTable.of(states.select("state", "idx"))
    conversion_idx = state_index.rows
    tiles_per_side = conversion_idx // tile_size + 1

    def with_source_index(df: DataFrame) -> DataFrame:
        return state_index.renamed("source", "row").join(df, ["source"])

    indexed_transitions = state_index.renamed("target", "col").join(
        with_source_index(transitions), ["target"]
    )
    entries = (
        indexed_transitions.select("row", "col", (-weight).alias("value"))
        .union(states.select("idx", "idx", "entries"))
        .union(
            with_source_index(conversions).select("row", F.lit(conversion_idx), -weight)
        )
        # Identity entries for the conversion state and the padding that fills the last tile.
        .union(
            spark.range(conversion_idx, tiles_per_side * tile_size).select(
                "id", "id", F.lit(1.0)
            )
        )
    )
    tiles = _build_tiles(entries, tile_size)
    iteration = IterationState()
    for step in range(tiles_per_side):
        materialized_tiles, _ = iteration.advance(tiles)
        tiles = _run_elimination_step(
            materialized_tiles, step, tiles_per_side, tile_size
        )

    per_state = states.join(
        _extract_diagonal_and_column(tiles, conversion_idx, tile_size), "idx"
    )
    baseline_prob = (
        F.coalesce(global_aggregate(conversions, F.sum("weight")), F.lit(0)) / num_paths
    )
    removal_prob = baseline_prob - F.col("win_from_here") / (
        F.col("diagonal") * num_paths
    )
    clamped_prob = F.when(
        removal_prob > baseline_prob * _EPSILON, removal_prob
    ).otherwise(0.0)
    return per_state.select(
        "state", baseline_prob.alias("chance"), clamped_prob.alias("without")
    )
