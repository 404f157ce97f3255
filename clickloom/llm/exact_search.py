"""Exact blockwise top-k search by integer inner product.

Queries are partitioned into blocks that fit in task memory, and candidates into stripes. Each task
holds one block, streams one stripe through `segment_bounds`, and emits only `k` rows per query.
Both sides are hash-partitioned by id, so duplicate vectors do not cause skew. Neither side is
collected to the driver.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.corpus import Batches, map_batches
from clickloom.llm.segment_bounds import TopK, default_segments
from clickloom.llm.vectors import to_integer_vectors, iter_matrices
from clickloom.operators.ranking import top_n_per_group
from clickloom.session import get_shuffle_partitions

BLOCK_ENTRIES = 1 << 21
STRIPE_ROWS = 1 << 18

# In smaller stripes, the top-k score thresholds stay too low for effective pruning.
_MIN_STRIPE_ROWS = 4096
_ROWS_PER_CHUNK = 4096
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def _filter_scorable_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding",
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return to_integer_vectors(vectors).filter(squared_norm.isNotNull())


def _search_cells(
    k: int, dimensions: int, segments: Sequence[int], batches: Batches
) -> Batches:
    """Yield each cell's top-k results.

    Rows must be grouped by cell, with queries first and then candidates in ascending id order.
    """
    for _, cell_batches in arrays.iter_groups(batches, "cell"):
        top_k = None
        for is_candidate, side_batches in arrays.iter_groups(
            cell_batches, "is_candidate"
        ):
            chunks = iter_matrices(side_batches, dimensions, _ROWS_PER_CHUNK)
            if not is_candidate:
                top_k = TopK(*map(np.concatenate, zip(*chunks)), k, segments)
            elif top_k is not None:
                for ids, vectors in chunks:
                    top_k.offer(ids, vectors)
                yield pa.record_batch(top_k.results())


def _assign_to_cells(
    df: DataFrame, block: Column, stripe: Column, is_candidate: bool
) -> DataFrame:
    assigned_df = df.select("*", block.alias("block"), stripe.alias("stripe"))
    return assigned_df.withColumn("is_candidate", F.lit(is_candidate))


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    segments: Sequence[int] | None = None,
    block_entries: int = BLOCK_ENTRIES,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each query.

    Both inputs need `vec_id` and an integer `embedding`, as produced by `vectors.quantize`. The
    output columns are `query_id`, `rank` (1-based), `vec_id` and `score`.

    A query never matches the vector with its own id, and matches all others if there are fewer than
    `k`. Ties are broken by the smaller id. Shorter and empty vectors are zero-padded. A vector is
    excluded if it is null, contains a null, or has a squared norm that overflows a long. Null ids,
    duplicate ids and extra columns are handled as described in `corpus`. Empty input yields no rows.

    `segments` lists the segment lengths used for score bounds, from coarse to fine. Each task holds
    about `block_entries` query components and reads at most about `stripe_rows` candidates. These
    three tuning parameters do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates_df = _filter_scorable_vectors(vectors)
    queries_df = _filter_scorable_vectors(queries)
    (n_candidates, max_candidate_dim), (n_queries, max_query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (candidates_df, queries_df)
    )
    dimensions = max(max_candidate_dim or 1, max_query_dim or 1)
    n_blocks = max(1, ceil(n_queries * dimensions / block_entries))
    tasks_per_block = get_shuffle_partitions(vectors.sparkSession) // n_blocks
    n_stripes = max(
        1,
        min(tasks_per_block, n_candidates // _MIN_STRIPE_ROWS),
        ceil(n_candidates / stripe_rows),
    )

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n_buckets)

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    cells_df = (
        _assign_to_cells(
            queries_df,
            hash_bucket(n_blocks),
            explode_buckets(n_stripes),
            is_candidate=False,
        )
        .union(
            _assign_to_cells(
                candidates_df,
                explode_buckets(n_blocks),
                hash_bucket(n_stripes),
                is_candidate=True,
            )
        )
        .withColumn("cell", (F.col("block") * n_stripes + F.col("stripe")).cast("int"))
        .drop("block", "stripe")
        .repartitionById(n_blocks * n_stripes, "cell")
        .sortWithinPartitions("cell", "is_candidate", "vec_id")
    )
    search_fn = partial(
        _search_cells, k, dimensions, segments or default_segments(dimensions)
    )
    matches_df = map_batches(cells_df, search_fn, _RESULT_SCHEMA)
    top_k_df = top_n_per_group(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
    )
