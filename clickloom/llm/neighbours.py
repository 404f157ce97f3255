"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

Based on Chen et al., "SPANN", 2021. Only the centroids are held in memory, as a graph broadcast to
every task. Each vector is stored in the list of its nearest centroid (its primary list) and, near a
cluster boundary, replicated to a few more. A query probes the lists whose centroid distance is
within a given ratio of the distance to its nearest few centroids. The nearest centroid alone would
be a biased baseline, since a vector pulls its own centroid towards itself.

The initial centroids are fitted to a sample. Oversized lists are then split on the executors, so
the number of lists grows with the table and each query scans a decreasing fraction of it.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.llm import arrays, centroids, posting_scan
from clickloom.llm.centroids import CentroidGraph
from clickloom.llm.corpus import Batches, map_batches, deduplicate_by_id
from clickloom.operators.ranking import top_n_per_group
from clickloom.session import IterationState
from clickloom.sources.store import create_empty_df

_SAMPLES_PER_LIST = 16
_MAX_SPLIT_FANOUT = 128
_SPLIT_ROUNDS = 4
# Splitting reassigns every vector, so only split if the list count grows by more than this fraction.
_MIN_GROWTH_RATE = 0.1
_GRAPH_BYTES_PER_CENTROID = 200
_NUM_CALIBRATION_QUERIES = 512


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` of the finite, non-zero vectors, deduplicated by id."""
    vectors_df = deduplicate_by_id(
        df.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    # Also rejects nulls and NaN: a null makes the predicate null, and Spark orders NaN above infinity.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = vectors_df.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return centroids.unit(posting_scan.to_scaled_matrix(batch["embedding"]))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.to_list_array(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    )


def _list_array_to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def _link_centroids(points: Broadcast, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        neighbours = centroids.find_centroid_neighbours(
            points.value, batch["id"].to_numpy()
        )
        yield batch.append_column("near", _matrix_to_list_array(neighbours))


def _build_centroid_graph(spark: SparkSession, points: np.ndarray) -> CentroidGraph:
    link_fn = partial(_link_centroids, spark.sparkContext.broadcast(points))
    links_df = map_batches(
        spark.range(len(points)), link_fn, "id long, near array<long>"
    )
    return CentroidGraph(
        points, _list_array_to_matrix(links_df.toArrow().sort_by("id")["near"])
    )


def _assign_posting_lists(
    graph: Broadcast, ratio: float, replicas: int, batches: Batches
) -> Batches:
    for batch in filter(len, batches):
        list_ids = graph.value.assign(_to_unit_vectors(batch), ratio, replicas)
        yield batch.append_column("lists", _matrix_to_list_array(list_ids))


def _fit_subcentroids(batches: Batches) -> Batches:
    for _, list_batches in arrays.iter_groups(batches, "list"):
        sample = pa.concat_batches(list(list_batches))
        points = centroids.fit_balanced_centroids(
            _to_unit_vectors(sample), sample["ways"][0].as_py()
        )
        yield pa.record_batch(
            {"list": sample["list"][:1], "points": [points.tobytes()]}
        )


def _split_lists(
    assigned_df: DataFrame, points: np.ndarray, fanouts: np.ndarray
) -> np.ndarray:
    """Replace centroid `i` with up to `fanouts[i]` centroids fitted to a sample of its list."""
    oversized_ids = np.flatnonzero(fanouts > 1)
    plan_df = assigned_df.sparkSession.createDataFrame(
        pa.table({"list": oversized_ids, "ways": fanouts[oversized_ids]})
    )
    primary_df = assigned_df.select(F.col("lists")[0].alias("list"), "embedding")
    members_df = primary_df.join(F.broadcast(plan_df), "list").distinct()
    # Sample from several small hash buckets so that the limit is also applied map-side.
    bucketed_df = members_df.withColumn(
        "lot", F.pmod(F.hash("embedding"), 2 * _SAMPLES_PER_LIST)
    )
    sample_df = top_n_per_group(
        bucketed_df, ["list", "lot"], [F.xxhash64("embedding")], _MAX_SPLIT_FANOUT
    )
    by_list_df = sample_df.repartition("list").sortWithinPartitions("list")
    subcentroids = dict(
        map_batches(by_list_df, _fit_subcentroids, "list int, points binary").collect()
    )
    buffers = [
        subcentroids.get(list_id, point.tobytes())
        for list_id, point in enumerate(points)
    ]
    return np.frombuffer(b"".join(buffers), points.dtype).reshape(-1, points.shape[1])


def _find_exact_neighbours(trials: pa.RecordBatch, k: int, batches: Batches) -> Batches:
    queries = _to_unit_vectors(trials)
    query_ids = trials["vec_id"].to_numpy()
    for batch in filter(len, batches):
        candidates = _to_unit_vectors(batch)
        nearest = centroids.find_nearest(
            queries, candidates, min(k + 1, len(candidates))
        )
        query_idx, rank_idx = np.nonzero(
            batch["vec_id"].to_numpy()[nearest] != query_ids[:, None]
        )
        neighbour_idx = nearest[query_idx, rank_idx]
        scores = arrays.paired_products(queries, candidates, query_idx, neighbour_idx)
        yield pa.record_batch(
            {
                "trial": query_idx,
                "score": scores,
                "lists": batch["lists"].take(neighbour_idx),
            }
        )


def _route_queries(
    layout: Broadcast, ratio: float, least: int, batches: Batches
) -> Batches:
    """Yield one row per query and target cell, including all the lists that the query probes."""
    graph, first_cells, parts = layout.value
    for batch in filter(len, batches):
        for rows, list_ids, _ in graph.probe(_to_unit_vectors(batch), ratio, least):
            lists_per_query = np.split(
                list_ids, np.flatnonzero(arrays.run_start_mask(rows))[1:]
            )
            probed_lists = pa.array(list(map(posting_scan.pack_lists, lists_per_query)))
            cells = arrays.spans(first_cells[list_ids], parts[list_ids])
            query_idx, cells = np.divmod(
                np.unique(np.repeat(rows, parts[list_ids]) << 32 | cells), 2**32
            )
            routed_batch = batch.take(query_idx).append_column("cell", pa.array(cells))
            yield routed_batch.append_column(
                "probed", probed_lists.take(query_idx - rows[0])
            )


@dataclass(frozen=True)
class PostingLists:
    """Inverted index for vectors of one dimensionality.

    `posted` holds each vector with its assigned `lists`. Lists are searched in cells of roughly
    equal size: adjacent short lists share a cell, and a long list is spread over `parts` cells.
    """

    posted: DataFrame
    graph: CentroidGraph
    first_cells: np.ndarray
    parts: np.ndarray
    trials: pa.RecordBatch

    @property
    def postings(self) -> DataFrame:
        """One row per vector and `list`, with its `part` of that list and its `cell`."""
        list_ids = np.arange(len(self.parts))
        layout = pa.table(
            {"list": list_ids, "first": self.first_cells, "parts": self.parts}
        )
        layout_df = F.broadcast(self.posted.sparkSession.createDataFrame(layout))
        part = F.pmod(F.xxhash64("vec_id"), "parts")
        return (
            self.posted.withColumn("list", F.explode("lists"))
            .join(layout_df, "list")
            .withColumns({"part": part, "cell": F.col("first") + part})
            .drop("first", "parts")
        )

    def pruning_ratio(self, k: int, recall: float) -> float:
        """Return the distance ratio that achieves `recall` on the sampled calibration queries."""
        search_fn = partial(_find_exact_neighbours, self.trials, k)
        matches_df = map_batches(
            self.posted, search_fn, "trial long, score float, lists array<int>"
        )
        ground_truth = top_n_per_group(
            matches_df, ["trial"], [F.desc("score"), "lists"], k
        ).toArrow()
        if ground_truth.num_rows == 0:
            return 1.0
        queries = _to_unit_vectors(self.trials)[ground_truth["trial"].to_numpy()]
        required_ratios = self.graph.ratios_needed(
            queries, _list_array_to_matrix(ground_truth["lists"]), k + 1
        )
        return float(np.quantile(required_ratios, recall))

    def scan(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        """Return each query's top matches per cell.

        Each query probes the primary lists of at least `k` other vectors.
        """
        sc = queries.sparkSession.sparkContext
        layout = sc.broadcast((self.graph, self.first_cells, self.parts))
        route_fn = partial(_route_queries, layout, self.pruning_ratio(k, recall), k + 1)
        routed_df = map_batches(
            queries, route_fn, _extend_schema(queries, "cell long, probed binary")
        )
        by_cell_df = (
            self.postings.drop("part")
            .unionByName(routed_df, allowMissingColumns=True)
            .withColumn("is_query", F.isnotnull("probed"))
            .repartition("cell")
            .sortWithinPartitions("cell", "is_query")
        )
        scan_fn = partial(posting_scan.scan, k, len(self.parts))
        return map_batches(by_cell_df, scan_fn, posting_scan.RESULT_SCHEMA)


@dataclass(frozen=True)
class VectorIndex:
    by_length: dict[int, PostingLists]

    def _scan(self, queries: DataFrame, k: int, recall: float) -> DataFrame:
        valid_df = filter_valid_vectors(queries)
        result_dfs = (
            posting_lists.scan(
                valid_df.filter(F.size("embedding") == dimensions), k, recall
            )
            for dimensions, posting_lists in self.by_length.items()
        )
        empty_df = create_empty_df(
            queries.sparkSession, StructType.fromDDL(posting_scan.RESULT_SCHEMA)
        )
        return reduce(lambda acc, df: acc.union(df), result_dfs, empty_df)

    def search(self, queries: DataFrame, k: int, recall: float = 0.97) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` of each query's approximate top `k`.

        `queries` needs `vec_id` and `embedding`. A query matches only vectors of the same
        dimensionality, excluding the one with its own id, and matches all of them if there are
        fewer than `k`. The score is the exact cosine similarity in double precision. Ties are
        broken by the smaller id.
        """
        order_by = [F.desc("score"), "vec_id"]
        top_k_df = top_n_per_group(
            self._scan(queries, k, recall), ["query_id"], order_by, k
        )
        return top_k_df.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
        )

    def comparisons(self, queries: DataFrame, k: int, recall: float = 0.97) -> int:
        """Return the number of query-vector pairs that `search` scores."""
        return self._scan(queries, k, recall).agg(F.sum("compared")).first()[0] or 0


def _compute_list_sizes(assigned_df: DataFrame, n_lists: int) -> np.ndarray:
    """Count each list's postings and the distinct vectors that have it as their primary list."""
    primary_hash = F.when(F.col("pos") == 0, F.xxhash64("embedding"))
    postings_df = assigned_df.select("embedding", F.posexplode("lists")).filter(
        "col >= 0"
    )
    counts = (
        postings_df.groupBy("col")
        .agg(F.count("*"), F.count_distinct(primary_hash))
        .toArrow()
    )
    sizes = np.zeros((2, n_lists), np.int64)
    sizes[:, counts[0].to_numpy()] = counts[1].to_numpy(), counts[2].to_numpy()
    return sizes


def build_index(
    vectors: DataFrame,
    list_size: int = 32,
    replicas: int = 4,
    closure_ratio: float = 1.15,
    part_size: int = 4096,
    sample_size: int = 32768,
    graph_bytes: int = 128 << 20,
) -> VectorIndex:
    """Index rows of `vec_id` and `embedding`, with separate posting lists per dimensionality.

    The initial centroids are fitted to at most `sample_size` vectors, sampled by id hash. Lists are
    split until each is the primary list of about `list_size` distinct vectors, or the graph reaches
    `graph_bytes`. Each vector is assigned to up to `replicas` lists whose centroid is at most
    `closure_ratio` times as far away as its nearest centroid. A list with more than `part_size`
    vectors is divided into parts, all of which are searched.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are excluded
    from both indexing and querying. Null ids, duplicate ids and extra columns are handled as
    described in `corpus`. Empty input yields an index that returns no matches.
    """
    spark = vectors.sparkSession
    valid_df = filter_valid_vectors(vectors)
    schema = _extend_schema(valid_df, "lists array<int>")

    def build_posting_lists(dimensions: int, n_vectors: int) -> PostingLists:
        vectors_df = valid_df.filter(F.size("embedding") == dimensions)
        iteration_state = IterationState()
        sample_table = (
            vectors_df.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
        )
        (sample,) = sample_table.combine_chunks().to_batches()
        max_lists = graph_bytes // (4 * dimensions + _GRAPH_BYTES_PER_CENTROID)
        n_lists = max(
            1, min(n_vectors // list_size, len(sample) // _SAMPLES_PER_LIST, max_lists)
        )
        points = centroids.fit_balanced_centroids(_to_unit_vectors(sample), n_lists)
        for split_round in range(_SPLIT_ROUNDS + 1):
            graph = _build_centroid_graph(spark, points)
            assign_fn = partial(
                _assign_posting_lists,
                spark.sparkContext.broadcast(graph),
                closure_ratio,
                replicas,
            )
            assigned_df, _ = iteration_state.advance(
                map_batches(vectors_df, assign_fn, schema)
            )
            sizes, primary_counts = _compute_list_sizes(assigned_df, len(points))
            extra_lists = np.clip(primary_counts // list_size, 1, _MAX_SPLIT_FANOUT) - 1
            extra_lists = (
                extra_lists
                * min(extra_lists.sum(), max_lists - len(points))
                // max(extra_lists.sum(), 1)
            )
            if (
                split_round == _SPLIT_ROUNDS
                or extra_lists.sum() <= _MIN_GROWTH_RATE * len(points)
            ):
                break
            points = _split_lists(assigned_df, points, 1 + extra_lists)
        graph.is_home = primary_counts > 0
        first_cells = arrays.lengths_to_offsets(sizes)[:-1] // part_size
        parts = -(-sizes // part_size)
        calibration_queries = sample.take(
            np.arange(min(len(sample), _NUM_CALIBRATION_QUERIES))
        )
        return PostingLists(assigned_df, graph, first_cells, parts, calibration_queries)

    dimension_counts = valid_df.groupBy(F.size("embedding")).count().collect()
    return VectorIndex(
        {
            dimensions: build_posting_lists(dimensions, count)
            for dimensions, count in dimension_counts
        }
    )
