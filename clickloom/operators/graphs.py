"""Iterative graph algorithms using joins and aggregations, truncating lineage between passes."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.skew import LookupTable, find_hot_keys
from clickloom.session import (
    IterationState,
    configured,
    materialize,
    materialize_with_metrics,
    get_max_concurrent_tasks,
    persisted,
)

_STEPS_PER_PASS = 8
_RESCALED_PASSES = 4
# Every task in every step adds driver overhead, so steps use a few large tasks. Edges are only
# streamed through them.
_FEWEST_LINKS_PER_TASK = 100_000
_MOST_LINKS_PER_TASK = 2_000_000

# Edges are cached pre-partitioned. Re-planning or broadcasting at each step would undo that.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _build_transition_probabilities(
    node_ids: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability (`chance`), with endpoints as node ids."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    # Force a sort-merge join: node names compress so well that Spark would broadcast a large table.
    sources = (
        node_ids.toDF("source", "source_id")
        .join(out_weights.hint("merge"), "source")
        .hint("merge")
    )
    targets = node_ids.toDF("target", "target_id").hint("merge")
    with_source = find_hot_keys(edges, "source").join(edges, sources)
    transitions = (
        find_hot_keys(edges, "target")
        .join(with_source, targets)
        .select(
            F.col("source_id").alias("source"),
            F.col("target_id").alias("target"),
            (damping * F.col("weight") / F.col("leaving")).alias("chance"),
        )
    )
    # A self-loop with a null `chance` keeps each node in the result of every step.
    self_loops = node_ids.select(
        F.col("id").alias("source"), F.col("id").alias("target")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _num_step_tasks(spark: SparkSession, num_edges: int) -> int:
    parallelism = min(
        get_max_concurrent_tasks(spark), num_edges // _FEWEST_LINKS_PER_TASK + 1
    )
    return max(parallelism, num_edges // _MOST_LINKS_PER_TASK + 1)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute weighted PageRank (`node`, `score`) for `nodes` and `edges` (source, target, weight).

    Dangling nodes teleport uniformly to any node. This only rescales the solution of
    `x = 1 + damping * (P @ x)` for transition matrix P, which is the equation iterated here. The
    relative error of each x is bounded by the largest change in the last step, so each score ends
    within twice `tolerance` of its limit.
    """
    spark = nodes.sparkSession
    source = F.col("source")
    target = F.col("target")
    score = F.col("score")
    # Node keys are shuffled at every step, so replace the names with compact ids.
    node_ids = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("id"))
    )
    transitions, edge_metrics = materialize_with_metrics(
        _build_transition_probabilities(node_ids, materialize(edges), damping),
        links=F.count("*"),
    )
    hot_keys = find_hot_keys(transitions, "source")
    num_tasks = _num_step_tasks(spark, edge_metrics["links"])

    def propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
        replicated_scores = hot_keys.replicate(scores.select("source", "score")).hint(
            "shuffle_hash"
        )
        return (
            transitions.join(replicated_scores, hot_keys.join_columns)
            .groupBy(target.alias("source"))
            .agg(
                (1 + F.coalesce(F.sum(F.col("chance") * score), F.lit(0))).alias(
                    "score"
                ),
                F.max(F.when(F.col("chance").isNull(), score)).alias("before"),
            )
        )

    scores = transitions.filter(F.col("chance").isNull()).select(
        source, F.lit(1.0).alias("score")
    )
    delta = score - F.col("before")
    iteration = IterationState()
    with (
        configured(
            spark, {**_STATIC_PLAN_CONF, "spark.sql.shuffle.partitions": num_tasks}
        ),
        persisted(
            hot_keys.scatter(transitions, by=target).repartition(*hot_keys.join_columns)
        ) as partitioned,
    ):
        for pass_number in count(1):
            for _ in range(_STEPS_PER_PASS):
                scores = propagate_scores(partitioned, scores)
            scores, metrics = iteration.advance(
                scores,
                nodes=F.count("*"),
                total=F.sum(score),
                growth=F.sum(delta),
                largest_change=F.max(F.abs(delta)),
            )
            if not metrics["nodes"] or metrics["largest_change"] <= tolerance:
                break
            if pass_number <= _RESCALED_PASSES:
                # The error in the total decays slowest, and a single rescaling removes it.
                scale = metrics["nodes"] / (metrics["nodes"] - metrics["growth"])
                scores = scores.withColumn("score", 1 + (score - 1) * scale)
    node_scores = scores.join(node_ids.hint("merge"), source == F.col("id"))
    return node_scores.select("node", (score / F.lit(metrics["total"])).alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for undirected `edges` (source, target).

    Each component is labeled with an arbitrary member node. Each pass contracts every node into
    its minimum neighbor under a new pseudo-random order (Bögeholz et al., "In-database connected
    component analysis", 2020). The graph shrinks by a constant factor per pass, so even long
    chains need only a logarithmic number of passes.
    """
    endpoints = ("source", "target")
    label_mappings, iteration = [], IterationState()
    for pass_number in count():
        undirected = edges.select(F.least(*endpoints), F.greatest(*endpoints)).toDF(
            *endpoints
        )
        edges, metrics = iteration.advance(
            undirected.filter(F.col("source") != F.col("target")).distinct(),
            links=F.count("*"),
        )
        if metrics["links"] == 0:
            break
        min_endpoint = F.least(
            *(_random_order_key(F.col(endpoint), pass_number) for endpoint in endpoints)
        )
        label_mapping = LookupTable.of(
            edges.select(
                F.explode(F.array(*endpoints)).alias("node"),
                min_endpoint.alias("first"),
            )
            .groupBy("node")
            .agg(F.min("first")["node"].alias("component"))
        )
        label_mappings.append(label_mapping)
        for endpoint in endpoints:
            edges = _relabel(edges, endpoint, label_mapping)

    labels = nodes.select("node", F.col("node").alias("component"))
    for label_mapping in label_mappings:
        labels = _relabel(labels, "component", label_mapping)
    return labels


def _random_order_key(node: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), node).alias("order"), node.alias("node"))


def _relabel(df: DataFrame, column: str, label_mapping: LookupTable) -> DataFrame:
    joined = label_mapping.renamed(column, "_new").join(df, [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
