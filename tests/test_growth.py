"""Tests for how task size, driver load and shuffles scale with table size."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.analytics import affinity, navigation, visitors
from clickloom.models import anomalies, bots, recommendations
from clickloom.operators import graphs, timelines
from clickloom.plans import erasure, warehouse
from clickloom.session import configured
from clickloom.sources.store import Store
from tests.compare import count_rows, create_df
from tests.rough_tables import START_MS

ROWS, TASKS = 2400, 12
HOT_KEY_SETTINGS = {
    "spark.clickloom.hotKeyRows": 100,
    "spark.clickloom.rowsPerTask": ROWS // TASKS,
}
# Enough partitions that the shuffle writer has to buffer rows in memory.
MANY_TASKS_SETTINGS = {"spark.clickloom.rowsPerTask": ROWS // 210}
NUM_FILES = 60


@pytest.fixture
def events(spark) -> DataFrame:
    """Synthetic page views for 100 visitors; the first three view a new product in every event."""
    row_id = F.col("id")
    product = F.when(row_id % 800 < 72, row_id).otherwise(F.pmod(F.hash(row_id), 90))
    visitor = F.when(row_id % 800 < 72, F.floor(row_id / 800)).otherwise(
        3 + row_id % 97
    )
    return spark.range(ROWS, numPartitions=2).select(
        row_id.alias("event_id"),
        (START_MS + row_id * 1000).alias("ts_ms"),
        F.lit("Mail").alias("referrer"),
        F.lit("page_view").alias("action"),
        F.lit(" ").alias("prev_page"),
        F.format_string("Page-%d", row_id % 5).alias("page"),
        F.format_string("v%d", visitor).alias("visitor"),
        F.format_string("p%d", product).alias("product"),
    )


@pytest.fixture
def crawled(events) -> DataFrame:
    """The events assigned to a single visitor, split into four sessions, with 50 duplicates."""
    offset_ms = F.floor(F.col("event_id") / 600) * 2 * timelines.SESSION_GAP_MS
    df = events.withColumns(
        {"visitor": F.lit("crawler"), "ts_ms": F.col("ts_ms") + offset_ms}
    )
    return df.union(df.filter("event_id < 50")).filter("event_id < 2350")


@pytest.fixture
def scanned(spark, events, tmp_path) -> DataFrame:
    """The events read from equally sized files, with each row's scan partition ID in `task`."""
    path = str(tmp_path / "events")
    events.withColumn("file", F.col("event_id") % NUM_FILES).coalesce(1).write.parquet(
        path, partitionBy="file"
    )
    return spark.read.parquet(path).withColumn("task", F.spark_partition_id())


@pytest.fixture
def small_tasks(spark):
    with configured(spark, {"spark.clickloom.rowsPerTask": ROWS // TASKS}):
        yield


@pytest.fixture
def written(monkeypatch, spark) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write
    write_spy = property(
        lambda df: plans.append(_get_physical_plan(df)) or write.fget(df)
    )
    monkeypatch.setattr(df_class, "write", write_spy)
    return plans


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_visitor_partition_counts(plan: str) -> set[int]:
    """Return the partition counts of the shuffles whose key includes the visitor."""
    matches = re.findall(
        r"Exchange hashpartitioning\([^()]*visitor#[^()]*, (\d+)\)", plan
    )
    return set(map(int, matches))


def _assert_tasks_scale_with_rows(spark, query, events: DataFrame) -> None:
    expected = count_rows(query(events))
    with configured(spark, {"spark.clickloom.rowsPerTask": ROWS // TASKS}):
        assert _get_visitor_partition_counts(_get_physical_plan(query(events))) == {
            TASKS
        }
        assert count_rows(query(events)) == expected


def _assert_hot_key_tasks_scale_with_rows(
    spark, query, hot_key_df: DataFrame, write_plans: list[str]
) -> None:
    expected = count_rows(query(hot_key_df))
    with configured(spark, HOT_KEY_SETTINGS):
        result_df = query(hot_key_df)
        assert _get_visitor_partition_counts(
            "\n".join([*write_plans, _get_physical_plan(result_df)])
        ) == {TASKS}
        assert count_rows(result_df) == expected


def test_short_histories_are_ranked_without_exploding_candidates(events, written):
    cutoff = date(2030, 1, 1)
    short_history_df = events.filter("visitor NOT IN ('v0', 'v1', 'v2')")
    recs_df = recommendations.recommend(short_history_df, cutoff)
    assert not any(
        "sequence(" in plan for plan in [*written, _get_physical_plan(recs_df)]
    )


def test_recommendations_rank_by_max_score_for_short_and_long_histories(
    events, as_if_large
):
    histories = defaultdict(Counter)
    adjacency = defaultdict(Counter)
    for row in events.collect():
        histories[row.visitor][row.product] += 1
    for source, target, weight in affinity.count_product_transitions(events).collect():
        adjacency[source][target] += weight
        adjacency[target][source] += weight
    popularity = Counter(
        product for history in histories.values() for product in history
    )
    expected = Counter()
    for visitor, history in histories.items():
        scores = {
            product: 0.3 * (n / popularity.total()) for product, n in popularity.items()
        }
        for product, n in history.items():
            for neighbour, weight in adjacency[product].items():
                score = (
                    weight / (adjacency[product].total() + 10) * (n / history.total())
                )
                scores[neighbour] = max(scores[neighbour], score)
        ranked = sorted(
            scores.keys() - history.keys(),
            key=lambda p: (-scores[p], -popularity[p], p),
        )
        expected.update(
            (visitor, rank, product) for rank, product in enumerate(ranked[:10], 1)
        )
    assert count_rows(recommendations.recommend(events, date(2030, 1, 1))) == expected


def test_page_rank_does_not_broadcast_node_names(spark, written):
    edges = [("a", "b", 1), ("b", "a", 2)]
    edges_df = create_df(spark, edges, "source STRING, target STRING, weight LONG")
    scores_df = graphs.page_rank(
        edges_df.select(F.col("source").alias("node")), edges_df
    )
    assert not any(
        "Broadcast" in plan for plan in [*written, _get_physical_plan(scores_df)]
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 2000}):
        num_tasks = graphs._num_step_tasks(spark, 30_000_000)
    assert num_tasks <= max(16, spark.sparkContext.defaultParallelism)


def test_dwell_time_tasks_scale_with_event_count(spark, events):
    _assert_tasks_scale_with_rows(spark, navigation.dwell_quantiles, events)


def test_top_paths_counts_visitors_without_extra_visitor_shuffle(spark, events):
    _assert_tasks_scale_with_rows(spark, navigation.top_paths, events)


def test_anomaly_scoring_does_not_join_or_group_by_visitor_and_trait(
    events, small_tasks, written
):
    assert anomalies.unusual_visitor_scores(events).count() == 100
    assert _get_visitor_partition_counts(written[0]) == {TASKS}
    assert not any(
        re.search(r"Join \[visitor|partitioning\(visitor.*trait", p) for p in written
    )


def test_warehouse_load_does_not_shuffle_full_event_rows(
    spark, events, as_if_large, small_tasks, written, tmp_path
):
    duplicated_df = events.union(events.filter("event_id < 50"))
    assert [warehouse.load_events(duplicated_df, str(tmp_path)) for _ in range(2)] == [
        ROWS,
        0,
    ]
    assert not any("partitioning(event_id" in plan for plan in written)
    facts_df = warehouse.read_events(spark, str(tmp_path))
    assert "SortMergeJoin" not in _get_physical_plan(facts_df)
    assert count_rows(facts_df.select(schemas.EVENTS.names)) == count_rows(events)


def test_warehouse_load_deduplicates_conflicting_rows_by_event_id(spark, tmp_path):
    rows = [
        (1, START_MS, "Mail", "purchase", " ", "Page-1", name, "p")
        for name in ("v", "w")
    ]
    assert (
        warehouse.load_events(create_df(spark, rows, schemas.EVENTS), str(tmp_path))
        == 1
    )
    (fact,) = warehouse.read_events(spark, str(tmp_path)).collect()
    visitor_dim_df = Store(spark, str(tmp_path)).read(
        warehouse.DIMENSION_TABLES["visitor"]
    )
    assert count_rows(visitor_dim_df) == Counter([(0, None), (1, fact.visitor)])


def test_session_tasks_scale_with_event_count(spark, events):
    _assert_tasks_scale_with_rows(spark, visitors.sessions, events)


def test_session_tasks_scale_with_hot_key_size(spark, crawled, written):
    _assert_hot_key_tasks_scale_with_rows(spark, visitors.sessions, crawled, written)


def test_hot_key_partitions_are_not_coalesced(spark, crawled):
    def get_partition_ids(df: DataFrame, busy: bool) -> DataFrame:
        return timelines.with_session(df, busy).select(
            F.spark_partition_id().alias("task")
        )

    with configured(
        spark, HOT_KEY_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        original_conf = spark.conf.getAll
        partition_sizes = count_rows(
            timelines.apply_per_visitor(crawled, [], get_partition_ids)
        )
        assert spark.conf.getAll == original_conf
    assert partition_sizes.total() == 2350
    assert max(partition_sizes.values()) < 3 * ROWS // TASKS


def test_landing_page_tasks_scale_with_event_count(spark, events):
    _assert_tasks_scale_with_rows(spark, navigation.landing_pages, events)


def test_landing_page_tasks_scale_with_hot_key_size(spark, crawled, written):
    _assert_hot_key_tasks_scale_with_rows(
        spark, navigation.landing_pages, crawled, written
    )


def test_landing_pages_use_small_input_splits_with_many_shuffle_partitions(
    spark, scanned
):
    unique_visitors_df = scanned.withColumns(
        {"visitor": F.col("event_id"), "page": F.col("task")}
    )
    with configured(spark, MANY_TASKS_SETTINGS):
        original_conf = spark.conf.getAll
        landings_df = navigation.landing_pages(unique_visitors_df)
        assert spark.conf.getAll == original_conf
    per_task_df = landings_df.groupBy("landing_page").agg(
        F.sum("sessions").alias("rows")
    )
    assert count_rows(per_task_df.select("rows")) == {(ROWS // NUM_FILES,): NUM_FILES}


def test_landing_pages_materialize_aggregates_instead_of_sessions(
    spark, events, crawled, written
):
    df = events.union(crawled.withColumn("event_id", F.col("event_id") + ROWS))
    expected = count_rows(navigation.landing_pages(df))
    with configured(
        spark, {"spark.clickloom.hotKeyRows": 1000, "spark.clickloom.rowsPerTask": 23}
    ):
        assert count_rows(navigation.landing_pages(df)) == expected
    assert sum("duration_ms" in plan for plan in written) == 2
    assert not any("count(distinct product" in plan for plan in written)


def test_active_days_are_counted_within_visitor_partitions(spark, events):
    _assert_tasks_scale_with_rows(spark, visitors.profiles, events)


def test_deduplication_tasks_scale_with_event_count(spark, events):
    scores_df = create_df(
        spark, [("v1", True), ("v2", False)], "visitor STRING, is_bot BOOLEAN"
    )
    _assert_tasks_scale_with_rows(
        spark, lambda df: bots.bot_inflation(df, scores_df), events
    )


def test_bot_feature_tasks_scale_with_event_count(events, small_tasks, written):
    assert bots.bot_scores(events).count() == 100
    assert TASKS in _get_visitor_partition_counts(written[0])


def test_bot_feature_tasks_scale_with_hot_key_size(spark, crawled, written):
    columns = ["referrer", "action", "page", "product"]
    (expected,) = timelines.apply_per_visitor(
        crawled, columns, bots._extract_features
    ).collect()
    with configured(spark, HOT_KEY_SETTINGS):
        features_df = timelines.apply_per_visitor(
            crawled, columns, bots._extract_features
        )
        assert _get_visitor_partition_counts(
            "\n".join([*written, _get_physical_plan(features_df)])
        ) == {TASKS}
        assert [row.features for row in features_df.collect()] == [
            pytest.approx(expected.features)
        ]


def test_bot_features_use_small_input_splits_with_many_shuffle_partitions(
    spark, scanned
):
    with configured(spark, MANY_TASKS_SETTINGS):
        per_task_df = scanned.withColumn("visitor", F.col("task").cast("string"))
        examples_df = bots._build_labelled_examples(per_task_df, bots.HONEYPOT_PAGE)
    assert count_rows(examples_df.select("event_count")) == {
        (ROWS // NUM_FILES,): NUM_FILES
    }


def test_erasure_splits_log_lines_only_once(spark, written, tmp_path):
    # Synthetic log lines.
    lines = [("a", 0, "x\tGuest 7\ty"), ("a", 1, "x\tGuest 8"), ("a", 2, "x 7\t7")]
    with Store.open(spark, f"{tmp_path}/logs").commit() as txn:
        txn.append(erasure.RAW_LOGS_TABLE, create_df(spark, lines, schemas.LOG_LINES))
    to_erase_df = create_df(spark, [("7",)], "visitor STRING")
    report_df = erasure.erase_visitors(
        to_erase_df, f"{tmp_path}/archive", f"{tmp_path}/logs"
    ).report
    assert count_rows(report_df) == Counter([("logs", "a", 1, 2, 1)])
    assert sum("split(" in plan for plan in written) == 1
