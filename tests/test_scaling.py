"""Tests for physical plans and partition balance when one hot key has a third of the rows."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators import ranking, skew, timelines
from clickloom.queries.catalog import QUERIES
from clickloom.session import configured, get_shared_dir
from clickloom.sources.archive import read_archive
from tests.rough_tables import START_MS

NUM_ROWS = 300_000


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_log_lines", 0),
        ("decode_messages", 0),
        ("shift_activity_month", 0),
        ("sample_visitors", 0),
        ("activity_by_product", 1),
        ("catalog_coverage", 1),
        ("validate_log_files", 1),
        ("visitor_sessions", 1),
        ("high_rate_visitors", 1),
        ("visitors_by_product", 2),
        ("purchase_attribution", 2),
    ],
)
def test_plans_use_native_operators_and_expected_shuffle_count(
    spark, sample_dir, name, shuffles
):
    plan = _get_physical_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        activity_plan, spikes_plan = (
            _get_physical_plan(QUERIES[name](spark, sample_dir))
            for name in ("activity_by_product", "product_demand_spikes")
        )
    assert (
        "ReadSchema: struct<ts_ms:bigint,action:string,product:string>" in activity_plan
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(ts_ms.*\(action,page_view\)",
        spikes_plan,
    )


def test_log_lines_are_split_only_once(spark, sample_dir):
    plan = _get_physical_plan(QUERIES["decode_log_lines"](spark, sample_dir))
    assert sum("split(" in node for node in plan.splitlines()) == 1


def test_archive_filters_prune_partitions(spark, tmp_path):
    (tmp_path / "topic=t/kafkapartition=0/timestamp_hour=0").mkdir(parents=True)
    df = spark.range(1).select(F.lit("x").alias("product"))
    df.write.mode("append").parquet(
        str(tmp_path / "topic=t/kafkapartition=0/timestamp_hour=0")
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = _get_physical_plan(
            read_archive(spark, str(tmp_path)).filter(
                "topic = 't' AND timestamp_hour = 0"
            )
        )
    assert re.search(r"PartitionFilters: \[[^\]]*topic[^\]]*timestamp_hour", plan)


@pytest.fixture
def skewed(spark):
    """Skewed events where one visitor has a third of the rows, all within two hours."""
    is_hot = F.col("id") % 3 == 0
    events_df = spark.range(NUM_ROWS, numPartitions=32).select(
        F.col("id").alias("event_id"),
        (
            START_MS + F.when(is_hot, F.col("id") * 24).otherwise(F.col("id") * 10_000)
        ).alias("ts_ms"),
        F.when(is_hot, "busy")
        .otherwise((F.col("id") % 5000).cast("string"))
        .alias("visitor"),
        F.lit(1).alias("one"),
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        yield events_df


def _assert_balanced(df: DataFrame, computed_column: str) -> None:
    by_partition = df.groupBy(F.spark_partition_id())
    sizes = by_partition.agg(
        F.count("*").alias("rows"), F.max(computed_column)
    ).collect()
    assert sum(size.rows for size in sizes) == NUM_ROWS
    assert max(size.rows for size in sizes) < 0.22 * NUM_ROWS


@pytest.mark.parametrize("stuck_clock", [False, True])
def test_hot_key_timeline_is_balanced_across_partitions(skewed, stuck_clock):
    if stuck_clock:
        skewed = skewed.withColumn("ts_ms", F.lit(START_MS))

    def apply_transform(transform, **kwargs) -> DataFrame:
        return timelines.apply_per_visitor(
            skewed, ["one"], partial(transform, **kwargs)
        )

    assert len(skew.find_hot_keys(skewed, "visitor").hashes) == 1
    lagged_df = apply_transform(timelines.with_previous, columns=["event_id"], steps=2)
    _assert_balanced(lagged_df, "previous_2")
    correct_lag_df = lagged_df.filter(
        "visitor = 'busy' AND previous_2.event_id = event_id - 6"
    )
    assert correct_lag_df.count() == NUM_ROWS // 3 - 2
    totals_df = apply_transform(
        timelines.with_running_sums, columns=["one"], order=timelines.ORDER_COLUMNS
    )
    _assert_balanced(totals_df, "one_so_far")
    assert totals_df.agg(F.max("one_so_far")).first()[0] == NUM_ROWS // 3
    _assert_balanced(apply_transform(timelines.with_session), "session_start")


def test_hot_key_adds_no_shuffle_for_other_visitors(skewed):
    plans = {}

    def capture_plan(df: DataFrame, busy: bool) -> DataFrame:
        sessions_df = (
            timelines.with_session(df, busy).groupBy("visitor", "session_start").count()
        )
        plans[busy] = _get_physical_plan(sessions_df)
        return sessions_df

    timelines.apply_per_visitor(skewed, [], capture_plan)
    assert plans.keys() == {False, True}
    assert len(re.findall(r"\bExchange ", plans[False])) == 1


def test_lookup_is_broadcast_only_when_small(spark, skewed):
    lookup_df = skewed.groupBy("visitor").count()
    assert "BroadcastHashJoin" in _get_physical_plan(
        skew.join_lookup(skewed, lookup_df, ["visitor"])
    )
    with configured(spark, {"spark.clickloom.broadcastRows": 1000}):
        joined_df = skew.join_lookup(skewed, lookup_df, ["visitor"])
    assert "Broadcast" not in _get_physical_plan(joined_df)
    _assert_balanced(joined_df, "count")
    wide_df = spark.range(40).select(F.repeat(F.lit("x"), 1_000_000).alias("visitor"))
    assert not skew.LookupTable.of(wide_df).small


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_lookup_is_computed_once_regardless_of_size(spark, broadcast_rows):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lookup_df = spark.range(100).mapInArrow(count_batch_rows, "id long")
    with configured(spark, {"spark.clickloom.broadcastRows": broadcast_rows}):
        assert skew.join_lookup(spark.range(1000), lookup_df, ["id"]).count() == 100
    assert rows_computed.value == 100


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(1000, numPartitions=5).select((999 - F.col("id")).alias("n"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals = dict(ranking.with_running_total(df, ["n"], "n").collect())
    assert totals == {n: n * (n + 1) // 2 for n in range(1000)}


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master: str, settings: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    shared_dir = "hdfs:///shared"
    assert (
        get_shared_dir(make_fake_session("yarn", {"spark.checkpoint.dir": shared_dir}))
        == shared_dir
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(make_fake_session(master, {}))
