"""Top-N products by page views over a sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from clickloom import schemas
from clickloom.functions.actions import PAGE_VIEW, is_action
from clickloom.functions.time import DAY_MS, bucket_start
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.timelines import filter_valid_events
from clickloom.session import persisted
from clickloom.sources.store import ChangeSet, Store, Table
from clickloom.streaming.runner import RunOptions, start_store_sink

RANKING = Table(
    schemas.build_schema(
        window_start_ms=schemas.LONG,
        rank_no=IntegerType(),
        product=schemas.TEXT,
        page_views=schemas.LONG,
        day_ms=schemas.LONG,
    ),
    ("day_ms",),
)


def start_trending_products(
    events: DataFrame,
    path: str,
    options: RunOptions,
    size: int = 5,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the `size` most viewed products per window, updating ranks as late events arrive.

    The stateful aggregation emits only updated counts. Counts never decrease, so a window's new
    top N can be computed from its previous top N and the updated products.
    """
    order_by = [F.desc("page_views"), "product"]

    def get_top_products(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["window_start_ms"], order_by, size)

    def update_ranking(updates_df: DataFrame, _: int, changes: ChangeSet) -> None:
        with_day_df = updates_df.withColumn(
            "day_ms", bucket_start(F.col("window_start_ms"), DAY_MS)
        )
        with persisted(get_top_products(with_day_df)) as candidates_df:
            stored_df = changes.store.read_partitions_of(RANKING, candidates_df)
            latest_counts_df = (
                stored_df.unionByName(candidates_df)
                .groupBy("day_ms", "window_start_ms", "product")
                .agg(F.max("page_views").alias("page_views"))
            )
            changes.replace(RANKING, stored_df, get_top_products(latest_counts_df))

    counts_df = (
        filter_valid_events(events)
        .filter(is_action(PAGE_VIEW))
        .groupBy(F.window(F.timestamp_millis("ts_ms"), window, slide), "product")
        .agg(F.count("*").alias("page_views"))
        .select(
            F.unix_millis("window.start").alias("window_start_ms"),
            "product",
            "page_views",
        )
    )
    return start_store_sink(
        counts_df, path, options, update_ranking, output_mode="update"
    )


def read_trending_products(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read(RANKING).drop("day_ms")
