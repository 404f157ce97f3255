"""Match add-to-cart events to subsequent purchases with a stream-stream join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom import schemas
from clickloom.functions.actions import ADD_TO_CART, PURCHASE, is_action
from clickloom.functions.time import HOUR_MS, truncating_divide
from clickloom.operators.timelines import filter_valid_events
from clickloom.streaming.resends import deduplicate_stream
from clickloom.streaming.runner import RunOptions, read_file_sink, start_file_sink

MATCH_SCHEMA = schemas.build_schema(
    visitor=schemas.TEXT,
    product=schemas.TEXT,
    cart_ms=schemas.LONG,
    purchase_ms=schemas.LONG,
    wait_ms=schemas.LONG,
)


def start_cart_matching(
    events: DataFrame, path: str, options: RunOptions, within_ms: int = HOUR_MS
) -> StreamingQuery:
    """Append each distinct pair of an add-to-cart event and a purchase at most `within_ms` later.

    Events may arrive out of order and arbitrarily late, so the join has no watermark. The join key
    includes the cart event's time bucket, so a high-volume visitor's events are compared only with
    those close in time.
    """

    def get_distinct_events(action: str, timestamp_alias: str) -> DataFrame:
        action_df = filter_valid_events(events).filter(is_action(action))
        return deduplicate_stream(
            action_df.select(
                "visitor", "product", F.col("ts_ms").alias(timestamp_alias)
            )
        )

    cart_ms = F.col("cart_ms")
    purchase_ms = F.col("purchase_ms")
    purchase_period = truncating_divide(purchase_ms, within_ms)
    carts_df = get_distinct_events(ADD_TO_CART, "cart_ms").withColumn(
        "period", truncating_divide(cart_ms, within_ms)
    )
    purchases_df = get_distinct_events(PURCHASE, "purchase_ms").withColumn(
        "period", F.explode(F.array(purchase_period - 1, purchase_period))
    )
    matches_df = (
        carts_df.join(purchases_df, ["visitor", "product", "period"])
        .withColumn("wait_ms", purchase_ms - cart_ms)
        .filter(F.col("wait_ms").between(0, within_ms))
    )
    return start_file_sink(matches_df.select(*MATCH_SCHEMA.names), path, options)


def read_cart_matches(spark: SparkSession, path: str) -> DataFrame:
    return read_file_sink(spark, path, MATCH_SCHEMA)
