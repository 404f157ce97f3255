"""Generate seeded synthetic activity data of any size for load tests.

Each random value is a hash of the seed, the column and the row number. Rows are therefore generated
independently on the executors and are reproducible across clusters and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.actions import (
    ADD_TO_CART,
    INTERNAL_REFERRER,
    NO_PAGE,
    PAGE_VIEW,
    PURCHASE,
)
from clickloom.operators.log_quality import PAGE_PREFIX, VISITOR_PREFIX
from clickloom.operators.skew import join_lookup

# Number of events per cycle. An event's position in its cycle, modulo a uniform random value in the
# same range, determines the action: 2.745% purchases, 2.715% add-to-carts, the rest page views.
ACTION_CYCLE = 200
ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class TrafficConfig:
    """Synthetic traffic settings. Event time advances by `step_ms * time_multiplier` per row."""

    rows: int
    seed: int = 0
    visitors: int = 1_000_000
    pages: int = 15
    start_ms: int = 1_704_067_200_000
    step_ms: int = 30
    time_multiplier: int = 480

    def __post_init__(self) -> None:
        if self.rows < 0 or self.visitors < 1 or self.pages < 1:
            raise ValueError(
                "rows must not be negative; visitors and pages must be positive"
            )

    def draw(self, salt: str, num_values: int) -> Column:
        """Return a uniform pseudorandom integer in [0, `num_values`), independent for each `salt`."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self.seed}/{salt}"), "row_no"), F.lit(num_values)
        )

    def draw_id(self, salt: str, prefix: str, num_values: int) -> Column:
        return F.concat(F.lit(prefix), self.draw(salt, num_values).cast("string"))


def _with_random_entry(
    df: DataFrame, lookup: DataFrame, column: str, config: TrafficConfig
) -> DataFrame:
    num_entries = lookup.count()
    if num_entries == 0 and config.rows > 0:
        raise ValueError(f"the {column} list is empty")
    entries = lookup.select("idx", F.col("entry").alias(column))
    indexed_df = df.withColumn("idx", config.draw(column, max(num_entries, 1)))
    return join_lookup(indexed_df, entries, ["idx"]).drop("idx")


def generate_events(
    products: DataFrame, referrers: DataFrame, config: TrafficConfig
) -> DataFrame:
    """Generate `row_no`, `ts_ms` and the six text fields, sampling two (`idx`, `entry`) lookup tables."""
    spark = products.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, config.rows // ROWS_PER_TASK
    )
    df = spark.range(config.rows, numPartitions=num_partitions).toDF("row_no")
    df = _with_random_entry(df, referrers, "referrer", config)
    df = _with_random_entry(df, products, "product", config)

    row_no = F.col("row_no")
    remainder = (row_no % ACTION_CYCLE + 1) % (config.draw("action", ACTION_CYCLE) + 1)
    action = (
        F.when(remainder == 0, PURCHASE)
        .when(remainder == 1, ADD_TO_CART)
        .otherwise(PAGE_VIEW)
    )
    prev_page = config.draw_id("prev_page", PAGE_PREFIX, config.pages)
    return df.withColumns(
        {
            "ts_ms": config.start_ms
            + row_no * (config.step_ms * config.time_multiplier),
            "action": action,
            "prev_page": F.when(
                F.col("referrer") == INTERNAL_REFERRER, prev_page
            ).otherwise(NO_PAGE),
            "page": config.draw_id("page", PAGE_PREFIX, config.pages),
            "visitor": config.draw_id("visitor", VISITOR_PREFIX, config.visitors),
        }
    ).select("row_no", "ts_ms", *schemas.TEXT_FIELDS)
