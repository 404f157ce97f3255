"""A star schema for events: one fact table and four dimensions with stable surrogate keys.

Each dimension stores its distinct values verbatim, under consecutive keys starting at 1; key 0
represents null. A load commits its new dimension rows and facts atomically, so a failed load
leaves no partial data and referential integrity always holds. Events that are already stored are
skipped, so loads are idempotent.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.time import partition_day
from clickloom.operators.ranking import with_row_index
from clickloom.operators.skew import LookupTable, find_hot_keys
from clickloom.schemas import EVENTS, LONG, TEXT, build_schema
from clickloom.session import (
    materialize,
    scratch_scope,
    repartition_by_row_count,
    estimate_num_tasks,
)
from clickloom.sources.store import Store, Table

# Maps each event field to the dimension that stores its values.
FIELD_TO_DIMENSION = {
    "referrer": "referrer",
    "prev_page": "page",
    "page": "page",
    "visitor": "visitor",
    "product": "product",
}
_DIMENSION_SCHEMA = build_schema(key=LONG, value=TEXT)
DIMENSION_TABLES = {
    name: Table(_DIMENSION_SCHEMA, name=name) for name in FIELD_TO_DIMENSION.values()
}
FOREIGN_KEY_COLUMNS = [f"{field}_key" for field in FIELD_TO_DIMENSION]
FACT_TABLE = Table(
    build_schema(
        event_id=LONG,
        ts_ms=LONG,
        action=TEXT,
        **dict.fromkeys(FOREIGN_KEY_COLUMNS, LONG),
        day_ms=LONG,
    ),
    partition_by=("day_ms",),
    name="facts",
)
NULL_KEY = 0


def _find_new_events(events: DataFrame, store: Store) -> tuple[DataFrame, int]:
    """Return the rows with new IDs (exact duplicates may remain) and the number of new IDs.

    IDs mostly increase across loads, so a range filter lets Parquet skip nearly all existing facts.
    IDs and row hashes are compared first. String columns are only shuffled here if some rows must
    be dropped and others kept, because part of the batch is already stored or rows with the same
    ID conflict.
    """
    min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
    in_range = F.col("event_id").between(min_id, max_id)
    rows = events.select(*EVENTS.names).filter(in_range)
    stored_ids = store.read(FACT_TABLE).filter(in_range).select("event_id")
    row_hash = F.xxhash64(*EVENTS.names, *(F.isnull(name) for name in EVENTS.names))
    all_ids = rows.select("event_id", row_hash.alias("digest")).unionByName(
        stored_ids, allowMissingColumns=True
    )
    in_batch = F.col("versions") > 0
    is_stored = F.col("known")
    new_count, conflict_count = (
        repartition_by_row_count(all_ids, all_ids.count(), "event_id")
        .groupBy("event_id")
        .agg(
            F.count_distinct("digest").alias("versions"),
            F.max(F.isnull("digest")).alias("known"),
        )
        .agg(
            F.count_if(~is_stored),
            F.count_if(in_batch & (is_stored | (F.col("versions") > 1))),
        )
        .first()
    )
    if new_count and conflict_count:
        rows = materialize(
            rows.dropDuplicates(["event_id"]).join(stored_ids, "event_id", "anti")
        )
    return rows, new_count


def _assign_surrogate_keys(
    events: DataFrame, stored_values: DataFrame, max_keys: dict[str, int]
) -> DataFrame:
    """Return `dimension`, `value`, `key` and `is_new` for each dimension value in the events."""
    stack_args = (
        arg
        for field, name in FIELD_TO_DIMENSION.items()
        for arg in (F.lit(name), F.col(field))
    )
    values = events.select(
        F.stack(F.lit(len(FIELD_TO_DIMENSION)), *stack_args).alias("dimension", "value")
    )
    joined = materialize(
        values.dropna().distinct().join(stored_values, ["dimension", "value"], "left")
    )
    new_values = with_row_index(joined.filter("key IS NULL"), "dimension", "value")
    min_indexes = dict(new_values.groupBy("dimension").min("idx").collect())
    key_offset = F.coalesce(
        *(
            F.when(
                F.col("dimension") == name,
                max_keys.get(name, 0) + 1 - min_indexes.get(name, 0),
            )
            for name in DIMENSION_TABLES
        )
    )
    existing_values = joined.filter("key IS NOT NULL").withColumn(
        "is_new", F.lit(False)
    )
    return existing_values.union(
        new_values.select("dimension", "value", F.col("idx") + key_offset, F.lit(True))
    )


def load_events(events: DataFrame, path: str) -> int:
    """Load a batch of `schemas.EVENTS` into the warehouse at `path` and return the new event count.

    Rows are deduplicated by `event_id`, both within and across batches. Every event with an ID is
    kept, regardless of its timestamp, action or null fields.
    """
    spark = events.sparkSession
    store = Store.open(spark, path)
    with scratch_scope(spark):
        new_events, new_count = _find_new_events(events, store)
        if new_count == 0:
            return 0
        dimension_dfs = (
            store.read(t).withColumn("dimension", F.lit(t.name))
            for t in DIMENSION_TABLES.values()
        )
        stored_values = reduce(lambda acc, df: acc.union(df), dimension_dfs)
        max_keys = dict(stored_values.groupBy("dimension").max("key").collect())
        keyed_values = _assign_surrogate_keys(new_events, stored_values, max_keys)
        lookups = {}
        with store.commit() as change:
            for name, table in DIMENSION_TABLES.items():
                dimension_values = keyed_values.filter(F.col("dimension") == name)
                new_rows = dimension_values.filter("is_new").select("key", "value")
                if name not in max_keys:
                    new_rows = new_rows.union(
                        spark.range(1).select(F.lit(NULL_KEY), F.lit(None))
                    )
                change.append(table, new_rows.hint("rebalance"))
                lookups[name] = LookupTable.of(dimension_values.select("key", "value"))
            facts = _with_surrogate_keys(new_events, new_count, lookups)
            change.append(
                FACT_TABLE, facts.withColumn("day_ms", partition_day(F.col("ts_ms")))
            )
    return new_count


def _shuffle_hash_join(
    rows: DataFrame,
    source: DataFrame,
    row_count: int,
    dimension: LookupTable,
    join_key: str,
    once: bool = False,
) -> DataFrame:
    """Left-join `row_count` rows to a dimension of any size; `once` also drops exact duplicates.

    Each task builds a hash table from its dimension partition, so `rows` is neither sorted nor
    spilled. Hot keys are detected in `source`, which has the same `join_key` values without the
    upstream joins.
    """
    row_count = max(row_count, dimension.rows)
    hot_keys = find_hot_keys(
        source, join_key, tasks=estimate_num_tasks(rows.sparkSession, row_count)
    )
    probe_side = repartition_by_row_count(
        hot_keys.scatter(rows, by=F.col("event_id")), row_count, *hot_keys.join_columns
    )
    build_side = repartition_by_row_count(
        hot_keys.replicate(dimension.table), row_count, *hot_keys.join_columns
    ).hint("shuffle_hash")
    joined = (probe_side.distinct() if once else probe_side).join(
        build_side, hot_keys.join_columns, "left"
    )
    return joined.drop(*hot_keys.join_columns[1:])


def _lookups_by_field(lookups: dict[str, LookupTable]) -> dict[str, LookupTable]:
    return {
        f: lookups[name].renamed(f"{f}_key", f)
        for f, name in FIELD_TO_DIMENSION.items()
    }


def _with_surrogate_keys(
    events: DataFrame, row_count: int, lookups: dict[str, LookupTable]
) -> DataFrame:
    """Return one row per event, with dimension values replaced by surrogate keys.

    Each string column is dropped as early as possible. Duplicates of an event share a visitor, so
    the shuffle for the visitor join also deduplicates them.
    """
    rows = events
    dimensions = _lookups_by_field(lookups)
    visitor_dimension = dimensions.pop("visitor")
    for field, dimension in sorted(
        dimensions.items(), key=lambda item: not item[1].small
    ):
        if dimension.small:
            rows = dimension.join(rows, [field], "left").drop(field)
        else:
            rows = _shuffle_hash_join(rows, events, row_count, dimension, field).drop(
                field
            )
    rows = _shuffle_hash_join(
        rows, events, row_count, visitor_dimension, "visitor", once=True
    )
    return rows.fillna(NULL_KEY, FOREIGN_KEY_COLUMNS)


def _with_dimension_values(
    facts: DataFrame, lookups: dict[str, LookupTable]
) -> DataFrame:
    """Join facts to their dimensions, large ones first to avoid shuffling the small ones' values."""
    rows, row_count = facts, facts.count()
    for field, dimension in sorted(
        _lookups_by_field(lookups).items(), key=lambda item: item[1].small
    ):
        if dimension.small:
            rows = dimension.join(rows, [f"{field}_key"], "left")
        else:
            rows = _shuffle_hash_join(rows, facts, row_count, dimension, f"{field}_key")
    return rows


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Return every stored fact with its five foreign keys and their dimension values."""
    store = Store(spark, path)
    # Dimensions are append-only, so listing the fact files first is safe during a concurrent commit.
    facts = store.read(FACT_TABLE)
    lookups = {
        name: LookupTable.of(store.read(table))
        for name, table in DIMENSION_TABLES.items()
    }
    return _with_dimension_values(facts, lookups).select(
        "event_id", "ts_ms", "action", *FOREIGN_KEY_COLUMNS, *FIELD_TO_DIMENSION
    )
