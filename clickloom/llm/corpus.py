"""Shared operator helpers for reading tables, handling ids and running Python batch functions.

All operators handle ids the same way. Rows with a null id cannot be referenced and are dropped.
Rows with the same id are deduplicated, keeping the one with the greatest text (or page, or vector).
Columns that an operator does not use are ignored, regardless of their names.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.operators.selection import RowSelection
from clickloom.operators.skew import LookupTable
from clickloom.session import ship_package
from clickloom.sources.tables import table_path

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest `content` for each key.

    Only rows with a duplicate key are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = LookupTable.of(
        df.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.rows == 0:
        return df
    rank_col = unique_column_name(df, "place")
    selection = RowSelection.of(df, duplicate_keys)
    window = Window.partitionBy(key).orderBy(F.col(content).desc_nulls_last())
    ranked_df = selection.marked().withColumn(rank_col, F.row_number().over(window))
    return selection.unmarked().union(
        ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def texts(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` (as UTF-8 bytes), deduplicated by id. Null texts become empty."""
    return deduplicate_by_id(docs_df.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
    )


def without(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and anti-join with `excluded_df`. The anti-join shuffles no text."""
    return RowSelection.of(
        deduplicate_by_id(docs_df), LookupTable.of(excluded_df.select("doc_id"))
    ).unmarked()
