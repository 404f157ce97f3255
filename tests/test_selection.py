from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.operators.selection import RowSelection
from clickloom.operators.skew import LookupTable
from clickloom.session import configured, materialize, materialize_and_cleanup
from tests.compare import count_rows, list_scratch_files

NUM_ROWS = 200_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Three files spanning over two bitmaps each, with column names RowSelection also uses."""
    path = str(tmp_path_factory.mktemp("selection") / "a table")
    columns = ["id", "file", "chunk", "bit", "row", "bitmap", "_metadata", "a.b"]
    spark.range(NUM_ROWS, numPartitions=3).select(["id"] * len(columns)).toDF(
        *columns
    ).write.parquet(path)
    return spark.read.parquet(path)


def _ids(df) -> list[int]:
    return sorted(df.toArrow()["a.b"].to_pylist())


@pytest.mark.parametrize(("per_lot", "lots"), [(8192, 1), (2, 5)])
def test_splits_input_into_marked_and_unmarked_rows(
    spark, as_if_large, table, per_lot, lots
):
    df = table.filter("id % 5 != 0")
    keys = LookupTable.of(spark.range(-7, NUM_ROWS + 99, 7))
    with configured(spark, {"spark.clickloom.bitmapsPerLot": per_lot}):
        selection = RowSelection.of(df, keys)
    assert len(selection.lots) == lots and selection.marked().dtypes == table.dtypes
    assert _ids(selection.marked()) == [
        n for n in range(NUM_ROWS) if n % 5 and not n % 7
    ]
    assert _ids(selection.unmarked()) == [n for n in range(NUM_ROWS) if n % 5 and n % 7]


def test_rows_are_neither_copied_nor_shuffled(spark, as_if_large, table):
    unmarked_df = RowSelection.of(table, LookupTable.of(spark.range(9))).unmarked()
    assert set(table.inputFiles()) < set(unmarked_df.inputFiles())
    assert (
        " Exchange " not in unmarked_df._jdf.queryExecution().executedPlan().toString()
    )
    assert unmarked_df.count() == NUM_ROWS - 9


def test_bitmap_batch_scans_only_its_own_files(spark, table):
    with configured(spark, {"spark.clickloom.bitmapsPerLot": 3}):
        selection = RowSelection.of(table, LookupTable.of(spark.range(NUM_ROWS)))
    full_df = selection.located
    last_batch_df = selection.located.filter(selection.lots[-1])
    assert last_batch_df.rdd.getNumPartitions() < full_df.rdd.getNumPartitions()


def test_distinguishes_rows_with_same_file_row_index(spark, table):
    df = table.filter("id < 3").select(
        F.explode(F.array("id", -F.col("id") - 1)).alias("id")
    )
    selection = RowSelection.of(df, LookupTable.of(spark.range(2)))
    assert count_rows(selection.marked()) == Counter([(0,), (1,)])


def test_empty_lookup_marks_no_rows(spark, table):
    selection = RowSelection.of(table, LookupTable.of(spark.range(0)))
    assert (selection.marked().count(), selection.unmarked().count()) == (0, NUM_ROWS)


def test_result_is_readable_after_intermediate_table_cleanup(spark):
    files_before = list_scratch_files(spark)
    result_df = materialize_and_cleanup(
        spark, lambda: materialize(spark.range(9)).agg(F.sum("id"))
    )
    assert len(list_scratch_files(spark) - files_before) == len(result_df.inputFiles())
    assert result_df.first()[0] == 36
