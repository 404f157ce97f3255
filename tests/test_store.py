from collections import Counter

import pytest

from clickloom import schemas
from clickloom.functions.actions import sums
from clickloom.sources.filesystem import HadoopPath
from clickloom.sources.store import Store, Table
from tests.compare import count_rows, data_files, create_df

NOTES = Table(schemas.build_schema(day=schemas.LONG, note=schemas.TEXT), ("day",))


def _replace_day(
    store: Store, day: int, note: str, commit_name: str | None = None
) -> None:
    with store.commit(commit_name) as txn:
        df = create_df(store.spark, [(day, note)], NOTES.schema)
        txn.replace(NOTES, store.read(NOTES, [day]), df)


def test_arbitrary_strings_round_trip_as_partition_values(spark, tmp_path):
    table = Table(schemas.build_schema(key=schemas.TEXT, n=schemas.LONG), ("key",))
    keys = [None, "", "~", "~x", "007", "a/b=c%20 *[{", "__HIVE_DEFAULT_PARTITION__"]
    rows = [(key, n) for n, key in enumerate(keys)]
    store = Store.open(spark, str(tmp_path / "a b"))
    for _ in range(2):
        with store.commit() as txn:
            txn.replace(table, store.read(table), create_df(spark, rows, table.schema))
    assert count_rows(store.read(table)) == Counter(rows)


def test_uncommitted_writes_are_invisible_and_rolled_back_on_failure(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.commit("first") as txn:
        txn.append(NOTES, create_df(spark, [(1, "a")], NOTES.schema))
        assert txn.staged(NOTES).count() == 1
        assert store.read(NOTES).count() == 0
        raise ZeroDivisionError
    assert not store.has_commit("first")
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_rejects_duplicate_commit_name(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    _replace_day(store, 1, "a", "load")
    with pytest.raises(ValueError, match="already has a commit"):
        _replace_day(store, 1, "b", "load")


@pytest.mark.parametrize("moves_before_crash", range(6))
def test_interrupted_commit_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    old_rows = [(1, "old"), (2, "old")]
    new_rows = [(1, "new"), (2, "new")]
    store = Store.open(spark, str(tmp_path))
    with store.commit() as txn:
        txn.append(NOTES, create_df(spark, old_rows, NOTES.schema))

    original_move = HadoopPath.move_to
    allowed_moves = iter(range(moves_before_crash))

    def move_or_crash(source: HadoopPath, target: HadoopPath) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("crash")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(HadoopPath, "move_to", move_or_crash)
        with store.commit("second") as txn:
            txn.replace(
                NOTES, store.read(NOTES), create_df(spark, new_rows, NOTES.schema)
            )

    reader = Store(spark, str(tmp_path))
    assert count_rows(reader.read(NOTES)) == Counter(
        new_rows if moves_before_crash else old_rows
    )
    assert count_rows(reader.read(NOTES, [2])) == Counter(
        (new_rows if moves_before_crash else old_rows)[1:]
    )
    reopened = Store.open(spark, str(tmp_path))
    assert reopened.has_commit("second") == (moves_before_crash > 0)
    assert count_rows(reopened.read(NOTES)) == Counter(
        new_rows if moves_before_crash else old_rows
    )


def test_long_running_writer_cleans_up_only_its_own_history(spark, tmp_path):
    _replace_day(Store.open(spark, str(tmp_path)), 1, "earlier run", "earlier")
    store = Store.open(spark, str(tmp_path), long_running=True)
    for batch_id in range(4):
        _replace_day(store, 1, f"batch {batch_id}", f"batch-{batch_id}")
    assert count_rows(store.read(NOTES)) == Counter([(1, "batch 3")])
    assert len(data_files(tmp_path)) == 1
    commit_names = {path.name for path in (tmp_path / "_history").iterdir()}
    assert commit_names == {"earlier", "batch-0", "batch-3"}
    replaced_df = spark.read.parquet(str(tmp_path / "_history/batch-0/_replaced/0"))
    assert replaced_df.first().note == "earlier run"


def test_accumulate_compacts_partitions_only_periodically(spark, tmp_path):
    table = Table(schemas.build_schema(day=schemas.LONG, n=schemas.LONG), ("day",))
    aggs = sums("n")
    store = Store.open(spark, str(tmp_path), long_running=True)
    file_counts = []
    for batch_id in range(10):
        with store.commit() as txn:
            df = create_df(
                spark, [(1, 1), (-2, 5)] if batch_id == 0 else [(1, 1)], table.schema
            )
            txn.accumulate(table, df, ["day"], *aggs)
        file_counts.append((len(txn.replaced), len(data_files(tmp_path))))
    assert file_counts == [
        *((0, num_files) for num_files in range(2, 10)),
        (8, 3),
        (0, 4),
    ]
    assert count_rows(store.read_combined(table, ["day"], *aggs)) == Counter(
        [(1, 10), (-2, 5)]
    )


def test_retire_rejects_files_outside_store(spark, tmp_path):
    with pytest.raises(ValueError, match="not inside"):
        with Store.open(spark, str(tmp_path / "table")).commit() as txn:
            txn.retire([(tmp_path / "table-2" / "part").as_uri()])
