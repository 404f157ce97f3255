from collections import Counter, defaultdict

import pytest

from clickloom import cli, schemas
from clickloom.plans import warehouse
from clickloom.sources.store import ChangeSet, Store
from tests.compare import count_rows, data_files, create_df, list_scratch_files
from tests.rough_tables import START_MS

FIRST_LOAD = [
    (1, START_MS, "Mail", "purchase", " ", "Page-1", "v", "é"),
    (1, START_MS, "Mail", "purchase", " ", "Page-1", "v", "é"),
    (5, None, None, None, None, None, None, None),
    (2, -(2**63), "mail", "other", "Page-1", "Page-2", "", None),
]
SECOND_LOAD = [
    FIRST_LOAD[-1],
    (3, START_MS, "Ad", "page_view", "Page-0", "Page-2", "v ", "é"),
    (9, START_MS * 1000, "Mail", "page_view", None, " ", "v", "é"),
]


def assert_dense_surrogate_keys(facts_df) -> dict[str, set]:
    """Assert that surrogate keys are contiguous and map one-to-one to values, with 0 for null.

    Return the (key, value) pairs for each dimension.
    """
    pairs_by_dimension = defaultdict(set)
    columns = facts_df.toArrow().to_pydict()
    for field, dimension in warehouse.FIELD_TO_DIMENSION.items():
        pairs_by_dimension[dimension] |= {
            (0, None),
            *zip(columns[f"{field}_key"], columns[field]),
        }
    for pairs in pairs_by_dimension.values():
        keys, values = zip(*pairs)
        assert sorted(keys) == list(range(len(set(values))))
    return pairs_by_dimension


def _load(spark, rows: list[tuple], warehouse_dir) -> int:
    return warehouse.load_events(
        create_df(spark, rows, schemas.EVENTS), str(warehouse_dir)
    )


def _assert_warehouse_contents(
    spark, expected_rows: list[tuple], warehouse_dir
) -> dict[str, set]:
    facts_df = warehouse.read_events(spark, str(warehouse_dir))
    assert count_rows(facts_df.select(schemas.EVENTS.names)) == Counter(
        set(expected_rows)
    )
    pairs_by_dimension = assert_dense_surrogate_keys(facts_df)
    for dimension, table in warehouse.DIMENSION_TABLES.items():
        assert count_rows(Store(spark, str(warehouse_dir)).read(table)) == Counter(
            pairs_by_dimension[dimension]
        )
    return pairs_by_dimension


def test_incremental_loads_insert_only_new_rows_and_preserve_keys(
    spark, as_if_large, tmp_path
):
    scratch_files_before = list_scratch_files(spark)
    assert (
        _load(spark, FIRST_LOAD, tmp_path) == 3
        and list_scratch_files(spark) == scratch_files_before
    )
    initial_pairs = _assert_warehouse_contents(spark, FIRST_LOAD, tmp_path)
    assert _load(spark, SECOND_LOAD, tmp_path) == 2
    files_before_reload = data_files(tmp_path)
    assert (
        _load(spark, SECOND_LOAD, tmp_path) == 0
        and data_files(tmp_path) == files_before_reload
    )
    final_pairs = _assert_warehouse_contents(spark, FIRST_LOAD + SECOND_LOAD, tmp_path)
    assert all(
        initial_pairs[dimension] < final_pairs[dimension]
        for dimension in warehouse.DIMENSION_TABLES
    )


def test_empty_load_produces_empty_warehouse(spark, tmp_path):
    assert (
        _load(spark, [], tmp_path)
        == 0
        == warehouse.read_events(spark, str(tmp_path)).count()
    )


def test_interrupted_loads_are_atomic(spark, tmp_path, monkeypatch, capsys):
    warehouse_dir = tmp_path / "warehouse"
    original_append = ChangeSet.append

    def raise_os_error(*_):
        raise OSError("lost the file system")

    def fail_on_fact_append(change_set, table, df):
        (raise_os_error if table is warehouse.FACT_TABLE else original_append)(
            change_set, table, df
        )

    for target, method_name, stub in (
        (ChangeSet, "append", fail_on_fact_append),
        (Store, "_publish", raise_os_error),
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
            patch.setattr(target, method_name, stub)
            _load(spark, FIRST_LOAD, warehouse_dir)
        assert not data_files(warehouse_dir)
    _assert_warehouse_contents(spark, FIRST_LOAD, warehouse_dir)

    create_df(spark, FIRST_LOAD + SECOND_LOAD, schemas.EVENTS).write.parquet(
        str(tmp_path / "delivery")
    )
    args = cli.build_parser().parse_args(
        ["warehouse", str(tmp_path / "delivery"), str(warehouse_dir)]
    )
    args.run(spark, args)
    assert "added 2 events" in capsys.readouterr().out
    _assert_warehouse_contents(spark, FIRST_LOAD + SECOND_LOAD, warehouse_dir)
