from collections import Counter
from glob import glob
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom import cli, schemas
from clickloom.functions.time import HOUR_MS
from clickloom.plans.erasure import RAW_LOGS_TABLE, erase_visitors, find_unerased_files
from clickloom.sources.archive import SOURCE_PARTITIONED, Archive, read_archive
from clickloom.sources.store import ChangeSet, Store
from tests.compare import count_rows, data_files, create_df, list_scratch_files


def _make_event(hour: int, visitor: str, until_offset: int) -> tuple:
    lineage = ("t", "0", str(until_offset - 10), str(until_offset))
    return (
        until_offset,
        hour * HOUR_MS,
        "r",
        "purchase",
        " ",
        "p",
        visitor,
        "x",
        *lineage,
    )


# The visitor IDs and malformed lines are synthetic test data.
VISITORS_TO_ERASE = ["Visitor-7", "Guest 9", "Visitor-7", None]
RETAINED_EVENTS = [
    _make_event(0, "Visitor-70", 10),
    *[_make_event(1, "visitor-7", 20)] * 2,
]
ERASED_EVENTS = [
    _make_event(1, "Guest 9", 20),
    _make_event(1, "Visitor-7", 20),
    _make_event(2, "Visitor-7", 30),
]
RETAINED_LINES = [
    ("a", 0, "1\tr\tVisitor-70\tx"),
    ("a", 1, ""),
    ("c", 0, "Visitor-7,Guest 9 "),
]
ERASED_LINES = [
    ("a", 2, "1\tr\tpurchase\t \tp\tVisitor-7\tx"),
    ("a", 3, "trace of Visitor-7 and Visitor-7\tGuest 9"),
    ("b", 0, "Visitor-7"),
]


@pytest.fixture
def stores(spark, tmp_path) -> tuple[str, str]:
    archive_path = str(tmp_path / "archive")
    logs_path = str(tmp_path / "logs")
    with Store.open(spark, archive_path).commit() as change:
        change.append(
            SOURCE_PARTITIONED,
            create_df(spark, RETAINED_EVENTS + ERASED_EVENTS, schemas.ARCHIVE),
        )
    with Store.open(spark, logs_path).commit() as change:
        change.append(
            RAW_LOGS_TABLE,
            create_df(spark, RETAINED_LINES + ERASED_LINES, schemas.LOG_LINES),
        )
    return archive_path, logs_path


def _create_erasure_df(spark):
    return create_df(
        spark, [(visitor,) for visitor in VISITORS_TO_ERASE], "visitor string"
    )


def _erase(spark, stores, **options):
    return erase_visitors(_create_erasure_df(spark), *stores, **options)


def _assert_erased(spark, stores) -> None:
    archive_path, logs_path = stores
    assert count_rows(read_archive(spark, archive_path)) == Counter(RETAINED_EVENTS)
    assert count_rows(Store(spark, logs_path).read(RAW_LOGS_TABLE)) == Counter(
        RETAINED_LINES
    )
    assert count_rows(Archive.at(spark, archive_path).resume_offsets()) == Counter(
        [("t", "0", 30)]
    )


def test_erases_requested_visitors_and_reports_counts_per_hour_and_log_file(
    spark, as_if_large, stores
):
    unaffected_files = {
        file for file in data_files(Path(stores[0])) if "timestamp_hour=0" in file.parts
    }
    erasure = _erase(spark, stores)
    _assert_erased(spark, stores)
    assert sorted(map(tuple, erasure.report.collect())) == [
        ("archive", "0", 1, 0, 0),
        ("archive", str(HOUR_MS), 2, 2, 2),
        ("archive", str(2 * HOUR_MS), 0, 1, 1),
        ("logs", "a", 2, 2, 2),
        ("logs", "b", 0, 1, 1),
        ("logs", "c", 1, 0, 0),
    ]
    assert unaffected_files and unaffected_files <= data_files(Path(stores[0]))


def test_purge_patterns_cover_all_history_files_with_erased_rows(
    spark, stores, tmp_path
):
    original_contents = {file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    erasure = _erase(spark, stores)
    purge_dirs = [
        Path(p)
        for pattern in erasure.to_purge
        for p in glob(pattern.removeprefix("file:"))
    ]
    original_files = [
        file
        for file in tmp_path.rglob("*")
        if file.is_file() and file.read_bytes() in original_contents
    ]
    history_files = [file for file in original_files if "_history" in file.parts]
    assert history_files and all(file.parent in purge_dirs for file in history_files)


def test_no_erased_visitor_remains_after_purging_unerased_files(
    spark, stores, tmp_path
):
    scratch_before = list_scratch_files(spark)
    erasure = _erase(spark, stores)
    new_scratch_files = list_scratch_files(spark) - scratch_before
    assert {file.as_uri() for file in new_scratch_files} == set(
        erasure.report.inputFiles()
    )

    orphan_file = Path(stores[1], "_staging", "failed", "_temporary", "part-0.parquet")
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(b"PAR1 made-up start of a file with Visitor-7")
    unerased_files = [
        Path(file.removeprefix("file:"))
        for file in find_unerased_files(_create_erasure_df(spark), *stores)
    ]
    assert orphan_file in unerased_files and len(unerased_files) > 3
    (tmp_path / "list.txt").write_text("Guest 9\n")
    command = ["verify-erasure", *stores, "--visitors", f"{tmp_path}/list.txt"]
    args = cli.build_parser().parse_args(command)
    with pytest.raises(SystemExit, match="_history"):
        args.run(spark, args)

    for file in unerased_files:
        file.unlink()
    args.run(spark, args)
    _assert_erased(spark, stores)
    erased_values = {"Visitor-7", "Guest 9", *(line for *_, line in ERASED_LINES)}
    for file in (*new_scratch_files, *filter(Path.is_file, tmp_path.rglob("*"))):
        if file.read_bytes().startswith(b"PAR1"):
            for row in pq.ParquetFile(file).read().to_pylist():
                assert erased_values.isdisjoint(row.values())


def test_rerun_completes_interrupted_erasure(
    spark, stores, monkeypatch, tmp_path, capsys
):
    original_publish, calls = Store._publish, []

    def fail_second_publish(store, name):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("lost the file system")
        return original_publish(store, name)

    monkeypatch.setattr(Store, "_publish", fail_second_publish)
    with pytest.raises(OSError, match="lost"):
        _erase(spark, stores, files_per_commit=1)

    (tmp_path / "list.txt").write_text("Visitor-7\n\nGuest 9\n")
    args = cli.build_parser().parse_args(
        ["erase", *stores, "--visitors", f"{tmp_path}/list.txt"]
    )
    args.run(spark, args)
    _assert_erased(spark, stores)
    assert "_history" in capsys.readouterr().out


def test_erasure_aborts_without_changes_on_row_count_mismatch(
    spark, stores, monkeypatch
):
    original_append = ChangeSet.append
    monkeypatch.setattr(
        ChangeSet,
        "append",
        lambda change, table, df: original_append(change, table, df.limit(1)),
    )
    with pytest.raises(RuntimeError, match="kept 1 of 2"):
        _erase(spark, stores)
    assert count_rows(read_archive(spark, stores[0])) == Counter(
        RETAINED_EVENTS + ERASED_EVENTS
    )
