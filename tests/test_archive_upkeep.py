from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickloom import schemas
from clickloom.functions.time import HOUR_MS
from clickloom.operators.rollups import summary_by_product
from clickloom.plans import archive_upkeep, batch_views, views
from clickloom.queries.archive import ARCHIVE_DROP_REPLAYS_SQL
from clickloom.sources import tables
from clickloom.sources.archive import SOURCE_PARTITIONED, Archive, read_archive
from clickloom.sources.messages import MessageFiles, StartPosition
from clickloom.sources.store import ChangeSet, Store
from clickloom.streaming import job
from clickloom.streaming.runner import RunOptions
from tests.compare import assert_matches_sql, count_rows, data_files, create_df


def _make_archive_rows(
    write_id: int, hour: int, count: int, start: int | None = None
) -> list[tuple]:
    start = write_id * 100 if start is None else start
    lineage = ("t", "0", str(start), str(start + 100))
    fields = [("r", "purchase", " ", "p", f"v{n % 3}", "x") for n in range(count)]
    return [(write_id, hour * HOUR_MS, *row, *lineage) for row in fields]


def _append(spark, path: Path, *batches: list[tuple]) -> Counter:
    for rows in batches:
        with Store.open(spark, str(path)).commit() as change_set:
            change_set.append(
                SOURCE_PARTITIONED, create_df(spark, rows, schemas.ARCHIVE)
            )
    return Counter(row for rows in batches for row in rows)


def _list_hour_files(path: Path, hour: int) -> set[Path]:
    return {
        f for f in data_files(path) if f"timestamp_hour={hour * HOUR_MS}" in f.parts
    }


def test_compaction_merges_small_files_and_skips_full_files(spark, tmp_path):
    expected = _append(
        spark, tmp_path, _make_archive_rows(0, 0, 10) + _make_archive_rows(0, 2, 1)
    )
    full_files = _list_hour_files(tmp_path, 0)
    single_file_partition = _list_hour_files(tmp_path, 2)
    expected += _append(
        spark,
        tmp_path,
        *(
            _make_archive_rows(n, 0, 5) + _make_archive_rows(n, 1, 2)
            for n in range(1, 5)
        ),
    )

    assert (
        archive_upkeep.compact(
            spark, str(tmp_path), rows_per_file=10, files_per_commit=3
        )
        == 8
    )
    assert count_rows(read_archive(spark, str(tmp_path))) == expected
    assert full_files <= _list_hour_files(
        tmp_path, 0
    ) and single_file_partition == _list_hour_files(tmp_path, 2)
    report = (
        archive_upkeep.folder_report(spark, str(tmp_path))
        .orderBy("timestamp_hour")
        .collect()
    )
    assert [row[3:6] for row in report] == [(30, 5, 3), (8, 4, 2), (1, 1, 1)]
    assert all(1 <= row.data_files <= -(-row.stored_rows // 10) for row in report)
    archive_upkeep.compact(spark, str(tmp_path), rows_per_file=30)
    assert archive_upkeep.compact(spark, str(tmp_path), rows_per_file=30) == 0


def test_compaction_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    _append(spark, tmp_path, _make_archive_rows(0, 0, 3), _make_archive_rows(1, 0, 3))
    files_before = data_files(tmp_path)
    original_append = ChangeSet.append
    monkeypatch.setattr(
        ChangeSet,
        "append",
        lambda change_set, table, df, **kwargs: original_append(
            change_set, table, df.limit(5), **kwargs
        ),
    )
    with pytest.raises(RuntimeError, match="5 of 6 rows"):
        archive_upkeep.compact(spark, str(tmp_path))
    assert data_files(tmp_path) == files_before


def test_drop_replays_rewrites_only_affected_files(spark, tmp_path):
    superseded_rows = _make_archive_rows(0, 0, 2)
    unaffected_rows = _make_archive_rows(0, 0, 3, start=500)
    replay_rows = _make_archive_rows(1, 0, 4, start=0)
    _append(
        spark,
        tmp_path,
        superseded_rows + unaffected_rows + _make_archive_rows(0, 1, 1, start=900),
    )
    _append(spark, tmp_path, replay_rows)
    unaffected_files = _list_hour_files(tmp_path, 1)
    assert archive_upkeep.drop_replays(spark, str(tmp_path)) == 1
    expected = Counter(
        unaffected_rows + replay_rows + _make_archive_rows(0, 1, 1, start=900)
    )
    assert count_rows(read_archive(spark, str(tmp_path))) == expected
    assert _list_hour_files(tmp_path, 1) == unaffected_files
    assert archive_upkeep.drop_replays(spark, str(tmp_path)) == 0


def test_write_without_replays_is_idempotent_in_place(spark, rough_dir, tmp_path):
    path = str(tmp_path)
    archive_upkeep.write_without_replays(
        tables.activity_archive(spark, rough_dir), path
    )
    archive_upkeep.write_without_replays(read_archive(spark, path), path)
    assert_matches_sql(read_archive(spark, path), ARCHIVE_DROP_REPLAYS_SQL, rough_dir)


def test_expiry_preserves_aggregates_of_deleted_rows(spark, tmp_path):
    path = str(tmp_path)
    _append(
        spark,
        tmp_path,
        _make_archive_rows(0, 0, 5)
        + _make_archive_rows(0, 1, 4)
        + _make_archive_rows(0, 49, 1),
    )
    expected = Counter(
        [
            ("x", 0, 5, 0, 0, 3, True, 0),
            ("x", HOUR_MS, 4, 0, 0, 3, False, 4),
            ("x", 49 * HOUR_MS, 1, 0, 0, 1, False, 1),
        ]
    )
    for files_expired in (1, 0):
        assert archive_upkeep.expire(spark, path) == files_expired
        assert count_rows(archive_upkeep.read_hourly_history(spark, path)) == expected
    assert not _list_hour_files(tmp_path, 0)

    archive_upkeep.expire(spark, path, keep_hours=1, now_ms=100 * HOUR_MS)
    assert read_archive(spark, path).count() == 0
    history_df = archive_upkeep.read_hourly_history(spark, path)
    assert history_df.agg(F.sum("purchase_count")).first()[0] == 10


def test_rebuild_overwrites_existing_view(spark, tmp_path):
    for rows in (
        _make_archive_rows(0, 0, 2) + _make_archive_rows(0, 1, 2),
        _make_archive_rows(0, 1, 2) + _make_archive_rows(1, 1, 5, start=0),
    ):
        archive = Archive.of(create_df(spark, rows, schemas.ARCHIVE))
        batch_views.rebuild_clean_view(archive, str(tmp_path))
    view_df = batch_views.read_clean_view(spark, str(tmp_path))
    assert count_rows(view_df) == Counter([("x", HOUR_MS, 5, 0, 0, 3)])


def test_refresh_rewrites_only_hour_partitions_with_new_rows(spark, tmp_path):
    initial_rows = _make_archive_rows(0, 0, 2) + _make_archive_rows(0, 1, 2)
    full_df = create_df(
        spark,
        initial_rows + _make_archive_rows(1, 1, 3) + _make_archive_rows(2, -4, 1),
        schemas.ARCHIVE,
    )
    batch_views.refresh_view(
        Archive.of(create_df(spark, initial_rows, schemas.ARCHIVE)), str(tmp_path)
    )
    unaffected_files = _list_hour_files(tmp_path, 0)

    assert batch_views.refresh_view(Archive.of(full_df), str(tmp_path)) == [
        -4 * HOUR_MS,
        HOUR_MS,
    ]
    view_df = batch_views.read_refreshed_view(spark, str(tmp_path))
    assert count_rows(view_df.drop("as_of_write")) == count_rows(
        summary_by_product(full_df)
    )
    assert _list_hour_files(tmp_path, 0) == unaffected_files

    files_before = data_files(tmp_path)
    assert batch_views.refresh_view(Archive.of(full_df), str(tmp_path)) == []
    assert data_files(tmp_path) == files_before


def test_late_events_increment_counts_for_expired_hour(spark, tmp_path):
    archive_path, view_path, clean_view_path = (
        str(tmp_path / name) for name in ("archive", "view", "clean")
    )

    def refresh_and_get_purchase_count() -> int:
        batch_views.refresh_view(Archive.at(spark, archive_path), view_path)
        view_df = batch_views.read_refreshed_view(spark, view_path)
        return view_df.filter("timestamp_hour = 0").first().purchase_count

    _append(
        spark,
        tmp_path / "archive",
        _make_archive_rows(0, 0, 3)
        + _make_archive_rows(0, 1, 1)
        + _make_archive_rows(0, 60, 1),
    )
    assert refresh_and_get_purchase_count() == 3
    assert archive_upkeep.expire(spark, archive_path, files_per_commit=1) == 2
    _append(spark, tmp_path / "archive", _make_archive_rows(1, 0, 1))
    assert refresh_and_get_purchase_count() == 4
    _append(spark, tmp_path / "archive", _make_archive_rows(2, 0, 2))
    archive_upkeep.expire(spark, archive_path)
    assert refresh_and_get_purchase_count() == 6
    batch_views.rebuild_clean_view(Archive.at(spark, archive_path), clean_view_path)
    assert (
        batch_views.read_clean_view(spark, clean_view_path)
        .agg(F.sum("purchase_count"))
        .first()[0]
        == 8
    )


def test_serving_view_and_resume_use_offsets_of_fully_expired_partition(
    spark, tmp_path
):
    path = str(tmp_path / "archive")
    _append(spark, tmp_path / "archive", _make_archive_rows(0, 0, 3))
    archive_upkeep.expire(spark, path, now_ms=100 * HOUR_MS)
    payload = b"5\tr\tpurchase\t \tp\tv\tx\n"
    rows = [("t", 0, offset, None, None, payload, 0) for offset in (98, 99, 100)]
    messages_df = create_df(spark, rows, schemas.RECORDED_MESSAGES)
    serving_df = views.serving_view(Archive.at(spark, path), messages_df)
    assert count_rows(serving_df) == Counter([("x", 0, 4, 0, 0, 1)])

    messages_df.write.parquet(str(tmp_path / "messages"))
    source = MessageFiles(str(tmp_path / "messages"))
    options = RunOptions(f"{path}-run", drain=True)
    job.start_message_job(
        spark, source, job.JobOutputs(path), options, StartPosition.ARCHIVE
    ).awaitTermination()
    assert [row.fromoffset for row in read_archive(spark, path).collect()] == ["100"]
