"""Test that AppendLog opens at constant cost regardless of history length and recovers from a crash at any step."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from geoherald.sources import commits, folders, logs
from geoherald.sources.logs import AppendLog
from tests.support.store import run_with_injected_crash, read_sorted_rows
from tests.support.tables import assert_same_rows

ID_SCHEMA = {"id": "bigint"}


def make_range_df(spark, start, end):
    return spark.range(start, end, 1, 1).selectExpr("id", "string(id) AS entry")


def test_reads_ten_thousand_entries_with_bounded_storage_calls(
    spark, tmp_path, object_store
):
    log = AppendLog(spark, str(tmp_path), ID_SCHEMA, most_recent=2)
    log.append_each("entry", make_range_df(spark, 0, 10_000))
    for entry_id in range(9_999, 10_004):
        assert log.append(
            str(entry_id), make_range_df(spark, entry_id, entry_id + 1)
        ) == (entry_id >= 10_000)
    assert len(folders.children(spark, log.path)) == 10_004 and read_sorted_rows(
        tmp_path / "77"
    ) == [(77,)]

    initial_call_count = len(object_store())
    log_df = log.read()
    assert (
        len(object_store()) - initial_call_count <= 3 and len(log_df.inputFiles()) <= 4
    )
    assert_same_rows(log_df, zip(range(10_004)))


def test_segments_are_compacted_level_by_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "_SEGMENTS_PER_LEVEL", 2)
    log = AppendLog(spark, str(tmp_path), ID_SCHEMA, most_recent=1)
    file_counts = []
    for entry_id in range(8):
        log.append(str(entry_id), make_range_df(spark, entry_id, entry_id + 1))
        file_counts.append(len(log.read().inputFiles()))
    assert file_counts == [entry_count.bit_count() for entry_count in range(1, 9)]
    assert not log.append("0", make_range_df(spark, 0, 5))
    log.append_each("entry", make_range_df(spark, 6, 10))
    assert_same_rows(log.read(), zip(range(10)))


@pytest.mark.parametrize("after", [False, True])
def test_crash_around_any_manifest_update_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, after
):
    monkeypatch.setattr(logs, "_SEGMENTS_PER_LEVEL", 2)
    for crash_at in range(5):
        log, save_counter = (
            AppendLog(spark, str(tmp_path / str(crash_at)), ID_SCHEMA, most_recent=0),
            count(),
        )

        def append_entries():
            log.append("0", make_range_df(spark, 0, 1))
            log.append_each("entry", make_range_df(spark, 0, 3))

        run_with_injected_crash(
            monkeypatch,
            AppendLog,
            "_save",
            append_entries,
            after,
            when=lambda *_: next(save_counter) == crash_at,
        )
        assert sorted(row.id for row in log.read().collect()) in ([], [0], [0, 1, 2])
        append_entries()
        assert (
            sorted(log.read().collect())
            == read_sorted_rows(log.path)
            == list(zip(range(3)))
        )


def test_next_append_recovers_missing_entry_directories_after_crash(
    spark, tmp_path, monkeypatch, any_store
):
    log = AppendLog(spark, str(tmp_path), ID_SCHEMA)
    run_with_injected_crash(
        monkeypatch,
        commits,
        "commit_small_groups",
        lambda: log.append_each("entry", make_range_df(spark, 0, 3)),
    )
    assert not log.append("1", make_range_df(spark, 5, 9))
    assert (
        sorted(log.read().collect())
        == read_sorted_rows(tmp_path)
        == list(zip(range(3)))
    )


def test_partially_moved_entry_is_not_visible_until_committed(
    spark, tmp_path, monkeypatch, object_store
):
    log = AppendLog(spark, str(tmp_path), ID_SCHEMA)
    run_with_injected_crash(
        monkeypatch,
        folders,
        "_move_files",
        lambda: log.append("entry", spark.range(10)),
        after=True,
    )
    assert (
        list(tmp_path.glob("entry/*.parquet"))
        and log.read().isEmpty()
        and not log.has("entry")
    )
    log.append("entry", spark.range(10))
    assert_same_rows(log.read(), zip(range(10)))


def test_discovers_entries_without_manifest_and_supports_concurrent_appends(
    spark, tmp_path
):
    folders.write_once(spark.range(1), str(tmp_path / "0"))
    log = AppendLog(spark, str(tmp_path), ID_SCHEMA, most_recent=3)
    assert_same_rows(log.read(), [(0,)])
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda entry_id: log.append(
                    str(entry_id), make_range_df(spark, entry_id, entry_id + 1)
                ),
                range(6),
            )
        )
    assert_same_rows(log.read(), zip(range(6)))
