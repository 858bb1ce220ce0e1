"""Test that commits are atomic on every storage backend and never overwrite or delete other writers' files."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from geoherald.jobs import compare, publishing
from geoherald.jobs.outbox import Outbox
from geoherald.sources import commits, folders, listing
from geoherald.sources.folders import ForeignFolderError
from tests.support import samples
from tests.support.shapes import feature, point
from tests.support.store import (
    AREAS,
    INVALID_FEATURE,
    run_with_injected_crash,
    read_sorted_rows,
)
from tests.support.tables import assert_same_rows


def snapshot_files(folder):
    return {
        file: (file.read_bytes(), file.stat().st_mtime_ns)
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def list_visible_files(folder):
    return sorted(file["relative_path"] for file in listing.walk(str(folder)))


def make_writer(text):
    def write(folder):
        for name in ("a", "b", "deep/c"):
            file = Path(folder.removeprefix("file:"), name)
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(text)

    return write


@pytest.fixture
def stop_in_mid_move(monkeypatch, object_store):
    move = folders._move_files

    def fail_move(source, target, names):
        move(source, target, list(names)[:1])
        raise InterruptedError

    def run(publish, target):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                folders,
                "_move_files",
                lambda *a: (fail_move if a[1].endswith(str(target)) else move)(*a),
            )
            publish()

    return run


def test_publish_tiles_does_not_overwrite_user_folder(deployment, table, any_store):
    samples.write(
        Path(deployment.landing_folder, "monday", "user.parquet"),
        "subscriptions",
        AREAS,
    )
    before = snapshot_files(deployment.root)
    with pytest.raises(ForeignFolderError, match="monday"):
        publishing.publish_tiles(deployment, "monday", table("subscriptions", AREAS))
    assert snapshot_files(deployment.root) == before and list_visible_files(
        deployment.landing_folder
    ) == ["/monday/user.parquet"]


def test_commits_reject_targets_with_foreign_files(spark, tmp_path, any_store):
    make_writer("theirs")(str(tmp_path / "taken"))
    before = snapshot_files(tmp_path)
    df = spark.range(3).withColumn("key", lit("taken"))
    for target in (tmp_path / "taken", tmp_path / "taken" / "a"):
        with pytest.raises(ForeignFolderError):
            commits.commit_table(df, str(target))
    with pytest.raises(Exception, match="ForeignFolderError"):
        commits.commit_per_key(df, df.select("key"), str(tmp_path))
    assert snapshot_files(tmp_path) == before


def test_publish_preserves_concurrent_writes_and_accepts_empty_folder(
    spark, tmp_path, any_store
):
    def write_with_conflict(folder):
        make_writer("ours")(folder)
        make_writer("theirs")(str(tmp_path / "raced"))

    with pytest.raises(ForeignFolderError):
        folders.publish(spark, str(tmp_path / "raced"), write_with_conflict)
    assert {content for content, _ in snapshot_files(tmp_path).values()} == {b"theirs"}
    (tmp_path / "empty").mkdir()
    assert folders.publish(spark, str(tmp_path / "empty"), make_writer("ours"))
    assert list_visible_files(tmp_path / "empty") == ["/a", "/b", "/deep/c"]


def test_partial_publish_is_hidden_and_resumes_on_retry(
    deployment, table, stop_in_mid_move
):
    tiles_df = table("subscriptions", [feature(str(i), point(i, 1)) for i in range(6)])
    folder = Path(deployment.landing_folder, "monday")
    stop_in_mid_move(
        lambda: publishing.publish_tiles(
            deployment, "monday", tiles_df, tiles_per_file=2
        ),
        folder,
    )
    (moved_file,) = folder.glob("*.parquet")
    before = snapshot_files(folder)[moved_file]
    (folder / "_users note").touch()
    assert list_visible_files(deployment.landing_folder) == ["/monday/_users note"]

    publishing.publish_tiles(deployment, "monday", tiles_df, tiles_per_file=2)
    assert [row[0] for row in read_sorted_rows(folder)] == list(
        "012345"
    ) and snapshot_files(folder)[moved_file] == before
    assert (
        len(list_visible_files(deployment.landing_folder))
        == len(list(folder.glob("*.parquet"))) + 1
        > 3
    )


def test_partial_publish_is_rewritten_when_staged_files_are_missing(
    spark, tmp_path, stop_in_mid_move
):
    target = tmp_path / "out"
    stop_in_mid_move(
        lambda: folders.publish(spark, str(target), make_writer("first")), target
    )
    (target / "theirs").write_text("theirs")
    next(tmp_path.glob("_staging-*/b")).unlink()
    assert folders.publish(spark, str(target), make_writer("second"))
    assert [
        Path(f"{target}{name}").read_text() for name in list_visible_files(target)
    ] == ["second"] * 3 + ["theirs"]


def test_results_are_written_once_and_never_moved_or_copied(
    spark, deployment, tmp_path, object_store
):
    outbox = Outbox(spark, deployment)
    df = spark.range(0, 90, 1, 3)
    keyed_df = df.selectExpr(
        "string(id % 3) AS batch_key", "id", "string(NULL) AS error"
    )
    outbox.write_result("one", df)
    outbox.write_result("none", df.filter("id < 0"))
    outbox.write_results(keyed_df.drop("error"), keyed_df)
    aoi_path = samples.write(
        tmp_path / "areas", "subscriptions", [*AREAS, INVALID_FEATURE]
    )
    compare.compare_files(spark, aoi_path, [aoi_path], f"{deployment.root}/compared")

    calls = object_store()
    written = Counter(
        path
        for _, method, path in calls
        if method == "open_output_stream" and path.endswith(".parquet")
    )
    assert written == Counter(map(str, Path(deployment.root).rglob("*.parquet")))
    assert not {"move", "copy_file"} & {method for _, method, _ in calls}
    expected = [(i, key) for i in range(90) for key in ("one", str(i % 3))]
    assert_same_rows(outbox.read_results({"id": "bigint"}, "key"), expected)
    assert (
        read_sorted_rows(f"{deployment.results}/none") == []
        and len(read_sorted_rows(f"{deployment.root}/compared/_quarantine")) == 2
    )
    assert read_sorted_rows(f"{deployment.root}/compared") == [
        ("east", ["east"]),
        ("west", ["west"]),
    ]


def test_crash_before_manifest_exposes_no_rows_and_retry_adds_no_duplicates(
    spark, deployment, monkeypatch, object_store
):
    outbox = Outbox(spark, deployment)
    df = spark.range(0, 4, 1, 2)
    keyed_df = df.selectExpr("'keyed' AS batch_key", "id", "string(NULL) AS error")
    writers = lambda: outbox.write_result("whole", df), lambda: outbox.write_results(
        keyed_df.drop("error"), keyed_df
    )
    outbox.write_result("earlier", spark.range(9, 10))
    for write in writers:
        run_with_injected_crash(monkeypatch, commits, "_seal", write)
    assert len(
        list(Path(deployment.results).rglob("*.parquet"))
    ) > 3 and not outbox.has_result("whole")
    assert_same_rows(outbox.read_results({"id": "bigint"}), [(9,)])

    for write in writers:
        write()
    assert_same_rows(outbox.read_results({"id": "bigint"}), [(9,), *df.collect() * 2])
    assert (
        read_sorted_rows(f"{deployment.results}/whole")
        == read_sorted_rows(f"{deployment.results}/keyed")
        == list(zip(range(4)))
    )


def test_commit_per_key_writes_each_key_once_and_splits_large_keys(
    spark, tmp_path, settings, any_store
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    keys_df = spark.sql("SELECT explode(array('large', 'small', 'none')) AS key")
    df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id = 0, 'small', 'large') AS key", "id"
    )
    commits.commit_per_key(df, keys_df, str(tmp_path))
    commits.commit_per_key(df.withColumn("key", lit("none")), keys_df, str(tmp_path))
    assert {path.name: len(pq.read_table(path)) for path in tmp_path.iterdir()} == {
        "large": 49_999,
        "small": 1,
        "none": 0,
    }
    assert len(list((tmp_path / "large").glob("*.parquet"))) > 1


def test_commits_exclude_files_from_failed_task_attempts(
    spark, tmp_path, monkeypatch, any_store
):
    original_write_file = commits.write_file

    def write_and_fail_first_attempt(*args):
        original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(commits, "write_file", write_and_fail_first_attempt)
    df = spark.range(5).withColumn("key", lit("keyed"))
    commits.commit_per_key(df, df.select("key"), str(tmp_path))
    commits.commit_small_groups(
        df.withColumn("key", lit("small")), "key", str(tmp_path)
    )
    commits.commit_table(df.drop("key"), str(tmp_path / "whole"))
    assert [
        read_sorted_rows(tmp_path / name) for name in ("keyed", "small", "whole")
    ] == [list(zip(range(5)))] * 3


def test_read_committed_reads_small_files_in_tasks_and_lists_only_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "SMALL_FILE_BYTES", 10_000, raising=False)
    tiles_expr = "transform(sequence(0, if(id = 7, 20000, 1)), n -> nullif(string(n), '0')) AS tiles"
    df = spark.range(300).selectExpr("string(id) AS key", tiles_expr)
    commits.commit_per_key(
        df, spark.range(301).selectExpr("string(id) AS key"), str(tmp_path)
    )
    (tmp_path / "9" / folders.MARKER).unlink()
    result_df = commits.read_committed(
        spark, str(tmp_path), "tiles array<string>, absent string", "key"
    )
    assert_same_rows(
        result_df,
        [(row.tiles, None, row.key) for row in df.collect() if row.key != "9"],
    )
    assert [
        Path(uri).parent.name for uri in result_df.inputFiles() if str(tmp_path) in uri
    ] == ["7"]
