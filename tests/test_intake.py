"""Test that the landing folder stream processes each upload exactly once, in bounded batches, with current subscriptions."""

from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from geoherald.jobs import batches, publishing
from geoherald.jobs.ingest import landed_files
from geoherald.jobs.outbox import Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.operators import matching
from geoherald.sources import commits, folders, parquet_files, tables
from geoherald.sources.logs import AppendLog
from geoherald.streaming import landing
from geoherald.streaming.intake import FolderIntake
from geoherald.streaming.runner import RUN_UNTIL_IDLE, Pace, start
from tests.support import samples
from tests.support.samples import LANDING
from tests.support.shapes import feature, point, rectangle
from tests.support.store import (
    AREAS,
    read_published_notices,
    run_with_injected_crash,
    read_sorted_rows,
)
from tests.support.tables import assert_same_rows


class LandingFolderHarness:
    """Test harness for a deployment with subscriptions and an empty landing folder."""

    def __init__(self, spark, deployment):
        self.spark = spark
        self.deployment = deployment
        self.outbox = Outbox(spark, deployment)
        self.subscribe(AREAS)

    def subscribe(self, areas):
        samples.write(Path(self.deployment.subscriptions), "subscriptions", areas)

    def upload(self, name, tile_key="tile"):
        rows = [feature(tile_key, point(1, 1))]
        return Path(
            samples.write(
                Path(self.deployment.landing_folder, name), "subscriptions", rows
            )
        )

    def watch(self, read_subscriptions=None):
        query = landing.watch_landing_folder(
            self.spark, self.deployment, RUN_UNTIL_IDLE, read_subscriptions
        )
        query.awaitTermination()
        return query

    def assert_outcomes(self, *expected):
        actual_df = batches.read_file_outcomes(self.spark, self.deployment).select(
            "source_file", "version", "state", "tiles"
        )
        assert_same_rows(
            actual_df, [(LANDING + name, *rest) for name, *rest in expected]
        )
        notice_counts = Counter(
            (name, status)
            for status, names, _ in read_published_notices(self.outbox)
            for name in names
        )
        assert notice_counts == Counter(
            (name, "succeeded" if state == "ok" else "failed")
            for name, _, state, _ in expected
        )


@pytest.fixture
def folder(spark, deployment):
    return LandingFolderHarness(spark, deployment)


def test_250_files_produce_three_micro_batches_that_each_reload_subscriptions(
    spark, folder
):
    for i in range(250):
        folder.upload(f"{i % 7}/{i}")
    current_subscriptions = CurrentSubscriptions(spark, folder.deployment)
    area_keys = []

    def replace_and_read():
        area_keys.append(f"area {len(area_keys)}")
        folder.subscribe([feature(area_keys[-1], rectangle(0, 0, 4, 4))])
        return current_subscriptions()

    assert len(folder.watch(replace_and_read).recentProgress) == len(area_keys) == 3
    notices = read_published_notices(folder.outbox)
    assert sorted(len(names) for _, names, _ in notices) == [50, 100, 100]
    assert sorted(
        sorted({area for _, area, _ in result}) for _, _, result in notices
    ) == [[area] for area in area_keys]


def test_reprocesses_only_repaired_updated_and_reuploaded_files(folder, any_store):
    valid_bytes = folder.upload("mended").read_bytes()
    # Simulate a truncated upload.
    folder.upload("mended").write_bytes(valid_bytes[: len(valid_bytes) // 2])
    for name in ("revised", "_resent", "untouched"):
        folder.upload(name)
    folder.watch()
    initial_notices = read_published_notices(folder.outbox)
    for name, tile_key in {
        "mended": "tile",
        "revised": "new",
        "_resent": "tile",
    }.items():
        folder.upload(name, tile_key)
    folder.watch()
    folder.assert_outcomes(
        ("mended", 1, "damaged", []),
        *((name, 1, "ok", ["tile"]) for name in ("revised", "_resent", "untouched")),
        *((name, 2, "ok", ["tile"]) for name in ("mended", "_resent")),
        ("revised", 2, "ok", ["new"]),
    )
    assert all(
        notice in read_published_notices(folder.outbox) for notice in initial_notices
    )


@pytest.mark.parametrize(
    ("after", "first"), [(False, ("replaced", [])), (True, ("ok", ["old"]))]
)
def test_file_overwritten_after_mid_batch_crash_is_processed_as_new_version(
    folder, monkeypatch, after, first
):
    folder.upload("file", "old")
    run_with_injected_crash(monkeypatch, Outbox, "write_result", folder.watch, after)
    folder.upload("file", "new")
    folder.watch()
    folder.assert_outcomes(("file", 1, *first), ("file", 2, "ok", ["new"]))


def test_file_overwritten_between_validation_and_join_is_matched_once(
    folder, monkeypatch
):
    def overwrite_and_match(*args):
        monkeypatch.undo()
        folder.upload("file", "longer")
        return matching.match_pairs(*args)

    folder.upload("file", "old")
    folder.upload("other")
    monkeypatch.setattr(matching, "match_pairs", overwrite_and_match)
    folder.watch()
    folder.watch()
    folder.assert_outcomes(
        ("file", 1, "replaced", []),
        ("file", 2, "ok", ["longer"]),
        ("other", 1, "ok", ["tile"]),
    )


def test_crash_during_result_commit_leaves_no_orphaned_rows(
    folder, monkeypatch, object_store
):
    for name in "ab":
        folder.upload(name)
    run_with_injected_crash(monkeypatch, commits, "_seal", folder.watch)
    folder.watch()
    assert read_sorted_rows(folder.deployment.results) == [
        (LANDING + name, "west", ["tile"]) for name in "ab"
    ]
    assert_same_rows(
        folder.outbox.status.read().select("source_files"),
        [([LANDING + name],) for name in "ab"],
    )


def test_intake_crash_before_writing_pages_loses_no_files(spark, folder, monkeypatch):
    deployment = folder.deployment
    config = Pace(2, until_idle=True)
    collected_batches = []
    intake = FolderIntake(
        spark,
        deployment.path("intake"),
        lambda: landed_files(spark, deployment),
        config,
    )

    def collect_batch(batch_df, _):
        collected_batches.append(
            sorted(
                (row.source_file[-1], row.version)
                for row in batch_df.collect()
                if row.source_file
            )
        )

    for name in "abc":
        folder.upload(name)
    run_with_injected_crash(
        monkeypatch, parquet_files, "write_file_per_key", intake.look
    )
    folder.upload("a")
    for _ in range(2):
        intake.look()
        start(
            intake.stream(), deployment, "test", collect_batch, config
        ).awaitTermination()
    assert sorted(filter(None, collected_batches)) == [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 1)],
    ]
    assert len(folders.children(spark, deployment.path("intake", "pages"))) <= 1


def test_file_is_processed_only_after_its_size_is_stable(spark, folder, monkeypatch):
    folder.upload("quick")
    slow_file = folder.upload("slow")
    complete_bytes = slow_file.read_bytes()
    config = Pace(until_idle=True, settle_seconds=30)
    # Simulate an in-progress upload that completes while the service waits.
    slow_file.write_bytes(complete_bytes[:100])

    def finish_upload(seconds):
        if slow_file.read_bytes() != complete_bytes:
            slow_file.write_bytes(complete_bytes)

    monkeypatch.setattr("geoherald.streaming.intake.sleep", finish_upload)
    for expected_names in (["quick"], ["quick", "slow"]):
        landing.watch_landing_folder(
            spark, folder.deployment, config
        ).awaitTermination()
        folder.assert_outcomes(*((name, 1, "ok", ["tile"]) for name in expected_names))


def test_versions_keep_incrementing_after_compaction_drops_old_versions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        "geoherald.streaming.intake.AppendLog", partial(AppendLog, most_recent=1)
    )
    path = folder.deployment.path("intake")
    intake = FolderIntake(spark, path, lambda: landed_files(spark, folder.deployment))
    folder.upload("a")
    for _ in range(3):
        folder.upload("b")
        intake.look()
    (segment,) = Path(path).glob("seen/_index/segment-*")
    compacted, queued = (
        [(row[0][-1], row[1]) for row in read_sorted_rows(table)]
        for table in (segment, f"{path}/pages")
    )
    assert compacted == [("a", 1), ("b", 2)] and queued == [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("b", 3),
    ]


def test_subscription_snapshot_and_stats_are_cached_until_subscriptions_change(
    spark, folder, table
):
    def count_spark_jobs():
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    def count_cache_entries():
        cache_dirs = (
            folder.deployment.path("subs", kind) for kind in ("snapshots", "censuses")
        )
        return [len(folders.children(spark, cache_dir)) for cache_dir in cache_dirs]

    current_subscriptions = CurrentSubscriptions(spark, folder.deployment)
    tile_df = table("subscriptions", [feature("t", point(1, 1))])
    initial_snapshot = current_subscriptions()
    initial_job_count = count_spark_jobs()
    assert (
        all(current_subscriptions() is initial_snapshot for _ in range(10))
        and count_spark_jobs() == initial_job_count
    )
    assert CurrentSubscriptions(
        spark, folder.deployment
    )().census == initial_snapshot.census and count_cache_entries() == [1, 1]

    folder.subscribe([feature("wide", rectangle(0, 0, 90, 90))])
    assert_same_rows(
        matching.match_pairs(current_subscriptions(), tile_df), [("wide", "t")]
    )
    assert_same_rows(matching.match_pairs(initial_snapshot, tile_df), [("west", "t")])
    publishing.publish_subscriptions(
        folder.deployment, table("subscriptions", [feature("own", point(1, 1))])
    )
    assert_same_rows(
        matching.match_pairs(current_subscriptions(), tile_df), [("own", "t")]
    )
    assert count_cache_entries() == [2, 3]


def test_snapshot_is_retried_when_subscriptions_change_during_copy(
    spark, folder, monkeypatch
):
    def read_and_replace(*args):
        monkeypatch.undo()
        df = tables.read_parquet(*args)
        folder.subscribe([feature("new", point(1, 1))])
        return df

    monkeypatch.setattr(tables, "read_parquet", read_and_replace)
    assert_same_rows(
        publishing.load_subscriptions(spark, folder.deployment).select("pk_and_model"),
        [("new",)],
    )
    assert (
        len(folders.children(spark, folder.deployment.path("subs", "snapshots"))) == 1
    )


def catch_up_concurrently(folder, read_subscriptions=None):
    config = Pace(max_messages=2, until_idle=True, batches_at_once=10)
    landing.watch_landing_folder(
        folder.spark, folder.deployment, config, read_subscriptions
    ).awaitTermination()


def test_pending_batches_share_one_join_and_recover_from_crash_before_notify(
    folder, monkeypatch
):
    for name in "abcd":
        folder.upload(name, name)
    folder.upload("e").write_bytes(b"damage made up for the test")
    monkeypatch.setattr(
        matching, "match_pairs", join_spy := Mock(wraps=matching.match_pairs)
    )
    read_spy = Mock(wraps=CurrentSubscriptions(folder.spark, folder.deployment))
    run_with_injected_crash(
        monkeypatch, Outbox, "notify", lambda: catch_up_concurrently(folder, read_spy)
    )
    assert (read_spy.call_count, join_spy.call_count) == (3, 1)

    folder.upload("a", "revised")
    catch_up_concurrently(folder)
    first_versions = [(name, 1, "ok", [name]) for name in "abcd"]
    folder.assert_outcomes(
        *first_versions, ("e", 1, "damaged", []), ("a", 2, "ok", ["revised"])
    )
    assert [names for _, names, _ in read_published_notices(folder.outbox)] == [
        ["e"],
        ["a"],
        ["a", "b"],
        ["c", "d"],
    ]
    assert join_spy.call_count == 2


def test_two_pending_versions_of_a_file_get_separate_outcomes(spark, folder):
    folder.upload("a", "old")
    list_files = partial(landed_files, spark, folder.deployment)
    FolderIntake(spark, folder.deployment.path("intake", "watch"), list_files).look()
    folder.upload("a", "revised")
    catch_up_concurrently(folder)
    folder.assert_outcomes(("a", 1, "replaced", []), ("a", 2, "ok", ["revised"]))
