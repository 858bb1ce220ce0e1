"""Streaming results are independent of batch boundaries, with no data loss or duplicates after a restart."""

import shutil
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from geoherald.deployment import Deployment, MissingSettingError
from geoherald.jobs import publishing
from geoherald.jobs.outbox import Outbox
from geoherald.plans import streams
from geoherald.sources import folders
from geoherald.sources.tables import (
    read_table,
    read_tables,
    stream_queue,
    stream_table,
    table_path,
)
from geoherald.sources.tile_stores import TileFiles, TileTable
from geoherald.streaming import landing, messages, monitors, tiles
from geoherald.streaming.dead_letters import DeadLetters
from geoherald.streaming.runner import RUN_UNTIL_IDLE, Pace
from tests.support import expected, samples
from tests.support.samples import make_s3_notification, make_delivery
from tests.support.shapes import feature, point, rectangle
from tests.support.store import (
    AREAS,
    INVALID_FEATURE,
    read_acknowledged_handles,
    read_published_notices,
    run_with_injected_crash,
    read_sorted_rows,
)
from tests.support.tables import Tables, assert_same_rows


class Services:
    """Test harness whose methods each run one streaming service on ``input_dir`` until idle and return its output."""

    def __init__(self, spark, deployment, static_dir, input_dir):
        self.where = (spark, deployment)
        self.deployment = deployment
        self.stream = partial(stream_table, spark, input_dir)
        self.tile_folder = table_path(input_dir, "tiles")
        self.tiles = partial(tiles.landed_tiles, spark, self.tile_folder)
        self.areas, self.changes = (
            partial(read_table, spark, static_dir, name)
            for name in ("subscriptions", "subscription_changes")
        )
        self.store = TileTable(*read_tables(spark, static_dir, "uploads", "tiles"))

    def announced(self):
        messages.compare_announced(
            self.stream("queue_messages"),
            self.deployment,
            self.store,
            self.areas,
            RUN_UNTIL_IDLE,
        ).awaitTermination()
        return Outbox(*self.where).read_results(messages.MESSAGE_RESULT_SCHEMA)

    def arrivals(self):
        messages.log_unique_arrivals(
            self.stream("queue_messages"), self.deployment, RUN_UNTIL_IDLE
        ).awaitTermination()
        return messages.arrival_log(*self.where).read()

    def landed(self):
        spark, deployment = self.where
        landing.compare_landed(
            spark, self.tile_folder, deployment, self.areas, RUN_UNTIL_IDLE
        ).awaitTermination()
        return landing.results_per_file(*self.where)

    def versioned(self):
        tiles.compare_as_of_landing(
            self.tiles(), self.deployment, self.areas, self.changes, RUN_UNTIL_IDLE
        ).awaitTermination()
        return tiles.versioned_matches(*self.where).read()

    def first_matches(self):
        service = tiles.FirstMatches(*self.where)
        service.match(self.tiles(), self.areas, RUN_UNTIL_IDLE).awaitTermination()
        service.announce(RUN_UNTIL_IDLE).awaitTermination()
        return service.read()

    def _follow(self, service_cls, *inputs):
        service = service_cls(*self.where)
        service.follow(*inputs, RUN_UNTIL_IDLE).awaitTermination()
        return service.read()

    def digests(self):
        return self._follow(tiles.DailyDigests, self.tiles(), self.areas)

    def exhausted(self):
        return self._follow(DeadLetters, self.stream("queue_messages"))

    def failures(self):
        return self._follow(monitors.FailureWindows, self.stream("invocations"))

    def overdue(self):
        return self._follow(
            monitors.OverdueUploads, self.stream("uploads"), self.stream("notices")
        )

    def sessions(self):
        return self._follow(monitors.UploadSessions, self.stream("uploads"))


FINAL_RESULTS = {
    Services.announced: expected.stream_compare,
    Services.arrivals: streams.UNIQUE_ARRIVALS_SQL,
    Services.landed: expected.stream_landed_files,
    Services.versioned: expected.stream_compare_current_subscriptions,
    Services.first_matches: expected.stream_first_matches,
    Services.digests: expected.stream_aoi_digests,
    Services.exhausted: streams.EXHAUSTED_MESSAGES_SQL,
    Services.failures: streams.FAILURE_WINDOWS_SQL,
    Services.overdue: streams.OVERDUE_UPLOADS_SQL,
    Services.sessions: streams.UPLOAD_SESSIONS_SQL,
}


@pytest.fixture(scope="module")
def halves(tmp_path_factory):
    """Return tables split randomly across two files, so many rows in the second file arrive late."""
    data_dir = tmp_path_factory.mktemp("halves")
    samples.write_awkward_tables(data_dir, seed=2)
    return Tables(data_dir)


@pytest.mark.parametrize("service", FINAL_RESULTS)
def test_results_are_unaffected_by_late_data_and_mid_batch_crash(
    spark, deployment, halves, tmp_path, monkeypatch, service
):
    input_dir = tmp_path / "inbox"
    run_stream = partial(
        service, Services(spark, deployment, halves.folder, str(input_dir))
    )
    shutil.copytree(
        halves.folder, input_dir, ignore=shutil.ignore_patterns("second.parquet")
    )
    run_with_injected_crash(monkeypatch, folders, "write_once", run_stream, after=True)
    shutil.copytree(
        halves.folder,
        input_dir,
        ignore=shutil.ignore_patterns("first.parquet"),
        dirs_exist_ok=True,
    )
    reference = FINAL_RESULTS[service]
    assert_same_rows(
        run_stream(),
        (
            halves.sql(reference).fetchall()
            if isinstance(reference, str)
            else reference(halves)
        ),
    )


def test_queue_stream_processes_and_acknowledges_messages_end_to_end(
    spark, outbox, tmp_path, table, monkeypatch
):
    deployment = outbox.deployment

    def enqueue_batch(batch_id, **bodies):
        rows = [
            make_delivery(message_id, batch_id, position, body)
            for position, (message_id, body) in enumerate(bodies.items())
        ]
        samples.write(
            tmp_path / "queue" / f"{batch_id}.parquet", "queue_messages", rows
        )

    def run_stream():
        queue_df = stream_queue(spark, str(tmp_path / "queue"), 2)
        messages.compare_announced(
            queue_df, deployment, TileFiles(deployment), pace=Pace(2, until_idle=True)
        ).awaitTermination()

    enqueue_batch(0, test=samples.TEST_BODY)
    run_stream()
    assert read_published_notices(outbox) == []

    enqueue_batch(
        1,
        a=make_s3_notification("west", "broken"),
        b=make_s3_notification("nothing"),
        c=make_s3_notification("east"),
        junk="ping",
    )
    for _ in range(2):
        run_with_injected_crash(
            monkeypatch, Outbox, "write_results", run_stream, after=True
        )
    assert (
        read_acknowledged_handles(outbox) == ["0-0"] and outbox.status.read().isEmpty()
    )
    assert [
        "stopped for the test" in row.error
        for row in outbox.run_errors.read().collect()
    ] == [True]

    publishing.publish_subscriptions(
        deployment, table("subscriptions", [feature("new", rectangle(0, 0, 20, 20))])
    )
    enqueue_batch(
        2,
        a=make_s3_notification("west", "broken"),
        overwrite=make_s3_notification("west"),
    )
    run_stream()
    assert read_published_notices(outbox) == [
        ("failed", ["broken"], "UnreadableGeometry"),
        ("succeeded", ["east"], [("c", samples.LANDING + "east", "east", ["e"])]),
        (
            "succeeded",
            ["nothing", "west"],
            [("a", samples.LANDING + "west", "west", ["w"])],
        ),
        (
            "succeeded",
            ["west"],
            [("overwrite", samples.LANDING + "west", "new", ["w"])],
        ),
    ]
    assert len(read_acknowledged_handles(outbox)) == 7
    assert read_sorted_rows(deployment.path("quarantine", "messages")) == [
        ("handle-1-3", "junk", "bad_body", "ping")
    ]


def test_dead_letters_report_tenth_delivery_time_with_bounded_state(
    spark, deployment, tmp_path
):
    deliveries = [
        make_delivery("flood", i, 0, f"body {i}", samples.at((24_999 - i) // 2))
        for i in range(25_000)
    ]
    samples.write(tmp_path / "queue_messages.parquet", "queue_messages", deliveries)
    dead_letters = DeadLetters(spark, deployment)
    dead_letters.follow(
        stream_table(spark, str(tmp_path), "queue_messages"), RUN_UNTIL_IDLE
    ).awaitTermination()
    assert_same_rows(
        dead_letters.read(),
        [("flood", 25_000, samples.at(0), samples.at(4), "body 24999")],
    )
    assert len(pq.read_table(deployment.path("delivery_times"))) == 10


def test_overdue_uploads_count_hot_key_notices_without_stream_stream_join(
    spark, deployment, tmp_path
):
    timestamps = [samples.at(i / 25) for i in range(10_000)]
    failed_body, succeeded_body = (
        samples.make_notice_body(status, [samples.LANDING + "busy"])
        for status in ("failed", "succeeded")
    )
    uploads = [
        samples.upload(upload_id, "busy", ts) for upload_id, ts in enumerate(timestamps)
    ]
    samples.write(tmp_path / "uploads.parquet", "uploads", uploads)
    notices = [
        (f"n{i}", failed_body if i != 99 else succeeded_body, ts)
        for i, ts in enumerate(timestamps)
    ]
    samples.write(tmp_path / "notices.parquet", "notices", notices)
    monitor = monitors.OverdueUploads(spark, deployment)
    query = monitor.follow(
        *(stream_table(spark, str(tmp_path), name) for name in ("uploads", "notices")),
        RUN_UNTIL_IDLE,
    )
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "dedupe"
    ]
    expected_rows = [
        (upload_id, min(7_501, 10_000 - upload_id)) for upload_id in range(100, 10_000)
    ]
    assert_same_rows(
        monitor.read().select("upload_id", "failed_notices"), expected_rows
    )


def test_queue_stream_respects_batch_limit_and_keeps_only_arrivals_in_state(
    spark, outbox, tmp_path
):
    for batch_id, name in enumerate(["west", "east", "nothing"]):
        samples.write(
            tmp_path / "queue" / name,
            "queue_messages",
            [make_delivery(name, batch_id, 0, make_s3_notification(name))],
        )
    queue_df = stream_queue(spark, str(tmp_path / "queue"), 2)
    deployment = outbox.deployment
    query = messages.compare_announced(
        queue_df, deployment, TileFiles(deployment), pace=Pace(2, until_idle=True)
    )
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [2, 3]
    entries = [
        folders.children(spark, deployment.path(name))
        for name in ("intersects", "status", "acknowledged")
    ]
    assert entries[0] == entries[1] == entries[2] and len(entries[0]) == 2


@pytest.mark.parametrize("prefix", ["", None])
def test_missing_prefix_fails_fast_with_single_failure_notice(spark, tmp_path, prefix):
    deployment = Deployment(str(tmp_path / "store"), prefix)
    queue_path = samples.write(
        tmp_path / "queue",
        "queue_messages",
        [make_delivery("m", 0, 0, make_s3_notification("west"))],
    )
    with pytest.raises(MissingSettingError):
        messages.compare_announced(
            stream_queue(spark, queue_path, 1), deployment, TileFiles(deployment)
        )
    with pytest.raises(MissingSettingError):
        landing.watch_landing_folder(spark, deployment)
    assert read_published_notices(Outbox(spark, deployment)) == [
        ("failed", [], "MissingSettingError")
    ]
    assert folders.children(spark, deployment.root) == ["status"]


def test_landing_watcher_reports_each_file_once_and_isolates_corrupt_files(
    spark, outbox, monkeypatch
):
    def run_stream():
        landing.watch_landing_folder(
            spark, outbox.deployment, RUN_UNTIL_IDLE
        ).awaitTermination()

    landing_dir = Path(outbox.deployment.landing_folder)
    samples.write(
        landing_dir / "_deep" / "_odd name[1]",
        "subscriptions",
        [feature("o", point(2, 2))],
    )
    # Simulate corrupt input with a truncated Parquet file and a zero-byte file.
    (landing_dir / "torn").write_text("PAR1")
    (landing_dir / "no bytes").touch()
    run_with_injected_crash(monkeypatch, Outbox, "write_result", run_stream, after=True)
    file_names = [f"{i:03d}" for i in range(200)]
    for name in file_names:
        samples.write(
            landing_dir / "bulk" / name, "subscriptions", [feature(name, point(1, 1))]
        )
    run_stream()

    matches = [
        ("_deep/_odd name[1]", "west", ["o"]),
        ("east", "east", ["e"]),
        ("west", "west", ["w"]),
    ]
    first_batch = ["_odd name[1]", "east", "nothing", "west"], [
        (samples.LANDING + name, *rest) for name, *rest in matches
    ]
    bulk_batches = [
        (chunk, [(f"{samples.LANDING}bulk/{n}", "west", [n]) for n in chunk])
        for chunk in (file_names[:100], file_names[100:])
    ]
    assert read_published_notices(outbox) == [
        ("failed", ["broken", "no bytes", "torn"], "UnreadableFile"),
        *(("succeeded", *batch) for batch in (*bulk_batches, first_batch)),
    ]


def test_running_stream_reports_regular_empty_and_missing_column_files_once(
    spark, deployment, tmp_path, table
):
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "load"
    landing_dir.mkdir()
    for name in ("plain", "odd [1]"):
        samples.write(
            staging_dir / name,
            "subscriptions",
            [feature(name, point(1, 1)), INVALID_FEATURE],
        )
    samples.write(staging_dir / "no rows", "subscriptions", [])
    pq.write_table(
        pq.read_table(staging_dir / "plain").drop_columns("geometry_bbox"),
        staging_dir / "no box",
    )
    areas_df = table("subscriptions", AREAS)
    query = landing.compare_landed(
        spark, str(landing_dir), deployment, lambda: areas_df, Pace(seconds=0.2)
    )
    try:
        staging_dir.rename(landing_dir / "load")
        while len(query.recentProgress) < 3:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    expected_rows = [
        (str(landing_dir / "load" / name), "west", [name])
        for name in ("odd [1]", "plain")
    ]
    assert_same_rows(landing.results_per_file(spark, deployment), expected_rows)
    assert read_published_notices(Outbox(spark, deployment)) == [
        ("failed", ["no box"], "UnreadableFile"),
        ("succeeded", ["no rows", "odd [1]", "plain"], expected_rows),
    ]
    assert len(read_sorted_rows(deployment.path("quarantine", "tiles"))) == 2


def test_tile_stream_fails_on_missing_bbox_column(spark, deployment, tmp_path, table):
    pq.write_table(
        samples.as_arrow("subscriptions", AREAS).drop_columns("geometry_bbox"),
        tmp_path / "tiles",
    )
    tiles_df = tiles.landed_tiles(spark, str(tmp_path / "tiles"))
    areas_df = table("subscriptions", AREAS)
    with pytest.raises(Exception, match="Missing column geometry_bbox"):
        tiles.DailyDigests(spark, deployment).follow(
            tiles_df, lambda: areas_df, RUN_UNTIL_IDLE
        ).awaitTermination()


def test_large_batch_publishes_single_notice_listing_all_files(
    spark, deployment, tmp_path, table
):
    file_names = [f"{i:04d}" for i in range(2500)]
    rows = [
        feature("t", point(50, 50), samples.LANDING + name, samples.at())
        for name in file_names
    ]
    compacted_path = samples.write(tmp_path / "tiles", "tiles", rows)
    areas_df = table("subscriptions", AREAS)
    landing.compare_landed(
        spark, compacted_path, deployment, lambda: areas_df, RUN_UNTIL_IDLE
    ).awaitTermination()
    assert read_published_notices(Outbox(spark, deployment)) == [
        ("succeeded", file_names, [])
    ]


def test_queue_backlog_is_matched_in_one_pass_and_published_in_batches_of_100(
    spark, deployment, table, tmp_path, monkeypatch
):
    for batch_id in range(3):
        deliveries = [
            make_delivery(f"{batch_id}-{i}", batch_id, i, make_s3_notification("west"))
            for i in range(50)
        ]
        samples.write(
            tmp_path / "queue_messages.parquet" / f"{batch_id}.parquet",
            "queue_messages",
            deliveries,
        )
    samples.write(tmp_path / "subscriptions.parquet", "subscriptions", AREAS)
    source_file = samples.LANDING + "west"
    tiles_df = table("tiles", [feature("w", point(1, 1), source_file, samples.at())])
    store_spy = Mock(
        wraps=TileTable(tiles_df.selectExpr("source_file AS object_path"), tiles_df)
    )
    monkeypatch.setattr(streams, "tile_store", lambda *_: store_spy)
    monkeypatch.setattr(streams, "new_deployment", lambda *_: deployment)

    result_df = streams.stream_compare(spark, str(tmp_path))
    assert_same_rows(result_df.drop("message_id"), [(source_file, "west", ["w"])] * 150)
    assert store_spy.fetch.call_count == 1
    assert sorted(
        len(rows) for _, _, rows in read_published_notices(Outbox(spark, deployment))
    ) == [50, 100]
