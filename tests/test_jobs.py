"""Test batch job outputs and their idempotency across reruns and crash recovery."""

import json
from datetime import datetime
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geoherald import cli
from geoherald.deployment import Deployment, MissingSettingError
from geoherald.jobs import (
    audit,
    compare,
    housekeeping,
    ingest,
    publishing,
    queue,
    registers,
)
from geoherald.jobs.outbox import Outbox
from geoherald.operators import deliveries, matching, notices
from geoherald.plans import reporting
from geoherald.sources import folders, tables
from geoherald.sources.tile_stores import TileFiles
from tests.support import samples, shapes
from tests.support.samples import LANDING, make_s3_notification, at, make_delivery
from tests.support.shapes import feature, point, rectangle
from tests.support.store import (
    AREAS,
    INVALID_FEATURE,
    read_acknowledged_handles,
    read_published_notices,
    run_with_injected_crash,
    read_sorted_rows,
)
from tests.support.tables import assert_same_rows


def test_compare_writes_result_and_quarantine_and_prints_the_notice(
    spark, tmp_path, capsys
):
    areas_path = samples.write(tmp_path / "areas", "subscriptions", AREAS)
    output_path = str(tmp_path / "out")
    tiles_path = samples.write(
        tmp_path / "tiles [1]",
        "subscriptions",
        [feature("t", point(1, 1)), INVALID_FEATURE],
    )
    cli.main(
        [
            "compare",
            "--subscriptions",
            areas_path,
            "--output",
            output_path,
            tiles_path,
            tiles_path,
        ]
    )
    attributes = {
        name: attr["StringValue"]
        for name, attr in json.loads(capsys.readouterr().out)[
            "MessageAttributes"
        ].items()
    }
    assert (
        attributes["status"],
        attributes["s3_output_path"],
        json.loads(attributes["source_files"]),
    ) == ("succeeded", output_path, [tiles_path] * 2)
    assert read_sorted_rows(output_path) == [("west", ["t", "t"])]
    assert (
        pq.read_table(f"{output_path}/_quarantine")["geometry"].to_pylist()
        == [INVALID_FEATURE[1]] * 2
    )
    with pytest.raises(FileExistsError):
        compare.compare_files(spark, areas_path, [tiles_path], output_path)


def test_batch_without_matches_writes_empty_result(spark, tmp_path):
    areas_path = samples.write(tmp_path / "areas", "subscriptions", AREAS)
    compare.compare_files(
        spark,
        areas_path,
        [samples.write(tmp_path / "none", "subscriptions", [])],
        str(tmp_path / "out"),
    )
    assert pq.read_table(tmp_path / "out").to_pydict() == {"aois": [], "tiles": []}


def test_queue_batches_recover_from_crashes_before_notify_and_acknowledge(
    outbox, table, monkeypatch
):
    batches = [
        [
            make_s3_notification("west"),
            samples.TEST_BODY,
            make_s3_notification("east", "west"),
        ],
        [make_s3_notification("nothing")],
    ]
    batches += [
        [make_s3_notification("west", "broken")],
        [make_s3_notification("east"), "ping", make_s3_notification("west")],
        [samples.TEST_BODY],
    ]
    rows = [
        make_delivery("m", batch_id, position, body)
        for batch_id, bodies in enumerate(batches)
        for position, body in enumerate(bodies)
    ]
    deployment = outbox.deployment

    def run():
        queue.handle_batches(
            deployment.root,
            deployment.prefix,
            table("queue_messages", rows),
            TileFiles(deployment),
        )

    run_with_injected_crash(monkeypatch, Outbox, "notify", run)
    assert (
        len(folders.children(outbox.spark, deployment.results)) == 2
        and outbox.status.read().isEmpty()
    )
    run_with_injected_crash(monkeypatch, Outbox, "acknowledge", run)
    assert not read_acknowledged_handles(outbox)
    run()
    assert read_published_notices(outbox) == [
        ("failed", ["east"], "MalformedMessage"),
        ("failed", ["west", "broken"], "UnreadableGeometry"),
        ("succeeded", ["nothing"], []),
        (
            "succeeded",
            ["west", "east", "west"],
            [("east", ["e"]), ("west", ["w", "w"])],
        ),
    ]
    assert read_acknowledged_handles(outbox) == ["0-0", "0-1", "0-2", "1-0", "4-0"]


def test_matches_valid_files_and_isolates_failures_across_restarts(
    outbox, table, monkeypatch
):
    batches = [
        [
            make_s3_notification("west", "gone"),
            "ping",
            make_s3_notification("broken", "west", "gone"),
        ],
        [make_s3_notification("gone")],
    ]
    rows = [
        make_delivery("m", batch_id, position, body)
        for batch_id, bodies in enumerate(batches)
        for position, body in enumerate(bodies)
    ]
    deployment = outbox.deployment
    messages_df = table("queue_messages", rows)

    def run():
        return queue.compare_sound_files(
            deployment.root, deployment.prefix, messages_df, TileFiles(deployment)
        )

    run_with_injected_crash(monkeypatch, Outbox, "write_results", run, after=True)
    assert outbox.status.read().isEmpty() and not read_acknowledged_handles(outbox)
    failures = [
        (0, "gone", "not_found"),
        (0, "broken", "bad_geometry"),
        (1, "gone", "not_found"),
    ]
    expected_failures = [
        (batch_id, LANDING + name, cause, None, [])
        for batch_id, name, cause in failures
    ]
    assert_same_rows(run(), [*expected_failures, (0, None, None, "west", ["w", "w"])])
    assert read_published_notices(outbox) == [
        ("failed", ["broken", "gone"], "MissingFile"),
        ("failed", ["gone"], "MissingFile"),
        ("succeeded", ["west", "west"], [("west", ["w", "w"])]),
    ]
    assert (
        len(read_acknowledged_handles(outbox)) == 4
        and outbox.run_times.read().filter("duration_ms > 0").count() == 1
    )
    assert_same_rows(
        outbox.malformed_messages.read(), [("handle-0-1", "m", "bad_body", "ping")]
    )


def test_ingest_loads_each_file_once_and_retries_quarantined_files(
    spark, outbox, monkeypatch
):
    tiles = ingest.IngestedTiles(spark, outbox.deployment)
    landing_dir = Path(outbox.deployment.landing_folder)
    # Simulate a file with a corrupt second row group.
    valid_bytes = Path(
        samples.write(landing_dir / "_torn", "subscriptions", AREAS, row_group_size=1)
    ).read_bytes()
    page_offset = (
        pq.read_metadata(landing_dir / "_torn").row_group(1).column(0).data_page_offset
    )
    (landing_dir / "_torn").write_bytes(
        valid_bytes[:page_offset] + b"\xff" * 20 + valid_bytes[page_offset + 20 :]
    )
    assert tiles.load("monday")
    assert [
        (row[0], row[2])
        for row in read_sorted_rows(outbox.deployment.path("quarantine", "files"))
    ] == [(LANDING + "_torn", "damaged")]

    (landing_dir / "_torn").write_bytes(valid_bytes)
    assert not tiles.load("monday")
    run_with_injected_crash(
        monkeypatch,
        folders,
        "rename",
        lambda: tiles.load("tuesday"),
        when=lambda *args: args[-1].endswith("tuesday"),
    )
    assert_same_rows(
        tiles.read().select("pk_and_model"), zip(["w", "e", "held back", "bad"])
    )
    assert (
        tiles.load("tuesday")
        and len(tiles.read().inputFiles()) == 2
        and tiles.read().count() == 6
    )
    expected_counts = {"west": 1, "east": 1, "broken": 2, "nothing": 0, "_torn": 2}
    loaded_df = tiles.files().filter("is_loaded").select("source_file", "tile_rows")
    assert_same_rows(
        loaded_df, [(LANDING + name, count) for name, count in expected_counts.items()]
    )


def test_publish_batch_status_is_idempotent(outbox, table):
    messages_df = table(
        "queue_messages",
        [
            make_delivery("m", 0, 0, make_s3_notification("west")),
            make_delivery("n", 1, 0, "ping"),
        ],
    )
    for _ in range(2):
        status_df = queue.publish_batch_status(
            outbox.deployment, messages_df, TileFiles(outbox.deployment)
        )
        assert_same_rows(
            status_df.select("batch_id", "status"), [(0, "succeeded"), (1, "failed")]
        )
    assert len(read_sorted_rows(outbox.deployment.path("batch_status"))) == 2


def test_missing_setting_publishes_failure_notice(spark, deployment, table):
    with pytest.raises(MissingSettingError):
        queue.handle_batches(
            deployment.root, None, table("queue_messages", []), TileFiles(deployment)
        )
    (notice,) = Outbox(spark, Deployment(deployment.root, "")).status.read().collect()
    assert (notice.status, notice.source_files) == (
        "failed",
        [],
    ) and "prefix is missing" in notice.error


def test_retry_stops_at_the_first_bad_message(outbox, table):
    bodies = [
        make_s3_notification("west"),
        samples.TEST_BODY,
        make_s3_notification("gone"),
        make_s3_notification("east"),
    ]
    messages_df = table(
        "queue_messages",
        [make_delivery("m", 0, position, body) for position, body in enumerate(bodies)],
    )
    for _ in range(2):
        queue.retry_by_message(
            outbox.deployment,
            messages_df,
            TileFiles(outbox.deployment),
            table("subscriptions", AREAS),
        )
    assert read_published_notices(outbox) == [
        ("failed", ["west", "gone", "east"], "MissingFile"),
        ("succeeded", ["west"], [("west", ["w"])]),
    ]
    assert read_acknowledged_handles(outbox) == ["0-0", "0-1"]


def test_redrive_recovers_url_encoded_keys_and_retains_unrecovered_messages(
    outbox, tmp_path
):
    deployment = outbox.deployment
    bodies = {
        "encoded": make_s3_notification("a+b%5B1%5D"),
        "lost": make_s3_notification("gone"),
        "junk": "ping",
    }
    samples.write(
        Path(deployment.landing_folder) / "a b[1]",
        "subscriptions",
        [feature("found", point(1, 1))],
    )
    rows = [
        make_delivery(message_id, attempt, position, body)
        for position, (message_id, body) in enumerate(bodies.items())
        for attempt in range(10)
    ]
    deployment_args = [
        "--root",
        deployment.root,
        "--prefix",
        deployment.prefix,
        "--bucket",
        deployment.bucket,
    ]
    cli.main(
        [
            "recover",
            "--exhausted",
            *deployment_args,
            samples.write(tmp_path / "messages", "queue_messages", rows),
        ]
    )
    assert read_published_notices(outbox) == [
        ("succeeded", ["a b[1]"], [("west", ["found"])])
    ]
    assert [
        (row[0], row[2])
        for row in read_sorted_rows(deployment.path("dead_letters", "unrecovered"))
    ] == [("junk", "malformed"), ("lost", "missing")]


def test_compare_isolated_publishes_one_auditable_notice_per_file(spark, outbox, table):
    paths_df = spark.createDataFrame(
        [(LANDING + name,) for name in ("west", "broken", "nothing", "west")],
        "source_file string",
    )
    for _ in range(2):
        compare.compare_isolated(
            outbox.deployment,
            paths_df,
            TileFiles(outbox.deployment),
            table("subscriptions", AREAS),
        )
    assert read_published_notices(outbox) == [
        ("failed", ["broken"], "UnreadableGeometry"),
        ("succeeded", ["nothing"], []),
        ("succeeded", ["west"], [("west", ["w"])]),
    ]
    assert (
        deliveries.dead_letters(outbox.status.read(), max_attempts=1)
        .first()
        .source_file
        == LANDING + "broken"
    )


def test_resume_unfinished_is_idempotent(spark, deployment, table):
    uploads_df = table(
        "uploads",
        [samples.upload(1, "done", at(0)), samples.upload(2, "overwritten", at(9))],
    )
    tiles_df = table(
        "tiles",
        [
            feature(name, point(1, 1), LANDING + name, at())
            for name in ("done", "overwritten")
        ],
    )
    body = samples.make_notice_body(
        "succeeded", [LANDING + "done", LANDING + "overwritten"]
    )
    inputs = (
        uploads_df,
        notices.status_table(table("notices", [("n", body, at(0))])),
        tiles_df,
        table("subscriptions", AREAS),
    )
    assert_same_rows(
        compare.resume_unfinished(deployment, *inputs), [("west", ["overwritten"])]
    )
    assert compare.resume_unfinished(deployment, *inputs).isEmpty()
    assert read_published_notices(Outbox(spark, deployment)) == [
        ("succeeded", ["overwritten"], [("west", ["overwritten"])])
    ]


def test_resuming_thousands_of_files_publishes_one_untruncated_notice(
    spark, deployment, table
):
    names = [f"{i:04d}" for i in range(2500)]
    uploads_df = table(
        "uploads", [samples.upload(i, name) for i, name in enumerate(names)]
    )
    status_df = notices.status_table(table("notices", []))
    compare.resume_unfinished(
        deployment,
        uploads_df,
        status_df,
        table("tiles", []),
        table("subscriptions", AREAS),
    )
    assert read_published_notices(Outbox(spark, deployment)) == [
        ("succeeded", names, [])
    ]


def test_batch_keeps_its_snapshot_when_another_is_published_between_profiling_and_join(
    spark, deployment, table
):
    tile_df = table("subscriptions", [feature("t", point(1, 1))])
    publishing.publish_subscriptions(
        deployment, table("subscriptions", [feature("small", rectangle(0, 0, 2, 2))])
    )
    in_flight_df = matching.match_pairs(
        publishing.load_subscriptions(spark, deployment), tile_df
    )
    publishing.publish_subscriptions(
        deployment, table("subscriptions", [feature("large", rectangle(0, 0, 90, 90))])
    )
    assert_same_rows(in_flight_df, [("small", "t")])
    assert_same_rows(
        matching.match_pairs(publishing.load_subscriptions(spark, deployment), tile_df),
        [("large", "t")],
    )
    assert [row[0] for row in read_sorted_rows(deployment.subscriptions)] == ["large"]


def test_input_modified_during_join_raises(spark, tmp_path, table):
    def write_areas(size):
        rows = [feature("a", rectangle(0, 0, size, size))]
        return samples.write(
            tmp_path / "areas", "subscriptions", rows, compression="none"
        )

    areas_df = tables.read_parquet(spark, [write_areas(2)], tables.FEATURE_SCHEMA)
    in_flight_df = matching.match_pairs(
        areas_df, table("subscriptions", [feature("t", point(1, 1))])
    )
    write_areas(90)
    with pytest.raises(Exception, match="changed while it was being read"):
        in_flight_df.collect()


def test_audit_report_lists_every_finding(tmp_path, table):
    uploads_df = table(
        "uploads", [samples.upload(1, "named"), samples.upload(2, "forgotten")]
    )
    failure_body = samples.make_notice_body("failed", [LANDING + "named"], error="E")
    status_df = notices.status_table(table("notices", [("n", failure_body, at())]))
    messages_df = table(
        "queue_messages",
        [make_delivery("stuck", attempt, 0, "ping") for attempt in range(10)],
    )
    totals_df = audit.audit_deliveries(
        uploads_df,
        status_df,
        messages_df,
        table("invocations", []),
        str(tmp_path / "r"),
    )
    assert not totals_df.first().passed
    assert read_sorted_rows(tmp_path / "r") == [
        ("exhausted_message", "stuck", "ping"),
        ("notice_error", "n", "E"),
        ("unreported_file", LANDING + "forgotten", "uploaded 2025-03-01 00:00:00"),
    ]


def test_run_metrics_store_a_summary_per_function(
    spark, deployment, tmp_path, monkeypatch
):
    runs = [
        (i, "f", at(60 * i), 1024, False, 1, 1, duration_ms, i == 1, False)
        for i, duration_ms in enumerate([5.0, 7.0, None])
    ]
    samples.write(tmp_path / "invocations.parquet", "invocations", runs)
    monkeypatch.setattr(reporting, "new_deployment", lambda *_: deployment)
    reporting.batch_metrics(spark, str(tmp_path))
    assert read_sorted_rows(deployment.path("run_summary")) == [
        ("f", 1, 12.0, at(0), at(60))
    ]


def test_replayed_load_does_not_change_inventory(spark, tmp_path, table):
    created_df = table(
        "queue_messages",
        [
            make_delivery(
                "m",
                0,
                0,
                make_s3_notification("a", "b", sequencer="0A", size=5, eTag="x"),
            )
        ],
    )
    delete_event = make_s3_notification(
        "a", event="ObjectRemoved:Delete", sequencer="B"
    )
    removed_df = table("queue_messages", [make_delivery("n", 1, 0, delete_event)])
    inventory = registers.ObjectInventory(spark, str(tmp_path))
    loads = [
        ("first", created_df),
        ("second", removed_df),
        ("first", created_df),
        ("first again", created_df),
    ]
    assert [inventory.merge(*load) for load in loads] == [True, True, False, True]
    assert_same_rows(
        inventory.read(),
        [(LANDING + "a", False, None, None), (LANDING + "b", True, 5, "x")],
    )


def test_boundaries_are_matched_from_files_listed_in_notice(spark, deployment, table):
    cities = [
        (f"{i:04d}", None, shapes.encode(point(i / 1000, 1))) for i in range(2500)
    ] + [("bad", None, INVALID_FEATURE[1])]
    compare.match_boundaries(
        deployment,
        "towns",
        table("city_boundaries", cities),
        table("subscriptions", AREAS),
    )
    files = folders.children(spark, f"{deployment.landing_folder}/towns")
    assert read_published_notices(Outbox(spark, deployment)) == [
        ("succeeded", files, [("west", [city[0] for city in cities[:-1]])])
    ]
    assert (
        len(files) >= 3
        and len(read_sorted_rows(deployment.path("quarantine", "tiles"))) == 1
    )


def test_subscriptions_stay_readable_when_publish_crashes_between_renames(
    spark, deployment, table, monkeypatch
):
    def publish(key):
        publishing.publish_subscriptions(
            deployment, table("subscriptions", [feature(key, point(0, 0))])
        )

    def read_subscription_keys():
        return [
            row.pk_and_model
            for row in publishing.load_subscriptions(spark, deployment).collect()
        ]

    publish("first")
    run_with_injected_crash(
        monkeypatch,
        folders,
        "rename",
        lambda: publish("lost"),
        when=lambda *args: args[-1] == deployment.subscriptions,
    )
    assert read_subscription_keys() == ["first"]
    publish("second")
    assert read_subscription_keys() == ["second"]


def test_out_of_order_put_does_not_restore_deleted_key(spark, tmp_path, table):
    loads = {
        "delete": [(1, "delete", "west", None, None, at(5))],
        "put": [(2, "put", *feature("west", point(0, 0)), at(4))],
    }
    for order in permutations(loads):
        registry = registers.SubscriptionRegistry(spark, str(tmp_path / order[0]))
        registry.start_from(table("subscriptions", AREAS))
        assert [
            registry.merge(name, table("subscription_changes", loads[name]))
            for name in (*order, order[0])
        ] == [True, True, False]
        assert_same_rows(registry.read(), [(*AREAS[1], None)])


def test_ledger_and_catalog_deduplicate_files_across_loads(spark, tmp_path, table):
    ledger = registers.MatchLedger(spark, str(tmp_path / "l"))
    catalog = registers.TileCatalog(spark, str(tmp_path / "c"))
    newer = feature("t", point(1, 1), "new", at(9))
    older = feature("t", point(2, 2), "old", at(1))
    for name, rows in {
        "first": [newer],
        "second": [older, newer, ("t", *INVALID_FEATURE[1:], "newest", at(20))],
    }.items():
        ledger.merge(name, table("subscriptions", AREAS), table("tiles", rows))
        catalog.merge(name, table("tiles", rows))
    assert_same_rows(ledger.read(), [("west", "t", 2, at(1), at(9), "new")])
    assert_same_rows(catalog.read(), [("t", newer[1], "new", at(9), at(1), 2)])


def test_repair_tables_preserves_rows_and_is_idempotent(spark, tmp_path, table):
    geometry = shapes.encode(rectangle(0.1, 0.1, 0.3, 0.3))
    tiles_df = table(
        "tiles",
        [
            ("t", geometry, bbox, "file", at())
            for bbox in (None, (0.2, 0, 1, 1), (0, 0, 1, 1))
        ],
    )
    assert (
        housekeeping.repair_tables(str(tmp_path / "once"), tiles=tiles_df).count() == 2
    )
    repaired_df = spark.read.parquet(str(tmp_path / "once" / "tiles.parquet"))
    assert_same_rows(
        repaired_df,
        [
            ("t", geometry, bbox, "file", at())
            for bbox in [(0.1, 0.1, 0.3, 0.3)] * 2 + [(0.0, 0.0, 1.0, 1.0)]
        ],
    )
    assert housekeeping.repair_tables(
        str(tmp_path / "twice"), tiles=repaired_df
    ).isEmpty()


def test_quarantine_preserves_original_bytes(tmp_path, table):
    housekeeping.quarantine_features(
        str(tmp_path / "features"),
        areas=table("subscriptions", [*AREAS, INVALID_FEATURE]),
    )
    assert [(row[2], row[-1]) for row in read_sorted_rows(tmp_path / "features")] == [
        (INVALID_FEATURE[1], "unreadable")
    ]
    raw_df = table(
        "notices",
        [
            ("good", samples.make_notice_body("failed", []), at()),
            ("bad", " ping\n", at()),
        ],
    )
    audit.load_notices(raw_df, str(tmp_path / "status"), str(tmp_path / "notices"))
    assert (
        read_sorted_rows(tmp_path / "notices") == [("bad", " ping\n", at())]
        and len(read_sorted_rows(tmp_path / "status")) == 1
    )


def test_expiry_writes_the_remaining_tiles(deployment, tmp_path, table):
    upload_times = {"old": at(), "almost": at(1), "new": at(days=14)}
    uploads_df = table(
        "uploads",
        [
            samples.upload(i, name, uploaded_at)
            for i, (name, uploaded_at) in enumerate(upload_times.items())
        ],
    )
    tiles_df = table(
        "tiles",
        [feature(name, point(0, 0), LANDING + name, at()) for name in upload_times],
    )
    housekeeping.expire_objects(
        deployment, uploads_df, tiles_df, str(tmp_path / "kept")
    )
    assert [row[0] for row in read_sorted_rows(tmp_path / "kept")] == ["almost", "new"]


def test_archive_search_prunes_date_partitions_and_pushes_down_bbox_filter(
    spark, tmp_path, table, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    tiles = [
        feature(f"{day}:{x}", point(x, 1), "file", at(days=day))
        for day in range(4)
        for x in (1, 3.5, 9)
    ]
    housekeeping.write_archive(table("tiles", tiles), str(tmp_path / "archive"))
    date_range = datetime(2025, 3, 2), datetime(2025, 3, 3)
    result_df = housekeeping.search_archive(
        spark, str(tmp_path / "archive"), [(0, 0), (4, 0), (0, 4)], *date_range
    )
    assert [row.tile_key for row in result_df.collect()] == ["1:1"]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "PartitionFilters: [isnotnull(landed_date" in plan
        and "LessThanOrEqual(geometry_bbox.xmin,4.0)" in plan
    )


def test_named_query_runs_from_cli(spark, tmp_path):
    samples.write(tmp_path / "uploads.parquet", "uploads", [samples.upload(1, "a")])
    cli.main(
        [
            "query",
            "deployment_traffic",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert read_sorted_rows(tmp_path / "out") == [
        (samples.BUCKET, samples.PREFIX, "compare", at().date(), 1, 1, 10, 1)
    ]
