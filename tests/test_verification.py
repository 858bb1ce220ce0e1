"""Verification detects results altered after their notice was published, and restore reprocesses their source files."""

import json
from pathlib import Path

import pytest

from geoherald import cli
from geoherald.jobs import queue, verification
from geoherald.operators import deliveries
from geoherald.sources import folders
from geoherald.sources.tile_stores import TileFiles
from tests.support import samples
from tests.support.samples import (
    LANDING,
    make_s3_notification,
    at,
    make_delivery,
    upload,
)
from tests.support.shapes import feature, point
from tests.support.tables import assert_same_rows

BATCHES = ["sound", "damaged", "lost", "stray", "missing", "doubled"]


def run(command, deployment):
    cli.main(
        [
            command,
            "--root",
            deployment.root,
            "--prefix",
            deployment.prefix,
            "--bucket",
            deployment.bucket,
        ]
    )


@pytest.fixture
def spoiled(outbox, table, tmp_path, object_store):
    """Process one batch per ``BATCHES`` scenario, inject its fault, and return result file names by scenario."""
    deployment = outbox.deployment
    results_dir = Path(outbox.deployment.results)
    for name in BATCHES:
        samples.write(
            Path(deployment.landing_folder, name),
            "subscriptions",
            [feature(name, point(1, 1))],
        )
    file_names = [*BATCHES, "nothing", "broken"]
    messages_df = table(
        "queue_messages",
        [
            make_delivery(name, batch_id, 0, make_s3_notification(name))
            for batch_id, name in enumerate(file_names)
        ],
    )
    queue.handle_batches(
        deployment.root, deployment.prefix, messages_df, TileFiles(deployment)
    )

    # Inject synthetic faults for verification to detect.
    result_files = {
        name: next(results_dir.glob(f"batch-{batch_id}/*.parquet"))
        for batch_id, name in enumerate(BATCHES)
    }
    original_bytes = result_files["damaged"].read_bytes()
    result_files["damaged"].write_bytes(
        original_bytes[:4] + bytes(30) + original_bytes[34:]
    )
    result_files["lost"].rename(tmp_path / "lost")
    result_files["stray"].with_name("copy.parquet").write_bytes(original_bytes)
    result_files["missing"].parent.rename(tmp_path / "missing")
    outbox.status.append("again", outbox.status.read().filter("batch_key = 'batch-5'"))
    for name in ("begun", "silent"):
        (results_dir / name).mkdir()
        (results_dir / name / "rows.parquet").write_bytes(original_bytes)
    folders.write_json_atomic(
        str(results_dir / "silent" / folders.MARKER), {"files": ["rows.parquet"]}
    )
    return {name: path.name for name, path in result_files.items()}


def test_detects_invalid_results_and_reprocesses_source_files(
    spark, outbox, spoiled, capsys
):
    deployment = outbox.deployment
    expected_rows = [
        ("batch-0", "delivered", 1, 1, None),
        ("batch-1", "damaged", 1, 0, spoiled["damaged"]),
        ("batch-2", "lost", 1, 0, spoiled["lost"]),
        ("batch-3", "stray", 1, 1, "copy.parquet"),
        ("batch-4", "missing", 1, 0, None),
        ("batch-5", "doubled", 2, 1, None),
        ("batch-6", "delivered", 1, 0, None),
        ("batch-7", "failed", 1, 0, None),
        ("begun", "unfinished", 0, 0, None),
        ("silent", "unannounced", 0, 1, None),
    ]
    assert_same_rows(verification.reconcile_results(outbox), expected_rows)

    with pytest.raises(SystemExit, match="5 findings"):
        run("verify", deployment)
    finding_types = [
        f"{state}_result" for state in (*BATCHES[1:], "unfinished", "unannounced")
    ]
    assert json.loads(capsys.readouterr().out) == dict.fromkeys(finding_types, 1) | {
        "unreported_file": 2
    }

    restored_df = verification.restore_results(spark, deployment, TileFiles(deployment))
    assert_same_rows(
        restored_df,
        [(LANDING + name, "succeeded", "west", [name]) for name in BATCHES[1:5]],
    )
    samples.write(Path(deployment.landing_folder, "sound"), "subscriptions", [])
    findings_df = verification.verify_deployment(spark, deployment)
    assert_same_rows(
        findings_df.filter("needs_action").select("finding", "subject"),
        [("doubled_result", "batch-5")],
    )
    unreported_df = findings_df.filter("finding = 'unreported_file'").select("subject")
    assert_same_rows(
        unreported_df, [(LANDING + name,) for name in ("east", "west", "sound")]
    )

    notice_count = outbox.status.read().count()
    run("restore", deployment)
    assert (
        json.loads(capsys.readouterr().out) == {}
        and outbox.status.read().count() == notice_count
    )


def test_verify_on_unused_deployment_has_no_findings_or_side_effects(
    spark, deployment, capsys
):
    run("verify", deployment)
    assert (
        json.loads(capsys.readouterr().out) == {} and not Path(deployment.root).exists()
    )


def test_notice_matches_only_uploads_current_at_send_time(spark, table):
    uploads_df = table(
        "uploads",
        [
            upload(upload_id, "file", at(offset))
            for upload_id, offset in enumerate([0, 10, 20, 20, 30])
        ],
    )
    notices = [(10, "failed"), (20, "failed"), (25, "succeeded"), (26, "succeeded")]
    schema = "sent_at timestamp_ntz, status string, source_files array<string>"
    status_df = spark.createDataFrame(
        [(at(offset), status, [LANDING + "file"]) for offset, status in notices], schema
    )
    expected_rows = [
        (0, at(10), "replaced", None),
        (1, at(20), "failed", at(10)),
        (2, at(30), "succeeded", at(25)),
        (3, at(30), "succeeded", at(25)),
        (4, None, "waiting", None),
    ]
    assert_same_rows(
        deliveries.upload_outcomes(uploads_df, status_df).drop(
            "source_file", "uploaded_at"
        ),
        expected_rows,
    )
