"""Test every named query with an exact result against a SQL or row-by-row Python reference implementation."""

import json
import math
from collections import Counter

import pytest

from geoherald.plans import (
    features,
    handling,
    incremental,
    matching,
    messages,
    reporting,
    streams,
)
from tests.support import expected
from tests.support.tables import assert_same_rows

SQL_REFERENCES = {
    matching.bbox_join: matching.BOX_PAIRS_SQL,
    messages.decode_notifications: messages.STORAGE_RECORDS_SQL,
    messages.drop_test_events: messages.EVENT_MESSAGES_SQL,
    messages.filter_created_objects: messages.ARRIVALS_SQL,
    messages.reject_malformed: messages.MALFORMED_MESSAGES_SQL,
    messages.batch_source_files: messages.BATCH_FILES_SQL,
    messages.scan_tiles: messages.ANNOUNCED_FILE_READS_SQL,
    messages.reconcile_events: messages.EVENT_MISMATCHES_SQL,
    reporting.decode_notices: reporting.DECODED_NOTICES_SQL,
    reporting.reconcile_sources: reporting.UNREPORTED_FILES_SQL,
    reporting.dead_letters: reporting.DEAD_LETTERS_SQL,
    reporting.file_delivery_status: reporting.FILE_STATUS_SQL,
    reporting.upload_outcomes: reporting.UPLOAD_OUTCOMES_SQL,
    reporting.duplicate_results: reporting.DUPLICATE_RESULTS_SQL,
    reporting.failure_causes: reporting.FAILURE_CAUSES_SQL,
    reporting.audit_deliveries: reporting.DELIVERY_AUDIT_SQL,
    reporting.batch_metrics: reporting.RUN_METRICS_SQL,
    reporting.queue_wait_by_hour: reporting.HOURLY_QUEUE_WAIT_SQL,
    reporting.deployment_traffic: reporting.DAILY_TRAFFIC_SQL,
    reporting.expire_objects: reporting.EXPIRED_OBJECTS_SQL,
    incremental.apply_subscription_changes: incremental.CHANGED_SUBSCRIPTIONS_SQL,
    incremental.subscription_history: incremental.SUBSCRIPTION_VERSIONS_SQL,
    incremental.current_objects: incremental.OBJECT_INVENTORY_SQL,
    streams.stream_unique_arrivals: streams.UNIQUE_ARRIVALS_SQL,
    streams.stream_failure_windows: streams.FAILURE_WINDOWS_SQL,
    streams.stream_overdue_uploads: streams.OVERDUE_UPLOADS_SQL,
    streams.stream_exhausted_messages: streams.EXHAUSTED_MESSAGES_SQL,
    streams.stream_upload_sessions: streams.UPLOAD_SESSIONS_SQL,
}

PYTHON_REFERENCE_QUERIES = [
    matching.tiles_per_aoi,
    matching.tiles_per_aoi_paged,
    matching.intersects_join,
    matching.classify_matches,
    matching.matches_lost_to_boxes,
    matching.match_territory_tiles,
    matching.match_city_boundaries,
    matching.territory_tile_counts,
    matching.aois_per_tile,
    matching.subscription_activity,
    matching.overlapping_subscriptions,
    matching.file_match_profile,
    matching.tile_mosaics,
    matching.subscription_groups,
    matching.split_impact_notices,
    handling.handle_queue_batches,
    handling.result_receipts,
    handling.retry_batches_by_message,
    handling.redrive_exhausted_messages,
    handling.compare_isolated,
    handling.resume_unfinished_files,
    features.prepare_features,
    features.validate_features,
    features.repair_stored_boxes,
    features.publish_subscriptions,
    features.search_tile_archive,
    features.duplicate_footprints,
    features.split_dense_cells,
    reporting.subscriber_notice_delay,
    incremental.backfill_changed_subscriptions,
    incremental.merge_match_ledger,
    incremental.upsert_tile_catalog,
    streams.stream_compare,
    streams.stream_landed_files,
    streams.stream_compare_current_subscriptions,
    streams.stream_first_matches,
    streams.stream_aoi_digests,
]


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_sql_reference(spark, tables, query):
    result_df = query(spark, tables.folder)
    reference = tables.sql(SQL_REFERENCES[query])
    assert result_df.columns == reference.columns
    # Compare at reduced precision because floating-point sums depend on summation order.
    assert_same_rows(result_df, reference.fetchall(), digits=11)


@pytest.mark.parametrize("query", PYTHON_REFERENCE_QUERIES)
def test_query_matches_python_reference(spark, tables, query):
    assert_same_rows(
        query(spark, tables.folder), getattr(expected, query.__name__)(tables)
    )


def test_dead_letter_files_are_redriven_using_decoded_paths(spark, tables):
    expected_rows = []
    state_by_fault = {"missing": "not_found", "unreadable": "bad_geometry"}
    for path in {
        expected.decoded(name)
        for name, *_ in tables.sql(reporting.DEAD_LETTERS_SQL).fetchall()
    }:
        state = state_by_fault.get(
            tables.fault(path), "ok" if path in tables.files else "empty"
        )
        tile_lists = expected.tile_lists(
            tables.pairs_of([path] if state == "ok" else [])
        )
        expected_rows += [(path, state, 0, *row) for row in tile_lists or [(None, [])]]
    assert_same_rows(handling.redrive_dead_files(spark, tables.folder), expected_rows)


def test_status_notices_match_consumer_contract(spark, tables):
    result_df = handling.status_notices(spark, tables.folder)
    assert_same_rows(result_df.drop("notice"), expected.status_notices(tables))
    output_paths = []
    for row in result_df.collect():
        notice = json.loads(row.notice)
        assert {
            attribute["DataType"] for attribute in notice["MessageAttributes"].values()
        } == {"String"}
        values = {
            name: attribute["StringValue"]
            for name, attribute in notice["MessageAttributes"].items()
        }
        assert notice["Message"] == values.pop("status") == row.status
        assert json.loads(values.pop("source_files")) == row.source_files
        assert list(values) == [
            "error" if row.status == "failed" else "s3_output_path"
        ] and all(values.values())
        output_paths += [values["s3_output_path"]] if row.status == "succeeded" else []
    assert len(set(output_paths)) == len(output_paths) and all(
        "/demo/intersects/" in path for path in output_paths
    )


def test_write_geoparquet_preserves_rows_and_bounds_file_size_and_count(spark, tables):
    result_df = features.write_geoparquet(spark, tables.folder)
    assert_same_rows(result_df.drop("output_file"), expected.write_geoparquet(tables))
    row_counts = Counter(
        row.output_file for row in result_df.select("output_file").collect()
    )
    assert max(row_counts.values(), default=0) <= 1000 and len(
        row_counts
    ) <= 2 * math.ceil(row_counts.total() / 1000)
