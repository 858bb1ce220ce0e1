"""Test named queries that use approximation, ML models or arbitrary tie-breaking against their guaranteed bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from geoherald.plans import features, matching, planning
from tests.support import plane
from tests.support.expected import MILLISECOND
from tests.support.shapes import POLYGON
from tests.support.tables import assert_same_rows, box_pairs, group_by


def usable_shapes(tables):
    rows = [row for row in tables.subscriptions if row.key is not None and row.shape.ok]
    return {
        key: list({row.shape for row in group})
        for key, group in group_by(rows, lambda row: row.key).items()
    }


def later_runs(tables):
    return {
        run.run_id: run
        for run in tables.invocations
        if run.started_at >= datetime(2025, 3, 22)
    }


def assert_near_rank(estimate, values, quantile, relative_error):
    values, expected_rank, tolerance = (
        sorted(values),
        quantile * len(values),
        relative_error * len(values) + 1,
    )
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= expected_rank <= max_rank + tolerance
    )


def test_nearest_tile_has_minimum_distance(spark, tables):
    matched_keys = {aoi.key for aoi, _ in tables.pairs}
    unmatched_aois = {
        key: shapes
        for key, shapes in usable_shapes(tables).items()
        if key not in matched_keys
    }
    tiles = [tile for tile in tables.tiles if tile.shape.ok]
    bboxes = np.array([tile.shape.envelope for tile in tiles]).reshape(-1, 4)
    rows = matching.nearest_tile_for_idle_aois(spark, tables.folder).collect()
    assert sorted(row.aoi_key for row in rows) == sorted(unmatched_aois)
    for row in rows:
        candidates = []
        for shape in unmatched_aois[row.aoi_key]:
            gaps = np.maximum(
                np.maximum(
                    bboxes[:, :2] - shape.envelope[2:],
                    shape.envelope[:2] - bboxes[:, 2:],
                ),
                0,
            )
            candidate_indices = np.flatnonzero(np.hypot(*gaps.T) <= row.distance + 1e-9)
            candidates += [
                (plane.distance(shape, tiles[i].shape), tiles[i].key)
                for i in candidate_indices
            ]
        assert row.distance == pytest.approx(
            min(distance for distance, _ in candidates), rel=1e-9, abs=1e-14
        )
        assert row.tile_key in [
            key for distance, key in candidates if distance <= row.distance + 1e-12
        ]


@pytest.fixture(scope="session")
def coverage(tables):
    """Map the key of each AOI with nonzero area to (pair count, area, covered fraction)."""
    pairs_by_aoi = group_by(tables.pairs, lambda pair: pair[0].key)
    coverage_by_aoi = {}
    for key, shapes in usable_shapes(tables).items():
        area, covered_area = plane.scanned_area(
            shapes, {tile.shape for _, tile in pairs_by_aoi[key]}
        )
        if area > 1e-14:
            coverage_by_aoi[key] = len(pairs_by_aoi[key]), area, covered_area / area
    return coverage_by_aoi


def test_aoi_coverage_matches_scanline_reference(spark, tables, coverage):
    rows = matching.aoi_coverage(spark, tables.folder).collect()
    assert sorted(row.aoi_key for row in rows) == sorted(coverage)
    for row in rows:
        pair_count, _, covered_fraction = coverage[row.aoi_key]
        assert row.pair_count == pair_count and 0 <= row.covered_share <= min(
            1, pair_count
        )
        assert row.covered_share == pytest.approx(covered_fraction, abs=0.01)


def test_gap_geometry_area_matches_uncovered_area(spark, tables, coverage):
    gaps_by_aoi = group_by(
        matching.aoi_coverage_gaps(spark, tables.folder).collect(),
        lambda row: row.aoi_key,
    )
    assert sorted(gaps_by_aoi) == sorted(coverage)
    for key, rows in gaps_by_aoi.items():
        _, area, covered_fraction = coverage[key]
        shapes = [plane.parse(bytes(row.geometry)) for row in rows]
        assert all(shape.state in ("ok", "empty") for shape in shapes)
        rings = [np.array(ring) - ring[0] for shape in shapes for ring in shape.paths]
        gap_area = sum(
            (ring[:-1, 0] * ring[1:, 1] - ring[1:, 0] * ring[:-1, 1]).sum() / 2
            for ring in rings
        )
        assert gap_area == pytest.approx(
            sum(row.gap_area for row in rows), abs=1e-6 * area
        )
        assert gap_area / area == pytest.approx(1 - covered_fraction, abs=0.01)


def test_simplified_geometries_stay_within_tolerance(spark, tables):
    def is_within_tolerance(path, simplified_path):
        indices = [0]
        for vertex in simplified_path[1:-1]:
            indices.append(
                path.index(vertex, indices[-1] + 1)
                if vertex in path[indices[-1] + 1 :]
                else len(path)
            )
        segments = list(pairwise([*indices, len(path) - 1]))
        if (simplified_path[0], simplified_path[-1]) != (path[0], path[-1]) or indices[
            -1
        ] >= len(path):
            return False
        return all(
            plane.point_to_edge_distances(
                np.array(path[a : b + 1]).T, (*path[a], *path[b])
            ).max()
            <= 0.001
            for a, b in segments
        )

    originals = group_by(
        (row for row in tables.subscriptions if row.shape.ok),
        lambda row: (row.key, len(row.shape.vertices)),
    )
    result_df = features.simplify_subscriptions(spark, tables.folder)
    assert_same_rows(
        result_df.select("pk_and_model", "vertices_before"),
        [key for key, rows in originals.items() for _ in rows],
    )
    for row in result_df.collect():
        simplified = plane.parse(bytes(row.geometry))
        assert simplified.ok and len(simplified.vertices) == row.vertices_after
        source = next(
            shape
            for shape in (
                original.shape
                for original in originals[row.pk_and_model, row.vertices_before]
            )
            if shape.layout == simplified.layout
            and all(map(is_within_tolerance, shape.paths, simplified.paths))
        )
        reference_counts = [
            max(plane.douglas_peucker_count(p, 0.001), 4 * (kind == POLYGON))
            for kind, ps in source.parts
            for p in ps
        ]
        assert row.vertices_after <= 1.25 * sum(reference_counts)


def test_predicted_durations_beat_median_baseline_on_holdout(spark, tables):
    holdout = later_runs(tables)
    result_df = planning.predict_run_duration(spark, tables.folder)
    assert_same_rows(
        result_df.drop("predicted_ms"),
        [(run.run_id, run.duration_ms) for run in holdout.values()],
    )
    rows = result_df.collect()
    assert all(0 < row.predicted_ms < math.inf for row in rows)
    labelled_rows = [row for row in rows if 0 < (row.duration_ms or 0) < math.inf]
    if len(labelled_rows) >= 200:
        train_durations = {
            run.run_id: run.duration_ms or 0
            for run in tables.invocations
            if run.run_id not in holdout
        }
        median = statistics.median(
            duration for duration in train_durations.values() if 0 < duration < math.inf
        )
        log_error = sum(
            abs(math.log(row.predicted_ms / row.duration_ms)) for row in labelled_rows
        )
        assert (
            log_error
            <= sum(abs(math.log(median / row.duration_ms)) for row in labelled_rows) / 2
        )


def test_out_of_memory_risk_meets_minimum_auc_on_holdout(spark, tables):
    result_df = planning.predict_out_of_memory(spark, tables.folder)
    assert_same_rows(
        result_df.drop("risk"),
        [(run.run_id, run.out_of_memory) for run in later_runs(tables).values()],
    )
    risks = {
        label: np.array([row.risk for row in rows])
        for label, rows in group_by(result_df.collect(), lambda r: r[1]).items()
    }
    assert all(((0 <= values) & (values <= 1)).all() for values in risks.values())
    if min(len(risks.get(label, ())) for label in (True, False)) >= 10:
        assert (np.sign(risks[True][:, None] - risks[False]).mean() + 1) / 2 >= 0.9


def test_demand_clustering_assigns_nearest_centroid_and_beats_grid_baseline(
    spark, tables
):
    vertices_by_aoi = {
        key: np.array([v for shape in shapes for v in shape.vertices])
        for key, shapes in usable_shapes(tables).items()
    }
    result_df = planning.cluster_subscription_demand(spark, tables.folder)
    assert_same_rows(
        result_df.select("aoi_key", "x", "y"),
        [(key, *(v.min(0) + v.max(0)) / 2) for key, v in vertices_by_aoi.items()],
    )
    if rows := result_df.collect():
        clusters = {(row.cluster_id, row.centre_x, row.centre_y) for row in rows}
        assert len(clusters) == len({row.cluster_id for row in rows} & set(range(16)))
        points = np.array([(row.x, row.y) for row in rows])
        centres = np.array([cluster[1:] for cluster in clusters])
        squared_distances = (
            (points - [(row.centre_x, row.centre_y) for row in rows]) ** 2
        ).sum(1)
        assert squared_distances == pytest.approx(
            ((points[:, None] - centres) ** 2).sum(2).min(1)
        )
        cells = np.minimum(
            (points - points.min(0)) / np.ptp(points, axis=0) * 4, 3
        ).astype(int) @ (1, 4)
        assert (
            squared_distances.sum()
            <= sum(
                points[cells == cell].var(0).sum() * (cells == cell).sum()
                for cell in set(cells)
            )
            + 1e-9
        )


def test_all_files_are_scored_and_few_are_outliers(spark, tables):
    result_df = planning.flag_unusual_files(spark, tables.folder)
    assert_same_rows(
        result_df.select("source_file", "tile_rows"),
        [(file, len(rows)) for file, rows in tables.files.items()],
    )
    rows = result_df.collect()
    assert all(row.is_unusual == bool(row.reasons) == (row.score >= 4) for row in rows)
    assert sum(row.is_unusual for row in rows) <= len(rows) / 5


def test_all_pending_files_are_scored(spark, tables):
    tiles_by_file = group_by(tables.pending_tiles, lambda row: row.source_file)
    result_df = planning.screen_pending_files(spark, tables.folder)
    expected = [(file, len(rows), True) for file, rows in tiles_by_file.items()]
    assert_same_rows(
        result_df.selectExpr("source_file", "tile_rows", "is_unusual = (score >= 4)"),
        expected,
    )


def test_daily_reach_is_within_five_percent(spark, tables):
    by_date = group_by(tables.pairs, lambda pair: pair[1].landed_at.date()) | {
        None: tables.pairs
    }
    result_df = planning.approx_daily_reach(spark, tables.folder)
    assert_same_rows(
        result_df.select("landed_date", "pair_count"),
        [(day, len(pairs)) for day, pairs in by_date.items()],
    )
    for row in result_df.collect():
        for side, estimate in enumerate((row.aoi_count, row.tile_count)):
            assert estimate == pytest.approx(
                len({pair[side].key for pair in by_date[row.landed_date]} - {None}),
                rel=0.05,
                abs=2,
            )


def test_extent_quantiles_are_within_rank_tolerance(spark, tables):
    values = {}
    for name in ("tiles", "subscriptions"):
        for row in getattr(tables, name):
            xmin, ymin, xmax, ymax = bbox = np.array(row.box, float)
            if np.isfinite(bbox).all() and xmin <= xmax and ymin <= ymax:
                for measure, value in {
                    "width": xmax - xmin,
                    "height": ymax - ymin,
                    "bytes": len(row.geometry or b""),
                }.items():
                    values.setdefault((name, measure), []).append(value)
    result_df = planning.approx_extent_quantiles(spark, tables.folder)
    assert_same_rows(
        result_df.drop("estimate"),
        [(*key, p, len(group)) for key, group in values.items() for p in (50, 90, 99)],
    )
    for row in result_df.collect():
        assert_near_rank(
            row.estimate, values[row.table_name, row.measure], row.percent / 100, 0.001
        )


def test_notice_latency_quantiles_are_within_rank_tolerance(spark, tables):
    by_date = group_by(
        (row for rows in tables.submitted.values() for row in rows),
        lambda row: row.uploaded_at.date(),
    )
    rows = planning.approx_notice_latency(spark, tables.folder).collect()
    assert sorted(row.upload_date for row in rows) == sorted(by_date)
    for row in rows:
        delays_per_upload = [
            [
                sent_at - u.uploaded_at
                for sent_at in tables.success_times[u.object_path]
                if sent_at >= u.uploaded_at
            ]
            for u in by_date[row[0]]
        ]
        latencies = [
            min(delays) // MILLISECOND for delays in delays_per_upload if delays
        ]
        assert (row.upload_count, row.answered_count) == (
            len(delays_per_upload),
            len(latencies),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            if latencies:
                assert_near_rank(estimate, latencies, quantile, 0.005)
            else:
                assert estimate is None


def test_match_volume_is_estimated_from_a_bounded_sample(spark, tables):
    (row,) = planning.estimate_match_volume(spark, tables.folder).collect()
    tile_count = len(tables.tiles)
    max_sample_size = max(5000, len(tables.tiles) // 10)
    assert (row.tile_rows, row.subscription_rows) == (
        tile_count,
        len(tables.subscriptions),
    )
    assert row.sampled_rows <= max_sample_size and row.match_pairs <= row.box_pairs
    for estimate, pairs in (
        (row.box_pairs, list(box_pairs(tables.subscriptions, tables.tiles))),
        (row.match_pairs, tables.pairs),
    ):
        assert estimate == pytest.approx(
            len(pairs), rel=0.05 if tile_count > max_sample_size else 0
        )
