"""Expected results of the named queries, computed row by row. Each reference function is named after its query."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta
from types import SimpleNamespace
from urllib.parse import unquote_plus

from tests.support import plane, shapes
from tests.support.tables import (
    box_pairs,
    group_by,
    match,
    sort_nulls_first,
    tile_lists,
)

MILLISECOND = timedelta(milliseconds=1)


def _all_feature_rows(t):
    return [("tiles", row, row.source_file) for row in t.tiles] + [
        ("subscriptions", row, None) for row in t.subscriptions
    ]


def _bbox_error(row):
    if any(value is None or math.isnan(value) for value in row.box):
        return "missing"
    xmin, ymin, xmax, ymax = row.box
    if xmin > xmax or ymin > ymax:
        return "inverted"
    return (
        None
        if all(xmin <= x <= xmax and ymin <= y <= ymax for x, y in row.shape.vertices)
        else "too_small"
    )


def connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def _key_pairs(pairs):
    return {
        (aoi.key, tile.key)
        for aoi, tile in pairs
        if aoi.key is not None and tile.key is not None
    }


def _changes_by_key(t):
    changes = {
        row.change_id: row
        for row in t.subscription_changes
        if row.change_type in ("put", "delete")
    }
    return group_by(
        sorted(changes.values(), key=lambda row: (row.changed_at, row.change_id)),
        lambda row: row.key,
    )


def tiles_per_aoi(t):
    return tile_lists(t.pairs)


def tiles_per_aoi_paged(t):
    for key, tiles in tile_lists(t.pairs):
        yield from (
            (key, start // 1000, tiles[start : start + 1000])
            for start in range(0, len(tiles), 1000)
        )


def intersects_join(t):
    return [(aoi.key, tile.key, tile.source_file) for aoi, tile in t.pairs]


def classify_matches(t):
    return [
        (aoi.key, tile.key, plane.relation(aoi.shape, tile.shape))
        for aoi, tile in t.pairs
    ]


def matches_lost_to_boxes(t):
    return [
        (
            aoi.key,
            tile.key,
            tile.source_file,
            bool(_bbox_error(aoi)),
            bool(_bbox_error(tile)),
        )
        for aoi, tile in match(t.subscriptions, t.tiles, lambda row: row.shape.envelope)
        if not plane.boxes_overlap(aoi.box, tile.box)
    ]


def match_territory_tiles(t):
    return tile_lists(match(t.subscriptions, t.territories))


def match_city_boundaries(t):
    cities = [
        SimpleNamespace(key=row.id, shape=row.shape, box=row.shape.envelope)
        for row in t.city_boundaries
    ]
    return tile_lists(match(t.territories, cities))


def territory_tile_counts(t):
    assignments = [
        (territory.key, tile) for territory, tile in match(t.territories, t.tiles)
    ]
    matched_ids = {id(tile) for _, tile in assignments}
    assignments += [(None, tile) for tile in t.tiles if id(tile) not in matched_ids]
    groups = group_by(
        assignments,
        lambda item: (
            item[0],
            item[1].key.partition("_")[2] if "_" in (item[1].key or "") else None,
        ),
    )
    for key, group in groups.items():
        yield *key, len(group), len({tile.source_file for _, tile in group}), max(
            tile.landed_at for _, tile in group
        )


def aois_per_tile(t):
    pairs_by_tile = group_by(t.pairs, lambda pair: (pair[1].source_file, pair[1].key))
    for key, row_count in Counter(
        (tile.source_file, tile.key) for tile in t.tiles
    ).items():
        yield *key, row_count, sort_nulls_first(
            {aoi.key for aoi, _ in pairs_by_tile[key]}
        )


def subscription_activity(t):
    pairs_by_aoi = group_by(t.pairs, lambda pair: pair[0].key)
    for key, row_count in Counter(row.key for row in t.subscriptions).items():
        tiles = [tile for _, tile in pairs_by_aoi[key]]
        times = [tile.landed_at for tile in tiles]
        distinct_counts = len({tile.key for tile in tiles} - {None}), len(
            {tile.source_file for tile in tiles}
        )
        yield key, row_count, len(tiles), *distinct_counts, min(
            times, default=None
        ), max(times, default=None)


def overlapping_subscriptions(t):
    keyed_rows = [row for row in t.subscriptions if row.key is not None]
    counts = Counter(
        (a.key, b.key) for a, b in match(keyed_rows, keyed_rows) if a.key < b.key
    )
    return [(*keys, count) for keys, count in counts.items()]


def file_match_profile(t):
    candidates = group_by(
        box_pairs(t.subscriptions, t.tiles), lambda pair: pair[1].source_file
    )
    for file, tiles in t.files.items():
        geometry_bytes = sum(
            len(row.geometry or b"") for pair in candidates[file] for row in pair
        )
        pairs = t.pairs_of([file])
        yield file, len(tiles), len(candidates[file]), len(pairs), geometry_bytes, len(
            {aoi.key for aoi, _ in pairs}
        )


def tile_mosaics(t):
    valid_tiles = [tile for tile in t.tiles if tile.key and tile.shape.ok]
    for component in connected_components(
        {tile.key for tile in valid_tiles}, _key_pairs(match(valid_tiles, valid_tiles))
    ):
        min_key = min(component)
        yield from ((key, min_key, len(component)) for key in component)


def subscription_groups(t):
    edges = [
        (("aoi", aoi), ("tile", tile))
        for aoi, tile in _key_pairs(t.pairs)
        if aoi and tile
    ]
    for component in connected_components(
        {("aoi", row.key) for row in t.subscriptions if row.key}
        | {b for _, b in edges},
        edges,
    ):
        keys = [key for node_type, key in component if node_type == "aoi"]
        yield from (
            (key, min(keys), len(keys), len(component) - len(keys)) for key in keys
        )


def impact_messages(entries, limit):
    """Recursively halve sorted (aoi, tile) entries until each chunk fits in ``limit`` bytes or has one entry."""
    if len(entries) > 1 and entry_bytes(entries) > limit:
        return impact_messages(entries[: len(entries) // 2], limit) + impact_messages(
            entries[len(entries) // 2 :], limit
        )
    return [entries] if entries else []


def entry_bytes(entries):
    return sum(8 + len(f"{aoi or ''}{tile or ''}".encode()) for aoi, tile in entries)


def split_impact_notices(t):
    entries = sorted(
        {(aoi.key, tile.key) for aoi, tile in t.pairs},
        key=lambda keys: [(k is not None, k) for k in keys],
    )
    return [
        (i, len(chunk), entry_bytes(chunk), *chunk[0])
        for i, chunk in enumerate(impact_messages(entries, 262_144))
    ]


def handle_queue_batches(t):
    for batch_id, messages in t.batches.items():
        if not any(map(t.is_bad, messages)):
            pairs = t.pairs_of(path for message in messages for path in message.paths)
            yield from ((batch_id, *row) for row in tile_lists(pairs))


def status_notices(t):
    for batch_id, messages in t.batches.items():
        parsed_count = next(
            (i for i, message in enumerate(messages) if message.arrivals is None),
            len(messages),
        )
        files = [path for message in messages[:parsed_count] for path in message.paths]
        if files or parsed_count < len(messages):
            yield batch_id, (
                "failed" if any(map(t.is_bad, messages)) else "succeeded"
            ), files


def result_receipts(t):
    row_counts = Counter(batch_id for batch_id, *_ in handle_queue_batches(t))
    for batch_id, status, files in status_notices(t):
        yield f"batch-{batch_id}", (
            "delivered" if status == "succeeded" else status
        ), len(files), row_counts[batch_id], None


def retry_batches_by_message(t):
    for batch_id, messages in t.batches.items():
        rows_read = sum(
            len(t.files.get(path, ())) for message in messages for path in message.paths
        )
        if len(messages) > 1 and (rows_read > 1000 or any(map(t.is_bad, messages))):
            status = None
            for message in messages:
                message_status = (
                    "failed"
                    if t.is_bad(message)
                    else "succeeded" if message.paths else "skipped"
                )
                status = (
                    "untried" if status in ("failed", "untried") else message_status
                )
                pairs = t.pairs_of(message.paths)
                counts = (
                    (len(pairs), len(tile_lists(pairs)))
                    if status == "succeeded"
                    else (None, None)
                )
                yield batch_id, message.batch_pos, status, message.paths, *counts


def decoded(key):
    try:
        return (
            key
            if re.search("%(?![0-9A-Fa-f]{2})", key)
            else unquote_plus(key, errors="strict")
        )
    except UnicodeDecodeError:
        return key


def redrive_exhausted_messages(t):
    for message_id, deliveries in group_by(
        t.queue_messages, lambda row: row.message_id
    ).items():
        latest = max(deliveries, key=lambda row: (row.batch_id, row.batch_pos))
        if len(deliveries) >= 10 and latest.arrivals is None:
            yield message_id, None, "malformed", None
        elif len(deliveries) >= 10:
            for path in {
                f"s3://{bucket}/{decoded(key)}" for bucket, key in latest.arrivals
            }:
                yield message_id, path, t.fault(path) or "recovered", (
                    None if t.fault(path) else len(t.pairs_of([path]))
                )


def compare_isolated(t):
    for path in t.submitted:
        results = [] if t.fault(path) else tile_lists(t.pairs_of([path]))
        yield from (
            (path, "failed" if t.fault(path) else "succeeded", *row)
            for row in results or [(None, [])]
        )


def resume_unfinished_files(t):
    latest_upload = {
        path: max(row.uploaded_at for row in rows) for path, rows in t.submitted.items()
    }
    return tile_lists(
        t.pairs_of(
            path
            for path in latest_upload
            if all(sent_at < latest_upload[path] for sent_at in t.success_times[path])
        )
    )


def prepare_features(t):
    return [(row.id, row.geometry, *row.shape.envelope) for row in t.city_boundaries]


def validate_features(t):
    return [
        (table, row.key, file, row.shape.state)
        for table, row, file in _all_feature_rows(t)
    ]


def repair_stored_boxes(t):
    invalid_rows = [
        (table, row, file)
        for table, row, file in _all_feature_rows(t)
        if row.shape.ok and _bbox_error(row)
    ]
    return [
        (table, row.key, file, _bbox_error(row), *row.shape.envelope)
        for table, row, file in invalid_rows
    ]


def publish_subscriptions(t):
    return [
        (row.key, row.shape.iso, *row.shape.envelope)
        for row in t.subscriptions
        if row.shape.state != "unreadable"
    ]


def write_geoparquet(t):
    readable_tiles = [row for row in t.tiles if row.shape.state != "unreadable"]
    return [
        (row.key, row.source_file, row.shape.iso, *row.shape.envelope)
        for row in readable_tiles
    ]


def search_tile_archive(t):
    aoi = plane.parse(
        shapes.encode(shapes.polygon("-100.25 34.25, -100.25 -40, 0 0, 60 60"))
    )
    tiles_in_range = [
        tile
        for tile in t.tiles
        if datetime(2025, 3, 8) <= tile.landed_at < datetime(2025, 3, 22)
    ]
    pairs = match([SimpleNamespace(shape=aoi, box=aoi.envelope)], tiles_in_range)
    return [(tile.key, tile.source_file, tile.landed_at) for _, tile in pairs]


def duplicate_footprints(t):
    valid_tiles = [tile for tile in t.tiles if tile.key is not None and tile.shape.ok]
    for vertices, tiles in group_by(
        valid_tiles, lambda tile: frozenset(tile.shape.vertices)
    ).items():
        if len(keys := sorted({tile.key for tile in tiles})) > 1:
            yield keys, len(tiles), len(vertices), *tiles[0].shape.envelope[:2]


def build_quadtree_cells(points, max_rows, depth=0, cell_x=0, cell_y=0):
    width, height = 360 / 2**depth, 180 / 2**depth
    left = cell_x * width - 180
    bottom = cell_y * height - 90
    cell_points = [
        (x, y)
        for x, y in points
        if left <= x < left + width and bottom <= y < bottom + height
    ]
    if len(cell_points) > max_rows and depth < 24:
        quadrants = [
            (2 * cell_x + dx, 2 * cell_y + dy) for dx in (0, 1) for dy in (0, 1)
        ]
        return [
            cell
            for quadrant in quadrants
            for cell in build_quadtree_cells(
                cell_points, max_rows, depth + 1, *quadrant
            )
        ]
    return [(depth, cell_x, cell_y, len(cell_points))] if cell_points else []


def split_dense_cells(t):
    bboxes = [tile.box for tile in t.tiles if None not in tile.box]
    return build_quadtree_cells(
        [((xmin + xmax) / 2, (ymin + ymax) / 2) for xmin, ymin, xmax, ymax in bboxes],
        1000,
    )


def subscriber_notice_delay(t):
    delay_ms_by_file = {}
    for file, tiles in t.files.items():
        landed_at = max(tile.landed_at for tile in tiles)
        delay_ms_by_file[file] = min(
            (
                (sent_at - landed_at) // MILLISECOND
                for sent_at in t.success_times[file]
                if sent_at >= landed_at
            ),
            default=None,
        )
    for key, pairs in group_by(t.pairs, lambda pair: pair[0].key).items():
        delays_ms = [
            delay_ms_by_file[file] for file in {tile.source_file for _, tile in pairs}
        ]
        yield key, len(delays_ms), delays_ms.count(None), sort_nulls_first(delays_ms)[
            -1
        ]


def backfill_changed_subscriptions(t):
    changes = _changes_by_key(t)
    old_pairs = {keys for keys in _key_pairs(t.pairs) if keys[0] in changes}
    new_pairs = _key_pairs(
        match(
            [rows[-1] for rows in changes.values() if rows[-1].change_type == "put"],
            t.tiles,
        )
    )
    return [(*keys, "gained") for keys in new_pairs - old_pairs] + [
        (*keys, "lost") for keys in old_pairs - new_pairs
    ]


def merge_match_ledger(t):
    for keys, pairs in group_by(
        t.pairs, lambda pair: (pair[0].key, pair[1].key)
    ).items():
        arrivals = sorted((tile.landed_at, tile.source_file) for _, tile in pairs)
        if None not in keys:
            yield *keys, len({file for _, file in arrivals}), arrivals[0][0], *arrivals[
                -1
            ]


def upsert_tile_catalog(t):
    for key, tiles in group_by(
        (tile for tile in t.tiles if tile.key is not None and tile.shape.ok),
        lambda row: row.key,
    ).items():
        versions = sorted(
            (tile.landed_at, tile.source_file, tile.geometry) for tile in tiles
        )
        yield key, *reversed(versions[-1]), versions[0][0], len(
            {tile.source_file for tile in tiles}
        )


def stream_compare(t):
    for message_id, path in {
        (message.message_id, path)
        for message in t.queue_messages
        for path in message.paths
    }:
        if not t.fault(path):
            yield from (
                (message_id, path, *row) for row in tile_lists(t.pairs_of([path]))
            )


def stream_landed_files(t):
    return [(file, *row) for file in t.files for row in tile_lists(t.pairs_of([file]))]


def stream_compare_current_subscriptions(t):
    changes = _changes_by_key(t)
    upserts = [
        row for rows in changes.values() for row in rows if row.change_type == "put"
    ]
    for aoi, tile in t.pairs + match(upserts, t.tiles):
        applied_change_ids = [None] + [
            row.change_id
            for row in changes.get(aoi.key, ())
            if row.changed_at <= tile.landed_at
        ]
        if applied_change_ids[-1] == getattr(aoi, "change_id", None):
            yield aoi.key, tile.key, tile.source_file, applied_change_ids[-1]


def stream_first_matches(t):
    return _key_pairs(t.pairs)


def stream_aoi_digests(t):
    for key, pairs in group_by(
        t.pairs, lambda pair: (pair[0].key, pair[1].landed_at.date())
    ).items():
        yield *key, len(pairs), sorted({tile.key for _, tile in pairs} - {None}), max(
            tile.landed_at for _, tile in pairs
        )
