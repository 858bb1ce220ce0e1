"""Load Parquet tables as Python rows and compute the intermediate data shared by many expected results."""

import json
from collections import Counter, defaultdict
from functools import cached_property
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tests.support import plane
from tests.support.samples import LANDING, PREFIX, SCHEMAS


def sort_nulls_first(values):
    return sorted(values, key=lambda value: (value is not None, value))


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _normalize_value(value, digits):
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item, digits) for item in value)
    if isinstance(value, float):
        return f"{value + 0.0:.{digits}g}"
    return bytes(value) if isinstance(value, bytearray) else value


def assert_same_rows(df, expected_rows, digits=17):
    """Assert that a DataFrame's rows equal the expected tuples, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(_normalize_value(row, digits) for row in rows)
        for rows in (df.collect(), expected_rows)
    )
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def box_pairs(aois, tiles, get_bbox=lambda row: row.box):
    bboxes = np.array([get_bbox(tile) for tile in tiles], float).reshape(-1, 4).T
    for aoi in aois:
        xmin, ymin, xmax, ymax = np.array(get_bbox(aoi), float)
        overlaps = (
            (xmin <= bboxes[2])
            & (xmax >= bboxes[0])
            & (ymin <= bboxes[3])
            & (ymax >= bboxes[1])
        )
        yield from ((aoi, tiles[index]) for index in np.flatnonzero(overlaps))


def match(aois, tiles, get_bbox=lambda row: row.box):
    return [
        (aoi, tile)
        for aoi, tile in box_pairs(aois, tiles, get_bbox)
        if plane.intersects(aoi.shape, tile.shape)
    ]


def tile_lists(pairs):
    groups = group_by(pairs, lambda pair: pair[0].key)
    return [
        (key, sort_nulls_first(tile.key for _, tile in group))
        for key, group in groups.items()
    ]


def _parse_arrivals(body):
    """Return the (bucket, key) of each object created under the landing prefix, or None for a malformed message."""
    try:
        event = json.loads(json.loads(body)["Message"])
        records = [] if event.get("Event") == "s3:TestEvent" else event["Records"]
        locations = [
            (record["s3"]["bucket"]["name"], record["s3"]["object"]["key"])
            for record in records
        ]
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    if not isinstance(records, list) or not all(
        isinstance(value, str) for loc in locations for value in loc
    ):
        return None
    created = [
        loc
        for loc, record in zip(locations, records)
        if str(record.get("eventName")).startswith("ObjectCreated:")
    ]
    return [
        (bucket, key) for bucket, key in created if key.startswith(f"{PREFIX}/compare/")
    ]


class Tables:
    """Expose each table as an attribute holding its rows. Feature rows also have ``key``, ``shape`` and ``box``."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            table = pq.read_table(f"{folder}/{name}.parquet")
            self._database.register(name, table)
            setattr(self, name, [self.as_row(record) for record in table.to_pylist()])

    @staticmethod
    def as_row(record):
        row = SimpleNamespace(**record)
        if "geometry" in record:
            row.key, row.shape = record.get(
                "pk_and_model", record.get("id")
            ), plane.parse(row.geometry)
            row.box = tuple(
                (record.get("geometry_bbox") or dict.fromkeys(range(4))).values()
            )
        if "receipt_handle" in record:
            row.arrivals = _parse_arrivals(row.body)
            row.paths = [f"s3://{bucket}/{key}" for bucket, key in row.arrivals or ()]
        return row

    def sql(self, query):
        return self._database.sql(query)

    @cached_property
    def pairs(self):
        return match(self.subscriptions, self.tiles)

    @cached_property
    def pairs_by_file(self):
        return group_by(self.pairs, lambda pair: pair[1].source_file)

    @cached_property
    def files(self):
        return dict(group_by(self.tiles, lambda tile: tile.source_file))

    @cached_property
    def submitted(self):
        return group_by(
            (row for row in self.uploads if row.object_path.startswith(LANDING)),
            lambda row: row.object_path,
        )

    @cached_property
    def batches(self):
        return group_by(
            sorted(self.queue_messages, key=lambda row: row.batch_pos),
            lambda row: row.batch_id,
        )

    @cached_property
    def success_times(self):
        times_by_file = defaultdict(list)
        for notice in self.notices:
            try:
                attributes = json.loads(notice.body)["MessageAttributes"]
                status, files = attributes["status"]["Value"], json.loads(
                    attributes["source_files"]["Value"]
                )
            except (ValueError, TypeError, KeyError):
                continue
            if (
                status == "succeeded"
                and isinstance(files, list)
                and all(isinstance(file, str) for file in files)
            ):
                for file in files:
                    times_by_file[file].append(notice.sent_at)
        return times_by_file

    @cached_property
    def _uploaded(self):
        return {row.object_path for row in self.uploads}

    def fault(self, path):
        if path not in self._uploaded:
            return "missing"
        return (
            "unreadable"
            if any(
                tile.shape.state == "unreadable" for tile in self.files.get(path, ())
            )
            else None
        )

    def is_bad(self, message):
        return message.arrivals is None or any(map(self.fault, message.paths))

    def pairs_of(self, paths):
        return [pair for path in paths for pair in self.pairs_by_file[path]]
