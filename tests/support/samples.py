"""Small tables full of awkward rows. All messages, paths and damaged values here are made up for the tests."""

import json
import math
import random
import struct
from datetime import datetime, timedelta
from itertools import count
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import shapes
from tests.support.shapes import INF, NAN

BUCKET, PREFIX = "geo-example", "demo"
LANDING = f"s3://{BUCKET}/{PREFIX}/compare/"
START = datetime(2025, 3, 1)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_BOX = ("xmin", "ymin", "xmax", "ymax")
_FEATURES = {
    "pk_and_model": _TEXT,
    "geometry": pa.binary(),
    "geometry_bbox": pa.struct(dict.fromkeys(_BOX, pa.float32())),
}
SCHEMAS = {
    "tiles": _FEATURES | {"source_file": _TEXT, "landed_at": _TIME},
    "pending_tiles": _FEATURES | {"source_file": _TEXT, "uploader": _TEXT},
    "subscriptions": _FEATURES,
    "territories": _FEATURES,
    "subscription_changes": {
        "change_id": pa.int64(),
        "change_type": _TEXT,
        **_FEATURES,
        "changed_at": _TIME,
    },
    "city_boundaries": {"id": _TEXT, "city_name": _TEXT, "geometry": pa.binary()},
    "uploads": {"upload_id": pa.int64(), "object_path": _TEXT, "size_bytes": pa.int64()}
    | {"etag": _TEXT, "uploader": _TEXT, "uploaded_at": _TIME},
    "queue_messages": {
        "receipt_handle": _TEXT,
        "message_id": _TEXT,
        "batch_id": pa.int64(),
        "batch_pos": pa.int32(),
    }
    | {
        "body": _TEXT,
        "attributes": pa.struct({"sent_timestamp": _TEXT}),
        "event_source_arn": _TEXT,
        "received_at": _TIME,
    },
    "notices": {"message_id": _TEXT, "body": _TEXT, "sent_at": _TIME},
    "invocations": {
        "run_id": pa.int64(),
        "function_name": _TEXT,
        "started_at": _TIME,
        "memory_limit_mb": pa.int32(),
    }
    | {"cold_start": pa.bool_(), "message_count": pa.int32(), "input_bytes": pa.int64()}
    | {"duration_ms": pa.float64(), "failed": pa.bool_(), "out_of_memory": pa.bool_()},
}

_SQUARE = shapes.encode(shapes.rectangle(0, 0, 1, 1))
UNREADABLE = [
    b"",
    b"POINT (1 1)",
    _SQUARE[:-1],
    _SQUARE + b"\x00",
    b"\x02" + _SQUARE[1:],
    struct.pack("<BII", 1, 99, 0),
    struct.pack("<BII", 1, 4003, 0),
    struct.pack("<BII", 1, shapes.POLYGON, 2**32 - 1),
    struct.pack("<BII", 1, shapes.LINE, 2**32 - 1),
    struct.pack("<BIII", 1, shapes.POLYGON, 1, 0),
    shapes.encode(shapes.point(1, NAN)),
    shapes.encode(shapes.line("1 1")),
    shapes.encode(shapes.line([(0, 0), (INF, 1)])),
    shapes.encode(shapes.polygon("0 0, 1 1")),
    shapes.encode((shapes.POLYGON, [[(0, 0), (1, 0), (1, 1), (0, 1)]])),
    shapes.encode((shapes.MULTIPOINT, [shapes.line("0 0, 1 1")])),
]
EMPTY = [
    shapes.encode(shape)
    for shape in (
        shapes.point(NAN, NAN),
        shapes.line([]),
        shapes.polygon(),
        shapes.collection(),
        shapes.collection(shapes.polygon(), shapes.multi(shapes.point(NAN, NAN))),
    )
]


def at(seconds=0, days=0):
    return START + timedelta(days=days, seconds=seconds)


def as_arrow(table_name, rows):
    """Convert row tuples to an Arrow table using the schema for ``table_name``."""
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(SCHEMAS[table_name].items())
        }
    )


def write(path, table_name, rows, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table_name, rows), path, **options)
    return str(path)


def make_s3_record(
    name, event="ObjectCreated:Put", folder=f"{PREFIX}/compare/", **metadata
):
    return {
        "eventName": event,
        "s3": {
            "bucket": {"name": BUCKET},
            "object": {"key": folder + name, **metadata},
        },
    }


def envelope(event):
    return json.dumps({"Type": "Notification", "Message": json.dumps(event)})


def make_s3_notification(*names, **record_kwargs):
    return envelope(
        {"Records": [make_s3_record(name, **record_kwargs) for name in names]}
    )


TEST_BODY = envelope({"Event": "s3:TestEvent", "Records": "ignored"})
MALFORMED = {
    "bad_body": [
        None,
        "",
        "ping",
        '"text"',
        "null",
        f"[{make_s3_notification('a')}]",
        make_s3_notification("a")[:-3],
    ]
    + [
        make_s3_notification("a") + suffix
        for suffix in (" x", "}", ',"more":{}', make_s3_notification("b"))
    ]
    + ["{'Message': '{}'}"],
    "bad_message": [
        "{}",
        '{"message": "{}"}',
        '{"Message": {"Records": []}}',
        '{"Message": "{} {}"}',
        envelope([1]),
    ],
    "no_records": [
        envelope(event)
        for event in (
            {},
            {"Records": "none"},
            {"Records": make_s3_record("a")},
            {"Event": "s3:testevent"},
        )
    ],
    "bad_record": [
        envelope({"Records": [make_s3_record("a"), bad_record]})
        for bad_record in (
            None,
            1,
            "text",
            {},
            {"s3": {"bucket": {"name": BUCKET}, "object": {"key": 7}}},
        )
    ],
}


def make_delivery(
    message_id, batch_id, batch_pos, body, received_at=START, sent_timestamp=None
):
    return (
        f"handle-{batch_id}-{batch_pos}",
        message_id,
        batch_id,
        batch_pos,
        body,
        (sent_timestamp,),
        "queue",
        received_at,
    )


def upload(upload_id, name, uploaded_at=START, uploader="crew", size_bytes=10):
    return upload_id, LANDING + name, size_bytes, "tag", uploader, uploaded_at


def make_notice_body(status, files, **attributes):
    attributes |= {
        "status": status,
        "source_files": files if isinstance(files, str) else json.dumps(files),
    }
    return json.dumps(
        {
            "MessageAttributes": {
                name: {"Type": "String", "Value": value}
                for name, value in attributes.items()
            }
        }
    )


def make_perturbed_ring(x, y, radius, n_points):
    angles = [2 * math.pi * i / n_points for i in range(n_points)]
    return [
        (x + radius * (1 + math.sin(9 * a) / 8) * math.cos(a), y + radius * math.sin(a))
        for a in angles
    ]


def _make_edge_case_feature(rng, key, size, spread):
    shape = shapes.random_shape(
        rng, rng.randint(-spread, spread), rng.randint(-spread, spread), size, step=0.25
    )
    xmin, ymin, xmax, ymax = bbox = shapes.envelope(shape)
    bad_bboxes = [
        None,
        (xmin, None, xmax, ymax),
        (xmin, ymin, NAN, ymax),
        (xmax + 0.25, ymin, xmin, ymax),
    ]
    bad_bboxes += [
        (xmin, ymin, xmin, ymin),
        (xmin + 9, ymin, xmax + 9, ymax),
        (-INF, ymin, INF, ymax),
        (-180, -90, 180, 90),
    ]
    return (
        (
            rng.choice(
                [None, "", " 1_a", "1_A", "é_a", "\U0001f5fa_b", "～_b", "plain"]
            )
            if rng.random() < 0.1
            else key
        ),
        (
            rng.choice([None, *EMPTY])
            if rng.random() < 0.05
            else shapes.random_encoding(rng, shape)
        ),
        rng.choice(bad_bboxes) if rng.random() < 0.15 else bbox,
    )


def _feature_tables(rng, filenames):
    tiles = []
    for file_index, name in enumerate(filenames[:-3]):
        for _ in range(rng.randint(1, 14)):
            landed_at = at(rng.choice((0, 0, 0, 60)), days=file_index % 25)
            tiles.append(
                (
                    *_make_edge_case_feature(
                        rng, f"{rng.randint(0, 300)}_{rng.choice('ab')}", 4, 28
                    ),
                    LANDING + name,
                    landed_at,
                )
            )
    tiles += [
        (f"bad_{i}", wkb, (0, 0, 1, 1), LANDING + filenames[i % 3], at())
        for i, wkb in enumerate(UNREADABLE)
    ]
    tiles += [
        (f"copy_{i}", *row[1:]) for i, row in enumerate(rng.sample(tiles, 20))
    ] + rng.sample(tiles, 20)
    duplicate_wkb = shapes.encode(shapes.rectangle(70, 70, 71, 71))
    tiles += [
        (key, duplicate_wkb, (71, 70, 70, 71), LANDING + filenames[5], at())
        for key in ("twin_a", "twin_b")
    ]

    subscriptions = [
        _make_edge_case_feature(rng, f"{rng.randint(0, 60)}_aoi", 10, 44)
        for _ in range(70)
    ]
    subscriptions += rng.sample(subscriptions, 8) + [
        ("broken", UNREADABLE[2], (-5, -5, 5, 5))
    ]
    subscriptions += [
        shapes.feature("detailed", shapes.polygon(make_perturbed_ring(5, 5, 1.5, 90)))
    ]
    subscriptions += [
        shapes.feature("far", shapes.line("150 -80, 151 -79")),
        shapes.feature("flat", shapes.polygon("0 0, 1 3, 2 6")),
    ]

    changes = []
    for change_id in range(50):
        change_type = rng.choice(("put", "put", "put", "delete", "PUT"))
        _, *geometry_fields = (
            _make_edge_case_feature(rng, None, 10, 30)
            if change_type != "delete"
            else (None,) * 3
        )
        changes.append(
            (
                change_id,
                change_type,
                f"{rng.randint(50, 70)}_aoi",
                *geometry_fields,
                at(rng.choice((0, 60)), rng.randint(0, 6) * 4),
            )
        )
    regions = [
        shapes.polygon(
            make_perturbed_ring(-3, 0, 4, 300), make_perturbed_ring(-3, 0, 2, 40)
        ),
        shapes.rectangle(0, -6, 6, 0),
    ]
    regions.append(
        shapes.multi(
            shapes.rectangle(0, 0, 6, 6), shapes.rectangle(-3.5, -0.5, -2.5, 0.5)
        )
    )
    return {
        "tiles": tiles,
        "subscriptions": subscriptions,
        "subscription_changes": changes + rng.sample(changes, 5),
        "territories": [
            shapes.feature(f"region_{i}", shape) for i, shape in enumerate(regions)
        ],
        "city_boundaries": [
            (f"city {i}", None, row[1]) for i, row in enumerate(tiles[::3])
        ],
    }


def _queue(rng, filenames):
    def make_random_record():
        name = rng.choice([*filenames, "never uploaded", "100%", "%FF", "%+1"])
        event = rng.choice(
            ["ObjectCreated:Put"] * 6
            + ["ObjectRemoved:Delete", "LifecycleExpiration:Delete", "Tag", None]
        )
        metadata = {
            "sequencer": rng.choice(
                ["0A", "a", "9F", "100", "00FF", "0", "xyz", "1\n"]
            ),
            "size": 5,
            "eTag": "tag",
        }
        encoded_name = name if "%" in name else quote_plus(name)
        folder = rng.choice([f"{PREFIX}/compare/"] * 9 + [f"{PREFIX}/subs/"])
        return make_s3_record(
            encoded_name,
            event,
            folder,
            **{key: value for key, value in metadata.items() if rng.random() < 0.8},
        )

    bodies = [
        envelope(
            {
                "Records": [
                    make_random_record() for _ in range(rng.choice((0, 1, 1, 1, 3)))
                ]
            }
        )
        for _ in range(110)
    ]
    bodies += [TEST_BODY] * 4 + [body for group in MALFORMED.values() for body in group]
    bodies += [
        f" {make_s3_notification(filenames[6])}\n",
        make_s3_notification(*[filenames[7]] * 150),
    ]
    deliveries = [
        (f"m{i}", body)
        for i, body in enumerate(bodies)
        for _ in range(rng.choice([1] * 8 + [2]))
    ]
    exhausted_bodies = [
        make_s3_notification(
            quote_plus(filenames[10]), filenames[0], "gone", filenames[-1]
        ),
        "ping",
        TEST_BODY,
    ]
    deliveries += [
        (f"stuck{i}", body)
        for i, body in enumerate(exhausted_bodies)
        for _ in range(10 + i)
    ] + [("nearly", "ping")] * 9
    rng.shuffle(deliveries)
    rows, batch_id, batch_pos = [], 0, 0
    for message_id, body in deliveries:
        batch_id, batch_pos = (
            (batch_id + 1, 0) if rng.random() < 0.5 else (batch_id, batch_pos + 1)
        )
        sent_timestamp = rng.choice(
            [None, "", " 1", "12\n", "-5", "9" * 16, "1740787200000", "1740799200123"]
        )
        rows.append(
            make_delivery(
                message_id,
                batch_id,
                batch_pos,
                body,
                at(rng.randint(0, 40) * 450.0005),
                sent_timestamp,
            )
        )
    return rows


def _notices(rng, filenames):
    errors = [
        "Trace\nOSError: gone: really\n \t\r\n",
        " \tMemoryError \r",
        "\n \n",
        "",
        ": nameless",
        "Trace\nOSError",
    ]
    bodies = []
    for _ in range(90):
        files = [
            LANDING + name
            for name in rng.choices(filenames[2:-2], k=rng.choice((0, 1, 1, 2, 4)))
        ]
        status = rng.choice(("succeeded", "failed"))
        attributes = (
            {"s3_output_path": f"out/{rng.randint(0, 9)}"}
            if status == "succeeded"
            else {"error": rng.choice(errors)}
        )
        bodies.append(
            make_notice_body(
                status, files, **(attributes if rng.random() < 0.8 else {})
            )
        )
    bodies += [
        make_notice_body(
            "failed",
            [LANDING + filenames[0]] * 2 + ["elsewhere"] * (i > 0),
            error=f"E{i}",
        )
        for i in range(10)
    ]
    bodies += [
        make_notice_body("failed", files)
        for files in ('["a", 1]', '["a", null]', '"a"', '["a"] x', "[", '{"a": "b"}')
    ]
    bodies += [
        make_notice_body("Failed", []),
        make_notice_body("failed", []) + "}",
        "{}",
        "ping",
    ]
    rows = [
        (
            f"n{i}",
            body,
            at(rng.choice((0, 1, 300, 300.000001, 600)), rng.choice((0, 0, 20))),
        )
        for i, body in enumerate(bodies)
    ]
    return rows + rng.sample(rows, 10)


def _runs(rng):
    rows = []
    for run_id in range(900):
        memory_mb = rng.choice((3072, 10240))
        is_cold_start = rng.random() < 0.2
        message_count = rng.randint(1, 30)
        input_bytes = int(message_count * rng.lognormvariate(8.5, 0.8))
        duration_ms = (
            400 + 2000 * is_cold_start + input_bytes / 15
        ) * rng.lognormvariate(0, 0.15)
        input_features = (
            memory_mb,
            is_cold_start,
            message_count,
            input_bytes if rng.random() < 0.97 else None,
        )
        outcome = (
            (
                duration_ms
                if rng.random() < 0.95
                else rng.choice((None, NAN, INF, 0.0, -1.0))
            ),
            rng.random() < 0.1,
            (
                input_bytes * rng.lognormvariate(0, 0.2) > 50 * memory_mb
                if rng.random() < 0.97
                else None
            ),
        )
        started_at = at(rng.randint(0, 60) * 30 + 7200, rng.choice((0, 8, 21)))
        rows.append(
            (
                run_id,
                rng.choice((f"{PREFIX}_compare", "other")),
                started_at,
                *input_features,
                *outcome,
            )
        )
    return rows + rng.sample(rows, 30)


def write_awkward_tables(folder, seed=1):
    rng, upload_ids = random.Random(seed), count()
    filenames = (
        [f"sheet_{i}.parquet" for i in range(10)]
        + ["a b[1]+é.parquet"]
        + [f"strip_{i}" for i in range(25)]
    )
    uploads = [
        upload(
            next(upload_ids),
            name,
            at(rng.choice((0, 0, 300, 600.000001, 900)), rng.choice((0, 0, 6, 20))),
            *metadata,
        )
        for name in filenames[:8] + filenames[9:] + filenames[4:8]
        for metadata in [(rng.choice(("crew", "Crew", None)), rng.choice((None, 7)))]
    ]
    non_landing_paths = [
        f"s3://{BUCKET}/{PREFIX}/intersects/old",
        f"s3://{BUCKET}/Demo/compare/a",
        "s3://b",
        "s3://b/c",
        "b/c/",
        "s3://b//d/",
    ]
    uploads += [
        (next(upload_ids), path, 1, "tag", "crew", at()) for path in non_landing_paths
    ]
    tables = _feature_tables(rng, filenames) | {
        "uploads": uploads,
        "queue_messages": _queue(rng, filenames),
    }
    for name, rows in (
        tables | {"notices": _notices(rng, filenames), "invocations": _runs(rng)}
    ).items():
        rng.shuffle(rows)
        write(folder / f"{name}.parquet" / "first.parquet", name, rows[::2])
        write(folder / f"{name}.parquet" / "second.parquet", name, rows[1::2])
    pending_tiles = [
        (*row[:4], (None, "crew", "new")[len(row[3]) % 3])
        for row in tables["tiles"][:60]
    ]
    write(folder / "pending_tiles.parquet", "pending_tiles", pending_tiles)


def write_empty_tables(folder):
    for name in SCHEMAS:
        write(folder / f"{name}.parquet", name, [])
