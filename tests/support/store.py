"""Sample deployment data, and helpers to inspect job output, mock the object store and inject crashes."""

import json
import os
from pathlib import Path

import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
import pytest

from geoherald.sources import folders
from tests.support import samples
from tests.support.shapes import feature, point, rectangle

AREAS = [
    feature("west", rectangle(0, 0, 4, 4)),
    feature("east", rectangle(10, 0, 14, 4)),
]
INVALID_FEATURE = ("bad", samples.UNREADABLE[2], (0, 0, 1, 1))
FILES = {
    "west": [feature("w", point(1, 1))],
    "east": [feature("e", point(11, 1))],
    "broken": [feature("held back", point(1, 1)), INVALID_FEATURE],
    "nothing": [],
}


def populate_landing_folder(deployment):
    samples.write(Path(deployment.subscriptions), "subscriptions", AREAS)
    for name, rows in FILES.items():
        samples.write(Path(deployment.landing_folder) / name, "subscriptions", rows)


def read_sorted_rows(path):
    return sorted(
        (tuple(row.values()) for row in pq.read_table(path).to_pylist()), key=repr
    )


def read_published_notices(outbox):
    """Return (status, file names, result rows or error type) per notice, asserting that every result has a notice."""
    rows = outbox.status.read().collect()
    result_paths = [str(path) for path in Path(outbox.deployment.results).glob("[!_]*")]
    assert sorted(result_paths) == sorted(
        row.output_path for row in rows if row.status == "succeeded"
    )
    return sorted(
        (
            row.status,
            [path.rpartition("/")[2] for path in row.source_files],
            (
                row.error.partition(":")[0]
                if row.error
                else read_sorted_rows(row.output_path)
            ),
        )
        for row in rows
    )


def read_acknowledged_handles(outbox):
    return sorted(
        row.receipt_handle.removeprefix("handle-")
        for row in outbox.acknowledgements.read().collect()
    )


def mock_object_store(monkeypatch, log_path):
    """Mock the object store, logging each driver or task call as (is from driver, method, first argument)."""
    original_arrow_location = folders.arrow_location
    driver_pid = os.getpid()

    def make_spy(method):
        def wrapper(self, target, *args, **kwargs):
            with open(log_path, "a") as file:
                for item in target if isinstance(target, list) else [target]:
                    file.write(
                        json.dumps([os.getpid() == driver_pid, method, str(item)])
                        + "\n"
                    )
            return getattr(arrow_fs.LocalFileSystem, method)(
                self, target, *args, **kwargs
            )

        return wrapper

    methods = "get_file_info open_input_stream open_input_file open_output_stream move copy_file".split()
    fs_cls = type(
        "Objects",
        (arrow_fs.LocalFileSystem,),
        {"type_name": "objects"} | {m: make_spy(m) for m in methods},
    )
    monkeypatch.setattr(
        folders,
        "arrow_location",
        lambda uri: (fs_cls(), original_arrow_location(uri)[1]),
    )
    log_path.touch()
    return lambda: [
        tuple(json.loads(line)) for line in log_path.read_text().splitlines()
    ]


def run_with_injected_crash(
    monkeypatch, target, attr_name, run, after=False, when=lambda *args: True
):
    """Call ``run``, simulating a process crash just before, or ``after``, the call to ``attr_name`` on ``target``."""
    original = getattr(target, attr_name)

    def inject_crash(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(target, attr_name, inject_crash)
        run()
