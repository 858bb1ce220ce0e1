import json
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from geoherald.operators.matching import match_pairs
from geoherald.session import materialize, scratch_space, get_shared_dir
from geoherald.sources import folders, parquet_files, tables, tile_checks, tile_stores
from geoherald.sources.geoparquet import write_geoparquet
from geoherald.sources.logs import MergedTable
from geoherald.sources.tile_stores import FileChangedError, TileFiles
from tests.support import samples
from tests.support.samples import LANDING
from tests.support.shapes import feature, point
from tests.support.store import AREAS
from tests.support.tables import assert_same_rows

TILE = feature("tile", point(1, 2))


def row_groups(folder):
    footers = [
        pq.read_metadata(file) for file in sorted(Path(folder).glob("*.parquet"))
    ]
    return [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]


def test_reads_special_character_paths_duplicate_paths_and_mixed_bbox_precision(
    spark, tmp_path
):
    float_path = samples.write(
        tmp_path / "a b[1]+%41{é}.parquet", "subscriptions", [TILE]
    )
    double_path = str(tmp_path / "no suffix")
    bbox = dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), 0.1)
    pq.write_table(
        pa.table(
            {"pk_and_model": ["wide"], "geometry": [b""], "geometry_bbox": [bbox]}
        ),
        double_path,
    )
    df = tables.read_tile_files(spark, [float_path, double_path, float_path]).select(
        "source_file", "geometry_bbox.xmin"
    )
    assert_same_rows(df, [(float_path, 1.0), (float_path, 1.0), (double_path, 0.1)])
    assert tables.read_tile_files(spark, []).isEmpty()


@pytest.mark.parametrize("good_files", [1, 70])
def test_raises_when_one_file_is_missing_columns(spark, tmp_path, good_files):
    for number in range(good_files):
        samples.write(tmp_path / f"{number}.parquet", "subscriptions", [TILE])
    pq.write_table(
        pa.table({"pk_and_model": ["x"], "geometry_bbox": [{"xmin": 1.0}]}),
        tmp_path / "z.parquet",
    )
    with pytest.raises(
        tables.MissingColumnError, match=r"geometry, geometry_bbox.ymin.*z\.parquet"
    ):
        tables.read_tile_files(spark, [str(tmp_path)])


@pytest.mark.parametrize("other_files", [0, 70])
def test_reads_nested_files_and_rejects_hidden_files_unless_listed_explicitly(
    spark, tmp_path, other_files
):
    names = [
        "top",
        "monday/a.parquet",
        "monday/late/b.parquet",
        *(f"bulk/{number}" for number in range(other_files)),
    ]
    files = [samples.write(tmp_path / name, "subscriptions", [TILE]) for name in names]
    (tmp_path / "_SUCCESS").touch()
    assert_same_rows(
        tables.read_tile_files(spark, [str(tmp_path)]),
        [(*TILE, file) for file in files],
    )

    hidden_file = samples.write(
        tmp_path / "monday" / "_tiles.parquet", "subscriptions", [TILE]
    )
    explicit_paths = [hidden_file, files[0], hidden_file]
    assert_same_rows(
        tables.read_tile_files(spark, explicit_paths),
        [(*TILE, file) for file in explicit_paths],
    )
    with pytest.raises(tables.HiddenFileError, match="_tiles.parquet"):
        tables.read_tile_files(spark, [str(tmp_path)])


def test_transient_read_error_is_retried_without_marking_file_corrupt(
    spark, deployment, monkeypatch
):
    class FlakyReader(tile_checks._StoredBytes):
        def __init__(self, file):
            super().__init__(file)
            if TaskContext.get().attemptNumber() == 0:
                self._file = self

        def read_at(self, size, position):
            raise TimeoutError("made up for the test")

    monkeypatch.setattr(tile_checks, "_StoredBytes", FlakyReader)
    samples.write(Path(deployment.landing_folder) / "good", "subscriptions", [TILE])
    fetched = TileFiles(deployment).fetch(
        spark.sql(f"SELECT '{LANDING}good' AS source_file")
    )
    assert_same_rows(fetched.files.select("state", "tile_rows"), [("ok", 1)])


def test_write_once_uses_zstd_limits_row_group_size_and_never_overwrites(
    spark, tmp_path
):
    output_path = str(tmp_path / "table")
    assert folders.write_once(spark.range(0, 250_000, 1, 1), output_path)
    assert not folders.write_once(spark.range(1), output_path)
    assert [(g.num_rows, g.column(0).compression) for g in row_groups(output_path)] == [
        (n, "ZSTD") for n in (100_000, 100_000, 50_000)
    ]


def test_geoparquet_writes_geometry_metadata_and_limits_row_group_size(spark, tmp_path):
    bbox_expr = (
        "struct(0D AS xmin, 0D AS ymin, 0D AS xmax, 0D AS ymax) AS geometry_bbox"
    )
    write_geoparquet(
        spark.range(130_000).selectExpr("id", "X'00' AS geometry", bbox_expr),
        str(tmp_path / "out"),
    )
    assert [
        (g.num_rows, g.column(0).compression) for g in row_groups(tmp_path / "out")
    ] == [(100_000, "ZSTD"), (30_000, "ZSTD")]
    (file,) = (tmp_path / "out").glob("*.parquet")
    column_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])["columns"][
        "geometry"
    ]
    assert (column_metadata["encoding"], column_metadata["crs"]["id"]) == (
        "WKB",
        {"authority": "EPSG", "code": 4326},
    )
    assert column_metadata["covering"]["bbox"]["ymax"] == ["geometry_bbox", "ymax"]


def test_failed_write_cleans_up_partial_output(spark, tmp_path):
    def write_then_fail(folder):
        spark.range(1).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        folders.publish(spark, str(tmp_path / "out"), write_then_fail)
    assert not list(tmp_path.iterdir())


def test_retried_write_task_does_not_duplicate_rows(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    df = spark.range(0, 120_000, 1, 2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    parquet_files.write_partitions(df, str(tmp_path / "out"), {}, rows_per_file=7_000)
    assert sorted(pq.read_table(tmp_path / "out")["id"].to_pylist()) == list(
        range(120_000)
    )


def test_merged_table_loads_are_idempotent_across_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    merged = MergedTable(
        spark,
        str(tmp_path),
        {"key": "string", "total": "bigint"},
        sum_by_key,
        loads_per_snapshot=2,
    )
    assert merged.read().isEmpty()
    applied = [
        merged.merge(f"load-{n}", spark.sql(f"SELECT 'k' AS key, {10**n} AS total"))
        for n in (0, 1, 1, 2, 3, 0)
    ]
    assert applied == [True, True, False, True, True, False]
    assert_same_rows(merged.read(), [("k", 1111)])
    assert {Path(file).parent.parent.name for file in merged.read().inputFiles()} == {
        "snapshots",
        "loads",
    }


def test_tile_files_are_validated_individually(spark, deployment):
    landing = Path(deployment.landing_folder)
    samples.write(landing / "good [1]", "subscriptions", [TILE] * 5, row_group_size=2)
    samples.write(landing / "no rows", "subscriptions", [])
    samples.write(
        landing / "bad shape",
        "subscriptions",
        [TILE, ("bad", samples.UNREADABLE[1], None)],
    )
    samples.write(landing / "other table", "notices", [])
    # Simulate corruption: one file has no footer, the other has a valid footer but a corrupt page.
    (landing / "not parquet").write_text("hello")
    valid_bytes = (landing / "good [1]").read_bytes()
    (landing / "bad page").write_bytes(
        valid_bytes[:4] + b"\xff" * 30 + valid_bytes[34:]
    )
    faults = dict.fromkeys(
        ("bad shape", "other table", "not parquet", "bad page"), "unreadable"
    )
    faults |= {"good [1]": None, "no rows": None, "gone": "missing"}
    faults |= dict.fromkeys(
        ("../compare/no rows", "/no rows", "no rows/inside", "", "long" * 99), "missing"
    )
    fetched = TileFiles(deployment).fetch(
        spark.createDataFrame(
            [(LANDING + name,) for name in faults] * 2, "source_file string"
        )
    )
    assert_same_rows(
        fetched.files.select("source_file", "fault"),
        [(LANDING + name, fault) for name, fault in faults.items()],
    )
    assert_same_rows(
        fetched.tiles_of(fetched.files.filter("fault IS NULL")),
        [(LANDING + "good [1]", *TILE)] * 5,
    )


def fetch(spark, deployment, paths, **options):
    return TileFiles(deployment, **options).fetch(
        spark.createDataFrame(pa.table({"source_file": paths}))
    )


def test_valid_files_are_scanned_in_place_with_bbox_predicate_pushdown(
    spark, deployment, table, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    names = ["one", "deep/a b[1]+%41{x}"]
    files = [
        samples.write(Path(deployment.landing_folder, name), "subscriptions", [TILE])
        for name in names
    ]
    with scratch_space(spark):
        fetched = fetch(spark, deployment, [LANDING + name for name in names])
        tiles, (validation_results_uri, *_) = fetched.tiles, fetched.files.inputFiles()
        scratch_files = (
            Path(validation_results_uri.removeprefix("file://"))
            .parents[1]
            .rglob("*.parquet")
        )
        assert not any(
            "geometry" in pq.read_schema(file).names for file in scratch_files
        )
        assert sorted(
            unquote(uri).removeprefix("file://") for uri in tiles.inputFiles()
        ) == sorted(files)
        pairs = match_pairs(table("subscriptions", AREAS), tiles, "source_file")
        assert_same_rows(pairs, [("west", "tile", LANDING + name) for name in names])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert (
        "LessThanOrEqual(geometry_bbox.xmin,14.0)" in plan and "MapInArrow" not in plan
    )


@pytest.mark.parametrize("most_files", [100, 2])
def test_files_spark_cannot_scan_return_same_rows(
    spark, deployment, table, monkeypatch, most_files
):
    monkeypatch.setattr(tile_stores, "_MOST_FILES_IN_A_SCAN", most_files)
    monkeypatch.setattr(tile_checks, "SHARE_BYTES", 1500)
    landing = Path(deployment.landing_folder)
    arrow_table = samples.as_arrow("subscriptions", [TILE] * 3)
    table("subscriptions", AREAS).coalesce(1).write.parquet(str(landing))
    (overwritten,) = (file.name for file in landing.glob("*.parquet"))
    contents = dict.fromkeys(
        ("plain", "_hidden", ".dot", "a:b", "é", "x._COPYING_", "n" * 255, overwritten),
        arrow_table,
    )
    contents |= {
        "cased": arrow_table.append_column("GEOMETRY", arrow_table["geometry"]),
        "brotli": arrow_table,
    }
    contents["numbered"] = arrow_table.append_column("source_file", pa.array([1, 2, 3]))
    for name, content in contents.items():
        pq.write_table(
            content,
            landing / name,
            row_group_size=1,
            compression=name if name == "brotli" else "gzip",
        )
    paths = [LANDING + name for name in contents] + [
        f"{landing}/plain",
        f"file:{landing}/plain",
        f"{landing}//plain",
    ]
    tiles = fetch(spark, deployment, paths, with_origin=True).tiles
    assert_same_rows(tiles, [(path, *TILE, path) for path in paths] * 3)


def test_detects_file_modified_after_validation(spark, deployment):
    file = Path(
        samples.write(Path(deployment.landing_folder, "a"), "subscriptions", [TILE])
    )
    fetched = fetch(spark, deployment, [LANDING + "a", LANDING + "gone"])
    assert fetched.first_changed(fetched.files) is None
    with pytest.raises(FileChangedError, match=LANDING + "a"), fetched.unchanged(
        fetched.files
    ):
        file.write_bytes(file.read_bytes())


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_space(spark):
        (file,) = (
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(0, 3, 1, 1)).inputFiles()
        )
        assert file.exists() and file.is_relative_to(get_shared_dir(spark))
    assert not file.exists()


def test_small_files_are_compacted_and_large_file_is_scanned_in_place(
    spark, deployment
):
    landing = Path(deployment.landing_folder)
    names = [f"small {number}" for number in range(300)]
    for name in names:
        samples.write(landing / name, "subscriptions", [TILE])
    padded = samples.as_arrow("subscriptions", [TILE]).append_column(
        "padding", pa.array([bytes(2 << 20)])
    )
    pq.write_table(padded, landing / "large", compression="none")
    paths = [LANDING + name for name in (*names, "large")]
    tiles = fetch(spark, deployment, paths).tiles
    assert_same_rows(tiles, [(path, *TILE) for path in paths])
    assert [Path(uri).name for uri in tiles.inputFiles() if str(landing) in uri] == [
        "large"
    ]
