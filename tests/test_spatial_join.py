"""Tests that all spatial join strategies return the same pairs and avoid nested loop joins."""

import random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from geoherald.operators import grid, matching, refinement
from geoherald.operators.matching import as_aois, as_tiles
from geoherald.operators.spatial_join import bbox_join, relate_join
from geoherald.sources.tables import read_tables
from tests.support import expected, samples, shapes
from tests.support.shapes import feature, polygon, rectangle
from tests.support.tables import assert_same_rows

JOIN_CONF_PREFIX = "spark.geoherald.join."
SHUFFLE_CONF = {JOIN_CONF_PREFIX + "broadcast_bytes": "0"}
STRATEGIES = {
    "most geometries broadcast": {JOIN_CONF_PREFIX + "inline_bytes": "64"},
    "some geometries broadcast": {
        JOIN_CONF_PREFIX + "inline_bytes": "64",
        JOIN_CONF_PREFIX + "broadcast_bytes": "60000",
    },
    "shuffle": SHUFFLE_CONF | {JOIN_CONF_PREFIX + "inline_bytes": "100000000"},
    "salted cells and grouped outlines": {
        **SHUFFLE_CONF,
        JOIN_CONF_PREFIX + "rows_per_salt": "5",
        JOIN_CONF_PREFIX + "inline_bytes": "100",
        JOIN_CONF_PREFIX + "group_bytes": "50000",
    },
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_all_join_strategies_return_same_pairs(spark, tables, settings, strategy):
    settings(STRATEGIES[strategy])
    pairs = matching.match_pairs(
        *read_tables(spark, tables.folder, "subscriptions", "tiles"), "source_file"
    )
    assert_same_rows(pairs, expected.intersects_join(tables))
    assert "NestedLoop" not in get_executed_plan(
        pairs
    ) and "Cartesian" not in get_executed_plan(pairs)


def test_bbox_join_uses_equi_join_and_prunes_geometry_column(spark, tables):
    subscriptions, tiles = read_tables(spark, tables.folder, "subscriptions", "tiles")
    plan = get_executed_plan(bbox_join(as_aois(subscriptions), as_tiles(tiles)))
    assert not any(
        token in plan for token in ("NestedLoop", "Cartesian", "Python", "geometry#")
    )


def test_scan_is_filtered_by_extent_of_other_join_side(
    spark, tmp_path, table, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    samples.write(
        tmp_path / "subscriptions.parquet",
        "subscriptions",
        [feature("area", rectangle(0, 0, 9, 9))],
    )
    batch = table("subscriptions", [feature("tile", rectangle(1, 2, 3, 4))])
    pairs = matching.match_pairs(
        *read_tables(spark, str(tmp_path), "subscriptions"), batch
    )
    assert "LessThanOrEqual(geometry_bbox.xmin,3.0)" in get_executed_plan(pairs)
    assert_same_rows(pairs, [("area", "tile")])


def test_grouped_refinement_preserves_spatial_relations(table, settings):
    settings(SHUFFLE_CONF)
    aois = table(
        "subscriptions",
        [feature("area", polygon(samples.make_perturbed_ring(0, 0, 10, 500)))],
    )
    tiles = [
        feature("in", polygon(samples.make_perturbed_ring(0, 0, 1, 200))),
        feature("across", rectangle(5, 0, 20, 1)),
    ]
    relations = relate_join(
        as_aois(aois), as_tiles(table("subscriptions", tiles))
    ).select("tile_key", "relation")
    assert_same_rows(relations, [("in", "covered"), ("across", "overlapping")])


def test_adjacent_regions_intersect_their_eight_neighbours(table):
    regions = table(
        "subscriptions",
        [
            feature(f"{x}:{y}", rectangle(x, y, x + 1, y + 1))
            for x in range(-5, 5)
            for y in range(5)
        ],
    )
    tiles_by_aoi = dict(matching.tiles_per_aoi(regions, regions).collect())
    assert (len(tiles_by_aoi), sum(map(len, tiles_by_aoi.values()))) == (50, 364)
    assert tiles_by_aoi["-5:0"] == ["-4:0", "-4:1", "-5:0", "-5:1"]


def test_join_preserves_duplicates_and_null_keys_and_uses_stored_bboxes(table):
    square = rectangle(0, 0, 4, 4)
    aois = [
        feature("twice", square),
        feature("twice", rectangle(3, 3, 9, 9)),
        feature(None, rectangle(0, 0, 1, 1)),
    ]
    aois += [
        ("box too small", shapes.encode(square), (2, 2, 2.5, 2.5)),
        ("no geometry", None, (0, 0, 4, 4)),
    ]
    tiles = [feature("b", shapes.point(4, 4))] * 2 + [feature(None, shapes.point(1, 1))]
    result = matching.tiles_per_aoi(
        table("subscriptions", aois), table("subscriptions", tiles)
    )
    assert_same_rows(result, [("twice", [None, "b", "b", "b", "b"]), (None, [None])])


@pytest.mark.parametrize("limits", [{}, SHUFFLE_CONF])
def test_bbox_join_emits_each_pair_once_at_all_scales(spark, settings, limits):
    settings(limits)
    rng = random.Random(5)

    def generate_bboxes(key_prefix):
        for number in range(400):
            scale = 2.0 ** rng.randint(-24, 44)
            x, y, width, height = (
                rng.randint(low, 4) * scale for low in (-4, -4, 0, 0)
            )
            yield f"{key_prefix}{number}", (x, y, x + width, y + height)

    left = list(generate_bboxes("a"))
    right = list(generate_bboxes("t"))
    bbox_schema = (
        "geometry_bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    )
    pairs = bbox_join(
        spark.createDataFrame(left, f"a string, {bbox_schema}"),
        spark.createDataFrame(right, f"t string, {bbox_schema}"),
    )
    expected_rows = [
        (a, t)
        for a, p in left
        for t, q in right
        if p[0] <= q[2] and p[2] >= q[0] and p[1] <= q[3] and p[3] >= q[1]
    ]
    assert_same_rows(pairs.select("a", "t"), expected_rows)


def test_hot_cell_with_identical_rows_is_spread_across_partitions(
    spark, table, settings
):
    settings(
        SHUFFLE_CONF
        | {
            JOIN_CONF_PREFIX + "rows_per_salt": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    bbox_expr = (
        "struct(0D AS xmin, 0D AS ymin, 1D AS xmax, 1D AS ymax) AS geometry_bbox"
    )
    pairs = bbox_join(
        table("subscriptions", [feature("area", rectangle(0, 0, 1, 1))]),
        spark.range(0, 64_000, 1, 64).selectExpr(bbox_expr),
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 32_000


def test_huge_bbox_gets_own_grid_level_and_dense_small_bboxes_get_finer_levels():
    def make_size_class(size, row_count):
        return grid.SizeClass(
            size,
            row_count,
            100 * row_count,
            0,
            row_count * 4.0**size,
            2 * row_count * 2.0**size,
        )

    tiles = [make_size_class(-16, 10**8), make_size_class(-8, 10**9)]
    aoi_join_levels = grid.assign_grid_levels(
        [make_size_class(-5, 10**7), make_size_class(9, 1)], tiles, level_bytes=10**10
    )
    assert (
        aoi_join_levels[-16]
        == aoi_join_levels[-8]
        == aoi_join_levels[-5]
        < aoi_join_levels[9]
    )
    self_join_levels = grid.assign_grid_levels(tiles, tiles, level_bytes=10**10)
    assert self_join_levels[-16] <= -12 < self_join_levels[-8]


@pytest.mark.parametrize("limits", [{}, SHUFFLE_CONF])
def test_complex_tiles_are_deduplicated_for_join_and_restored_in_output(
    table, settings, monkeypatch, limits
):
    settings(limits)
    monkeypatch.setattr(
        refinement, "join_sides", join_spy := Mock(wraps=grid.join_sides)
    )
    disc = polygon(samples.make_perturbed_ring(0, 0, 10, 200))
    keys = [None, "twice", "twice", *map(str, range(30))]
    tiles = [
        *(feature(key, disc) for key in keys),
        ("other box", shapes.encode(disc), (1, 1, 3, 3)),
    ]
    aois = [feature(f"at {n}", shapes.point(n, n)) for n in (0, 2, 9)]
    pairs = matching.match_pairs(
        table("subscriptions", aois), table("subscriptions", tiles)
    )
    assert_same_rows(
        pairs,
        [
            ("at 2", "other box"),
            *((aoi, key) for aoi in ("at 0", "at 2") for key in keys),
        ],
    )
    assert join_spy.call_args.args[1].rows.count() == 2


def test_profiled_subscriptions_broadcast_geometries_once(spark, table, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
    )
    aois = table(
        "subscriptions",
        [feature("disc", polygon(samples.make_perturbed_ring(0, 0, 10, 200)))],
    )
    aois = matching.profile_subscriptions(aois)
    for x in range(3):
        tiles = table("subscriptions", [feature("tile", shapes.point(x, 0))])
        assert_same_rows(matching.match_pairs(aois, tiles), [("disc", "tile")])
    assert broadcast_spy.call_count == 1


def test_few_huge_bboxes_do_not_trigger_full_reshuffle(table, settings, monkeypatch):
    settings({JOIN_CONF_PREFIX + "broadcast_bytes": "50000"})
    monkeypatch.setattr(
        grid.skew, "salted_join", join_spy := Mock(wraps=grid.skew.salted_join)
    )
    keys = [str(number) for number in range(1000)]
    features = [
        feature(key, rectangle(8 * n + 1, 1, 8 * n + 2, 2))
        for n, key in enumerate(keys)
    ]
    features = table(
        "subscriptions", [*features, feature("all", rectangle(0, 0, 9000, 9000))]
    )
    expected_rows = [
        ("all", "all"),
        *(pair for key in keys for pair in ((key, key), (key, "all"), ("all", key))),
    ]
    assert_same_rows(matching.match_pairs(features, features), expected_rows)
    assert [side.count() for side in join_spy.call_args.args[:2]] == [1000, 1000]


def test_rows_are_reshuffled_only_in_cells_with_small_bboxes(
    table, settings, monkeypatch
):
    settings({JOIN_CONF_PREFIX + "broadcast_bytes": "50000"})
    monkeypatch.setattr(
        grid.skew, "salted_join", join_spy := Mock(wraps=grid.skew.salted_join)
    )
    regular_features = [
        feature(str(n), rectangle(8 * n + 1, 1, 8 * n + 2, 2)) for n in range(1000)
    ]
    small_features = [
        feature(f"t{n}", rectangle(1.125, n + 1.125, 1.375, n + 1.375))
        for n in range(300)
    ]
    df = table("subscriptions", regular_features + small_features)
    expected_rows = [
        ("0", "t0"),
        ("t0", "0"),
        *((key, key) for key, *_ in regular_features + small_features),
    ]
    assert_same_rows(matching.match_pairs(df, df), expected_rows)
    assert all(
        side.count() < 2 * len(regular_features) for side in join_spy.call_args.args[:2]
    )
