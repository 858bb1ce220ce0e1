"""Operator tests with thresholds low enough that small datasets exercise the large-input code paths."""

import json
import math
import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from geoherald.functions import paths
from geoherald.operators import (
    anomalies,
    components,
    estimates,
    events,
    features,
    matching,
    models,
)
from geoherald.operators import mosaics, nearest, ordered, skew, splitting
from geoherald.session import materialize
from geoherald.sources.tables import MissingColumnError
from tests.support import expected, samples, shapes
from tests.support.samples import LANDING, at
from tests.support.shapes import feature, polygon, rectangle
from tests.support.tables import assert_same_rows, group_by


def test_malformed_messages_are_labelled_with_reason(table):
    labelled = [
        (reason, body)
        for reason, bodies in samples.MALFORMED.items()
        for body in bodies
    ]
    bodies = [body for _, body in labelled] + [
        samples.TEST_BODY,
        samples.make_s3_notification(),
        samples.make_s3_notification("a"),
    ]
    messages = table(
        "queue_messages",
        [
            samples.make_delivery("m", 0, index, body)
            for index, body in enumerate(bodies)
        ],
    )
    assert_same_rows(
        events.malformed_messages(messages).select("reason", "body"), labelled
    )


def test_duplicate_json_keys_use_last_value(table):
    record = json.dumps(samples.make_s3_record("a")).replace(
        '"key":', '"note": 1, "note": 2, "key": 7, "key":'
    )
    body = json.dumps({"Message": f'{{"Records": [{record}]}}'})
    arrivals = events.arrivals(
        table("queue_messages", [samples.make_delivery("m", 0, 0, body)]),
        samples.PREFIX,
    )
    assert_same_rows(arrivals.select("object_path"), [(LANDING + "a",)])


def test_object_keys_are_url_decoded_once_or_left_unchanged(spark):
    keys = [
        "a+b%2Bc",
        "%2541",
        "%C3%A9",
        "é+",
        "100%",
        "%zz+",
        "%+1",
        "%FF+",
        "%C3",
        "%EF%BF%BD+",
        "%C3%EF%BF%BD%A9",
        "",
    ]
    decoded = spark.createDataFrame([(key,) for key in keys], "key string").select(
        "key", paths.decode_key("key")
    )
    assert_same_rows(decoded, [(key, expected.decoded(key)) for key in keys])


def test_prepare_features_accepts_custom_column_names(spark):
    wkb = shapes.encode(rectangle(1, 2, 3, 4))
    df = spark.createDataFrame([(7, wkb)], "`parcel.no` int, outline binary")
    assert_same_rows(
        features.prepare_features(df, "parcel.no", "outline"),
        [(7, wkb, (1.0, 2.0, 3.0, 4.0))],
    )
    with pytest.raises(MissingColumnError, match="id, geometry"):
        features.prepare_features(df)


def test_connected_components_merges_long_chains_and_hubs_across_small_chunks(spark):
    rng = random.Random(2)
    edges = (
        list(pairwise(range(600)))
        + [(1000, leaf) for leaf in range(1001, 1300)]
        + [(2000, 2000)]
    )
    edges += [(rng.randint(3000, 3300), rng.randint(3000, 3300)) for _ in range(150)]
    rng.shuffle(edges)
    labels = components.connected_components(
        spark.createDataFrame(edges, "a int, b int"), links_per_chunk=100
    ).collect()
    actual = [
        {row.node for row in rows}
        for rows in group_by(labels, lambda row: row.component).values()
    ]
    expected_components = expected.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(labels) == sum(map(len, expected_components)) and sorted(
        actual, key=min
    ) == sorted(expected_components, key=min)


def test_thousands_of_duplicate_tiles_form_one_mosaic(table):
    duplicates = [
        feature(f"copy_{number:04d}", rectangle(0, 0, 1, 1)) for number in range(6000)
    ]
    tiles = table(
        "subscriptions",
        [
            *duplicates,
            feature("beside", rectangle(1, 1, 2, 2)),
            feature("apart", rectangle(5, 5, 6, 6)),
        ],
    )
    assert_same_rows(
        mosaics.tile_mosaics(tiles).drop("tile_key").distinct(),
        [("beside", 6001), ("apart", 1)],
    )


def test_heavily_overlapping_distinct_tiles_form_one_mosaic_with_few_edges(table):
    rng = random.Random(3)
    corners = [(rng.uniform(0, 0.6), rng.uniform(0, 0.6)) for _ in range(50_000)]
    squares = (rectangle(x, y, x + 1, y + 1) for x, y in corners)
    tiles = table(
        "subscriptions",
        [feature(f"{number:05d}", square) for number, square in enumerate(squares)],
    )
    nodes = materialize(
        features.with_exact_boxes(tiles).withColumnRenamed("pk_and_model", "node")
    )
    edges = materialize(mosaics.build_mosaic_edges(nodes, pile_depth=16))
    sizes = components.connected_components(edges).groupBy("component").count()
    assert edges.count() < 2 * 50_000 and [row["count"] for row in sizes.collect()] == [
        50_000
    ]


def test_crossing_lines_produce_linear_edge_count(table):
    # Every pair of lines intersects, but no three lines share an intersection point.
    lines = [
        feature(f"{n:03d}", shapes.line(f"0 {n / 600}, 1 {1 - (n / 600) ** 2}"))
        for n in range(600)
    ]
    nodes = features.with_exact_boxes(table("subscriptions", lines)).withColumnRenamed(
        "pk_and_model", "node"
    )
    edges = materialize(mosaics.build_mosaic_edges(materialize(nodes), pile_depth=16))
    sizes = components.connected_components(edges).groupBy("component").count()
    assert edges.count() < 20 * 600 and [row["count"] for row in sizes.collect()] == [
        600
    ]


@pytest.mark.parametrize("links_per_chunk", [50, 1000])
def test_spanning_forests_preserve_connectivity_and_tags(
    spark, settings, links_per_chunk
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    edges = [
        (n, n % 7 + 7 * rng.randrange(30), rng.choice([None, n]))
        for n in rng.choices(range(210), k=5000)
    ]
    df = spark.createDataFrame(edges, "a int, b int, tag int").coalesce(2)
    forest_edges = components.build_spanning_forests(df, links_per_chunk).collect()
    nodes = set(range(210))
    before, after = (
        sorted(
            expected.connected_components(nodes, [edge[:2] for edge in graph]), key=min
        )
        for graph in (edges, forest_edges)
    )
    assert after == before and {edge[2] for edge in forest_edges} == {
        edge[2] for edge in edges
    }


def test_tile_clusters_merge_only_when_member_tiles_intersect(table):
    def make_cluster(name, vertices):
        return [
            feature(f"{name}{n:02d}", polygon([(x - n / 1024, y) for x, y in vertices]))
            for n in range(40)
        ]

    tiles = make_cluster("a", [(0, 0), (4, 0), (0, 4)]) + make_cluster(
        "b", [(4, 4), (1, 4), (4, 1)]
    )
    tiles += make_cluster("c", [(4 + 39 / 1024, 0), (8, 0), (8, -4)])
    tiles += [feature("d", shapes.point(4, 3)), feature("e", shapes.point(2.25, 2.25))]
    actual = mosaics.tile_mosaics(table("subscriptions", tiles), pile_depth=1)
    assert_same_rows(
        actual.drop("tile_key").distinct(), [("a00", 80), ("b00", 41), ("e", 1)]
    )


@pytest.mark.parametrize("shared", ["box", "geometry"])
def test_mosaic_edges_require_both_bbox_and_geometry_to_intersect(table, shared):
    shared_tile = feature(None, rectangle(0, 0, 1, 1))
    strips = [
        feature(f"{x:05d}", rectangle(x + x // 4, 0, x + x // 4 + 1, 1))
        for x in range(12_000)
    ]
    rows = [
        (key, wkb, shared_tile[2]) if shared == "box" else (key, shared_tile[1], bbox)
        for key, wkb, bbox in strips
    ]
    actual = mosaics.tile_mosaics(table("subscriptions", rows))
    assert_same_rows(
        actual, [(f"{x:05d}", f"{x - x % 4:05d}", 4) for x in range(12_000)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.geoherald.join.rows_per_salt": "100",
        }
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "CASE WHEN id < 2900 THEN 7 WHEN id >= 5800 THEN id END AS key", "id"
    )
    labels = spark.createDataFrame(
        [(7, "a"), (7, "b"), (5900, "c"), (None, "d")], "key bigint, label string"
    )
    joined = skew.look_up(df, labels, "key", how)
    assert_same_rows(joined, df.join(labels, "key", how).collect())
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_join_with_hot_key_on_both_sides_emits_each_pair_once(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.geoherald.join.rows_per_salt": "10",
        }
    )
    left, right = (
        spark.range(90).selectExpr("greatest(id, 60) AS key", f"id DIV 2 AS {name}")
        for name in "ab"
    )
    assert_same_rows(
        skew.join_many_to_many(left, right, "key"), left.join(right, "key").collect()
    )


def test_salting_supports_map_columns(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.geoherald.join.rows_per_salt": "10",
        }
    )
    df = spark.range(90).selectExpr("0L AS key", "id", "map('id', id) AS tags")
    joined = skew.look_up(df, spark.range(1).toDF("key"), "key")
    assert_same_rows(joined.selectExpr("tags.id"), [(number,) for number in range(90)])


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed = ordered.with_row_index(
        spark.range(3000).selectExpr("if(id < 1000, 0, -id) AS value"),
        ["value"],
        "place",
    )
    assert_same_rows(
        indexed.select("place", "value"), enumerate([*range(-2999, -999), *[0] * 1000])
    )


def test_tile_lists_are_sorted_and_paginated(spark):
    pairs = spark.createDataFrame(
        [("a", key) for key in "eebdc"] + [(None, None), ("a", None)],
        "aoi_key string, tile_key string",
    )
    expected_rows = [
        ("a", 0, [None, "b", "c", "d"]),
        ("a", 1, ["e", "e"]),
        (None, 0, [None]),
    ]
    assert_same_rows(matching.build_paged_tile_lists(pairs, 4), expected_rows)


@pytest.mark.parametrize("max_bytes", [100, 1500])
def test_impact_list_is_bisected_to_fit_size_limit(spark, max_bytes):
    rng = random.Random(max_bytes)
    entries = sorted(
        (f"{rng.randint(0, 9)}", f"{number}" + "é" * rng.choice((0, 0, 0, 3, 70)))
        for number in range(333)
    )
    actual = splitting.split_impact_list(
        spark.createDataFrame(entries * 2, "aoi_key string, tile_key string"), max_bytes
    )
    expected_rows = [
        (number, *entry)
        for number, part in enumerate(expected.impact_messages(entries, max_bytes))
        for entry in part
    ]
    assert_same_rows(actual.select("message_no", "aoi_key", "tile_key"), expected_rows)


def test_dense_cells_split_at_every_quadtree_depth(spark):
    rng = random.Random(4)
    points = [
        (rng.gauss(0, 1) * 2.0**power, rng.gauss(0, 1) * 2.0**power)
        for power in range(-18, 8)
        for _ in range(6)
    ]
    points += [(10.0, 10.0)] * 9 + [
        (-1e-30, -1e-30),
        (0.0, 0.0),
        (180.0, 0.0),
        (-180.0, -90.0),
        (shapes.NAN, 0.0),
    ]
    tiles = spark.createDataFrame(
        [(p * 2,) for p in points],
        "geometry_bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>",
    )
    assert_same_rows(
        splitting.split_dense_cells(tiles, max_rows=3),
        expected.build_quadtree_cells(points, 3),
    )


def test_nearest_tile_handles_dense_cluster_and_empty_input(table):
    rng = random.Random(6)
    points = [(rng.gauss(0, 1e-3), rng.gauss(0, 1e-3)) for _ in range(2000)] + [
        (rng.uniform(-90, 90), 60.0) for _ in range(20)
    ]
    tiles = table(
        "subscriptions",
        [
            feature(f"{number}", shapes.point(*point))
            for number, point in enumerate(points)
        ],
    )
    idle_aois = table(
        "subscriptions",
        [feature("wall", shapes.line("5 -9, 5 9")), feature(None, shapes.point(3, 3))],
    )
    closest = max(range(2000), key=points.__getitem__)
    assert_same_rows(
        nearest.nearest_tile_for_idle_aois(idle_aois, tiles),
        [("wall", 5 - points[closest][0], f"{closest}")],
        digits=12,
    )
    assert_same_rows(
        nearest.nearest_tile_for_idle_aois(idle_aois, tiles.filter("false")),
        [("wall", None, None)],
    )


def test_volume_estimate_is_robust_to_duplicates_and_row_order(table):
    uniform_tiles = [
        feature("t", shapes.point(x / 10, y / 10))
        for x in range(200)
        for y in range(100)
    ]
    tiles = table(
        "subscriptions", uniform_tiles + [feature("t", shapes.point(1, 1))] * 10_000
    )
    aois = table(
        "subscriptions",
        [
            feature("a", polygon("0 0, 20 0, 0 10")),
            feature("b", rectangle(1, 1, 1.05, 1.05)),
        ],
    )
    first, second = (
        estimates.estimate_match_volume(aois, df).first()
        for df in (tiles, tiles.repartition(3))
    )
    assert first == second and first.sampled_rows <= 5000
    assert (first.box_pairs, first.match_pairs) == pytest.approx(
        (40_000, 30_200), rel=0.05
    )


def test_models_handle_insufficient_training_data(table):
    invocations = table(
        "invocations", [(1, "f", at(), 1024, False, 0, None, None, False, False)]
    )
    assert (
        models.predict_duration(invocations, invocations).first().predicted_ms is None
    )
    assert 0 < models.predict_out_of_memory(invocations, invocations).first().risk < 0.5


def make_files_at_locations(table, locations):
    """Build tiles and uploads tables with one single-tile file per uploader and listed x coordinate."""
    files = [
        (f"{uploader}_{number}", uploader, x)
        for uploader, xs in locations.items()
        for number, x in enumerate(xs)
    ]
    uploads = table(
        "uploads",
        [
            samples.upload(n, name, uploader=uploader)
            for n, (name, uploader, _) in enumerate(files)
        ],
    )
    tiles = [
        feature("t", rectangle(x, 0, x + 1, 1), LANDING + name, at())
        for name, _, x in files
    ]
    return table("tiles", tiles), uploads


def test_flags_location_outliers_in_pairs_in_small_samples_and_with_null_uploader(
    table,
):
    locations = {
        "busy": [100, 100] + [0] * 100,
        "rare": [100] + [0] * 8,
        None: [-100] + [0] * 20,
        "newcomer": [0],
    }
    flagged = anomalies.flag_unusual_files(
        *make_files_at_locations(table, locations)
    ).filter("is_unusual")
    expected_rows = [
        (LANDING + name, ["place"]) for name in ("busy_0", "busy_1", "rare_0", "None_0")
    ]
    assert_same_rows(flagged.select("source_file", "reasons"), expected_rows)


def test_new_files_are_screened_against_historical_baseline_only(table):
    geometries = {"usual": rectangle(3, 0, 4, 1), "tiny": rectangle(3, 0, 3.01, 0.01)}
    geometries |= {f"stray {number}": rectangle(100, 0, 101, 1) for number in range(40)}
    new_tiles = [
        feature("t", geometry, name, "crew") for name, geometry in geometries.items()
    ]
    new_tiles.append(feature("t", geometries["usual"], "first", "newcomer"))
    screened = anomalies.screen_new_files(
        table("pending_tiles", new_tiles),
        *make_files_at_locations(table, {"crew": [0] * 20}),
    )
    expected_reasons = dict.fromkeys(geometries, ["place"]) | {
        "usual": [],
        "first": [],
        "tiny": ["largest_tile", "tile_size"],
    }
    assert_same_rows(
        screened.select("source_file", "reasons"), expected_reasons.items()
    )


def test_flags_files_that_deviate_from_uploader_baseline(table):
    def make_file_tiles(name, x=0.0, width=0.01, height=0.01):
        return [
            feature(
                "t",
                rectangle(x + i * width, 0, x + (i + 1) * width, height),
                LANDING + name,
                at(),
            )
            for i in range(4)
        ]

    tiles_by_file = {
        f"fine_{i}": make_file_tiles(f"fine_{i}", i / 4) for i in range(30)
    }
    tiles_by_file |= {
        f"coarse_{i}": make_file_tiles(f"coarse_{i}", 100, 1, 1) for i in range(30)
    }
    tiles_by_file |= {
        "fine_large": make_file_tiles("fine_large", 0, 1, 1),
        "fine_stray": make_file_tiles("fine_stray", 100),
        "fine_thin": make_file_tiles("fine_thin", height=1e-5),
    }
    uploads = table(
        "uploads",
        [
            samples.upload(i, name, uploader=name.split("_")[0])
            for i, name in enumerate(tiles_by_file)
        ],
    )
    flagged = anomalies.flag_unusual_files(
        table("tiles", sum(tiles_by_file.values(), [])), uploads
    ).filter("is_unusual")
    expected_reasons = {
        "fine_large": ["largest_tile", "tile_size"],
        "fine_stray": ["place"],
        "fine_thin": ["elongation"],
    }
    assert_same_rows(
        flagged.select("source_file", "reasons"),
        [(LANDING + name, reasons) for name, reasons in expected_reasons.items()],
    )


def test_mosaic_pairs_are_materialized_without_bbox_columns(
    table, settings, stored_columns
):
    settings({"spark.geoherald.join.broadcast_bytes": "0"})
    discs = [
        feature(key, polygon(samples.make_perturbed_ring(x, 0, 2, 100)))
        for key, x in zip("abcd", (0, 0, 1, 20))
    ]
    actual = mosaics.tile_mosaics(table("subscriptions", discs))
    assert_same_rows(
        actual, [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    )
    pair_schemas = [columns for columns in stored_columns() if "is_match" in columns]
    assert pair_schemas and not any(
        name.endswith("box") for columns in pair_schemas for name in columns
    )


def test_nearest_search_materializes_tile_vertices_without_derived_columns(
    table, stored_columns
):
    tiles = table(
        "subscriptions",
        [
            feature("near", rectangle(3, 4, 5, 6)),
            feature("far", rectangle(9, 9, 10, 10)),
        ],
    )
    idle_aois = table("subscriptions", [feature("idle", shapes.point(0, 0))])
    assert_same_rows(
        nearest.nearest_tile_for_idle_aois(idle_aois, tiles), [("idle", 5.0, "near")]
    )
    target_schemas = [
        columns for columns in stored_columns() if {"target", "tile_xs"} <= columns
    ]
    assert target_schemas and not any(
        columns & {"tile_box", "x", "y"} for columns in target_schemas
    )
