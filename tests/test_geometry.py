"""Test the executor-side geometry helpers against exact rational arithmetic and JTS."""

import math
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoherald.functions import wkb
from geoherald.functions.geometry import INTERSECTS, RELATION
from tests.support import plane, samples, shapes
from tests.support.shapes import collection, line, multi, point, polygon, rectangle

SQUARE = rectangle(0, 0, 4, 4)
DONUT = polygon("0 0, 8 0, 8 8, 0 8", "2 2, 6 2, 6 6, 2 6")
STAR = polygon("0 10, 6 -8, -10 3, 10 3, -6 -8")
JUST_ABOVE_FOUR = math.nextafter(4, 5)

CASES = {
    "identical": (SQUARE, SQUARE, "covered"),
    "shared edge": (SQUARE, rectangle(4, 0, 6, 4), "touching"),
    "shared corner": (SQUARE, rectangle(4, 4, 6, 6), "touching"),
    "missed by a hair": (SQUARE, rectangle(JUST_ABOVE_FOUR, 0, 6, 4), None),
    "sticking out by a hair": (
        SQUARE,
        rectangle(1, 1, JUST_ABOVE_FOUR, 2),
        "overlapping",
    ),
    "contained": (SQUARE, rectangle(1, 1, 2, 2), "covered"),
    "containing": (SQUARE, rectangle(-1, -1, 5, 5), "overlapping"),
    "crossing with no vertex inside": (SQUARE, rectangle(-1, 1, 5, 2), "overlapping"),
    "only the boxes overlap": (SQUARE, polygon("3 6, 6 3, 6 6"), None),
    "inside the hole": (DONUT, rectangle(3, 3, 5, 5), None),
    "on the hole's rim": (DONUT, rectangle(2, 3, 5, 5), "touching"),
    "filling the hole": (DONUT, rectangle(2, 2, 6, 6), "touching"),
    "over the hole": (DONUT, rectangle(1, 1, 7, 7), "overlapping"),
    "between two members": (
        SQUARE,
        multi(polygon("-3 0, -1 0, -1 4"), polygon("5 0, 7 0, 7 4")),
        None,
    ),
    "under two members together": (
        multi(SQUARE, rectangle(4, 0, 8, 4)),
        rectangle(3, 1, 5, 2),
        "covered",
    ),
    "where members overlap": (multi(SQUARE, SQUARE), point(1, 1), "covered"),
    "core of a self-crossing ring": (STAR, point(0, 0), None),
    "point on the boundary": (SQUARE, point(4, 2), "covered"),
    "line through": (SQUARE, line("-1 2, 5 2"), "touching"),
    "collinear overlap": (line("0 0, 2 2"), line("1 1, 3 3"), "touching"),
    "line over a break": (
        multi(line("0 0, 1 0"), line("2 0, 3 0")),
        line("0 0, 3 0"),
        "touching",
    ),
    "parallel": (line("0 0, 4 4"), line("0 1, 3 4"), None),
    "only the second member inside": (
        SQUARE,
        collection(point(9, 9), point(1, 1)),
        "touching",
    ),
    "empty": (SQUARE, polygon(), None),
    "no wrap at 180 degrees": (rectangle(179, 0, -179, 1), point(0, 0.5), "covered"),
    "beside a line by less than rounding": (
        line([(0.5, math.nextafter(0.5, 1)), (24, 24)]),
        point(12, 12),
        None,
    ),
    "products that overflow": (
        line([(-1e308, -1e308), (1e308, 1e308)]),
        point(1e300, 1e300),
        "covered",
    ),
    "products that underflow": (
        line([(0, 0), (4e-200, 4e-200)]),
        point(1e-200, 2e-200),
        None,
    ),
}


def evaluate_pairs(predicate, pairs):
    left, right = (pa.array(side, pa.binary()) for side in zip(*pairs))
    return predicate.run(left, right, {}).to_pylist()


def random_pairs(rng, count, step):
    return [
        [
            shapes.random_encoding(rng, shapes.random_shape(rng, size=size, step=step))
            for size in (5, 3)
        ]
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", CASES)
def test_edge_case(name):
    *pair, relation = CASES[name]
    aoi, tile = map(shapes.encode, pair)
    assert (
        evaluate_pairs(INTERSECTS, [(aoi, tile), (tile, aoi)])
        == [relation is not None] * 2
    )
    assert evaluate_pairs(RELATION, [(aoi, tile)]) == [relation]


@settings(max_examples=12, deadline=None, database=None)
@given(st.integers(), st.sampled_from([1.0, 0.1, 1 / 3, 1e-7]))
def test_predicates_match_exact_arithmetic_on_grid_geometries(seed, step):
    pairs = random_pairs(random.Random(seed), 60, step)
    relations = [
        plane.relation(plane.parse(aoi), plane.parse(tile)) for aoi, tile in pairs
    ]
    assert evaluate_pairs(RELATION, pairs) == relations
    assert (
        evaluate_pairs(INTERSECTS, pairs + [pair[::-1] for pair in pairs])
        == [r is not None for r in relations] * 2
    )


def test_predicates_match_jts_on_complex_polygons(spark):
    rng = random.Random(3)
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    aoi = shapes.encode(
        polygon(
            samples.make_perturbed_ring(0, 0, 10, 5000),
            samples.make_perturbed_ring(0, 0, 4, 700),
        )
    )
    rings = [
        samples.make_perturbed_ring(
            rng.uniform(-12, 12),
            rng.uniform(-12, 12),
            rng.uniform(0.1, 5),
            rng.choice((4, 90)),
        )
        for _ in range(120)
    ]
    tiles = [shapes.encode(polygon(ring)) for ring in rings]
    jts_aoi = reader.read(aoi)
    expected = [
        (
            "covered"
            if jts_aoi.covers(tile)
            else "overlapping" if jts_aoi.intersects(tile) else None
        )
        for tile in map(reader.read, tiles)
    ]
    assert set(expected) == {"covered", "overlapping", None}
    assert evaluate_pairs(RELATION, [(aoi, tile) for tile in tiles]) == expected
    assert evaluate_pairs(INTERSECTS, [(aoi, tile) for tile in tiles]) == [
        label is not None for label in expected
    ]


def get_wkb_states(values):
    return [
        wkb.STATES[state]
        for state in wkb.GeometryBatch(pa.array(values, pa.binary())).state
    ]


def test_edge_case_wkb_states_match_individually_and_in_batch():
    cases = [
        (None, "null"),
        (shapes.encode(STAR), "ok"),
        *((value, "empty") for value in samples.EMPTY),
    ]
    cases += [(value, "unreadable") for value in samples.UNREADABLE]
    values, expected = map(list, zip(*cases))
    assert (
        get_wkb_states(values)
        == [get_wkb_states([value])[0] for value in values]
        == expected
    )
    assert get_wkb_states([]) == []


@settings(max_examples=30, deadline=None, database=None)
@given(st.integers())
def test_corrupted_wkb_states_match_reference_parser(seed):
    rng, values = random.Random(seed), []
    for _ in range(50):
        value = bytearray(shapes.random_encoding(rng, shapes.random_shape(rng)))
        value[rng.randrange(len(value))] = rng.choice((0, 1, 2, 3, 0x7F, 0xFF))
        values.append(bytes(value))
    assert get_wkb_states(values) == [plane.parse(value).state for value in values]


def test_deeply_nested_collections_are_readable():
    assert get_wkb_states(
        [shapes.encode(collection(point(0, 0)))[:9] * 5000 + shapes.encode(point(1, 2))]
    ) == ["ok"]


def test_decodes_sliced_arrow_array():
    batch = pa.array([shapes.encode(rectangle(i, 0, i + 1, 2)) for i in range(5)])
    assert wkb.GeometryBatch(batch[3:]).envelopes().T.tolist() == [
        [3, 0, 4, 2],
        [4, 0, 5, 2],
    ]


def test_intersects_uses_bounded_memory_for_many_complex_polygons():
    circle = [
        (math.cos(step * math.tau / 10_000), math.sin(step * math.tau / 10_000))
        for step in range(10_000)
    ]
    polygons_by_id = {
        b"%d" % n: wkb.polygon([(x + 3 * n, y) for x, y in circle]) for n in range(120)
    }
    cases = [(n, offset) for offset in (0.5, 0.9, 0.1) for n in range(120)]
    random.Random(1).shuffle(cases)
    left = pa.array([b"%d" % n for n, _ in cases])
    right = pa.array(
        [shapes.encode(point(3 * n + offset, offset)) for n, offset in cases]
    )
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = (
            INTERSECTS.run(left, right, polygons_by_id),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == [offset < 0.7 for _, offset in cases]
    assert peak_bytes < 64 << 20
