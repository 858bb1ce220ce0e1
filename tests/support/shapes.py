"""Geometry builders that return (type code, content) tuples, and a WKB encoder for them."""

import struct

POINT, LINE, POLYGON, MULTIPOINT, MULTILINE, MULTIPOLYGON, COLLECTION = range(1, 8)
NAN, INF = float("nan"), float("inf")


def _points(text):
    return (
        [tuple(map(float, point.split())) for point in text.split(",")]
        if isinstance(text, str)
        else list(text)
    )


def point(x, y):
    return POINT, [[(x, y)]]


def line(points):
    return LINE, [_points(points)]


def polygon(*rings):
    """Build a polygon from unclosed rings, given as coordinate pairs or as text such as ``"0 0, 4 0, 4 4"``."""
    return POLYGON, [ring + ring[:1] for ring in map(_points, rings)]


def rectangle(xmin, ymin, xmax, ymax):
    return polygon([(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)])


def multi(*members):
    return members[0][0] + 3, list(members)


def collection(*members):
    return COLLECTION, list(members)


def encode(shape, order="<", z=False, m=False, extended=False, srid=None):
    geom_type, content = shape
    code = (
        geom_type | z << 31 | m << 30 | (srid is not None) << 29
        if extended
        else geom_type + 1000 * (z + 2 * m)
    )
    wkb = struct.pack(order + "BI", order == "<", code) + (
        b"" if srid is None else struct.pack(order + "I", srid)
    )
    if geom_type >= POLYGON:
        wkb += struct.pack(order + "I", len(content))
    if geom_type > POLYGON:
        return wkb + b"".join(
            encode(member, order, z, m, extended) for member in content
        )
    for path in content:
        if geom_type != POINT:
            wkb += struct.pack(order + "I", len(path))
        wkb += b"".join(
            struct.pack(f"{order}{2 + z + m}d", x, y, *[7.5] * z, *[-2.0] * m)
            for x, y in path
        )
    return wkb


def vertices(shape):
    geom_type, content = shape
    return [
        vertex
        for part in content
        for vertex in (vertices(part) if geom_type > POLYGON else part)
    ]


def envelope(shape):
    xs, ys = zip(*vertices(shape))
    return tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))


def feature(key, shape, *extra_values):
    """Build a feature row of key, WKB and exact bounding box, followed by any extra values."""
    return key, encode(shape), envelope(shape), *extra_values


def random_encoding(rng, shape):
    extended = rng.random() < 0.3
    flags = {
        "z": rng.random() < 0.2,
        "m": rng.random() < 0.2,
        "srid": 4326 if extended and rng.random() < 0.5 else None,
    }
    return encode(shape, rng.choice("<<<>"), extended=extended, **flags)


def random_shape(rng, x=0, y=0, size=6, step=1.0):
    """Generate a random geometry on a coarse grid, so that touching, collinear and self-crossing edges are common."""

    def random_vertices(count):
        return [
            ((x + rng.randint(0, size)) * step, (y + rng.randint(0, size)) * step)
            for _ in range(count)
        ]

    def make_part(kind):
        if kind == "point":
            return point(*random_vertices(1)[0])
        if kind == "line":
            return line(random_vertices(rng.randint(2, 4)))
        if kind == "rectangle":
            return rectangle(
                *(value for corner in random_vertices(2) for value in corner)
            )
        return polygon(
            *(random_vertices(rng.randint(3, 6)) for _ in range(rng.choice((1, 1, 2))))
        )

    kinds = ("point", "line", "rectangle", "rectangle", "polygon", "polygon")
    kind, draw = rng.choice(kinds), rng.random()
    if draw < 0.15:
        return multi(*(make_part(kind) for _ in range(rng.randint(1, 3))))
    if draw < 0.25:
        return collection(
            make_part(kind),
            collection(make_part(rng.choice(kinds))),
            multi(make_part(rng.choice(kinds))),
        )
    return make_part(kind)
