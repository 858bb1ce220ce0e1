"""Flag tile files that deviate from their uploader's baseline.

A file's anomaly score is its largest deviation from its uploader's known files, measured in robust
standard deviations for a feature and in bits of surprisal for location. Each uploader's baseline is
blended with the global one, which gets more weight the fewer files the uploader has.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, percentile_approx, struct

from geoherald.operators.features import describe_features
from geoherald.operators.skew import look_up
from geoherald.session import materialize

_WIDTH = "(envelope.xmax - envelope.xmin)"
_HEIGHT = "(envelope.ymax - envelope.ymin)"

# Feature name -> (aggregate over a file's tiles, lower bound on the standard deviation used for scoring).
PROFILE_FEATURES = {
    "tile_size": (f"avg(log2(greatest({_WIDTH}, {_HEIGHT})))", 0.75),
    "largest_tile": (f"max(log2(greatest({_WIDTH}, {_HEIGHT})))", 0.75),
    "elongation": (f"avg(abs(log2({_WIDTH}) - log2({_HEIGHT})))", 0.75),
    "detail": ("avg(log2(vertices))", 1.0),
    "unusable_share": ("count_if(state != 'ok') / (count(*) + 2)", 0.1),
}
_LOCATION_CELL_DEGREES = 10
# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563
# Weights of the global feature and location priors, as pseudo-counts of an uploader's own files.
_TRAIT_PRIOR, _PLACE_PRIOR = 2, 0.25
_FILE_COLUMNS = ("source_file", "uploader", "tile_rows")


def flag_unusual_files(
    tiles: DataFrame, uploads: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per tile file with its ``uploader``, ``tile_rows``, ``score``, ``is_unusual`` and ``reasons``."""
    profiles = _build_upload_profiles(tiles, uploads)
    return _flag_anomalies(
        _score_features(profiles, profiles).unionByName(
            _score_locations(profiles, profiles, own=1)
        ),
        threshold,
    )


def screen_new_files(
    new_tiles: DataFrame, tiles: DataFrame, uploads: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Like :func:`flag_unusual_files`, but score ``new_tiles``, which must have an ``uploader`` column.

    Baselines come only from the historical ``tiles``, so new files can't mask each other's anomalies.
    A file's location is not flagged if its uploader has any earlier file nearby.
    """
    baseline = _build_upload_profiles(tiles, uploads)
    profiles = materialize(
        _build_file_profiles(
            new_tiles,
            new_tiles.groupBy("source_file").agg(F.max("uploader").alias("uploader")),
        )
    )
    return _flag_anomalies(
        _score_features(profiles, baseline).unionByName(
            _score_locations(profiles, baseline, own=0, ample=8)
        ),
        threshold,
    )


def _flag_anomalies(deviations: DataFrame, threshold: float) -> DataFrame:
    return deviations.groupBy(*_FILE_COLUMNS).agg(
        expr("coalesce(max(departure), 0) AS score"),
        expr(f"count_if(departure >= {threshold}) > 0 AS is_unusual"),
        expr(
            f"sort_array(collect_list(trait) FILTER (WHERE departure >= {threshold})) AS reasons"
        ),
    )


def _build_upload_profiles(tiles: DataFrame, uploads: DataFrame) -> DataFrame:
    latest_uploader = expr(
        "max_by(uploader, struct(uploaded_at, upload_id)) AS uploader"
    )
    return materialize(
        _build_file_profiles(
            tiles,
            uploads.groupBy(col("object_path").alias("source_file")).agg(
                latest_uploader
            ),
        )
    )


def _build_file_profiles(tiles: DataFrame, uploaders: DataFrame) -> DataFrame:
    """Compute each file's features and grid cell (``place``). ``sender`` wraps the uploader as a null-safe join key."""
    medians = {
        axis: f"percentile_approx(envelope.{axis}min, 0.5, 100)" for axis in "xy"
    }
    cell_fields = ", ".join(
        f"double(floor({median} / {_LOCATION_CELL_DEGREES})) AS {axis}"
        for axis, median in medians.items()
    )
    profiles = (
        describe_features(tiles.select("source_file", "geometry"))
        .groupBy("source_file")
        .agg(
            expr("count(*) AS tile_rows"),
            *(
                expr(f"double({aggregate}) AS {feature}")
                for feature, (aggregate, _) in PROFILE_FEATURES.items()
            ),
            expr(f"struct({cell_fields}) AS place"),
        )
    )
    return profiles.join(uploaders, "source_file", "left").withColumn(
        "sender", struct("uploader")
    )


def _score_features(profiles: DataFrame, baseline: DataFrame) -> DataFrame:
    structs = (
        f"('{name}' AS trait, {name} AS value, {min_std}D AS least_spread)"
        for name, (_, min_std) in PROFILE_FEATURES.items()
    )
    unpivot = f"inline(array({', '.join(structs)}))"
    values, baseline_values = (
        df.selectExpr(*_FILE_COLUMNS, "sender", unpivot).filter("value IS NOT NULL")
        for df in (profiles, baseline)
    )
    percentiles = percentile_approx("value", [0.1, 0.5, 0.9], 1_000)
    uploader_weight = expr(f"count(*) / (count(*) + {_TRAIT_PRIOR}) AS trust")
    uploader_stats = materialize(
        baseline_values.groupBy("sender", "trait").agg(
            percentiles.alias("own"), uploader_weight
        )
    )
    global_stats = baseline_values.groupBy("trait").agg(percentiles.alias("everyone"))

    def z_score_expr(stats_column: str) -> str:
        return f"abs(value - {stats_column}[1]) / greatest(({stats_column}[2] - {stats_column}[0]) / {_NORMAL_INTERDECILE_RANGE}, least_spread)"

    blended = f"coalesce(trust * {z_score_expr('own')} + (1 - trust) * {z_score_expr('everyone')}, {z_score_expr('everyone')})"
    scored = look_up(values, uploader_stats, ["sender", "trait"], "left").join(
        broadcast(global_stats), "trait", "left"
    )
    return scored.selectExpr(*_FILE_COLUMNS, "trait", f"{blended} AS departure")


def _score_locations(
    profiles: DataFrame, baseline: DataFrame, own: int, ample: float = math.inf
) -> DataFrame:
    """Score how far the fraction of the uploader's other files nearby falls below their typical fraction, in bits.

    ``own`` is 1 if ``profiles`` is included in ``baseline``, so that a file isn't counted as its own
    neighbour. A location with ``ample`` neighbours is normal, however dense the other locations are.
    """
    counts = (
        baseline.filter("place.x IS NOT NULL")
        .groupBy("sender", "place")
        .agg(expr("count(*) AS here"))
    )
    nearby_counts = materialize(
        counts.selectExpr("*", "explode(sequence(-1, 1)) AS dx")
        .selectExpr("*", "explode(sequence(-1, 1)) AS dy")
        .groupBy(
            "sender", expr("struct(place.x + dx AS x, place.y + dy AS y) AS place")
        )
        .agg(
            expr("sum(here) AS near"),
            expr("sum(if(dx = 0 AND dy = 0, here, 0)) AS here"),
        )
    )
    global_counts = materialize(
        nearby_counts.groupBy("place").agg(F.sum("near").alias("anyone_near"))
    )
    mean_log_count = expr(
        f"sum(here * log2(least(near, double('{ample}')))) / sum(here) AS typical"
    )
    uploader_stats = materialize(nearby_counts.groupBy("sender").agg(mean_log_count))
    total_files = nearby_counts.agg(F.sum("here")).first()[0] or 0

    located = profiles.filter("place.x IS NOT NULL")
    for table, join_keys in (
        (nearby_counts, ["sender", "place"]),
        (global_counts, ["place"]),
        (uploader_stats, ["sender"]),
    ):
        located = look_up(located, table, join_keys, "left", skewed_like=profiles)
    prior = (
        f"{_PLACE_PRIOR} * (coalesce(anyone_near - {own}, 0) + 1) / {total_files + 1}"
    )
    surprisal = f"coalesce(typical, log2({_PLACE_PRIOR})) - log2(coalesce(near - {own}, 0) + {prior})"
    return located.selectExpr(
        *_FILE_COLUMNS, "'place' AS trait", f"greatest({surprisal}, 0) AS departure"
    )
