"""Spark ML models for run duration, out-of-memory risk and spatial clustering of demand."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, lit, log

from geoherald.functions import boxes
from geoherald.operators.features import with_exact_boxes
from geoherald.session import materialize

_GRID_SIDE = 4
# How far a prediction may fall outside the range of observed durations, on a natural log scale.
_EXTRAPOLATION = 2.0


def _with_features(
    runs: DataFrame, bytes_per_message: float | None, *feature_exprs: str
) -> DataFrame:
    """Add a ``features`` vector from log-scaled values known at the start of a run.

    A missing input size is imputed from the message count.
    """
    message_count_expr = "greatest(message_count, 0)"
    scaled_df = runs.selectExpr(
        "*",
        f"log1p(greatest(coalesce(input_bytes, {message_count_expr} * {float(bytes_per_message or 0)}D), 0D)) AS _bytes",
        f"log1p({message_count_expr}) AS _messages",
        "log1p(greatest(memory_limit_mb, 0)) AS _memory",
        "double(cold_start) AS _cold",
    )
    return scaled_df.withColumn("features", _to_feature_vector(*feature_exprs))


def _median_message_bytes() -> Column:
    return expr("percentile_approx(try_divide(input_bytes, message_count), 0.5)")


def _to_feature_vector(*feature_exprs: str) -> Column:
    return array_to_vector(expr(f"array({', '.join(feature_exprs)})"))


def predict_duration(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to ``runs`` using ridge regression on log duration; null if there is no training data."""
    labelled_df = history.filter(
        "duration_ms > 0 AND duration_ms < double('inf')"
    ).withColumn("label", log("duration_ms"))
    min_label, max_label, message_bytes = labelled_df.agg(
        F.min("label"), F.max("label"), _median_message_bytes()
    ).first()
    if min_label == max_label:
        return runs.withColumn("predicted_ms", exp(lit(min_label).cast("double")))
    # Add interaction terms: start-up is a fixed overhead, so on a log scale the effect of input size
    # is nonlinear and the effect of a cold start shrinks as size grows.
    base_features = ("_bytes", "_messages", "_memory", "_cold")
    feature_exprs = (
        *base_features,
        *(f"_bytes * {feature}" for feature in base_features),
    )
    training_df, scoring_df = (
        _with_features(df, message_bytes, *feature_exprs) for df in (labelled_df, runs)
    )
    model = LinearRegression(regParam=1e-3, solver="normal").fit(training_df)
    clamped_prediction = expr(
        f"exp(least(greatest(prediction, {min_label - _EXTRAPOLATION}D), {max_label + _EXTRAPOLATION}D))"
    )
    return model.transform(scoring_df).select(
        *runs.columns, clamped_prediction.alias("predicted_ms")
    )


def predict_out_of_memory(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``risk`` to ``runs``: the probability of running out of memory, estimated by logistic regression."""
    labelled_df = history.filter("out_of_memory IS NOT NULL").withColumn(
        "label", col("out_of_memory").cast("double")
    )
    run_count, oom_count, message_bytes = labelled_df.agg(
        count("*"), count_if("out_of_memory"), _median_message_bytes()
    ).first()
    if oom_count in (0, run_count):
        return runs.withColumn("risk", lit((oom_count + 1) / (run_count + 2)))
    feature_exprs = ("_bytes - _memory", "_messages", "_memory", "_cold")
    training_df, scoring_df = (
        _with_features(df, message_bytes, *feature_exprs) for df in (labelled_df, runs)
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training_df)
    return model.transform(scoring_df).select(
        *runs.columns, vector_to_array("probability")[1].alias("risk")
    )


def cluster_demand(subscriptions: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each subscription key's bounding box midpoint to the nearest of at most 16 cluster centroids.

    k-means can converge to a poor local optimum, so its centroids are used only if they have a lower
    squared error than a baseline of 4 x 4 grid cell means.
    """
    valid_df = with_exact_boxes(subscriptions.filter("pk_and_model IS NOT NULL"))
    bounds_df = valid_df.groupBy(col("pk_and_model").alias("aoi_key")).agg(
        boxes.hull("geometry_bbox").alias("hull")
    )
    points = materialize(
        bounds_df.selectExpr(
            "aoi_key",
            *(f"(hull.{axis}min + hull.{axis}max) / 2 AS {axis}" for axis in "xy"),
        )
    )

    def build_nearest_expr(centroids: list) -> str:
        distance_structs = (
            f"struct(hypot(x - {x}D, y - {y}D) AS distance, {cluster_id} AS cluster_id, {x}D AS centre_x, {y}D AS centre_y)"
            for cluster_id, (x, y) in enumerate(sorted(map(tuple, centroids)))
        )
        return f"array_min(array({', '.join(distance_structs)}))"

    candidates = [_grid_centroids(points) or [(0.0, 0.0)]]
    if len(candidates[0]) > 1:
        model = KMeans(k=_GRID_SIDE**2, seed=seed, tol=1e-2).fit(
            points.select(_to_feature_vector("x", "y").alias("features"))
        )
        candidates.append([centroid.tolist() for centroid in model.clusterCenters()])
    costs = points.selectExpr(
        *(
            f"sum(pow({build_nearest_expr(centroids)}.distance, 2))"
            for centroids in candidates
        )
    ).first()
    best_centroids = candidates[costs.index(min(costs))]
    return points.selectExpr(
        "*", f"inline(array({build_nearest_expr(best_centroids)}))"
    ).drop("distance")


def _grid_centroids(points: DataFrame) -> list:
    xmin, xmax, ymin, ymax = points.selectExpr(
        "min(x)", "max(x)", "min(y)", "max(y)"
    ).first()
    if xmin is None:
        return []
    cell_keys = (
        expr(
            f"least(floor(try_divide({axis} - {low}D, {high - low}D) * {_GRID_SIDE}), {_GRID_SIDE - 1})"
        )
        for axis, low, high in (("x", xmin, xmax), ("y", ymin, ymax))
    )
    return (
        points.groupBy(*cell_keys)
        .agg(avg("x").alias("x"), avg("y").alias("y"))
        .select("x", "y")
        .collect()
    )
