"""Queries for capacity planning: estimates and models trained on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoherald.operators import (
    anomalies,
    deliveries,
    estimates,
    features,
    matching,
    models,
    traffic,
)
from geoherald.plans.workspace import read_status_history, read_submitted_uploads
from geoherald.session import materialize
from geoherald.sources.tables import read_table, read_tables

TRAINING_CUTOFF = "2025-03-22 00:00:00"


def _train_test_split_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = materialize(
        traffic.deduplicate_runs(read_table(spark, data_dir, "invocations"))
    )
    is_before_cutoff = f"started_at < TIMESTAMP_NTZ '{TRAINING_CUTOFF}'"
    return runs.filter(is_before_cutoff), runs.filter(f"NOT {is_before_cutoff}")


def predict_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on runs before the cutoff and predict the duration of later runs."""
    predictions = models.predict_duration(*_train_test_split_runs(spark, data_dir))
    return predictions.select("run_id", "duration_ms", "predicted_ms")


def predict_out_of_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on runs before the cutoff and predict the out-of-memory risk of later runs."""
    predictions = models.predict_out_of_memory(*_train_test_split_runs(spark, data_dir))
    return predictions.select("run_id", "out_of_memory", "risk")


def cluster_subscription_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions into 16 demand clusters by location."""
    return models.cluster_demand(read_table(spark, data_dir, "subscriptions"))


def flag_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tile file by its deviation from the uploader's typical sizes, shapes and locations."""
    return anomalies.flag_unusual_files(
        *read_tables(spark, data_dir, "tiles", "uploads")
    )


def screen_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pending file by its deviation from the uploader's previous uploads."""
    return anomalies.screen_new_files(
        *read_tables(spark, data_dir, "pending_tiles", "tiles", "uploads")
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subscribers and tiles matched per day and overall."""
    subscriptions, tiles = read_tables(spark, data_dir, "subscriptions", "tiles")
    return estimates.estimate_daily_reach(
        matching.match_pairs(subscriptions, tiles, "landed_at")
    )


def approx_extent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size percentiles for tiles and subscribed AOIs."""
    tiles, subscriptions = read_tables(spark, data_dir, "tiles", "subscriptions")
    return estimates.extent_quantiles(
        features.union_feature_tables(tiles=tiles, subscriptions=subscriptions),
        "table_name",
    )


def approx_notice_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from upload to success notice."""
    return deliveries.notice_latency(
        read_submitted_uploads(spark, data_dir), read_status_history(spark, data_dir)
    )


def estimate_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candidate and match counts of a full backfill from a sample of tiles."""
    return estimates.estimate_match_volume(
        *read_tables(spark, data_dir, "subscriptions", "tiles")
    )
