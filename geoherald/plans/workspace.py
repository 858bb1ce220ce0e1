"""Deployment settings and helpers shared by the named queries."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from geoherald.deployment import Deployment
from geoherald.operators.notices import status_table
from geoherald.session import new_workspace
from geoherald.sources.tables import read_table, read_tables
from geoherald.sources.tile_stores import TileTable

BUCKET, PREFIX = "geo-example", "demo"


def new_deployment(spark: SparkSession, label: str) -> Deployment:
    """Create a deployment with an empty root in the shared directory, to isolate query output from the input."""
    return Deployment(new_workspace(spark, label), PREFIX, BUCKET)


def read_submitted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads").filter(
        Deployment(data_dir, PREFIX, BUCKET).is_submitted()
    )


def read_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_table(read_table(spark, data_dir, "notices"))


def tile_store(spark: SparkSession, data_dir: str) -> TileTable:
    return TileTable(*read_tables(spark, data_dir, "uploads", "tiles"))


def split_into_two_loads(
    df: DataFrame, key_column: str
) -> Iterator[tuple[str, DataFrame]]:
    """Split ``df`` into two named loads by hash of ``key_column``, so an interruption loses at most one load."""
    yield "first", df.filter(xxhash64(key_column) < 0)
    yield "second", df.filter(xxhash64(key_column) >= 0)
