"""Write features as GeoParquet 1.1 for the matcher and other spatial tools."""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from geoherald.functions import boxes
from geoherald.session import shuffle_partitions
from geoherald.sources import folders, parquet_files
from geoherald.sources.tables import require_columns

# EPSG:4326 as PROJJSON.
_WGS84 = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Geodetic latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
            {
                "name": "Geodetic longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}

GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geometry",
    "columns": {
        "geometry": {
            "encoding": "WKB",
            "geometry_types": [],
            "crs": _WGS84,
            "covering": {
                "bbox": {field: ["geometry_bbox", field] for field in boxes.BOX_FIELDS}
            },
        }
    },
}


def write_geoparquet(
    features_df: DataFrame,
    target: str,
    rows_per_file: int = 1_000_000,
    label: str = "features",
) -> bool:
    """Publish features as a folder of zstd GeoParquet files unless ``target`` is already published.

    Rows are Z-ordered, so each file covers a compact area and readers can skip files by bounding
    box. There are at most twice as many files as ``rows_per_file`` requires. ``features_df`` is evaluated
    more than once, so it should be materialized or cheap to compute. ``label`` is the file name suffix.
    A ``target`` containing unmanaged files is rejected, and an interrupted move is resumed.
    """
    require_columns(features_df, "geometry", "geometry_bbox")
    spark = features_df.sparkSession

    def write_features(folder: str) -> None:
        num_partitions = max(
            1,
            min(
                math.ceil(features_df.count() / rows_per_file),
                shuffle_partitions(spark),
            ),
        )
        sort_keys = {
            "_place": boxes.z_order("geometry_bbox"),
            "_content": xxhash64(*features_df.columns),
            "_origin": spark_partition_id(),
        }
        sorted_df = (
            features_df.withColumns(sort_keys)
            .repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        metadata = {"geo": json.dumps(GEO_METADATA)}
        parquet_files.write_partitions(
            sorted_df.drop(*sort_keys), folder, metadata, rows_per_file, label
        )

    return folders.publish(spark, target, write_features)
