"""Aggregate the sampled points of the geolocation export into one stored location per zip prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.geography import is_valid_coordinate
from ordermart.operators.distributions import compute_medians
from ordermart.operators.reshape import explode_to_rows
from ordermart.sources.parquet_files import write_parquet
from ordermart.sources.versioned_folder import VersionedFolder

_AXES = ("latitude", "longitude")


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the median `latitude` and `longitude` of the distinct valid points per `zip_code_prefix`.

    Uses medians because a few outliers with swapped coordinates would heavily skew a mean.
    """
    points = geolocation.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    points = (
        points.toDF("zip_code_prefix", *_AXES)
        .dropna()
        .filter(is_valid_coordinate(*_AXES))
        .distinct()
    )
    coordinates = explode_to_rows(
        {
            "series": F.struct("zip_code_prefix", F.lit(i).alias("axis")),
            "value": F.col(axis),
        }
        for i, axis in enumerate(_AXES)
    )
    medians = (
        F.max(F.when(F.col("series.axis") == i, F.col("median"))).alias(axis)
        for i, axis in enumerate(_AXES)
    )
    return (
        compute_medians(points.select(coordinates))
        .groupBy("series.zip_code_prefix")
        .agg(*medians)
    )


def store_zip_locations(geolocation: DataFrame, folder: str) -> DataFrame:
    """Write `zip_locations` as the current version of `folder` and return the stored result."""
    with VersionedFolder(geolocation.sparkSession, folder).draft() as draft_path:
        return write_parquet(zip_locations(geolocation), draft_path)
