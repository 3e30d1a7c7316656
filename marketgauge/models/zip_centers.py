"""Zip centres that are robust to outlier address points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.geo import great_circle_km, point_from_prefix
from marketgauge.operators.geometric_median import compute_geometric_medians
from marketgauge.plans.core import Core, typed_points
from marketgauge.sources.raw import read_raw


def geo_zip_robust_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the geometric median of each zip's valid address points.

    A single point with a flipped sign can shift a centroid by hundreds of kilometres, but barely
    affects the geometric median, which minimises the mean distance to the points.
    """
    points = typed_points(read_raw(spark, source_dir, "raw_geolocation"))
    has_valid_coords = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    return compute_geometric_medians(
        points.filter(F.isnotnull("zip_prefix") & has_valid_coords), "zip_prefix"
    )


def zip_centroid_drift(
    spark: SparkSession, source_dir: str, *, min_km: float = 25
) -> DataFrame:
    """Return the zips whose centroid is more than ``min_km`` from their robust centre.

    Includes each zip's customer and seller counts. All distances are measured from centroids, so
    these zips distort the shipping scores.
    """
    core = Core(spark, source_dir)
    centroids = core.geo_zip.toDF("zip_prefix", "centroid_lat", "centroid_lng")
    drift = great_circle_km(point_from_prefix(), point_from_prefix("centroid_")).alias(
        "drift_km"
    )
    zips = geo_zip_robust_center(spark, source_dir).join(centroids, "zip_prefix")
    zips = zips.select("zip_prefix", "points", drift).filter(F.col("drift_km") > min_km)
    for name, df in {"customers": core.customers, "sellers": core.sellers}.items():
        counts_by_zip = df.groupBy("zip_prefix").agg(F.count("*").alias(name))
        zips = zips.join(counts_by_zip, "zip_prefix", "left").fillna(0, name)
    return zips
