"""K-means customer clustering, as an alternative to fixed segment thresholds."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.measures import total, weighted_mean
from marketgauge.plans.core import Core
from marketgauge.plans.customers import customer_ratings
from marketgauge.plans.scorecards import CUSTOMER_CARD
from marketgauge.sources.scratch import stage

FEATURE_COLUMNS = CUSTOMER_CARD.subscore_columns

# K-means has converged when every center is within this many score points of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.5

Center = Sequence[float]


def customer_rfm_clusters(
    spark: SparkSession, source_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Assign each customer to the nearest cluster by recency, frequency and monetary scores.

    Centers are initialized from the segment means, which Spark's built-in k-means does not support.
    No iteration worsens the fit, so four clusters always fit at least as well as the four segments.
    Most iterations run on the cell means of an integer score grid, whose size does not grow with
    the number of customers.
    """
    scores = customer_ratings(Core(spark, source_dir))
    customers = stage(
        scores.select("customer_id", "customer_segment", *FEATURE_COLUMNS),
        "customer-points",
    )
    customers = customers.withColumn("weight", F.lit(1))
    grid = stage(
        _merge_points(customers, "customer_segment", *map(F.floor, FEATURE_COLUMNS)),
        "score-grid",
    )
    segment_means = sorted(
        map(
            list,
            _merge_points(grid, "customer_segment").select(*FEATURE_COLUMNS).collect(),
        )
    )
    centers = fit_kmeans(
        customers, fit_kmeans(grid, segment_means[:clusters], clusters), clusters
    )

    center = F.get(
        F.lit(centers).cast("array<array<double>>"), F.col("cluster").cast("int") - 1
    )
    return _with_cluster(customers, centers).select(
        "customer_id",
        *FEATURE_COLUMNS,
        "cluster",
        *(
            center[i].alias(f"center_{feature.removesuffix('_score')}")
            for i, feature in enumerate(FEATURE_COLUMNS)
        ),
    )


def fit_kmeans(points: DataFrame, centers: list[Center], clusters: int) -> list[Center]:
    """Run Lloyd's algorithm on points with a ``weight``, with one small aggregation per iteration.

    While there are too few clusters, the farthest point of the widest one becomes a new center.
    """
    while True:
        cluster_stats = (
            _with_cluster(points, centers)
            .groupBy("cluster")
            .agg(
                F.array(*_weighted_feature_means()).alias("mean"),
                F.array(
                    *(F.max_by(feature, "distance") for feature in FEATURE_COLUMNS)
                ).alias("farthest"),
                total(
                    F.max(feature) - F.min(feature) for feature in FEATURE_COLUMNS
                ).alias("extent"),
            )
            .collect()
        )
        means = [cluster["mean"] for cluster in sorted(cluster_stats)]
        split_candidates = [
            (c["extent"], c["farthest"]) for c in cluster_stats if c["extent"] > 0
        ]
        if len(cluster_stats) < clusters and split_candidates:
            means.append(max(split_candidates)[1])
        elif (
            len(cluster_stats) == len(centers)
            and _max_center_shift(centers, means) <= CONVERGENCE_TOLERANCE
        ):
            return centers
        centers = means


def _weighted_feature_means() -> list[Column]:
    return [
        weighted_mean(F.col(feature), "weight").alias(feature)
        for feature in FEATURE_COLUMNS
    ]


def _merge_points(points: DataFrame, *keys: Column | str) -> DataFrame:
    merged = points.groupBy(*keys).agg(
        *_weighted_feature_means(), F.sum("weight").alias("weight")
    )
    return merged.select("customer_segment", *FEATURE_COLUMNS, "weight")


def _max_center_shift(
    old_centers: Sequence[Center], new_centers: Sequence[Center]
) -> float:
    return max(map(math.dist, old_centers, new_centers), default=0)


def _with_cluster(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add the nearest center's 1-based index as ``cluster``, and the squared ``distance`` to it."""

    def squared_distance(center: Center) -> Column:
        diffs = [
            F.col(feature) - value
            for feature, value in zip(FEATURE_COLUMNS, center, strict=True)
        ]
        return total(diff * diff for diff in diffs)

    distances = F.array(*map(squared_distance, centers)).cast("array<double>")
    min_distance = F.array_min(distances)
    return points.withColumns(
        {"distance": min_distance, "cluster": F.array_position(distances, min_distance)}
    )
