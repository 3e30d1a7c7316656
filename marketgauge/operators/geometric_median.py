"""Per-group geometric medians under great-circle distance, computed by branch and bound.

On a sphere the mean distance can have several local minima, so descent methods may miss the global
one. Instead, a square known to contain the optimum is subdivided recursively. The mean distance and
its gradient at a cell's centre give a lower bound for the whole cell, and both are sums that Spark
partially aggregates before the shuffle. The search stops when no cell can improve on the best
centre by more than the tolerance, which guarantees that error bound. Groups of all sizes use the
same code path.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    destination_vector,
    from_vector,
    great_circle_km,
    point_from_prefix,
    unit_vector,
)
from marketgauge.functions.measures import total
from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.sources.scratch import Workspace

TOLERANCE_KM = 0.04
# Each iteration splits a cell into this many parts along each of its two axes.
SPLITS_PER_AXIS = 4
AXES = ("x", "y", "z")


def compute_geometric_medians(
    points: DataFrame, group_col: str, tolerance_km: float = TOLERANCE_KM
) -> DataFrame:
    """Compute the geometric median of each group's ``lat`` and ``lng`` coordinates.

    Returns one row per group with ``points``, ``lat``, ``lng`` and ``mean_distance_km``.
    """
    weighted = points.groupBy(group_col, "lat", "lng").agg(F.count("*").alias("weight"))
    vectors = {
        f"point_{axis}": coord
        for axis, coord in unit_vector(point_from_prefix()).items()
    }
    candidate = F.struct("cost", *AXES, "points").alias("best")
    with Workspace(points.sparkSession) as workspace:
        weighted = workspace.stage(weighted.withColumns(vectors), "points")
        cells, best = (
            workspace.stage(_build_initial_cells(weighted, group_col), "cells"),
            None,
        )
        while best is None or not cells.isEmpty():
            evaluated = workspace.stage(
                _with_cost_and_bound(weighted, cells, group_col), "measured-cells"
            )
            candidates = evaluated.select(group_col, candidate)
            candidates = candidates if best is None else candidates.union(best)
            best = workspace.stage(
                candidates.groupBy(group_col).agg(F.min("best").alias("best")),
                "best-places",
            )
            can_improve = (
                F.col("best.cost") - F.col("bound")
            ) * EARTH_RADIUS_KM > tolerance_km
            active_cells = join_lookup(evaluated, best, group_col).filter(can_improve)
            cells = workspace.stage(
                _subdivide_cells(active_cells).select(cells.columns), "cells"
            )
        workspace.keep("best-places")

    center = from_vector(*(F.col("best")[axis] for axis in AXES))
    return best.select(
        group_col,
        "best.points",
        center.lat.alias("lat"),
        center.lng.alias("lng"),
        (F.col("best.cost") * EARTH_RADIUS_KM).alias("mean_distance_km"),
    )


def _build_initial_cells(points: DataFrame, group_col: str) -> DataFrame:
    """Build each group's root cell in an azimuthal equidistant projection around its centroid.

    ``east`` and ``north`` are the cell centre's offsets from that origin and ``half`` is the cell's
    half-width, all in radians. The projection never underestimates a distance on the sphere.
    """
    origin = from_vector(
        *(F.sum(F.col(f"point_{axis}") * F.col("weight")) for axis in AXES)
    )
    # The triangle inequality on two points gives a lower bound on the cost. It lets a two-point
    # group converge immediately, even though every location between the points is equally good.
    first, last = (
        agg_fn(F.struct("lat", "lng", "weight")) for agg_fn in (F.min, F.max)
    )
    distance_km = great_circle_km(
        *(Point(point["lat"], point["lng"]) for point in (first, last))
    )
    lower_bound = (
        distance_km
        / EARTH_RADIUS_KM
        * F.least(first["weight"], last["weight"])
        / F.sum("weight")
    )
    origins = points.groupBy(group_col).agg(
        origin.lat.alias("origin_lat"),
        origin.lng.alias("origin_lng"),
        lower_bound.alias("floor"),
    )
    root_cell = {"east": F.lit(0.0), "north": F.lit(0.0), "half": F.lit(math.pi)}
    return _with_cell_center(origins.withColumns(root_cell))


def _with_cost_and_bound(
    points: DataFrame, cells: DataFrame, group_col: str
) -> DataFrame:
    """Add each cell's ``cost`` (mean angular distance from its centre) and its lower ``bound``."""
    cosine = total(F.col(axis) * F.col(f"point_{axis}") for axis in AXES)
    tangent = [F.col(f"point_{axis}") - F.col("cosine") * F.col(axis) for axis in AXES]
    radius = F.col("half") * math.sqrt(2)
    # Distance only falls below its linear approximation for points in the opposite hemisphere.
    max_angle = F.least(F.col("angle") + radius, F.lit(math.pi))
    curvature_term = F.when(
        max_angle > math.pi / 2,
        F.least(-(radius**2) / 2 / F.tan(max_angle), 2 * radius),
    )

    def weighted_mean(value: Column) -> Column:
        return F.coalesce(F.sum(value * F.col("weight")), F.lit(0.0)) / F.sum("weight")

    cost = weighted_mean(F.col("angle"))
    neg_gradient = [
        weighted_mean(F.when(F.col("sine") > 1e-12, t / F.col("sine"))) for t in tangent
    ]
    centers = broadcast_if_small(cells.select(group_col, "cell", "half", *AXES))
    cell_stats = (
        join_lookup(points, centers, group_col, "inner")
        .withColumn("cosine", cosine)
        .withColumn("sine", F.sqrt(total(t * t for t in tangent)))
        .withColumn("angle", F.atan2("sine", "cosine"))
        .groupBy("cell", "half")
        .agg(
            F.sum("weight").alias("points"),
            cost.alias("cost"),
            (
                cost
                - radius * F.sqrt(total(g**2 for g in neg_gradient))
                - weighted_mean(curvature_term)
            ).alias("bound"),
        )
    )
    return cells.join(cell_stats, ["cell", "half"]).withColumn(
        "bound", F.greatest("bound", "floor")
    )


def _subdivide_cells(cells: DataFrame) -> DataFrame:
    """Split each cell into child cells.

    The root cell is clipped first: the optimum's distance from the origin is at most twice the cost.
    """
    is_root = F.col("half") == math.pi
    half_width = F.when(is_root, F.least("half", 2 * F.col("cost"))).otherwise(
        F.col("half")
    )
    children = cells.withColumn("half", half_width / SPLITS_PER_AXIS)
    for direction in ("east", "north"):
        exploded = children.withColumn(
            "step",
            F.explode(F.lit(list(range(1 - SPLITS_PER_AXIS, SPLITS_PER_AXIS, 2)))),
        )
        children = exploded.withColumn(
            direction, F.col(direction) + F.col("step") * F.col("half")
        )
    return _with_cell_center(children)


def _with_cell_center(cells: DataFrame) -> DataFrame:
    center = destination_vector(
        point_from_prefix("origin_"), F.col("east"), F.col("north")
    )
    return cells.withColumns({**center, "cell": F.monotonically_increasing_id()})
