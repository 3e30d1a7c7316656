"""Exact nearest-neighbour distance from each row to its group's sites, without a cross join.

A group with few sites is joined to its rows as one small array. A dense group is indexed by a
hierarchical grid. Each cell stores a bounding box and a representative site, which tightens a query
point's best distance. The search only descends into cells whose box is closer than that distance.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    great_circle_km,
    point_from_prefix,
    unit_vector,
)
from marketgauge.operators.joins import join_lookup
from marketgauge.sources.scratch import Workspace, stage

SITES_PER_LEAF = 128
AXES = ("x", "y", "z")

# Each level divides the cell width by four. At this level, cells approach the limit of floating-point
# precision, so remaining query points are compared with every site in the cell by brute force.
FINEST_LEVEL = 22


def with_nearest_km(
    rows: DataFrame, sites: DataFrame, group_col: str, leaf_size: int = SITES_PER_LEAF
) -> DataFrame:
    """Add ``nearest_km`` to materialised ``rows``, dropping those whose group has no sites.

    Both inputs must have the ``group_col`` column and non-null ``lat`` and ``lng``.
    """
    point_cols = [group_col, "lat", "lng"]
    counted_sites = stage(
        _with_cell_count(sites.select(*point_cols).distinct(), [group_col]), "sites"
    )
    leaves, dense_sites = _split_leaf_and_dense_cells(
        counted_sites, [group_col], leaf_size
    )
    leaf_rows = join_lookup(rows, leaves, group_col, "inner").withColumn(
        "nearest_km", _nearest_site_km()
    )
    if dense_sites.isEmpty():
        return leaf_rows.drop("sites")

    dense_groups = stage(dense_sites.select(group_col).distinct(), "crowded-groups")
    dense_rows = join_lookup(rows, dense_groups, group_col, "left_semi")
    distances = _search_grid(
        dense_rows.select(*point_cols).distinct(), dense_sites, group_col, leaf_size
    )
    return leaf_rows.drop("sites").unionByName(
        join_lookup(dense_rows, distances, point_cols)
    )


def _with_cell_count(sites: DataFrame, cell: list[str]) -> DataFrame:
    return join_lookup(sites, sites.groupBy(*cell).count(), cell)


def _split_leaf_and_dense_cells(
    counted_sites: DataFrame, cell: list[str], leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the leaf cells, each with a ``sites`` array, and the site rows of the dense cells."""
    leaf_sites = counted_sites.filter(F.col("count") <= leaf_size)
    leaves = leaf_sites.groupBy(*cell).agg(
        F.collect_list(F.struct("lat", "lng")).alias("sites")
    )
    return leaves, counted_sites.filter(F.col("count") > leaf_size).drop("count")


def _nearest_site_km() -> Column:
    distances = F.transform(
        "sites",
        lambda s: great_circle_km(point_from_prefix(), Point(s["lat"], s["lng"])),
    )
    return F.array_min(distances)


def _search_grid(
    query_points: DataFrame, dense_sites: DataFrame, group_col: str, leaf_size: int
) -> DataFrame:
    """Compute ``nearest_km`` for distinct query points by descending the grid level by level."""
    cell_cols = [group_col, "cell"]
    root_id = F.lit(0).cast("bigint")
    dense_sites = dense_sites.withColumn("cell", root_id)
    frontier = query_points.withColumns(
        {"cell": root_id, "nearest_km": F.lit(None).cast("double")}
    )
    best = frontier.drop("cell")
    with Workspace(query_points.sparkSession) as workspace:
        for level in count():
            if level == FINEST_LEVEL:
                sites = dense_sites.withColumnsRenamed(
                    {"lat": "site_lat", "lng": "site_lng"}
                )
                distance = great_circle_km(
                    point_from_prefix(), point_from_prefix("site_")
                )
                candidates = join_lookup(
                    frontier, sites, cell_cols, "inner"
                ).withColumn("nearest_km", distance)
            else:
                subdivided = _subdivide(dense_sites, level)
                visits = join_lookup(
                    frontier,
                    _build_branch_nodes(subdivided, group_col),
                    cell_cols,
                    "inner",
                )
                frontier = workspace.stage(
                    _descend_one_level(visits, query_points.columns), "searches"
                )
                counted_sites = workspace.stage(
                    _with_cell_count(
                        subdivided.select(*cell_cols, "lat", "lng"), cell_cols
                    ),
                    "sites",
                )
                leaves, dense_sites = _split_leaf_and_dense_cells(
                    counted_sites, cell_cols, leaf_size
                )
                nearest = F.least("nearest_km", _nearest_site_km())
                candidates = join_lookup(frontier, leaves, cell_cols).withColumn(
                    "nearest_km", nearest
                )
            by_point = best.union(candidates.select(best.columns)).groupBy(
                *query_points.columns
            )
            best = workspace.stage(
                by_point.agg(F.min("nearest_km").alias("nearest_km")), "nearest"
            )
            if level == FINEST_LEVEL or dense_sites.isEmpty():
                break
        workspace.keep("nearest")
    return best


def _subdivide(sites: DataFrame, level: int) -> DataFrame:
    child_id = F.xxhash64(*(F.floor(F.col(axis) * 2.0 * 4.0**level) for axis in AXES))
    site_vectors = sites.withColumns(unit_vector(point_from_prefix()))
    return site_vectors.withColumnRenamed("cell", "parent").withColumn("cell", child_id)


def _build_branch_nodes(sites: DataFrame, group_col: str) -> DataFrame:
    """Return one row per dense cell, with a site and bounding box for each of up to 64 children."""
    bounds = {
        f"{agg_fn.__name__}_{axis}": agg_fn(axis)
        for axis in AXES
        for agg_fn in (F.min, F.max)
    }
    children = sites.groupBy(group_col, "parent", "cell").agg(
        F.min(F.struct("lat", "lng")).alias("site"),
        *(bound.alias(name) for name, bound in bounds.items()),
    )
    parents = children.groupBy(group_col, "parent").agg(
        F.collect_list("site").alias("sites"),
        F.collect_list(F.struct("cell", *bounds)).alias("boxes"),
    )
    return parents.withColumnRenamed("parent", "cell")


def _descend_one_level(visits: DataFrame, place: list[str]) -> DataFrame:
    """Update each query point's best distance and emit a row per child cell that could improve it.

    An input row whose children are all pruned is kept with a null ``cell``.
    """
    box_distances = F.transform(
        "boxes",
        lambda box: F.struct(box["cell"].alias("cell"), _distance_to_box_km(box)),
    )

    def prune(children: Column | str) -> Column:
        return F.filter(children, lambda child: child["gap_km"] < F.col("nearest_km"))

    return (
        visits.withColumns(unit_vector(point_from_prefix()))
        .withColumn("nearest_km", F.least("nearest_km", _nearest_site_km()))
        .select(*place, "nearest_km", prune(box_distances).alias("children"))
        .withColumn("nearest_km", F.min("nearest_km").over(Window.partitionBy(*place)))
        .select(*place, "nearest_km", F.inline_outer(prune("children")))
        .drop("gap_km")
    )


def _distance_to_box_km(box: Column) -> Column:
    """Return the Euclidean distance to a bounding box, a lower bound on great-circle distance."""
    dx, dy, dz = (
        F.greatest(
            box[f"min_{axis}"] - F.col(axis),
            F.col(axis) - box[f"max_{axis}"],
            F.lit(0.0),
        )
        for axis in AXES
    )
    return (EARTH_RADIUS_KM * F.hypot(F.hypot(dx, dy), dz)).alias("gap_km")
