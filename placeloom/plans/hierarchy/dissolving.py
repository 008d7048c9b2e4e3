"""Dissolve each building and street into a single geometry so that overlaps are not double-counted."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from placeloom.functions import projection, surface
from placeloom.functions.geodesy import geodesic_length
from placeloom.functions.sql import named_struct
from placeloom.functions.tracing import corners_only
from placeloom.operators.relational import min_cost_per_key, skew_join, summarize
from placeloom.operators.union import (
    AREA_MEASURES,
    NETWORK_MEASURES,
    MAX_EDGES_PER_TASK,
    Overlay,
)
from placeloom.plans.hierarchy.objects import geometry_in_degrees
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.storage import partitioned
from placeloom.storage.scratch import stage_table


class DissolveResult(NamedTuple):
    """Dissolved `objects` with their measures, and the `parts` of their projected `points`, `lines` or `polygons`.

    Most objects have one part. An object too large for a single task has several non-overlapping parts.
    """

    objects: DataFrame
    parts: DataFrame

    def save(self, path: str) -> DataFrame:
        """Write every part as `geometry` in degrees with its object's columns, partitioned by country.

        One part per object is flagged `is_main_part`. Returns the objects read back from `path`.
        """
        geometry = geometry_in_degrees(**{kind: kind for kind in self._kinds})
        part_geometries = self.parts.select(
            *OBJECT_KEY, "part", geometry.alias("geometry")
        )
        parts = skew_join(
            part_geometries, self.objects.drop("x", "y"), OBJECT_KEY
        ).selectExpr("* EXCEPT (part, main_part)", "part = main_part AS is_main_part")
        return (
            partitioned.save(parts, path)
            .where("is_main_part")
            .drop("is_main_part", "geometry")
        )

    def applied_to(self, merged: DataFrame) -> DataFrame:
        """Replace the geometry, position and measures in `merged` with dissolved ones, keeping one row per object."""
        geometry_aggs = {
            kind: f"flatten(sort_array(collect_list({kind})))" for kind in self._kinds
        }
        dissolved = summarize(self.parts, OBJECT_KEY, **geometry_aggs).join(
            self.objects.drop("main_part"), OBJECT_KEY
        )
        return merged.drop(*dissolved.drop(*OBJECT_KEY).columns).join(
            dissolved, OBJECT_KEY
        )

    @property
    def _kinds(self) -> list[str]:
        return self.parts.drop(*OBJECT_KEY, "part").columns


def dissolve_buildings(
    members: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DissolveResult:
    """Union the footprints and points in `way` for each building, keyed by `country_code` and `osm_id`.

    Shared edges and covered points are removed. Each building gets the `AREA_MEASURES`,
    `n_loose_points` and a position: the surface point computed from its outline's corners or,
    if it has no footprint, the distinct point nearest the centroid.
    """
    areas = Overlay(OBJECT_KEY, task_edges).union_areas(members)
    candidate_array = surface.polygon_candidates(
        corners_only("polygons"), tolerance=surface.PLANE_TOLERANCE
    )
    parts = _stage_with_part_ids(areas.withColumn("offers", candidate_array))
    totals = _sum_measures(parts, AREA_MEASURES, n_loose_points="sum(size(points))")

    points = parts.select(*OBJECT_KEY, inline("points"))
    centroids = summarize(points, OBJECT_KEY, mean=named_struct(x="avg(x)", y="avg(y)"))
    candidate_points = parts.selectExpr(
        *OBJECT_KEY, "false AS is_point", "inline(offers)"
    ).unionByName(
        skew_join(points, centroids, OBJECT_KEY).selectExpr(
            *OBJECT_KEY,
            "true AS is_point",
            "hypot(x - mean.x, y - mean.y) AS cost",
            "x",
            "y",
        )
    )
    surface_points = min_cost_per_key(
        candidate_points,
        OBJECT_KEY,
        "cost",
        surface.PLANE_TOLERANCE,
        ["x", "y"],
        ["is_point"],
    )
    objects = totals.join(
        surface_points.selectExpr(*OBJECT_KEY, "x", "y", *projection.lon_lat()),
        OBJECT_KEY,
    )
    return DissolveResult(
        objects, parts.select(*OBJECT_KEY, "part", "points", "polygons")
    )


def dissolve_streets(
    members: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DissolveResult:
    """Union each street's lines in `way` into a network, with the `NETWORK_MEASURES` and geodesic `length_m`."""
    networks = Overlay(OBJECT_KEY, task_edges).union_lines(members)
    parts = _stage_with_part_ids(
        networks.withColumn("length_m", geodesic_length("lines"))
    )
    return DissolveResult(
        _sum_measures(parts, (*NETWORK_MEASURES, "length_m")),
        parts.select(*OBJECT_KEY, "part", "lines"),
    )


def explode_member_geometries(
    projected_objects: DataFrame, object_type: str
) -> DataFrame:
    """Explode the streets or buildings returned by `objects.to_plane` into one row per member geometry."""
    point_polygons = "transform(points, point -> array(array(point, point)))"
    ways = (
        "lines"
        if object_type == "street"
        else f"transform(polygons || {point_polygons}, rings -> array(rings))"
    )
    return projected_objects.where(col("object_type") == object_type).selectExpr(
        *OBJECT_KEY, f"explode({ways}) AS way"
    )


def _stage_with_part_ids(parts: DataFrame) -> DataFrame:
    return stage_table(
        parts.withColumn("part", monotonically_increasing_id()), "dissolved"
    )


def _sum_measures(
    parts: DataFrame, measures: tuple[str, ...], **extra_aggs: str
) -> DataFrame:
    return summarize(
        parts,
        OBJECT_KEY,
        main_part="min(part)",
        **{name: f"sum({name})" for name in measures},
        **extra_aggs,
    )
