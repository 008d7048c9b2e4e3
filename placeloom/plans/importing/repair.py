"""Repair polygons whose rings cross or touch, and report a reason for each area that cannot be built.

Standard assembly assumes simple rings and drops those that meet at an endpoint. This module nodes
all lines of an area and traces its faces with the even-odd rule, so a bow-tie becomes two triangles
and a self-touching ring becomes a shell with a hole.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from placeloom.operators.relational import skew_join, summarize
from placeloom.operators.union import AREA_MEASURES, MAX_EDGES_PER_TASK, Overlay
from placeloom.plans.importing.assembly import WAY_MEMBERS
from placeloom.plans.importing.rules import POLYGON_RELATION
from placeloom.session import run_concurrently, limit_arrow_batch_bytes
from placeloom.storage import partitioned
from placeloom.storage.scratch import stage_table

AREA_KEY = ["osm_id", "country_code"]
IS_BUILT = "status IN ('sound', 'repaired')"


class RepairResult(NamedTuple):
    """A `report` on all candidate areas and the `polygons` that were built. A very large area spans several rows."""

    report: DataFrame
    polygons: DataFrame

    def save(self, out_dir: str) -> None:
        """Write the `areas` and `rejects` tables, partitioned by country."""
        areas_df = skew_join(
            self.polygons, self.report.select(*AREA_KEY, "status", "fault"), AREA_KEY
        )
        rejected_df = self.report.where(f"NOT {IS_BUILT}").selectExpr(
            *AREA_KEY, "status AS reason", "fault"
        )
        run_concurrently(
            self.report.sparkSession,
            [
                lambda: partitioned.write(areas_df, f"{out_dir}/areas"),
                lambda: partitioned.write(rejected_df, f"{out_dir}/rejects"),
            ],
        )


def candidate_lines(lines: DataFrame, relations: DataFrame) -> DataFrame:
    """Return closed lines, plus each distinct polygon relation's distinct member lines keyed by its negated id.

    `way` is null for a member with no matching line. A relation with no way members yields one row with a null `way`.
    """
    members_df = relations.where(POLYGON_RELATION.condition()).selectExpr(
        "-relation_id AS osm_id",
        "country_code",
        f"explode_outer({WAY_MEMBERS}) AS way_id",
    )
    member_lines_df = skew_join(
        members_df,
        lines.selectExpr("osm_id AS way_id", "country_code", "way"),
        ["way_id", "country_code"],
    )
    return (
        lines.where("way[0] = element_at(way, -1)")
        .select(*AREA_KEY, "way")
        .unionByName(member_lines_df.drop("way_id"))
    )


def repair(
    candidates_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> RepairResult:
    """Build each candidate area from its lines and assign the first `status` that applies:

    - `missing_member`: a line is null.
    - `open_ring`: an odd number of lines end at the position given by `fault`.
    - `no_area`: the lines enclose no area, for example because they all retrace themselves.
    - `sound`: the lines form simple rings that neither cross nor touch.
    - `repaired`: the lines cross, touch or overlap at `fault`, and possibly elsewhere.

    The `AREA_MEASURES` columns are populated only for the last two statuses.
    """
    limit_arrow_batch_bytes(candidates_df.sparkSession)
    candidates_df = stage_table(candidates_df, "area-lines")
    endpoints_df = candidates_df.where("way[0] != element_at(way, -1)").selectExpr(
        *AREA_KEY, "explode(array(way[0], element_at(way, -1))) AS fault"
    )
    open_rings_df = (
        endpoints_df.groupBy(endpoints_df.columns)
        .count()
        .where("count % 2 = 1")
        .selectExpr(*endpoints_df.columns, "'open_ring'")
    )
    missing_members_df = candidates_df.where("way IS NULL").selectExpr(
        *AREA_KEY, "NULL AS fault", "'missing_member' AS status"
    )
    invalid_df = summarize(
        missing_members_df.union(open_rings_df),
        AREA_KEY,
        first="min(struct(status, fault))",
    )
    invalid_df = stage_table(invalid_df.select(*AREA_KEY, "first.*"), "unclosed-areas")

    closed_df = skew_join(candidates_df, invalid_df, AREA_KEY, "left_anti")
    parts_df = stage_table(
        Overlay(AREA_KEY, max_edges_per_task).fill_rings(closed_df), "repaired-areas"
    )
    totals_df = summarize(
        parts_df,
        AREA_KEY,
        fault="min(fault)",
        **{name: f"sum({name})" for name in AREA_MEASURES},
    )
    report_df = totals_df.selectExpr(
        *AREA_KEY,
        "IF(n_shells = 0, 'no_area', nvl2(fault, 'repaired', 'sound')) AS status",
        "fault",
        *(f"IF(n_shells > 0, {name}, NULL) AS {name}" for name in AREA_MEASURES),
    )
    polygons_df = parts_df.where("n_shells > 0").selectExpr(
        *AREA_KEY, "polygons AS way"
    )
    return RepairResult(
        report_df.unionByName(invalid_df, allowMissingColumns=True), polygons_df
    )


def repaired_polygons(lines: DataFrame, relations: DataFrame) -> DataFrame:
    """Return each built area's `tags` and `way`, like `assembly.assemble_polygons` but always with valid geometry."""
    polygons_df = summarize(
        repair(candidate_lines(lines, relations)).polygons,
        AREA_KEY,
        way="flatten(sort_array(collect_list(way)))",
    )
    tags_df = lines.select(*AREA_KEY, "tags").union(
        relations.selectExpr("-relation_id", "country_code", "tags")
    )
    return polygons_df.join(tags_df, AREA_KEY)
