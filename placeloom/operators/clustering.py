"""Single-linkage clustering: shapes with equal keys share a cluster if a chain of nearby shapes connects them.

Group sizes are estimated first. Light groups are clustered within a task, using one shuffle in total.
Heavy groups (very large or very dense) use the distributed joins in `bundles`. Both paths are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    nest,
    run_start_mask,
    unnest,
    value_numbers,
    vectorized,
)
from placeloom.functions.chains import unite
from placeloom.functions.grid import CELL, assign_segments_to_cells
from placeloom.functions.planar import vertices
from placeloom.functions.segments import (
    Segments,
    segments_to_lines,
    gaps,
    expand_ranges_in_chunks,
)
from placeloom.functions.sql import literal
from placeloom.functions.surface import add_hatch_lines
from placeloom.operators.bundles import GROUP_COLUMN, find_segment_components
from placeloom.operators.graph import MAX_LINKS_PER_TASK, relabel
from placeloom.operators.relational import Names, listed, skew_join, summarize
from placeloom.schemas import INT, LINE
from placeloom.session import limit_arrow_batch_bytes
from placeloom.storage.scratch import materialize, stage_table

# Maximum number of vertices and of same-cell vertex pairs for a group to be clustered in a single task.
MAX_VERTICES_PER_TASK = 100_000
MAX_PAIRS_PER_TASK = 5_000_000

_CELL_PER_GAP = 2.0

Merger = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Clustering:
    """Clusters shapes that have equal `keys` (null-safe) and are within `gap` of each other.

    The `way` column holds the geometry: a line, or polygons if `areas` is set. `shape_id` names a bigint
    column that is unique per key. The input is read more than once and should be materialized.
    """

    keys: Names
    shape_id: str
    gap: float
    areas: bool = False
    task_vertices: int = MAX_VERTICES_PER_TASK
    task_links: int = MAX_LINKS_PER_TASK

    def label(self, shapes: DataFrame) -> DataFrame:
        """Add each shape's `cluster_id` (the smallest id in its cluster) and `cluster_size`."""
        light, heavy = self._by_weight(shapes)
        clusters = self._solve_in_tasks(light, None).selectExpr(
            "*",
            f"members[0].{self.shape_id} AS cluster_id",
            "CAST(size(members) AS BIGINT) AS cluster_size",
        )
        labeled_light = clusters.selectExpr(
            *self.keys, "inline(members)", "cluster_id", "cluster_size"
        )
        if heavy is None:
            return labeled_light
        labeled_heavy = materialize(self._solve_by_joins(heavy))
        cluster_key = ["cluster_id", GROUP_COLUMN]
        with_sizes = skew_join(
            labeled_heavy,
            summarize(labeled_heavy, cluster_key, cluster_size="count(*)"),
            cluster_key,
        )
        return labeled_light.unionByName(with_sizes.drop(GROUP_COLUMN))

    def merge(
        self,
        shapes: DataFrame,
        merge_light: Merger,
        merge_heavy: Merger,
        split_by: str | None = None,
    ) -> DataFrame:
        """Merge each cluster into one row, using one of two functions that must return the same columns.

        `merge_light` receives one row per cluster from light groups: the keys, plus all other columns in
        a `members` array sorted by id. Members of heavy groups are never collected into an array.
        `merge_heavy` receives them as individual rows to aggregate by `cluster`, a struct of the keys
        and the smallest id as `cluster_id`.
        If `split_by` is set, each cluster is split by that column's values after clustering.
        """
        light, heavy = self._by_weight(shapes)
        merged = merge_light(self._solve_in_tasks(light, split_by))
        if heavy is None:
            return merged
        cluster_expr = f"struct({listed(self.keys, ['cluster_id'], filter(None, [split_by]))}) AS cluster"
        members = stage_table(
            self._solve_by_joins(heavy).selectExpr(*shapes.columns, cluster_expr),
            "heavy-clusters",
        )
        return merged.unionByName(merge_heavy(members))

    def _member(self, shapes: DataFrame) -> str:
        return f"struct({listed(name for name in shapes.columns if name not in self.keys)})"

    def _by_weight(self, shapes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split off heavy groups: those with too many vertices or nearby pairs (estimated from each shape's first vertex)."""
        hashed = shapes.selectExpr("*", f"xxhash64({listed(self.keys)}) AS _hash")
        cell_size = literal(_CELL_PER_GAP * self.gap)
        with_cells = hashed.selectExpr(
            "_hash", f"{vertices('way') if self.areas else 'way'} AS corners"
        ).selectExpr(
            "_hash",
            "size(corners) AS n",
            *(
                f"floor(corners[0].{axis} / {cell_size}) AS cell_{axis}"
                for axis in "xy"
            ),
        )
        cell_stats = summarize(
            with_cells,
            ["_hash", *CELL],
            n="sum(n)",
            pairs="(pow(sum(n), 2) - sum(pow(n, 2))) / 2",
        )
        group_stats = summarize(cell_stats, ["_hash"], n="sum(n)", pairs="sum(pairs)")
        heavy_hashes = group_stats.where(
            f"n > {self.task_vertices} OR pairs > {MAX_PAIRS_PER_TASK}"
        ).select("_hash")
        if heavy_hashes.count() == 0:
            return shapes, None
        heavy_hashes = stage_table(heavy_hashes, "heavy-groups")
        return tuple(
            hashed.join(heavy_hashes, "_hash", how).drop("_hash")
            for how in ("left_anti", "left_semi")
        )

    def _solve_in_tasks(self, shapes: DataFrame, split_by: str | None) -> DataFrame:
        limit_arrow_batch_bytes(shapes.sparkSession)
        groups = summarize(
            shapes, self.keys, everyone=f"collect_list({self._member(shapes)})"
        )
        # Most groups contain a single shape, so skip serializing their geometry from the JVM to Python.
        udf_args = (
            f"IF(size(everyone) > 1, everyone.{name}, NULL)"
            for name in ("way", self.shape_id, split_by)
            if name
        )
        clustered = groups.withColumn(
            "clusters", _find_clusters(*udf_args, gap=self.gap, areas=self.areas)
        )
        members_expr = (
            "transform(clusters, places -> transform(places, place -> everyone[place]))"
        )
        return clustered.selectExpr(
            *self.keys,
            f"explode(IF(size(everyone) > 1, {members_expr}, array(everyone))) AS members",
        )

    def _solve_by_joins(self, shapes: DataFrame) -> DataFrame:
        singletons = shapes.selectExpr(
            "*",
            f"struct({listed(self.keys)}) AS {GROUP_COLUMN}",
            f"{self.shape_id} AS cluster_id",
        )
        segments = singletons.withColumn(
            "segment", explode(_outline_segments("way", gap=self.gap, areas=self.areas))
        )
        nodes = segments.selectExpr(GROUP_COLUMN, "cluster_id AS node", "segment")
        return relabel(
            singletons,
            find_segment_components(nodes, self.gap, self.task_links),
            [GROUP_COLUMN],
            "cluster_id",
        )


def _extract_segments(geometry: pa.Array, gap: float, areas: bool) -> Segments:
    """Extract segments, adding hatch lines to areas so that a shape in the interior is still near a segment."""
    return (
        add_hatch_lines(Segments.of(geometry), gap) if areas else Segments.of(geometry)
    )


@vectorized(ArrayType(LINE))
def _outline_segments(geometry: pa.Array, gap: float, areas: bool) -> pa.Array:
    return segments_to_lines(_extract_segments(geometry, gap, areas))


def _link(outlines: Segments, group_ids: np.ndarray, gap: float) -> np.ndarray:
    """Return a cluster label per shape. Only segments near the same cell and not yet connected are compared."""
    segments, cell_x, cell_y = assign_segments_to_cells(
        outlines, np.full(outlines.n_rows, _CELL_PER_GAP * gap), gap / 2
    )
    order = np.lexsort((segments.row, cell_y, cell_x, group_ids[segments.row]))
    segments = segments.take(order)
    cell_ids = np.cumsum(
        run_start_mask(group_ids[segments.row], cell_x[order], cell_y[order])
    )
    cell_shape_ids = np.cumsum(run_start_mask(cell_ids, segments.row))
    next_shape, next_cell = (
        np.searchsorted(run_ids, run_ids, "right")
        for run_ids in (cell_shape_ids, cell_ids)
    )
    roots = np.arange(outlines.n_rows)
    for first, second in expand_ranges_in_chunks(next_shape, next_cell):
        disconnected = roots[segments.row[first]] != roots[segments.row[second]]
        a = segments.take(first[disconnected])
        b = segments.take(second[disconnected])
        linked = gaps(a.start, a.end, b.start, b.end) <= gap
        roots = unite(roots, a.row[linked], b.row[linked])
    return roots


@vectorized(ArrayType(ArrayType(INT)))
def _find_clusters(
    groups: pa.Array, id_lists: pa.Array, *splitters: pa.Array, gap: float, areas: bool
) -> pa.Array:
    """Return each group's clusters as lists of member indices within the group, sorted by shape id."""
    shapes, group_ids = unnest(groups)
    roots = _link(_extract_segments(shapes, gap, areas), group_ids, gap)
    cluster_keys = [*(value_numbers(values.flatten()) for values in splitters), roots]
    order = np.lexsort((id_lists.flatten().to_numpy(), *cluster_keys))
    starts = np.flatnonzero(run_start_mask(*(key[order] for key in cluster_keys)))
    member_indices = (order - np.searchsorted(group_ids, group_ids)).astype(np.int32)
    return nest(
        nest(member_indices, np.diff(starts, append=len(order))),
        np.bincount(group_ids[starts], minlength=len(groups)),
    )
