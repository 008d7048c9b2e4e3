"""Link nearby segments in groups of any size and density without comparing every nearby pair.

Segments are split into subsegments (`snippet`) no longer than half the gap, which are bucketed into
bundles by the grid cells of their endpoints. All shapes in a bundle are within the gap of each other
and form a `part`. Bundles are compared using one sample segment from each:

- if the samples are within the gap, the two parts are linked;
- if their distance exceeds the gap by more than the bundles' error bound, the pair is pruned;
- otherwise the pair is split on a finer grid and re-evaluated, unless it is already connected.
"""

from pyspark.sql import DataFrame

from placeloom.functions.grid import CELL
from placeloom.functions.segments import distance
from placeloom.functions.sql import literal, named_struct
from placeloom.operators.graph import connected_components, relabel
from placeloom.operators.proximity import box_around, with_box_cells
from placeloom.operators.relational import compute_once, skew_join, summarize, union_all
from placeloom.storage.scratch import materialize, stage_table

GROUP_COLUMN = "_group"

_LINK_COLUMNS = [GROUP_COLUMN, "a", "b"]
_CELLS_PER_GAP = 2
_CELLS_PER_BLOCK = 8.0
_REFINEMENT_FACTOR = 4


def find_segment_components(
    segments: DataFrame, gap: float, max_links_per_task: int
) -> DataFrame:
    """Return the `component` of each `node` with a `segment` within `gap` of another, grouped by `GROUP_COLUMN`."""
    subsegments = materialize(
        _with_part_ids(_split_segments(segments, gap / _CELLS_PER_GAP))
    )
    evaluated_pairs = _evaluate_pairs(
        _find_candidate_pairs(_aggregate_bundles(subsegments, depth=0)), gap, depth=0
    )
    intra_part_links = subsegments.where("node != part").selectExpr(
        GROUP_COLUMN, "part AS a", "node AS b"
    )
    confirmed_links = intra_part_links.unionByName(
        evaluated_pairs.where("linked").select(*_LINK_COLUMNS)
    ).distinct()
    labels = materialize(
        connected_components(
            materialize(confirmed_links), [GROUP_COLUMN], max_links_per_task
        )
    )

    uncertain_pairs = evaluated_pairs.where("NOT linked").selectExpr(
        "*", "a AS whole_a", "b AS whole_b"
    )
    for component_col in ("whole_a", "whole_b"):
        uncertain_pairs = relabel(
            uncertain_pairs, labels, [GROUP_COLUMN], component_col
        )
    refined_links = _refine_uncertain_pairs(
        materialize(uncertain_pairs.where("whole_a != whole_b")), subsegments, gap
    )
    if not refined_links:
        return labels
    known_links = labels.where("node != component").selectExpr(
        GROUP_COLUMN, "component AS a", "node AS b"
    )
    return connected_components(
        materialize(union_all([known_links, *refined_links])),
        [GROUP_COLUMN],
        max_links_per_task,
    )


def _split_segments(segments: DataFrame, cell_size: float) -> DataFrame:
    """Split each `segment` into subsegments (`snippet`) at most one cell long, with coordinates in cell units."""
    deltas = {axis: f"(segment[1].{axis} - segment[0].{axis})" for axis in "xy"}
    endpoints = {
        f"{axis}{end + 1}": f"(segment[0].{axis} + (nth + {end}) / n * {delta}) / {literal(cell_size)}"
        for end in (0, 1)
        for axis, delta in deltas.items()
    }
    return (
        segments.selectExpr(
            "*",
            f"greatest(ceil(hypot({deltas['x']}, {deltas['y']}) / {literal(cell_size)}), 1) AS n",
        )
        .selectExpr("*", "explode(sequence(0, n - 1)) AS nth")
        .selectExpr(
            GROUP_COLUMN, "node", "segment", f"{named_struct(**endpoints)} AS snippet"
        )
    )


def _bundle_key(depth: int) -> str:
    return named_struct(
        **{
            coord: f"floor(snippet.{coord} * {_REFINEMENT_FACTOR**depth}D)"
            for coord in ("x1", "y1", "x2", "y2")
        }
    )


def _with_part_ids(subsegments: DataFrame) -> DataFrame:
    keyed = subsegments.selectExpr("*", f"{_bundle_key(0)} AS bundle")
    join_keys = [GROUP_COLUMN, "bundle"]
    return skew_join(
        keyed, summarize(keyed, join_keys, part="min(node)"), join_keys, "inner"
    ).drop("bundle")


def _aggregate_bundles(subsegments: DataFrame, depth: int) -> DataFrame:
    """Return each bundle with a `sample` segment and a `mixed` flag that is true if its subsegments differ."""
    keyed = subsegments.selectExpr(
        "*",
        f"{_bundle_key(max(depth - 1, 0))} AS parent",
        f"{_bundle_key(depth)} AS bundle",
    )
    return summarize(
        keyed,
        [GROUP_COLUMN, "part", "parent", "bundle"],
        sample="min(segment)",
        mixed="min(snippet) != max(snippet)",
    )


def _as_pair_side(bundles: DataFrame, side: str) -> DataFrame:
    renamed = (
        f"{name} AS {name}_{side}" for name in ("parent", "bundle", "sample", "mixed")
    )
    return bundles.selectExpr(GROUP_COLUMN, f"part AS {side}", *renamed)


def _find_candidate_pairs(bundles: DataFrame) -> DataFrame:
    """Return pairs of coarsest-level bundles whose cells are close enough to contain a link."""
    max_cell_distance = _CELLS_PER_GAP + 1
    block_exprs = (
        f"floor(bundle_a.{axis}1 / {literal(_CELLS_PER_BLOCK)}) AS cell_{axis}"
        for axis in "xy"
    )
    search_box = box_around("bundle_b.x1", "bundle_b.y1", max_cell_distance + 2)
    left_bundles = _as_pair_side(bundles, "a").selectExpr("*", *block_exprs)
    right_bundles = with_box_cells(
        _as_pair_side(bundles, "b"), search_box, _CELLS_PER_BLOCK
    )
    within_range = " AND ".join(
        f"least({first}.{axis}1, {first}.{axis}2) - greatest({second}.{axis}1, {second}.{axis}2) <= {max_cell_distance}"
        for axis in "xy"
        for first, second in (("bundle_a", "bundle_b"), ("bundle_b", "bundle_a"))
    )
    return left_bundles.join(right_bundles.hint("merge"), [*CELL, GROUP_COLUMN]).where(
        f"a < b AND {within_range}"
    )


def _evaluate_pairs(pairs: DataFrame, gap: float, depth: int) -> DataFrame:
    """Prune pairs that cannot be linked, and flag those with samples within `gap` as `linked`."""
    # A subsegment is at most one cell diagonal away from its bundle's sample.
    error_bound = 3 * gap / _CELLS_PER_GAP / _REFINEMENT_FACTOR**depth
    link_threshold = literal(float(gap))
    prune_threshold = literal(gap + error_bound)
    with_distance = compute_once(pairs, "gap", distance("sample_a", "sample_b"))
    candidates = with_distance.where(
        f"gap <= IF(mixed_a OR mixed_b, {prune_threshold}, {link_threshold})"
    )
    return stage_table(
        candidates.selectExpr(
            *_LINK_COLUMNS, "bundle_a", "bundle_b", f"gap <= {link_threshold} AS linked"
        ),
        "bundle-pairs",
    )


def _refine_uncertain_pairs(
    uncertain_pairs: DataFrame, subsegments: DataFrame, gap: float
) -> list[DataFrame]:
    """Re-evaluate uncertain pairs on finer grids until all are resolved. Return the links found at each depth."""
    links_by_depth = []
    while not uncertain_pairs.isEmpty():
        depth = len(links_by_depth) + 1
        child_bundles = _aggregate_bundles(subsegments, depth)
        pairs = uncertain_pairs.selectExpr(
            *_LINK_COLUMNS, "bundle_a AS parent_a", "bundle_b AS parent_b"
        )
        for side in "ab":
            pairs = pairs.join(
                _as_pair_side(child_bundles, side),
                [GROUP_COLUMN, side, f"parent_{side}"],
            )
        evaluated_pairs = _evaluate_pairs(pairs, gap, depth)
        links_by_depth.append(
            evaluated_pairs.where("linked").select(*_LINK_COLUMNS).distinct()
        )
        uncertain_pairs = evaluated_pairs.join(
            links_by_depth[-1], _LINK_COLUMNS, "left_anti"
        )
    return links_by_depth
