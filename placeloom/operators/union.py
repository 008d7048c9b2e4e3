"""Geometric union aggregates for polygons, lines, and rings that may intersect.

Edges are counted per group first. A typical group is overlaid within one task, after a single
shuffle. A group that exceeds the per-task edge limit is never collected into one task:

1. Its polygons are unioned in salted batches for as long as that removes edges, which dissolves overlaps.
2. The remainder is clipped into tiles sized for its densest region, and each tile is overlaid
   independently. A running sum over each column of tiles gives each tile its starting winding number.
3. Outline fragments that bound the same polygon are found as connected components, and only
   those are collected into the row that holds the polygon.

A large group therefore yields several rows with additive measures. Both paths give the same geometry.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, monotonically_increasing_id

from placeloom.functions import clipping, overlay, tracing
from placeloom.functions.segments import SEGMENT_BYTES, packed
from placeloom.operators.bundles import GROUP_COLUMN
from placeloom.operators.graph import connected_components, relabel
from placeloom.operators.relational import (
    Names,
    listed,
    skew_join,
    summarize,
    union_all,
)
from placeloom.storage.scratch import stage_table

MAX_EDGES_PER_TASK = 10_000
AREA_MEASURES = ("n_shells", "n_holes", "plane_area", "perimeter")
NETWORK_MEASURES = ("n_junctions", "n_ends", "plane_length")

# Tile sizes range from 4 to 4^12 planar units.
_TILE_LEVELS = 12
_SAMPLES_PER_TILE = 64
# Repeat the salted union while a pass leaves at most this fraction of a group's edges.
_WORTHWHILE_SHARE = 0.9
_TILE_KEY = [GROUP_COLUMN, "tile"]
_EACH_ONCE = "sort_array(collect_set(segments))"
_ALL = "collect_list(segments)"


@dataclass(frozen=True)
class Overlay:
    """Overlays the geometries in `way`, grouped by `keys` with null-safe equality.

    Positions within `noding.TOLERANCE` of each other or of a segment are treated as coincident. Neither
    row order nor the direction of rings and lines matters. The input is evaluated once.
    """

    keys: Names
    task_edges: int = MAX_EDGES_PER_TASK

    def union_areas(self, shapes: DataFrame) -> DataFrame:
        """Return the union of valid input polygons as valid `polygons`, with the `AREA_MEASURES`.

        Points encoded as by `planar.point_to_polygons` are kept as distinct `points` unless they are covered.
        """
        small_parts, large_parts = self._melted(
            self._staged(shapes, overlay.outline_of("way"))
        )
        grouped_outlines = summarize(
            union_all(small_parts), [GROUP_COLUMN], outlines=_EACH_ONCE
        )
        areas = [
            grouped_outlines.select(
                GROUP_COLUMN,
                tracing.polygons_of(overlay.united("outlines")).alias("area"),
            )
        ]
        if large_parts:
            tiles = _with_winding_context(
                stage_table(self._tiled(union_all(large_parts), _ALL), "tiles")
            )
            outline = overlay.united_in_tile("segments", "tile", "winding")
            areas.append(
                _stitch_tiles(
                    stage_table(
                        tiles.select(*_TILE_KEY, outline.alias("segments")),
                        "tile-outlines",
                    )
                )
            )
        return union_all(areas).select(f"{GROUP_COLUMN}.*", "area.*")

    def fill_rings(self, lines: DataFrame) -> DataFrame:
        """Return the valid `polygons` that the lines enclose under the even-odd rule, with the `AREA_MEASURES`.

        An even number of a group's lines must end at every position, and a line that is given
        twice cancels out. If lines cross, touch or overlap, a row of their group reports it in `fault`.
        """
        small_groups, large_groups = self._by_weight(self._staged(lines, packed("way")))
        outlines = summarize(small_groups, [GROUP_COLUMN], lines=_ALL).select(
            GROUP_COLUMN, overlay.filled("lines").alias("outline")
        )
        areas = outlines.select(
            GROUP_COLUMN,
            "outline.fault",
            tracing.polygons_of("outline.segments").alias("area"),
        )
        if large_groups is not None:
            tiles = _with_winding_context(
                stage_table(self._tiled(large_groups, _ALL), "tiles")
            )
            tiles = tiles.withColumn(
                "outline", overlay.filled("segments", "tile", "winding")
            )
            tiles = stage_table(tiles.select(*_TILE_KEY, "outline.*"), "tile-outlines")
            faults = summarize(
                tiles,
                [GROUP_COLUMN],
                fault="min(fault) FILTER (WHERE fault.x IS NOT NULL)",
            )
            empty_area = tracing.polygons_of("X''").alias("area")
            areas = areas.unionByName(faults.select("*", empty_area)).unionByName(
                _stitch_tiles(tiles), True
            )
        return areas.selectExpr(
            f"{GROUP_COLUMN}.*", "area.*", "nvl2(fault.x, fault, NULL) AS fault"
        ).drop("points")

    def union_lines(self, lines: DataFrame) -> DataFrame:
        """Return a deduplicated network of `lines` that meet only at their endpoints, with the `NETWORK_MEASURES`.

        A junction is a node of degree three or more, and an end is a node of degree one.
        """
        small_groups, large_groups = self._by_weight(self._staged(lines, packed("way")))
        networks = summarize(small_groups, [GROUP_COLUMN], segments=_EACH_ONCE).select(
            GROUP_COLUMN, tracing.network_of("segments").alias("n")
        )
        networks = networks.select(GROUP_COLUMN, "n.*").drop("exits")
        if large_groups is not None:
            tiles = self._tiled(large_groups.distinct(), _EACH_ONCE).withColumn(
                "n", tracing.network_of("segments", "tile")
            )
            tiles = stage_table(tiles.select(GROUP_COLUMN, "n.*"), "tile-networks")
            border_nodes = (
                tiles.select(GROUP_COLUMN, inline("exits"))
                .groupBy(GROUP_COLUMN, "x", "y")
                .count()
                .where("count != 2")
            )
            networks = union_all(
                [
                    networks,
                    tiles.drop("exits"),
                    border_nodes.selectExpr(
                        GROUP_COLUMN,
                        "array() AS lines",
                        "BIGINT(count > 2) AS n_junctions",
                        "BIGINT(count = 1) AS n_ends",
                        "0D AS plane_length",
                    ),
                ]
            )
        return networks.select(f"{GROUP_COLUMN}.*", "lines", *NETWORK_MEASURES)

    def _staged(self, df: DataFrame, segments: Column) -> DataFrame:
        keyed_segments = df.where("way IS NOT NULL").select(
            expr(f"struct({listed(self.keys)})"), segments
        )
        return stage_table(keyed_segments.toDF(GROUP_COLUMN, "segments"), "segments")

    def _by_weight(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into groups that fit in one task and larger groups with their `n_edges` (None if there are none)."""
        edge_counts = summarize(
            df, [GROUP_COLUMN], n_edges=f"sum(length(segments)) DIV {SEGMENT_BYTES}"
        )
        hot_keys = edge_counts.where(f"n_edges > {self.task_edges}")
        if hot_keys.count() == 0:
            return df, None
        hot_keys = stage_table(hot_keys, "heavy-groups")
        return skew_join(df, hot_keys, [GROUP_COLUMN], "left_anti"), skew_join(
            df, hot_keys, [GROUP_COLUMN], "inner"
        )

    def _melted(self, outlines: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
        """Union large groups in salted batches. Return the outlines of small groups and of those that stay large."""
        outlines = outlines.selectExpr("*", "DOUBLE('inf') AS n_before")
        small_parts = []
        large_parts = []
        has_shrunk = f"n_edges <= {_WORTHWHILE_SHARE} * n_before"
        while True:
            small_groups, large_groups = self._by_weight(outlines)
            small_parts.append(small_groups.select(GROUP_COLUMN, "segments"))
            if large_groups is None:
                # The first entry is empty: no group can fail to shrink before the first pass.
                return small_parts, large_parts[1:]
            large_parts.append(
                large_groups.where(f"NOT {has_shrunk}").select(GROUP_COLUMN, "segments")
            )
            salted = large_groups.where(has_shrunk).selectExpr(
                GROUP_COLUMN,
                "segments",
                "n_edges AS n_before",
                f"pmod(xxhash64(segments), ceil(n_edges / {self.task_edges})) AS salt",
            )
            batches = summarize(
                salted, [GROUP_COLUMN, "n_before", "salt"], segments=_EACH_ONCE
            )
            outlines = stage_table(
                batches.withColumn("segments", overlay.united("segments")),
                "batch-outlines",
            )

    def _tiled(self, df: DataFrame, agg_expr: str) -> DataFrame:
        """Aggregate `segments` per `tile`, using each group's coarsest grid that fits the edge limit in a sample."""
        stride = max(self.task_edges // _SAMPLES_PER_TILE, 1)
        sample = df.select(GROUP_COLUMN, inline(clipping.midpoints("segments"))).where(
            f"xxhash64(x, y) % {stride} = 0"
        )
        sample_tiles = (
            sample.distinct()
            .selectExpr("*", f"explode(sequence(1, {_TILE_LEVELS})) AS level")
            .selectExpr(
                GROUP_COLUMN,
                "level",
                *(f"floor({axis} / pow(4, level)) AS {axis}" for axis in "xy"),
            )
        )
        oversized_tiles = (
            sample_tiles.groupBy(sample_tiles.columns)
            .count()
            .where(f"count * {stride} > {self.task_edges}")
        )
        levels = summarize(
            oversized_tiles, [GROUP_COLUMN], level="greatest(min(level) - 1, 1)"
        )
        tile_size = f"pow(4, coalesce(level, {_TILE_LEVELS}))"
        pieces = skew_join(df, levels, [GROUP_COLUMN]).select(
            GROUP_COLUMN, inline(clipping.clipped("segments", tile_size))
        )
        return summarize(pieces, _TILE_KEY, segments=agg_expr)


def _with_winding_context(tiles: DataFrame) -> DataFrame:
    """Add each tile's corner `winding` number and the y of the last crossing (`anchor`), from the tiles to its south."""
    south_window = f"OVER (PARTITION BY {GROUP_COLUMN}, tile.west ORDER BY tile.south ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    winding_context = tiles.select(
        *_TILE_KEY, clipping.west_crossings("segments", "tile").alias("crossed")
    ).selectExpr(
        *_TILE_KEY,
        f"coalesce(sum(crossed.net) {south_window}, 0) AS winding",
        f"max(crossed.top) {south_window} AS anchor",
    )
    return tiles.join(winding_context, _TILE_KEY)


def _stitch_tiles(tile_outlines: DataFrame) -> DataFrame:
    """Return one `area` for the polygons contained in each tile, and one for each polygon that spans several tiles."""
    fragments_col = tracing.fragments("segments", "tile", "winding", "anchor")
    fragments = _with_winding_context(tile_outlines).select(
        GROUP_COLUMN, inline(fragments_col)
    )
    fragments = stage_table(
        fragments.withColumn("piece", monotonically_increasing_id()), "fragments"
    )
    contacts = fragments.selectExpr(GROUP_COLUMN, "piece AS a", "inline(contacts)")
    components = connected_components(
        contacts.selectExpr(GROUP_COLUMN, "a", "xxhash64(x, y) AS b"), [GROUP_COLUMN]
    )
    outlines = summarize(
        relabel(fragments.drop("contacts"), components, [GROUP_COLUMN], "piece"),
        [GROUP_COLUMN, "piece"],
        outline=_ALL,
    )
    return outlines.select(GROUP_COLUMN, tracing.polygons_of("outline").alias("area"))
