"""Spatial containment joins for points, lines and areas, with exact handling of boundaries and holes.

Each area is tiled on a grid chosen for its extent and vertex count, so it has about as many tiles
as vertices regardless of its size. The probe side is replicated to each grid in use and equi-joined
with the tiles on country and cell. A large area thus spans many join keys instead of one hot key.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from placeloom.functions import grid, planar, predicates
from placeloom.functions.sql import literal
from placeloom.operators.crowding import salted_join
from placeloom.operators.relational import Names, compute_once, skew_join, summarize
from placeloom.storage.scratch import materialize

MIN_CELL_SIZE = 512.0
GRID_RATIO = 8
# Broadcast an index whose measured size is below this threshold; otherwise shuffle it.
MAX_BROADCAST_BYTES = 16 << 20
# Up to this many tiles per cell, join cost is proportional to bytes, so AQE handles skew without salting.
MAX_UNSALTED_TILES = 256

# Hash buckets per grid. Their counts give an upper bound on tiles per cell without an extra pass.
_COUNTERS = 2048
_BYTES_PER_TILE = 256
_TILE_KEY = [*grid.CELL, "cell_size", "country_code"]
_INTERNAL_COLUMNS = {*grid.CELL, "cell_size", "area_box", "tile", "n_tiles", "way"}


def _cell_size(min_size: float) -> str:
    """Build the SQL expression that selects an area's cell size.

    Picks the finest grid on which no polygon's bounding box spans more cells, in total or along one
    side, than the area has vertices. Using width alone would give a long, narrow area a few tiles
    with many edges each, and those edges are copied into every row joined with the tile.
    """
    width, height = (
        f"(array_max(rings[0].{axis}) - array_min(rings[0].{axis}))" for axis in "xy"
    )
    area_per_vertex, length_per_vertex = (
        f"array_max(transform(way, rings -> {measure})) / size({planar.vertices('way')})"
        for measure in (f"{width} * {height}", f"greatest({width}, {height})")
    )
    target_size = f"greatest(sqrt({area_per_vertex}), {length_per_vertex})"
    return f"{literal(min_size)} * pow({GRID_RATIO}, ceil(log({GRID_RATIO}, greatest({target_size} / {literal(min_size)}, 1))))"


def _split_by_cell(df: DataFrame, parts: Column, name: str) -> DataFrame:
    """Explode into one row per cell, replacing `way` with that cell's part and the total part count."""
    return (
        df.withColumn("way", parts)
        .selectExpr("*", f"size(way) AS n_{name}s")
        .selectExpr("* EXCEPT (way)", f"explode_outer(way) AS {name}")
        .selectExpr("*", f"{name}.cell_x", f"{name}.cell_y")
    )


def _explode_cell_sizes(
    df: DataFrame, cell_sizes: Iterable[str], *extra_exprs: str
) -> DataFrame:
    return df.selectExpr(
        "*",
        *extra_exprs,
        f"explode(CAST(array({', '.join(cell_sizes)}) AS ARRAY<DOUBLE>)) AS cell_size",
    )


def _payload_columns(*dfs: DataFrame) -> list[str]:
    return list(
        dict.fromkeys(
            name for df in dfs for name in df.columns if name not in _INTERNAL_COLUMNS
        )
    )


@dataclass(frozen=True)
class AreaIndex:
    """Spatial index of tiled areas for joins with points, lines and areas in the same `country_code`.

    `grids` maps each cell size in use to the maximum tile count of any area on that grid.
    `most_per_cell` is an upper bound on the number of tiles in a cell.
    """

    tiles: DataFrame
    grids: dict[float, int]
    n_bytes: int
    most_per_cell: int

    @classmethod
    def of(
        cls, areas: DataFrame, carry: Names, min_cell_size: float = MIN_CELL_SIZE
    ) -> "AreaIndex":
        """Index the polygons in `way`. The expressions in `carry` are included in every match."""
        sized_areas = areas.selectExpr(
            "country_code",
            *carry,
            "way",
            f"{_cell_size(min_cell_size)} AS cell_size",
            f"{planar.bounds(planar.vertices('way'))} AS area_box",
        )
        # Use twice the probe side's margin so a contained geometry matches a tile in each of its cells.
        tiles = materialize(
            _split_by_cell(
                sized_areas,
                grid.tiles("way", "cell_size", margin=grid.CELL_MARGIN),
                "tile",
            )
        )
        bytes_expr = f"sum(length(tile.segments) + {_BYTES_PER_TILE})"
        bucketed = tiles.selectExpr(
            "*", f"pmod(xxhash64(cell_x, cell_y), {_COUNTERS}) AS counter"
        )
        stats = summarize(
            bucketed,
            ["cell_size", "counter"],
            most="max(n_tiles)",
            n_bytes=bytes_expr,
            n="count(*)",
        )
        stats = sorted(stats.drop("counter").collect())
        grids = {size: max_tiles for size, max_tiles, *_ in stats}
        max_per_cell = max((n for *_, n in stats), default=0)
        if max_per_cell > MAX_UNSALTED_TILES:
            # Many sparse cells can also fill a bucket. One exact count can save skew detection in every join.
            max_per_cell = (
                summarize(tiles, _TILE_KEY, n="count(*)")
                .selectExpr("max(n)")
                .first()[0]
            )
        return cls(
            tiles, grids, sum(n_bytes for _, _, n_bytes, _ in stats), max_per_cell
        )

    def labelled(self, labels: DataFrame, on: Names) -> "AreaIndex":
        """Filter the index to the areas in `labels` (one row per area) and add the label columns."""
        return replace(
            self, tiles=self.tiles.join(labels.hint(self._strategy), list(on))
        )

    def covering_points(self, points: DataFrame) -> DataFrame:
        """Join points (`x`, `y`) with each area that covers them, flagging boundary matches as `on_boundary`."""
        classified = compute_once(
            self._near_points(points), "side", predicates.point_side("tile", "x", "y")
        )
        return classified.where(f"side != {predicates.OUTSIDE}").selectExpr(
            *dict.fromkeys(points.columns + _payload_columns(self.tiles)),
            f"side = {predicates.BOUNDARY} AS on_boundary",
        )

    def containing_points(self, points: DataFrame) -> DataFrame:
        """Join points (`x`, `y`) with each area that contains them, excluding boundary matches."""
        return self.covering_points(points).where("NOT on_boundary").drop("on_boundary")

    def containing_lines(self, lines: DataFrame) -> DataFrame:
        """Join distinct lines with each area that fully contains them, excluding boundary-only matches.

        `way` holds the geometry; the other columns identify the line and are preserved.
        """
        candidates = self._near_lines(lines).where(planar.box_within("box", "area_box"))
        pair_keys = _payload_columns(lines, self.tiles)
        containment = summarize(
            candidates.withColumn(
                "sides", predicates.line_sides("tile", "part.segments")
            ),
            pair_keys,
            contained="count_if(NOT sides.leaves) = max(n_parts) AND bool_or(sides.enters)",
        )
        return containment.where("contained").drop("contained")

    def touching_lines(self, lines: DataFrame) -> DataFrame:
        """Return the lines that intersect any indexed area, without the `way` column."""
        intersecting = self._near_lines(lines).where(
            predicates.line_touches("tile", "part.segments")
        )
        return intersecting.selectExpr(*_payload_columns(lines)).distinct()

    def covering_areas(self, areas: DataFrame) -> DataFrame:
        """Join distinct areas with each indexed area that fully covers them.

        `areas` must have `way` and `plane_area`. All columns except `way` identify the area and are
        preserved. Each area skips grids where no indexed area is large enough to cover it.
        """
        eligible_sizes = (
            f"IF(plane_area <= {literal(max_tiles * size**2)}, {literal(size)}, NULL)"
            for size, max_tiles in self.grids.items()
        )
        probes = _explode_cell_sizes(
            areas, eligible_sizes, f"{planar.bounds(planar.vertices('way'))} AS box"
        )
        parts = _split_by_cell(
            probes.where("cell_size IS NOT NULL"),
            grid.tiles("way", "cell_size"),
            "part",
        )
        candidates = self._meet(parts).where(planar.box_within("box", "area_box"))
        coverage = summarize(
            candidates.withColumn("passes", predicates.tile_covers("tile", "part")),
            _payload_columns(areas, self.tiles),
            covered="count_if(passes) = max(n_parts)",
        )
        return coverage.where("covered").drop("covered")

    @property
    def _strategy(self) -> str:
        """Join hint based on the measured index size, since Spark cannot estimate the size of tiled geometry."""
        return "broadcast" if self.n_bytes < MAX_BROADCAST_BYTES else "merge"

    def _meet(self, probes: DataFrame) -> DataFrame:
        tiles = self.tiles.hint(self._strategy)
        if self._strategy == "broadcast":
            return probes.join(tiles, _TILE_KEY)
        if self.most_per_cell <= MAX_UNSALTED_TILES:
            return skew_join(probes, tiles, _TILE_KEY, "inner")
        return salted_join(probes, tiles, _TILE_KEY).rows

    def _near_points(self, points: DataFrame) -> DataFrame:
        probes = _explode_cell_sizes(points, map(literal, self.grids)).selectExpr(
            "*", *(f"floor({axis} / cell_size) AS cell_{axis}" for axis in "xy")
        )
        bbox_filter = " AND ".join(
            f"{axis} >= area_box.min_{axis} AND {axis} <= area_box.max_{axis}"
            for axis in "xy"
        )
        return self._meet(probes).where(bbox_filter)

    def _near_lines(self, lines: DataFrame) -> DataFrame:
        probes = _explode_cell_sizes(
            lines, map(literal, self.grids), f"{planar.bounds('way')} AS box"
        )
        return self._meet(
            _split_by_cell(probes, grid.pieces("way", "cell_size"), "part")
        )
