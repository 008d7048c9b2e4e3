"""Planar distance joins, measured between the nearest points of geometries rather than only between vertices."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from placeloom.functions import grid, planar
from placeloom.functions.segments import (
    SEGMENT_BYTES,
    distance,
    distances_from,
    nearest_lines,
)
from placeloom.functions.sql import literal, named_struct
from placeloom.operators.crowding import (
    TREE_TARGETS,
    CandidatePairs,
    in_blocks,
    nearest_match,
    salted_join,
    repartition_evenly,
)
from placeloom.operators.relational import Names, min_cost_per_key, skew_join, summarize
from placeloom.storage.scratch import materialize, stage_table

CELL_PER_REACH = 2.5
# A cell with more than FEW_LINES lines is dense and is searched in blocks of about BLOCK_SEGMENTS segments.
FEW_LINES, BLOCK_SEGMENTS = 64, 50_000

_IS_DENSE = f"length(segments) > {TREE_TARGETS * SEGMENT_BYTES}"
_SHAPES_PER_BLOCK = 4000


def with_box_cells(df: DataFrame, box: str, size: float) -> DataFrame:
    """Explode each row into one row per grid cell overlapped by the bounding box expression `box`."""
    df = df.selectExpr("*", f"{box} AS _box")
    for axis in "xy":
        first_cell, last_cell = (
            f"floor(_box.{bound}_{axis} / {literal(size)})" for bound in ("min", "max")
        )
        df = df.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return df.drop("_box")


def box_around(x: str, y: str, reach: float) -> str:
    margin = literal(reach)
    return named_struct(
        min_x=f"{x} - {margin}",
        min_y=f"{y} - {margin}",
        max_x=f"{x} + {margin}",
        max_y=f"{y} + {margin}",
    )


@dataclass(frozen=True)
class LineIndex:
    """Grid index that splits lines into pieces, one for each cell within `reach` of the line."""

    pieces: DataFrame
    reach: float

    @classmethod
    def of(cls, lines: DataFrame, reach: float) -> "LineIndex":
        """Index the lines, or packed segments, in `way`. The other columns identify them."""
        pieces_col = grid.pieces("way", literal(CELL_PER_REACH * reach), margin=reach)
        return cls(
            lines.select("*", inline(pieces_col)).selectExpr(
                "* EXCEPT (way, cell_size, parity)"
            ),
            float(reach),
        )

    def materialized(self) -> "LineIndex":
        """Materialize the index for reuse across several joins."""
        return replace(self, pieces=materialize(self.pieces))

    def near(self, shapes: DataFrame, on: Names, condition: str = "true") -> DataFrame:
        """Join compact polygons to the lines within `reach` that match on the `on` columns.

        The polygons are in `way`. Their other columns identify them and are returned along with the
        line's columns and the `distance`; duplicate rows yield one pair. The cell is part of the join
        key, so a hot `on` value is spread over all cells where it occurs, and skewed cells are salted.
        The SQL `condition` filters pairs before distances are computed, except where a line has very
        many segments in one cell. There, blocks of polygons query a segment tree and are filtered afterwards.
        """
        pair_cols = [
            name
            for name in dict.fromkeys(shapes.columns + self.pieces.columns)
            if name not in ("way", "segments", *grid.CELL)
        ]
        shape_cells = self.in_cells(shapes)
        join_keys = [*grid.CELL, *on]
        candidates = salted_join(
            shape_cells, self.pieces.where(f"NOT {_IS_DENSE}"), join_keys
        ).rows.where(condition)
        distances = candidates.select(
            *pair_cols, distance("way", "segments", first_is_area=True).alias("gap")
        )
        if (dense_pieces := self._dense_pieces) is not None:
            blocks = in_blocks(
                skew_join(
                    shape_cells, dense_pieces.select(join_keys), join_keys, "left_semi"
                ),
                join_keys,
                "shapes",
                _SHAPES_PER_BLOCK,
            )
            distances_col = distances_from("shapes.way", "segments", reach=self.reach)
            dense_pairs = repartition_evenly(
                blocks.join(dense_pieces, join_keys)
            ).withColumn("gap", distances_col)
            dense_pairs = dense_pairs.selectExpr(
                "* EXCEPT (shapes, gap)", "inline(arrays_zip(shapes, gap))"
            )
            distances = distances.union(
                dense_pairs.select("*", "shapes.*")
                .where(condition)
                .select(*pair_cols, "gap")
            )
        return summarize(distances, pair_cols, distance="min(gap)").where(
            f"distance <= {literal(self.reach)}"
        )

    def in_cells(self, shapes: DataFrame) -> DataFrame:
        """Explode each row into one row per index cell overlapped by the bounding box of its polygons."""
        return with_box_cells(
            shapes, planar.bounds(planar.vertices("way")), CELL_PER_REACH * self.reach
        )

    @cached_property
    def _dense_pieces(self) -> DataFrame | None:
        dense_pieces = self.pieces.where(_IS_DENSE)
        return (
            stage_table(dense_pieces, "dense-pieces") if dense_pieces.count() else None
        )


@dataclass(frozen=True)
class NearestLine:
    """Reusable index for finding a shape's nearest line within the search radius, matching on the `on` columns.

    Lines in sparse cells (`few`) are compared exhaustively. Lines in dense cells (`crowds`) are grouped into
    blocks and searched with a tree, so a shape is compared with little more than the lines tied for nearest.
    """

    on: Names
    line_id: str
    few: LineIndex
    crowds: DataFrame | None

    @classmethod
    def of(
        cls, lines: DataFrame, on: Names, line_id: str, reach: float
    ) -> "NearestLine":
        """Index the lines in `way`. Exact duplicates are reduced to the smallest id, which would win any tie."""
        index = LineIndex.of(
            summarize(lines, [*on, "way"], **{line_id: f"min({line_id})"}), reach
        ).materialized()
        join_keys = [*grid.CELL, *on]
        n_blocks = f"ceil(sum(length(segments)) / {BLOCK_SEGMENTS * SEGMENT_BYTES})"
        dense_cells = summarize(
            index.pieces, join_keys, _n="count(*)", _n_blocks=n_blocks
        ).where(f"_n > {FEW_LINES}")
        if dense_cells.count() == 0:
            return cls(on, line_id, index, None)
        dense_cells = stage_table(dense_cells, "crowded-cells")
        salted_pieces = skew_join(
            index.pieces, dense_cells, join_keys, "inner"
        ).selectExpr("*", f"pmod(xxhash64({line_id}, segments), _n_blocks) AS _block")
        line_blocks = summarize(
            salted_pieces,
            [*join_keys, "_block"],
            lines=f"sort_array(collect_list(struct({line_id}, segments)))",
        )
        sparse_index = replace(
            index, pieces=skew_join(index.pieces, dense_cells, join_keys, "left_anti")
        ).materialized()
        return cls(
            on,
            line_id,
            sparse_index,
            stage_table(line_blocks.drop("_block"), "line-crowds"),
        )

    def to(self, shapes: DataFrame, tolerance: float) -> DataFrame:
        """Return each distinct row with a line in range, replacing its polygons in `way` with the nearest line's id.

        `distance` is the minimum distance. Lines within `tolerance` of it are tied, and the smallest id is chosen.
        """
        shape_keys = shapes.drop("way").columns
        join_keys = [*grid.CELL, *self.on]
        pairs = self.few.near(shapes, self.on)
        if self.crowds is not None:
            shape_cells = skew_join(
                self.few.in_cells(shapes),
                self.crowds.select(join_keys),
                join_keys,
                "left_semi",
            )
            blocks = repartition_evenly(
                skew_join(
                    in_blocks(shape_cells, join_keys, "shapes"),
                    self.crowds,
                    join_keys,
                    "inner",
                )
            )
            matches_col = nearest_lines(
                "shapes.way",
                "lines.segments",
                reach=self.few.reach,
                tolerance=tolerance,
            )
            dense_pairs = blocks.select("*", inline(matches_col)).selectExpr(
                *self.on,
                "shapes[nth_shape] AS shape",
                f"lines[nth_line].{self.line_id} AS {self.line_id}",
                "distance",
            )
            pairs = pairs.union(
                dense_pairs.select("*", "shape.*").select(pairs.columns)
            )
        return min_cost_per_key(
            pairs, shape_keys, "distance", tolerance, [self.line_id]
        )


def nearest_point(
    queries: DataFrame, targets: DataFrame, query_id: str, target_id: str, reach: float
) -> DataFrame:
    """Return the nearest target within `reach` of each query point (`x`, `y`), with its `distance`.

    Ties are broken by the smallest id, so targets are deduplicated by position before the join.
    """
    unique_targets = summarize(
        targets.selectExpr(target_id, "x AS to_x", "y AS to_y"),
        ["to_x", "to_y"],
        **{target_id: f"min({target_id})"},
    )

    def find_candidates(pending_queries: DataFrame, radius: float) -> CandidatePairs:
        cell_size = 2 * radius
        target_cells = unique_targets.selectExpr(
            "*",
            *(
                f"floor(to_{axis} / {literal(cell_size)}) AS cell_{axis}"
                for axis in "xy"
            ),
        )
        pairs, skewed = salted_join(
            with_box_cells(
                pending_queries, box_around("x", "y", 1.001 * radius), cell_size
            ),
            target_cells,
            grid.CELL,
        )
        distances = pairs.selectExpr(
            query_id,
            target_id,
            "sqrt((x - to_x) * (x - to_x) + (y - to_y) * (y - to_y)) AS distance",
        )
        return CandidatePairs(distances.where(f"distance <= {literal(radius)}"), skewed)

    return nearest_match(
        queries.selectExpr(query_id, "x", "y"),
        query_id,
        float(reach),
        find_candidates,
        ["distance", target_id],
    )
