"""Neighbour search by great-circle distance between `lon`, `lat` coordinates.

The globe is divided into latitude bands, and each band into roughly square cells. Searches wrap
around the antimeridian and across the poles. Rows with identical coordinates are collapsed before
joining, so duplicate locations add no join cost.
"""

from collections.abc import Iterator
from math import pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    fields,
    nest,
    run_start_mask,
    sizes,
    value_numbers,
    vectorized,
)
from placeloom.functions.ball_tree import traverse_tree
from placeloom.functions.geohash import geohash_bits
from placeloom.functions.sql import literal
from placeloom.operators.crowding import (
    TREE_TARGETS,
    CandidatePairs,
    in_blocks,
    nearest_match,
    salted_join,
    repartition_evenly,
)
from placeloom.operators.relational import (
    Names,
    first_per_key,
    listed,
    skew_join,
    summarize,
    top_per_key,
)
from placeloom.schemas import DOUBLE, LONG, columns
from placeloom.storage.scratch import materialize, stage_table

MEAN_EARTH_RADIUS = 6371008.8
METRES_PER_DEGREE = MEAN_EARTH_RADIUS * pi / 180

_CELL_KEY = ["sector", "band"]
_COORDINATE_COLUMNS = ["lon", "lat"]
_GRID_RATIO = 4


def haversine_distance(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Build the SQL expression for the haversine distance in metres."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    return (
        f"({literal(2 * MEAN_EARTH_RADIUS)} * nanvl(asin(sqrt({haversine})), pi() / 2))"
    )


def _sector_count(step: str) -> str:
    return f"greatest(floor(360 * cos(radians((band + 0.5D) * {step})) / {step}), 1)"


def _assign_target_cells(targets: DataFrame, step: str) -> DataFrame:
    """Assign each target to its cell on a grid with latitude bands of `step` degrees."""
    return (
        targets.selectExpr("*", f"floor(lat / {step}) AS band")
        .selectExpr("*", f"{_sector_count(step)} AS _sectors")
        .selectExpr(
            "* EXCEPT (lon, lat, _sectors)",
            "lon AS target_lon",
            "lat AS target_lat",
            "pmod(floor(lon / 360 * _sectors), _sectors) AS sector",
        )
    )


def _explode_query_cells(queries: DataFrame, metres: str, step: str) -> DataFrame:
    """Explode each query into one row per cell that may hold a point within `metres` of it."""
    half_width = "IF(abs(lat) + _reach < 90, degrees(asin(sin(radians(_reach)) / cos(radians(lat)))), 180)"
    first, last = (f"floor((lon {sign} _half_width) / 360 * _sectors)" for sign in "-+")
    bands = f"sequence(floor(greatest(lat - _reach, -90) / {step}), floor(least(lat + _reach, 90) / {step}))"
    return (
        queries.selectExpr(
            "*",
            f"{metres} / {literal(METRES_PER_DEGREE)} * 1.000001D + 1e-11 AS _reach",
        )
        .selectExpr("*", f"{half_width} AS _half_width", f"explode({bands}) AS band")
        .selectExpr("*", f"{_sector_count(step)} AS _sectors")
        .selectExpr(
            "*",
            f"explode(sequence({first}, least({last}, {first} + _sectors - 1))) AS _unwrapped",
        )
        .selectExpr(*queries.columns, "band", "pmod(_unwrapped, _sectors) AS sector")
    )


def _search(
    queries: DataFrame, targets: DataFrame, on: Names, metres: str, step: str
) -> CandidatePairs:
    pairs, is_crowded = salted_join(
        _explode_query_cells(queries, metres, step),
        _assign_target_cells(targets, step),
        [*_CELL_KEY, *on],
    )
    within_radius = (
        pairs.where(
            f"abs(target_lat - lat) * {literal(METRES_PER_DEGREE * 0.999999)} <= {metres}"
        )
        .selectExpr(
            "*",
            f"{haversine_distance('lon', 'lat', 'target_lon', 'target_lat')} AS distance_m",
        )
        .where(f"distance_m <= {metres}")
    )
    return CandidatePairs(
        within_radius.drop(*_CELL_KEY, "target_lon", "target_lat"), is_crowded
    )


def _step(metres: float) -> str:
    return literal(1.5 * max(metres, 0.01) / METRES_PER_DEGREE)


def _search_radius(
    queries: DataFrame, targets: DataFrame, on: Names, metres: float
) -> CandidatePairs:
    return _search(queries, targets, on, literal(float(metres)), _step(metres))


def pairs_within(
    queries: DataFrame, targets: DataFrame, on: Names, metres: float
) -> DataFrame:
    """Join each query with every target that has the same `on` keys and is at most `metres` away.

    The result has the columns of both inputs plus `distance_m`; `lon` and `lat` come from the query.
    """
    return _search_radius(queries, targets, on, metres).rows


def nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    on: Names,
    query_id: str,
    target_id: str,
    metres: float,
) -> DataFrame:
    """Like `pairs_within`, but return only the nearest target, breaking ties by smallest id."""
    deduplicated_targets = first_per_key(
        targets, [*_COORDINATE_COLUMNS, *on], [target_id]
    )
    return nearest_match(
        queries,
        query_id,
        metres,
        lambda unmatched, radius: _search_radius(
            unmatched, deduplicated_targets, on, radius
        ),
        ["distance_m", target_id],
    )


def count_within(df: DataFrame, on: Names, metres: float) -> DataFrame:
    """Add `n_neighbours`, the number of other rows with the same `on` keys at most `metres` away.

    Dense cells use a ball tree instead of a pairwise join. Subtrees entirely within the radius
    contribute their total count, and only those crossing its boundary are traversed.
    """
    location_keys = [*_COORDINATE_COLUMNS, *on]
    location_counts = summarize(df, location_keys, pile="count(*)")
    counts, is_crowded = _search_radius(
        location_counts.drop("pile"), location_counts, on, metres
    )
    if is_crowded:
        counts = _count_in_dense_cells(
            stage_table(location_counts, "piles"), on, float(metres)
        )
    return skew_join(
        df,
        summarize(counts, location_keys, n_neighbours="sum(pile) - 1"),
        location_keys,
    )


def _count_in_dense_cells(locations: DataFrame, on: Names, metres: float) -> DataFrame:
    """Return partial counts (`pile`) that sum, per location, to the number of rows within `metres`."""
    cell_keys = [*_CELL_KEY, *on]
    targets = _assign_target_cells(locations, _step(metres))
    queries = locations.drop("pile")
    dense_cells = stage_table(
        targets.groupBy(cell_keys)
        .count()
        .where(f"count > {TREE_TARGETS}")
        .drop("count"),
        "crowded-cells",
    )
    query_blocks, target_blocks = (
        in_blocks(skew_join(df, dense_cells, cell_keys, "left_semi"), cell_keys, name)
        for name, df in (
            ("queries", _explode_query_cells(queries, literal(metres), _step(metres))),
            ("targets", targets),
        )
    )
    dense_counts = repartition_evenly(
        query_blocks.join(target_blocks, cell_keys)
    ).withColumn("pile", _count_by_tree("queries", "targets", metres=metres))
    dense_counts = dense_counts.selectExpr(
        *on, "inline(arrays_zip(queries, pile))"
    ).select(*on, "queries.*", "pile")
    sparse_targets = skew_join(targets, dense_cells, cell_keys, "left_anti").selectExpr(
        *on, "target_lon lon", "target_lat lat", "pile"
    )
    return dense_counts.unionByName(
        pairs_within(queries, sparse_targets, on, metres).drop("distance_m")
    )


def _to_unit_vectors(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _sum_weights_within(
    queries: np.ndarray, targets: np.ndarray, weights: np.ndarray, chord: float
) -> np.ndarray:
    totals = np.zeros(len(queries))

    def summarize_nodes(
        order: np.ndarray, node: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        centre = (
            np.minimum.reduceat(targets[order], offsets)
            + np.maximum.reduceat(targets[order], offsets)
        ) / 2
        radius = np.maximum.reduceat(
            np.linalg.norm(targets[order] - centre[node], axis=1), offsets
        )
        return centre, radius, np.add.reduceat(weights[order], offsets)

    def visit_nodes(
        query_idx: np.ndarray,
        centre: np.ndarray,
        radius: np.ndarray,
        weight: np.ndarray,
    ) -> np.ndarray:
        distance = np.linalg.norm(queries[query_idx] - centre, axis=1)
        is_contained = distance + radius <= chord
        np.add.at(totals, query_idx[is_contained], weight[is_contained])
        return ~is_contained & (distance - radius <= chord)

    traverse_tree(targets, summarize_nodes, len(queries), visit_nodes)
    return totals.astype(np.int64)


@vectorized(ArrayType(LONG))
def _count_by_tree(
    query_lists: pa.Array, target_lists: pa.Array, metres: float
) -> pa.Array:
    chord = 2 * np.sin(min(metres / MEAN_EARTH_RADIUS, pi) / 2)
    counts = []
    for queries, targets in zip(query_lists, target_lists):
        weights, *coords = fields(targets.values)
        counts.append(
            _sum_weights_within(
                _to_unit_vectors(*fields(queries.values)),
                _to_unit_vectors(*coords),
                weights,
                chord,
            )
        )
    return nest(np.concatenate(counts), sizes(query_lists))


def k_nearest(df: DataFrame, on: Names, row_id: str, k: int) -> DataFrame:
    """Find each row's `k` nearest neighbours among other rows with the same `on` keys, at any distance.

    Returns the id, `peer_id`, `peer_rank` and `distance_m`. Key comparison is null-safe, and ties
    are broken by smallest id.

    Adjacent rows in geohash order give each location a radius guaranteed to contain enough
    neighbours. One range search, on a grid sized for that radius, then finds the exact result.
    """
    location_keys = [*_COORDINATE_COLUMNS, "_group"]
    points = df.selectExpr(
        f"struct({listed(on)}) AS _group", *_COORDINATE_COLUMNS, row_id
    )
    # Only the k + 1 smallest ids at each location can be among any row's nearest neighbours.
    candidates = top_per_key(
        points.withColumnRenamed(row_id, "peer_id"),
        location_keys,
        ["peer_id"],
        k + 1,
        "_nth",
    )
    with_radius = materialize(_with_search_radius(candidates, k))
    queries = with_radius.where("_nth = 1").select(*location_keys, "_radius", "_step")
    grids = stage_table(
        summarize(queries, ["_group"], steps="collect_set(_step)"), "grids"
    )
    targets = with_radius.join(grids, "_group").selectExpr(
        *location_keys, "peer_id", "explode(steps) AS _step"
    )
    matches = _search(queries, targets, ["_step", "_group"], "_radius", "_step")
    pairs = matches.rows.select(*location_keys, "distance_m", "peer_id")
    nearest = top_per_key(
        pairs, location_keys, ["distance_m", "peer_id"], k + 1, "_nth"
    )
    peers_by_location = summarize(
        nearest,
        location_keys,
        peers="sort_array(collect_list(struct(distance_m, peer_id)))",
    )
    peers_excluding_self = (
        f"slice(filter(peers, peer -> peer.peer_id != {row_id}), 1, {k})"
    )
    return (
        skew_join(points, peers_by_location, location_keys, "inner")
        .selectExpr(row_id, f"posexplode({peers_excluding_self}) AS (nth, peer)")
        .selectExpr(row_id, "peer.peer_id", "nth + 1 AS peer_rank", "peer.distance_m")
    )


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a `_radius` that contains at least `k` other points, and the `_step` of the grid to search.

    Any `k` other points in the group give a valid upper bound, so batch boundaries do not affect correctness.
    """

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.cumsum(
                run_start_mask(*map(value_numbers, batch["_group"].flatten()))
            )
            unit_vectors = _to_unit_vectors(
                *(batch[axis].to_numpy() for axis in _COORDINATE_COLUMNS)
            )
            chords = np.full((4 * k, len(group)), 2.0)
            for lag in range(1, 2 * k + 1):
                distance = np.where(
                    group[lag:] == group[:-lag],
                    np.linalg.norm(unit_vectors[lag:] - unit_vectors[:-lag], axis=1),
                    2.0,
                )
                chords[lag - 1, lag:] = chords[-lag, :-lag] = distance
            angle = 2 * np.arcsin(np.minimum(np.sort(chords, axis=0)[k - 1] / 2, 1))
            yield batch.append_column(
                "_radius", pa.array(MEAN_EARTH_RADIUS * angle * 1.000001 + 1e-3)
            )

    sort_key = ["_group", expr(geohash_bits(precision=12))]
    ordered = points.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    with_radius = ordered.mapInArrow(add_radius, columns(points.schema, _radius=DOUBLE))
    return with_radius.selectExpr(
        "*",
        f"pow({_GRID_RATIO}, ceil(log({_GRID_RATIO}, _radius / {literal(2 * METRES_PER_DEGREE)}))) AS _step",
    )
