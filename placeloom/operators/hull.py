"""Convex hull aggregation. Partial hulls can be merged, so they are pre-aggregated before the shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placeloom.functions.arrays import (
    fields,
    nest,
    run_start_mask,
    make_struct_array,
    unnest,
    value_numbers,
)
from placeloom.operators.relational import Names
from placeloom.schemas import LINE


def _monotone_chain(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Build a half hull for all groups at once by dropping sorted points that do not make a left turn."""
    while True:
        a, b, c = indices[:-2], indices[1:-1], indices[2:]
        is_non_convex = (group[a] == group[c]) & (
            (x[b] - x[a]) * (y[c] - y[a]) <= (y[b] - y[a]) * (x[c] - x[a])
        )
        if not is_non_convex.any():
            return indices
        indices = np.delete(indices, np.flatnonzero(is_non_convex) + 1)


def _hull_per_run(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce each run of equal keys to one row holding the closed convex hull of its points."""
    *keys, point_lists = batch.columns
    is_run_start = run_start_mask(*map(value_numbers, keys))
    points, row_idx = unnest(point_lists)
    group, (x, y) = (np.cumsum(is_run_start) - 1)[row_idx], fields(points)
    indices = np.lexsort((y, x, group))
    indices = indices[run_start_mask(group[indices], x[indices], y[indices])]
    lower = _monotone_chain(group, x, y, indices)
    upper = _monotone_chain(group, x, y, indices[::-1])
    ring = np.concatenate([lower, upper[~run_start_mask(group[upper])]])
    ring = ring[np.argsort(group[ring], kind="stable")]
    hulls = nest(
        make_struct_array(x=x[ring], y=y[ring]),
        np.bincount(group[ring], minlength=is_run_start.sum()),
    )
    return pa.record_batch(
        [*(key.filter(is_run_start) for key in keys), hulls.cast(point_lists.type)],
        batch.schema,
    )


def _stream_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate key-sorted batches, buffering only the last hull since its key may continue in the next batch."""
    pending = []
    for batch in batches:
        hulls = _hull_per_run(pa.concat_batches([*pending, batch]))
        yield hulls.slice(0, hulls.num_rows - 1)
        pending = [hulls.slice(hulls.num_rows - 1)]
    yield from pending


def convex_hulls(df: DataFrame, keys: Names, points: str) -> DataFrame:
    """Compute the convex `hull` of all `points` per key as a closed counter-clockwise ring.

    Collinear points produce a zero-area ring, and a single point is returned as is.
    """
    points_df = df.selectExpr(*keys, f"CAST({points} AS {LINE.simpleString()}) AS hull")
    partial_hulls = points_df.sortWithinPartitions(*keys).mapInArrow(
        _stream_hulls, points_df.schema
    )
    return (
        partial_hulls.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_stream_hulls, points_df.schema)
    )
