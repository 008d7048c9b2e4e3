"""Tests for the peak memory usage of polygon union."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from placeloom.functions import overlay
from placeloom.functions.arrays import nest, sum_by_group
from placeloom.functions.segments import Segments, cross


def test_union_of_full_batch_of_overlapping_footprints_stays_within_memory_limit(
    spark, monkeypatch
):
    kernels, original_arrow_udf = [], arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda kernel, return_type: kernels.append(kernel)
        or original_arrow_udf(kernel, return_type),
    )
    overlay.united("outlines")
    n = 7500
    square = np.array([0, 10, 10 + 10j, 10j, 0])
    rings = (100 * np.arange(n)[:, None] + [0, 4 + 3j]).reshape(-1, 1) + square
    outlines = Segments(
        rings[:, :-1].ravel(),
        rings[:, 1:].ravel(),
        np.repeat(np.arange(2 * n), 4),
        2 * n,
    )
    batch = nest(outlines.packed(), np.full(n, 2))

    tracemalloc.start()
    try:
        union = Segments.of(kernels[0](batch))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sum_by_group(union.row, cross(union.start, union.end) / 2, n).tolist()
        == [200 - 6 * 7] * n
    )
    assert peak_bytes < 12 << 20, f"{peak_bytes >> 20} MB"
