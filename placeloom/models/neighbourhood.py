"""A one-layer graph model that predicts a node's name vector from the mean of its neighbours' vectors.

The prediction is that mean plus a learned linear correction. Because the layer is linear, it is
fitted exactly in one distributed pass that accumulates the normal equations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from placeloom.functions.arrays import nest, run_start_mask, vectorized
from placeloom.models.name_vectors import NameEncoder
from placeloom.schemas import DOUBLE

# Shrinks the correction toward zero unless many nodes support it, to avoid overfitting to a single node.
RIDGE_PENALTY = 10.0


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return nest(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _with_bias(contexts: pa.Array) -> np.ndarray:
    matrix = contexts.flatten().to_numpy().reshape(len(contexts), -1)
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sum_vectors(partial_sums: DataFrame, key: str) -> DataFrame:
    return partial_sums.groupBy(key).agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )


def mean_vectors(edges: DataFrame, encoder: NameEncoder) -> DataFrame:
    """Compute `n_neighbours` and `context`, the mean `name` vector of its edges, for each `internal_id`."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = batch["internal_id"].to_numpy()
            names = batch["name"].dictionary_encode()
            vectors = np.column_stack(
                [encoder.encode(names.dictionary), np.ones(len(names.dictionary))]
            )
            starts = np.flatnonzero(run_start_mask(node_ids))
            sums = np.add.reduceat(vectors[names.indices.to_numpy()], starts)
            yield pa.record_batch(
                {"internal_id": node_ids[starts], "sums": _to_list_array(sums)}
            )

    sorted_edges = edges.select("internal_id", "name").sortWithinPartitions(
        "internal_id"
    )
    totals = _sum_vectors(
        sorted_edges.mapInArrow(
            compute_partial_sums, "internal_id BIGINT, sums ARRAY<DOUBLE>"
        ),
        "internal_id",
    )
    return totals.selectExpr(
        "*", "CAST(rint(element_at(sums, -1)) AS BIGINT) AS n_neighbours"
    ).selectExpr(
        "internal_id",
        "n_neighbours",
        "transform(slice(sums, 1, size(sums) - 1), total -> total / n_neighbours) AS context",
    )


def fit(nodes: DataFrame, encoder: NameEncoder) -> np.ndarray:
    """Fit the linear correction from `context` to the `name` vector. Return an empty array if there are no nodes."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = None
        for batch in batches:
            inputs = _with_bias(batch["context"])
            batch_moments = inputs.T @ np.hstack(
                [inputs, encoder.encode(batch["name"]) - inputs[:, :-1]]
            )
            moments = batch_moments if moments is None else moments + batch_moments
        if moments is not None:
            yield pa.record_batch(
                {"row": np.arange(len(moments)), "sums": _to_list_array(moments)}
            )

    partial_moments = nodes.select("context", "name").mapInArrow(
        compute_partial_moments, "row BIGINT, sums ARRAY<DOUBLE>"
    )
    # Safe to collect: there is one row per dimension, regardless of the number of nodes.
    moments = np.array(
        [row.sums for row in sorted(_sum_vectors(partial_moments, "row").collect())]
    )
    return _solve_ridge(moments) if len(moments) else moments


def _solve_ridge(moments: np.ndarray) -> np.ndarray:
    """Solve [X'X | X'Y] by Gauss-Jordan elimination. The ridge penalty makes pivoting unnecessary.

    `numpy.linalg.solve` can deadlock in a process that has forked, as PySpark's does at start-up.
    """
    system = moments + RIDGE_PENALTY * np.eye(*moments.shape)
    for pivot in range(len(system)):
        pivot_row = system[pivot] / system[pivot, pivot]
        system -= np.outer(system[:, pivot], pivot_row)
        system[pivot] = pivot_row
    return system[:, len(system) :]


def prediction_errors(
    nodes: DataFrame, encoder: NameEncoder, correction: np.ndarray
) -> DataFrame:
    """Add `prediction_error`, the cosine distance between the predicted and actual name vectors."""

    @vectorized(DOUBLE)
    def cosine_distance(contexts: pa.Array, names: pa.Array) -> pa.Array:
        inputs = _with_bias(contexts)
        predicted = inputs[:, :-1] + (inputs @ correction if len(correction) else 0)
        cosine = (predicted * encoder.encode(names)).sum(axis=1) / np.maximum(
            np.linalg.norm(predicted, axis=1), 1e-12
        )
        return pa.array(np.around(1 - cosine, 9))

    return nodes.withColumn("prediction_error", cosine_distance("context", "name"))
