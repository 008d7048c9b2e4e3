"""One small autoencoder per country that learns its typical address patterns.

Features are binned into a few levels each, and Spark counts the buildings per resulting pattern.
Training on that weighted histogram is equivalent to training on every building, but its size is
bounded by the encoding: at most 132 format units, times the log-scale levels of three numeric features.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from placeloom.operators.relational import skew_join, summarize

# Formats used by at least one in this many buildings get a dedicated input unit. Rarer formats
# are hashed into a few shared units.
COMMON_FORMAT_ONE_IN = 100
SHARED_UNITS = 32
# Feature scaling: this many levels have the same magnitude as a one-hot format input.
LEVEL_SCALE = 15
# Log-scale bin resolution for each numeric feature, in levels per doubling of its value.
LEVELS_PER_DOUBLING = {
    "street_distance_m": 1,
    "street_name_length": 2,
    "n_neighbours": 2,
}
HIDDEN_UNITS = (16, 3, 16)
TRAINING_STEPS = 300
LEARNING_RATE = 0.02

MODEL_SCHEMA = "country_code STRING, weights ARRAY<ARRAY<ARRAY<DOUBLE>>>"
_LEVEL_COLUMNS = [f"{feature}_level" for feature in LEVELS_PER_DOUBLING]
_PATTERN_COLUMNS = ["country_code", "n_formats", "format_number", *_LEVEL_COLUMNS]
# Letters in a format are always "a", so the 'none' sentinel cannot collide with a real format.
_FORMAT_EXPR = "coalesce(number_format, 'none')"


def _with_pattern(features: DataFrame, vocabularies: DataFrame) -> DataFrame:
    level_exprs = (
        f"IF({feature} IS NULL, -1, int(rint({resolution} * log2(1 + {feature})))) AS {feature}_level"
        for feature, resolution in LEVELS_PER_DOUBLING.items()
    )
    # Small enough to broadcast: one row per country code, each with at most 100 formats.
    with_formats = features.join(
        vocabularies.select("country_code", "formats").hint("broadcast"), "country_code"
    )
    dedicated_unit_expr = f"nullif(array_position(formats, {_FORMAT_EXPR}), 0)"
    shared_unit_expr = (
        f"size(formats) + 1 + pmod(xxhash64({_FORMAT_EXPR}), {SHARED_UNITS})"
    )
    return with_formats.selectExpr(
        *features.columns,
        f"size(formats) + {SHARED_UNITS} AS n_formats",
        f"coalesce({dedicated_unit_expr}, {shared_unit_expr}) AS format_number",
        *level_exprs,
    )


def _encode_inputs(patterns: pd.DataFrame) -> np.ndarray:
    """Build the input matrix: the one-hot format, plus each numeric feature's scaled level and missing indicator."""
    one_hot_formats = patterns["format_number"].to_numpy()[:, None] == np.arange(
        1, patterns["n_formats"].iloc[0] + 1
    )
    levels = patterns[_LEVEL_COLUMNS].to_numpy()
    return np.hstack([one_hot_formats, np.maximum(levels, 0) / LEVEL_SCALE, levels < 0])


def _forward(weights: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the activations of all layers. Each weight matrix's last row is its bias; the output layer is linear."""
    activations = [inputs]
    for matrix in weights:
        pre_activation = activations[-1] @ matrix[:-1] + matrix[-1]
        activations.append(
            pre_activation if matrix is weights[-1] else np.tanh(pre_activation)
        )
    return activations


def _train(histogram: pd.DataFrame) -> pd.DataFrame:
    """Minimize the mean squared reconstruction error, weighted by building count, with full-batch Adam."""
    histogram = histogram.sort_values(_PATTERN_COLUMNS)
    inputs = _encode_inputs(histogram)
    sample_weights = (histogram["n"] / histogram["n"].sum()).to_numpy()[:, None]
    widths = (inputs.shape[1], *HIDDEN_UNITS, inputs.shape[1])
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
        for fan_in, fan_out in zip(widths, widths[1:])
    ]
    weights[-1][:] = 0
    first_moment, second_moment = (
        [np.zeros_like(matrix) for matrix in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        activations = _forward(weights, inputs)
        delta = 2 * sample_weights * (activations[-1] - inputs)
        for layer in reversed(range(len(weights))):
            gradient = np.vstack([activations[layer].T @ delta, delta.sum(axis=0)])
            delta = delta @ weights[layer][:-1].T * (1 - activations[layer] ** 2)
            first_moment[layer] += 0.1 * (gradient - first_moment[layer])
            second_moment[layer] += 0.001 * (gradient**2 - second_moment[layer])
            weights[layer] -= (
                LEARNING_RATE
                * first_moment[layer]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[layer] / (1 - 0.999**step)) + 1e-8)
            )
    return pd.DataFrame(
        {
            "country_code": [histogram["country_code"].iloc[0]],
            "weights": [[matrix.tolist() for matrix in weights]],
        }
    )


def _score(patterns: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if patterns.empty:
        return patterns.assign(reconstruction_error=0.0)
    inputs = _encode_inputs(patterns)
    outputs = _forward(
        [np.stack(matrix) for matrix in model["weights"].iloc[0]], inputs
    )[-1]
    return patterns.assign(reconstruction_error=((outputs - inputs) ** 2).sum(axis=1))


def fit(features: DataFrame) -> DataFrame:
    """Train one model per country, returning its common `formats` and network `weights`."""
    counts = summarize(
        features.selectExpr("country_code", f"{_FORMAT_EXPR} AS format"),
        ["country_code", "format"],
        n="count(*)",
    )
    with_totals = skew_join(
        counts, summarize(counts, ["country_code"], total="sum(n)"), ["country_code"]
    )
    vocabularies = summarize(
        with_totals,
        ["country_code"],
        formats=f"sort_array(collect_list(IF(n * {COMMON_FORMAT_ONE_IN} >= total, format, NULL)))",
    )
    histograms = summarize(
        _with_pattern(features, vocabularies), _PATTERN_COLUMNS, n="count(*)"
    )
    return (
        histograms.groupBy("country_code")
        .applyInPandas(_train, MODEL_SCHEMA)
        .join(vocabularies, "country_code")
    )


def with_reconstruction_error(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add `reconstruction_error` to each building, keeping only countries that have a model."""
    encoded = _with_pattern(features, models)
    patterns = encoded.select(*_PATTERN_COLUMNS).distinct()
    grouped_models = models.selectExpr("country_code AS modelled", "weights").groupBy(
        "modelled"
    )
    scored_schema = patterns.selectExpr("*", "0D AS reconstruction_error").schema
    errors = (
        patterns.groupBy("country_code")
        .cogroup(grouped_models)
        .applyInPandas(_score, scored_schema)
    )
    return skew_join(encoded, errors, _PATTERN_COLUMNS).selectExpr(
        *features.columns, "reconstruction_error"
    )
