"""Skew handling for grid joins where some cells hold far more points than the grid was sized for."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeloom.operators.relational import (
    Names,
    first_per_key,
    listed,
    skew_join,
    summarize,
)
from placeloom.storage.scratch import stage_table

PAIRS_PER_SALT = 200_000
CROWDING_THRESHOLD = 32
# Cells with more than TREE_TARGETS targets use a tree search, in blocks of about BLOCK_ROWS rows.
TREE_TARGETS, BLOCK_ROWS = 256, 20_000

_RADIUS_SHRINK_FACTOR = 16
_MIN_SEARCH_RADIUS = 1e-3


class CandidatePairs(NamedTuple):
    """Join result. `crowded` is true if a skewed key also has a high fan-out per probe row."""

    rows: DataFrame
    crowded: bool


def salted_join(probes: DataFrame, targets: DataFrame, on: Names) -> CandidatePairs:
    """Inner join, salting keys with more than `PAIRS_PER_SALT` pairs to spread them across tasks.

    AQE detects skew by bytes, so it misses keys with a small input but a large join output. Both
    sides of such a key are hashed into buckets of roughly equal size, and each combination of
    probe and target bucket gets its own salt.
    """
    on, n_tasks = list(on), 2 * int(
        probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_keys = _find_skewed_keys(probes, targets, on, n_tasks)
    max_targets = skewed_keys.selectExpr("max(IF(n_probes > 0, n_targets, 0))").first()[
        0
    ]
    if max_targets is None:
        return CandidatePairs(probes.join(targets, on), crowded=False)
    skewed_keys = stage_table(skewed_keys, "heavy-cells")
    # Use a single string join key: Spark would reshuffle if it optimized a key away or had to cast one.
    salted_key = (
        f"to_json(struct({listed(on)}, _probe_share, _target_share)) AS _salted"
    )

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        bucketed = (
            rows.dropna(subset=on)
            .join(skewed_keys, on, "left")
            .selectExpr(
                *rows.columns,
                f"pmod(xxhash64({listed(hashable_columns)}), coalesce({side}_shares, 1)) AS _{side}_share",
                f"explode(sequence(0, coalesce({other_side}_shares, 1) - 1)) AS _{other_side}_share",
            )
        )
        # An explicit partition count stops AQE from coalescing the small salted partitions.
        return bucketed.selectExpr(*rows.columns, salted_key).repartition(
            n_tasks, "_salted"
        )

    salted_targets = add_salt(targets, "target", "probe").drop(*on).hint("merge")
    joined = add_salt(probes, "probe", "target").join(salted_targets, "_salted")
    return CandidatePairs(
        joined.drop("_salted"), crowded=max_targets > CROWDING_THRESHOLD
    )


def _find_skewed_keys(
    probes: DataFrame, targets: DataFrame, on: Names, n_tasks: int
) -> DataFrame:
    """Return the keys with too many pairs or rows, with the number of salt buckets for each side."""
    combined = probes.selectExpr(*on, "true AS probing").unionByName(
        targets.selectExpr(*on, "false AS probing")
    )
    counts = summarize(
        combined, on, n_probes="count_if(probing)", n_targets="count_if(NOT probing)"
    )
    return (
        counts.selectExpr(
            "*",
            f"least(ceil((n_probes + 1D) * (n_targets + 1) / {PAIRS_PER_SALT}), {n_tasks}) AS salts",
        )
        .where("salts > 1")
        .selectExpr(
            "*",
            "least(ceil(sqrt(salts * (n_probes + 1D) / (n_targets + 1))), salts) AS probe_shares",
        )
        .selectExpr("*", "ceil(salts / probe_shares) AS target_shares")
    )


def in_blocks(
    rows: DataFrame, on: Names, name: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Collect non-key columns per key into `name` arrays of about `block_rows` structs. Expects distinct rows."""
    value_columns = listed(column for column in rows.columns if column not in on)
    counted = skew_join(
        rows,
        summarize(rows, on, _n_blocks=f"ceil(count(*) / {block_rows})"),
        on,
        "inner",
    )
    bucketed = counted.selectExpr(
        "*", f"pmod(xxhash64({value_columns}), _n_blocks) AS _block"
    )
    return summarize(
        bucketed, [*on, "_block"], **{name: f"collect_list(struct({value_columns}))"}
    ).drop("_block")


def repartition_evenly(blocks: DataFrame) -> DataFrame:
    """Repartition round-robin to spread a small number of expensive rows across all tasks."""
    return blocks.repartition(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def nearest_match(
    queries: DataFrame,
    query_id: str,
    reach: float,
    search: Callable[[DataFrame, float], CandidatePairs],
    order_by: Names,
) -> DataFrame:
    """Return each query's best match from `search`, ranked by `order_by`, which must start with the distance.

    Where targets are dense, most queries have a very close match. Those are resolved first with a
    smaller radius, so only the unmatched queries are searched at the full `reach`.
    """
    pairs, is_crowded = search(queries, reach)
    if not is_crowded or reach < _MIN_SEARCH_RADIUS:
        return first_per_key(pairs, [query_id], order_by)
    matched = stage_table(
        nearest_match(
            queries, query_id, reach / _RADIUS_SHRINK_FACTOR, search, order_by
        ),
        "nearest",
    )
    remaining_pairs = search(queries.join(matched, query_id, "left_anti"), reach).rows
    return matched.unionByName(first_per_key(remaining_pairs, [query_id], order_by))
