"""Distributed greedy bipartite matching, equivalent to a sequential pass over the sorted pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import nest, unnest, value_numbers, vectorized
from placeloom.operators.graph import MAX_LINKS_PER_TASK, connected_components, relabel
from placeloom.operators.numbering import with_row_number
from placeloom.operators.relational import (
    Names,
    first_per_key,
    listed,
    skew_join,
    summarize,
    union_all,
)
from placeloom.schemas import LONG
from placeloom.storage.scratch import stage_table


def greedy_matching(
    pairs: DataFrame,
    keys: Names,
    left: str,
    right: str,
    order_by: Names,
    pairs_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Select one-to-one matches in sort order, skipping pairs whose `left` or `right` is already matched.

    `left` and `right` are id columns scoped to `keys`. `order_by` holds ascending sort expressions
    that must not produce ties.

    A pair that ranks first for both of its ids is always accepted, which resolves most matches in
    one pass. The remaining pairs form dependency chains. These are split into connected components,
    and each iteration processes the first `pairs_per_task` pairs of each component in one task.
    """
    keys_by_side, pairs = ([*keys, left], [*keys, right]), stage_table(pairs, "pairs")
    best_per_left, best_per_right = (
        first_per_key(pairs, side_keys, order_by) for side_keys in keys_by_side
    )
    matches = [
        stage_table(
            best_per_left.join(best_per_right, [*keys, left, right], "left_semi"),
            "matches",
        )
    ]
    while True:
        for side_keys in keys_by_side:
            pairs = skew_join(
                pairs, matches[-1].select(side_keys), side_keys, "left_anti"
            )
        if (pairs := stage_table(pairs, "pairs")).isEmpty():
            return union_all(matches)
        matches.append(
            stage_table(
                _match_top_pairs(pairs, keys, left, right, order_by, pairs_per_task),
                "matches",
            )
        )


def _match_top_pairs(
    pairs: DataFrame,
    keys: Names,
    left: str,
    right: str,
    order_by: Names,
    pairs_per_task: int,
) -> DataFrame:
    # Hash collisions are harmless: they only merge two components.
    links = pairs.selectExpr(
        "*",
        f"xxhash64(0, {listed(keys, [left])}) AS a",
        f"xxhash64(1, {listed(keys, [right])}) AS b",
    )
    components = connected_components(links.select(*keys, "a", "b"), keys)
    labelled = stage_table(relabel(links, components, keys, "a"), "chains")
    ranked = with_row_number(labelled, [], [*keys, "a", *order_by])
    component_keys = [*keys, "a"]
    with_offsets = skew_join(
        ranked, summarize(ranked, component_keys, first="min(position)"), component_keys
    )
    chains = summarize(
        with_offsets.where(f"position - first < {pairs_per_task}"),
        component_keys,
        pairs=f"sort_array(collect_list(struct(position, {left}, {right})))",
    )
    accepted_positions = chains.select(
        explode(_accept_in_turn("pairs")).alias("position")
    )
    return ranked.join(accepted_positions, "position", "left_semi").select(
        pairs.columns
    )


@vectorized(ArrayType(LONG))
def _accept_in_turn(chains: pa.Array) -> pa.Array:
    pairs, chain_idx = unnest(chains)
    positions, *ids_by_side = pairs.flatten()
    nodes = (
        (2 * (chain_idx * len(pairs) + value_numbers(ids)) + side).tolist()
        for side, ids in enumerate(ids_by_side)
    )
    matched_nodes = set()
    is_accepted = np.zeros(len(pairs), dtype=bool)
    for i, pair in enumerate(zip(*nodes)):
        if matched_nodes.isdisjoint(pair):
            matched_nodes.update(pair)
            is_accepted[i] = True
    return nest(
        positions.filter(is_accepted),
        np.bincount(chain_idx[is_accepted], minlength=len(chains)),
    )
