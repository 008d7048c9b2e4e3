"""Exact prefix filtering to split large candidate pools of similar sets, such as templated pages.

A pool's *template* is the set of shingles present in most of its nodes. Each node is delta-encoded
as its symmetric difference from the template. This preserves pairwise distances, shrinks the sets,
and leaves no shingle that is shared by a majority of nodes.

Each set is then ordered by ascending shingle frequency. Every shingle that precedes the first one
two nodes share adds to their distance, which is bounded by their set sizes. The pool can therefore
be split into one sub-pool per shingle, containing the nodes that have enough *slack* (remaining
distance budget) at that shingle.
"""

from pyspark.sql import DataFrame

from placeloom.llm.frames import size_aware_join
from placeloom.operators.relational import skew_join, summarize
from placeloom.storage.scratch import stage_table

_POSTING_KEY = ["pool", "shingle"]
_POOL_COLUMNS = [
    "pool",
    "node",
    "component",
    "n_shingles",
    "shingles",
    "n_elided",
    "slack",
]


def passthrough_pools(pools: DataFrame) -> DataFrame:
    """Return the pools unsplit, with the output schema of `split_pools`."""
    return pools.selectExpr("*", "0 AS n_elided", "0L AS slack").select(_POOL_COLUMNS)


def split_pools(pools: DataFrame, min_percent: int, block_shingles: int) -> DataFrame:
    """Split candidate pools into smaller ones using prefix filtering.

    Any two similar nodes from different components share an output pool where their `slack` sums to at least 0.
    In the input, `n_shingles` is a node's total shingle count and `shingles` holds those that also occur in
    another component. In the output, the overlap of two nodes is the overlap of their `shingles` plus half
    their combined `n_elided`. A pool is left unsplit if splitting would shuffle more than twice as much
    data as tiling its original sets.
    """
    pool_sizes = summarize(pools, ["pool"], n_nodes="count(*)")
    shingle_counts = (
        pools.selectExpr("pool", "explode(shingles) AS shingle")
        .groupBy(_POSTING_KEY)
        .count()
    )
    shingle_counts = stage_table(
        skew_join(shingle_counts, pool_sizes, ["pool"]), "pool-shingles"
    )
    # A template is at most twice as large as its pool's average set.
    templates = summarize(
        shingle_counts.where("2 * count > n_nodes"),
        ["pool"],
        template="collect_list(shingle)",
    )
    deltas = stage_table(
        size_aware_join(
            pools, stage_table(templates, "templates"), ["pool"]
        ).selectExpr(
            "pool",
            "node",
            "component",
            "n_shingles",
            "size(shingles) AS n_shared",
            "coalesce(array_except(shingles, template) || array_except(template, shingles), shingles) AS shingles",
        ),
        "differences",
    )
    prefix_index = stage_table(
        _build_prefix_index(deltas, shingle_counts, min_percent), "prefixes"
    )
    tiling_costs = summarize(
        deltas,
        ["pool"],
        tiled=f"sum(n_shared) * ceil(sum(n_shared) / {block_shingles})",
    )
    costly_pools = (
        summarize(prefix_index, ["pool"], split="sum(n_carried)")
        .join(tiling_costs, "pool")
        .where("split > 2 * tiled")
    )
    costly_pools = stage_table(costly_pools.select("pool"), "whole-pools")
    unsplit_nodes = size_aware_join(
        deltas, costly_pools, ["pool"], "left_semi"
    ).selectExpr("pool", "node", "0L AS slack")
    split_nodes = size_aware_join(
        prefix_index, costly_pools, ["pool"], "left_anti"
    ).selectExpr("xxhash64(pool, shingle)", "node", "slack")
    shingle_sets = deltas.selectExpr(
        "* EXCEPT (pool)", "n_shared - size(shingles) AS n_elided"
    )
    return (
        unsplit_nodes.union(split_nodes)
        .join(shingle_sets, "node")
        .select(_POOL_COLUMNS)
    )


def _build_prefix_index(
    deltas: DataFrame, shingle_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Index each node by the shingles that could be the first it shares with a similar node.

    Two nodes are similar if (100 + min_percent) * distance <= (100 - min_percent) * the sum of their sizes.
    Nodes close to the template can be similar even when their deltas are disjoint, so every node gets
    a sentinel shingle that sorts last.
    """
    postings = deltas.selectExpr("*", "size(shingles) AS n_carried").selectExpr(
        "* EXCEPT (shingles)", "explode(array_append(shingles, 0L)) AS shingle"
    )
    rarest_first = "least(count, n_nodes - count) NULLS LAST, shingle"
    n_preceding = f"n_shingles - n_shared + row_number() OVER (PARTITION BY node ORDER BY {rarest_first}) - 1"
    entries = skew_join(postings, shingle_counts, _POSTING_KEY).selectExpr(
        *_POSTING_KEY,
        "node",
        "component",
        "n_carried",
        "n_shingles",
        f"{100 - min_percent} * n_shingles - {100 + min_percent} * ({n_preceding}) AS slack",
    )
    # A similar node is at most 100 / min_percent times as large, which bounds the slack it can contribute.
    can_match = f"{min_percent} * slack + {100 * (100 - min_percent)} * n_shingles >= 0"
    entries = stage_table(entries.where(can_match), "ranked-shingles")
    posting_stats = summarize(
        entries,
        _POSTING_KEY,
        best="max(slack)",
        is_mixed="min(component) != max(component)",
    )
    return skew_join(
        entries, posting_stats.where("is_mixed"), _POSTING_KEY, "inner"
    ).where("slack + best >= 0")
