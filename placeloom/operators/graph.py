"""Connected components and reachability for many independent graphs of very different sizes.

A graph consists of the edges (links) `a` -> `b` with the same key column values. A task only
processes graphs, or graph partitions, whose size has been checked against `task_links`.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, inline
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    fields,
    nest,
    run_start_mask,
    make_struct_array,
    unnest,
    vectorized,
)
from placeloom.functions.chains import unite
from placeloom.operators.relational import Names, skew_join, summarize
from placeloom.schemas import LONG, columns
from placeloom.storage.scratch import materialize, stage_table

MAX_LINKS_PER_TASK = 1_000_000


def _number_nodes(
    graph_idx: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Index nodes by graph and id. Return each node's graph and id, and each edge's endpoint indices."""
    graphs = np.tile(graph_idx, 2)
    ids = np.concatenate([a, b])
    order = np.lexsort((ids, graphs))
    is_new = run_start_mask(graphs[order], ids[order])
    node_idx = np.empty(len(order), dtype=np.int64)
    node_idx[order] = np.cumsum(is_new) - 1
    return (
        graphs[order][is_new],
        ids[order][is_new],
        node_idx[: len(a)],
        node_idx[len(a) :],
    )


@vectorized(ArrayType(columns(node=LONG, component=LONG)))
def _label_components(graphs: pa.Array) -> pa.Array:
    links, graph_idx = unnest(graphs)
    node_graph, ids, a, b = _number_nodes(graph_idx, *fields(links))
    root = unite(np.arange(len(ids)), a, b)
    return nest(
        make_struct_array(node=ids, component=ids[root]),
        np.bincount(node_graph, minlength=len(graphs)),
    )


@vectorized(ArrayType(LONG))
def _follow_links(graphs: pa.Array) -> pa.Array:
    links, graph_idx = unnest(graphs)
    sources, targets, is_source_reached = fields(links)
    node_graph, ids, a, b = _number_nodes(graph_idx, sources, targets)
    order = np.argsort(a)
    successors = b[order].tolist()
    offsets = np.searchsorted(a[order], np.arange(len(ids) + 1)).tolist()
    visited = np.zeros(len(ids), dtype=bool)
    stack = b[is_source_reached].tolist()
    while stack:
        node = stack.pop()
        if not visited[node]:
            visited[node] = True
            stack += successors[offsets[node] : offsets[node + 1]]
    return nest(ids[visited], np.bincount(node_graph[visited], minlength=len(graphs)))


def _max_link_count(links: DataFrame, keys: Names) -> int:
    return links.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]


def _components_per_key(links: DataFrame, keys: Names) -> DataFrame:
    graphs = summarize(links, keys, links="collect_list(struct(a, b))")
    return graphs.select(*keys, inline(_label_components("links")))


def _components_by_partition(links: DataFrame) -> DataFrame:
    """Find components in each hash partition of one graph, then merge overlapping ones until none share a node.

    Each iteration reduces the edge count. The first distributes edges evenly, which spreads out
    high-degree nodes. Later ones partition by the endpoint with the lower hash, which shrinks
    chains by a constant factor.
    """
    n_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels, hash_expr = [], "xxhash64(a, b)"
    while not levels or not links.isEmpty():
        local_labels = _components_per_key(
            links.selectExpr("a", "b", f"pmod({hash_expr}, {n_partitions}) AS slice"),
            ["slice"],
        )
        node_labels = stage_table(
            summarize(local_labels, ["node"], components="collect_set(component)"),
            "slices",
        )
        levels.append(
            node_labels.selectExpr("node", "array_min(components) AS component")
        )
        links = node_labels.selectExpr(
            "array_min(components) AS a", "explode(components) AS b"
        ).where("a != b")
        hash_expr = f"least(xxhash64(a, {len(levels)}), xxhash64(b, {len(levels)}))"
    return reduce(
        lambda labels, level: relabel(level, labels, [], "component"), reversed(levels)
    )


def connected_components(
    links: DataFrame, keys: Names, task_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Label each `node` in `links` with its `component`, the smallest node id connected to it.

    While a graph is too large for one task, each node is contracted into its lowest-hash neighbour.
    This shrinks both chains and stars by a constant factor per iteration, using only joins and
    partial aggregates. Graphs are then distributed across tasks by key; a graph without keys is
    hash-partitioned. `links` is read several times and should be materialized.
    """
    members, iteration = None, 0
    while _max_link_count(links, keys) > task_links:
        iteration += 1
        hashed_endpoints = (
            f"struct(xxhash64({endpoint}, {iteration}) AS draw, {endpoint} AS id)"
            for endpoint in "ab"
        )
        min_endpoint = f"least({', '.join(hashed_endpoints)})"
        endpoints = links.selectExpr(
            *keys, "explode(array(a, b)) AS node", f"{min_endpoint} AS choice"
        )
        merges = stage_table(
            summarize(endpoints, [*keys, "node"], merged="min(choice).id"), "merges"
        )
        members = (
            merges
            if members is None
            else stage_table(relabel(members, merges, keys, "merged"), "members")
        )
        contracted = relabel(
            relabel(links, merges, keys, "a"), merges, keys, "b"
        ).where("a != b")
        links = stage_table(
            contracted.selectExpr(
                *keys, "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            "links",
        )
    components = (
        _components_per_key(links, keys) if keys else _components_by_partition(links)
    )
    if members is None:
        return components
    members = stage_table(relabel(members, components, keys, "merged"), "members")
    component_ids = summarize(members, [*keys, "merged"], component="min(node)")
    return skew_join(members, component_ids, [*keys, "merged"]).drop("merged")


def relabel(df: DataFrame, labels: DataFrame, keys: Names, column: str) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged.

    `labels` must contain the key columns, `node` and exactly one label column.
    """
    (label_column,) = set(labels.columns) - {*keys, "node"}
    lookup = labels.selectExpr(*keys, f"node AS {column}", f"{label_column} AS _label")
    return skew_join(df, lookup, [*keys, column]).selectExpr(
        f"* EXCEPT ({column}, _label)", f"coalesce(_label, {column}) AS {column}"
    )


def find_reachable_nodes(
    links: DataFrame,
    starts: DataFrame,
    keys: Names,
    task_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return every `node` reachable from `starts` through one or more edges. Cycles are supported.

    Each iteration traverses edges to any depth within each graph partition. A single partition
    needs one iteration; larger graphs iterate until no new nodes are reached.
    """
    links = materialize(links)
    n_partitions = max(1, ceil(_max_link_count(links, keys) / task_links))
    partitioned = links.selectExpr(
        "*", f"pmod(xxhash64(a, b), {n_partitions}) AS slice"
    )

    def traverse_from(seeds: DataFrame) -> DataFrame:
        flagged = skew_join(
            partitioned,
            seeds.selectExpr(*keys, "node AS a", "true AS known").distinct(),
            [*keys, "a"],
        )
        subgraphs = summarize(
            flagged,
            [*keys, "slice"],
            links="collect_list(struct(a, b, known IS NOT NULL))",
        )
        return subgraphs.select(*keys, explode(_follow_links("links")).alias("node"))

    if n_partitions == 1:
        return traverse_from(starts)
    reached = starts.limit(0)
    n_reached = 0
    n_previous = -1
    while n_reached > n_previous:
        reached = stage_table(
            traverse_from(starts.unionByName(reached)).distinct(), "reached"
        )
        n_previous, n_reached = n_reached, reached.count()
    return reached
