"""Tests for ranking, skew-safe joins, global row numbering and graph traversal."""

import random

import pytest

from placeloom.operators import crowding, graph
from placeloom.operators.graph import connected_components, find_reachable_nodes
from placeloom.operators.numbering import flag_top_percent, with_row_number
from placeloom.operators.relational import (
    min_cost_per_key,
    first_per_key,
    skew_join,
    summarize,
)
from placeloom.storage.scratch import materialize
from tests.brute.geometry import chains


def final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS key"
    )
    totals_df = summarize(
        spark.range(50_000).selectExpr("id % 40000 AS key"), ["key"], n="count(*)"
    )
    assert "skew=true" not in final_plan(
        skewed_df.join(totals_df, "key", "left"), capsys
    )
    assert "skew=true" in final_plan(skew_join(skewed_df, totals_df, ["key"]), capsys)


def test_skew_join_does_not_match_null_keys(spark):
    keys_df = spark.createDataFrame([(1, None), (1, 2)], "a INT, b INT")
    assert sorted(
        skew_join(keys_df, keys_df.selectExpr("*", "'hit' AS found"), ["a", "b"])
        .fillna("miss")
        .select("found")
        .collect()
    ) == [("hit",), ("miss",)]


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    ("n_probes", "n_targets"), [(300, 300), (1, 90_000), (90_000, 1)]
)
def test_salted_join_distributes_hot_key_on_either_side(
    spark, monkeypatch, n_probes, n_targets
):
    monkeypatch.setattr(crowding, "PAIRS_PER_SALT", 1000)
    probes_df, targets_df = (
        spark.range(n + 2).selectExpr(f"id AS {name}", "least(id, 2) AS key")
        for name, n in (("probe", n_probes), ("target", n_targets))
    )
    pairs_df, has_dense_keys = crowding.salted_join(probes_df, targets_df, ["key"])
    result = pairs_df.selectExpr(
        "probe", "target", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(result)
        == len(result.drop_duplicates(["probe", "target"]))
        == n_probes * n_targets + 2
    )
    assert result["task"].value_counts().max() < len(result) / 3
    assert has_dense_keys == (n_targets > 1)


def test_first_per_key_discards_rows_before_the_shuffle(spark, capsys):
    assert "Partial" in final_plan(
        first_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id DESC"]
        ),
        capsys,
    )


def test_min_cost_per_key_ties_within_tolerance_and_prefers_lower_tiers(spark):
    rows = [
        (1, 1, 5.0000009, 9),
        (1, 1, 5.0000018, 2),
        (1, 1, 5.0000021, 1),
        (2, 1, 7.0, 5),
        (2, 2, 0.0, 1),
    ]
    result_df = min_cost_per_key(
        spark.createDataFrame(rows, ["key", "tier", "cost", "id"]),
        ["key"],
        "cost",
        1e-6,
        ["id"],
        ["tier"],
    )
    assert sorted(result_df.select("key", "id", "cost").collect()) == [
        (1, 2, 5.0000009),
        (2, 5, 7.0),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 10 = 0, 'a', 'b') AS land",
        "IF(id % 7 = 0, 1, 2) AS kind",
        "xxhash64(id) % 50 AS score",
    )
    numbered_df = with_row_number(
        df, ["land", "kind"], ["-score", "id"], in_land=["land"], overall=[]
    )
    order_by = "ORDER BY land, kind, score DESC, id"
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY land, kind)",
        f"row_number() OVER (PARTITION BY land, kind {order_by})",
        f"row_number() OVER (PARTITION BY land {order_by})",
        f"row_number() OVER ({order_by})",
    )
    assert sorted(map(tuple, numbered_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )


def test_top_percent_rounds_up_and_breaks_ties_by_id(spark):
    df = spark.range(201).selectExpr(
        "id", "IF(id < 100, 'a', 'b') AS land", "0.5D AS score"
    )
    assert sorted(
        row.id
        for row in flag_top_percent(df, ["land"], "score", "id")
        .where("flagged")
        .collect()
    ) == [0, 100, 101]


@pytest.mark.parametrize(
    "task_links", [10_000, 40], ids=["within a task", "by contraction"]
)
def test_connected_components_of_chain_star_and_random_graphs(spark, task_links):
    rng = random.Random(1)
    graphs = {
        "chain": {(node, node + 1) for node in range(-100, 100)},
        "star": {(500, node) for node in range(200)},
        "random": {(rng.randrange(200), rng.randrange(200)) for _ in range(120)}
        | {(1000, 1000)},
    }
    expected = [
        (name, node, min(component))
        for name, edges in graphs.items()
        for component in chains(
            {node for edge in edges for node in edge},
            lambda a, b: (a, b) in edges or (b, a) in edges,
        )
        for node in component
    ]
    edges_df = materialize(
        spark.createDataFrame(
            [(name, *edge) for name, edges in graphs.items() for edge in edges],
            ["graph", "a", "b"],
        )
    )
    assert sorted(
        connected_components(edges_df, ["graph"], task_links)
        .select("graph", "node", "component")
        .collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "task_links", [10_000, 300], ids=["in slices", "contracted first"]
)
def test_graph_without_keys_is_never_collected_into_one_group(
    spark, monkeypatch, task_links
):
    rng = random.Random(1)
    label_components = graph._label_components
    chain = {(node, node + 1) for node in range(-300, -100)}
    star = {(900, node) for node in range(300, 500)}
    edges = (
        chain
        | star
        | {(rng.randrange(200), rng.randrange(200)) for _ in range(150)}
        | {(1000, 1000)}
    )
    size_guard_sql = f"IF(size(links) <= {len(edges) // 2}, links, raise_error('too many links in one group'))"
    monkeypatch.setattr(
        graph, "_label_components", lambda _: label_components(size_guard_sql)
    )
    components = chains(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    result_df = connected_components(
        materialize(spark.createDataFrame(sorted(edges), ["a", "b"])), [], task_links
    )
    assert sorted(result_df.select("node", "component").collect()) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize(
    ("depth", "task_links"),
    [(5000, 10_000), (5, 4)],
    ids=["deep within a task", "sliced"],
)
def test_reachability_follows_edge_direction_and_handles_cycles(
    spark, depth, task_links
):
    edges = [("x", node, node + 1) for node in range(depth)] + [
        ("x", depth, 2),
        ("x", -1, 0),
        ("y", 0, 1),
    ]
    reachable_df = find_reachable_nodes(
        spark.createDataFrame(edges, ["graph", "a", "b"]),
        spark.createDataFrame([("x", 0)], ["graph", "node"]),
        ["graph"],
        task_links,
    )
    assert sorted(reachable_df.collect()) == [
        ("x", node) for node in range(1, depth + 1)
    ]
