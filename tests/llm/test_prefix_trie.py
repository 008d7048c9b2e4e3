"""Tests for the prefix trie and list ranking against pure-Python references. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from placeloom.llm.frames import BROADCAST_BYTES_KEY
from placeloom.llm.list_ranking import rank_list
from placeloom.llm.prefix_trie import PrefixTrie
from placeloom.schemas import LONG, TEXT, columns
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns, split_words
from tests.worlds import create_dataframe

TURNS_SCHEMA = columns(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)


def group_sorted_turns(rows: list[dict]) -> dict[int, tuple]:
    turns = defaultdict(list)
    for row in rows:
        turns[row["conv_id"]].append(
            (
                row["turn"] is not None,
                row["turn"] or 0,
                row["role"] or "",
                row["text"] or "",
            )
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns[conv_id]))
        for conv_id in turns
        if conv_id is not None
    }


def reference_trie(conversations: dict[int, tuple]) -> list[dict]:
    members, nodes = defaultdict(list), {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children_by_prefix = defaultdict(list)
    for prefix in sorted(members, key=len, reverse=True):
        children, conv_ids = children_by_prefix[prefix], members[prefix]
        saved_tokens = (
            (len(conv_ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
        )
        nodes[prefix] = {
            "conv_id": conv_ids[0],
            "depth": len(prefix),
            "parent_conv_id": members[prefix[:-1]][0] if prefix else None,
            "n_convs": len(conv_ids),
            "n_children": len(children),
            "n_nodes": 1 + sum(node["n_nodes"] for node in children),
            "n_leaves": sum(node["n_leaves"] for node in children) or 1,
            "saved_tokens": saved_tokens
            + sum(node["saved_tokens"] for node in children),
            "ending": [
                conv_id for conv_id in conv_ids if conversations[conv_id] == prefix
            ],
        }
        if prefix:
            children_by_prefix[prefix[:-1]].append(nodes[prefix])
    return list(nodes.values())


def assert_is_trie_of(trie: PrefixTrie, conversations: dict[int, tuple]) -> None:
    expected = reference_trie(conversations)
    nodes = collect_rows(trie.nodes)
    assert_same_rows(
        [{name: node[name] for name in node if name in expected[0]} for node in nodes],
        expected,
    )
    assert_same_rows(
        trie.ends,
        [node | {"member": member} for node in expected for member in node["ending"]],
    )
    assert sorted(
        node[arc] for node in nodes for arc in ("tour_enter", "tour_exit")
    ) == list(range(2 * len(nodes)))
    nodes_by_key = {(node["conv_id"], node["depth"]): node for node in nodes}
    for node in nodes:
        if parent := nodes_by_key.get((node["parent_conv_id"], node["depth"] - 1)):
            assert (
                parent["tour_enter"]
                < node["tour_enter"]
                < node["tour_exit"]
                < parent["tour_exit"]
            )


def make_turns(*rows: tuple) -> list[dict]:
    return [dict(zip(TURNS_SCHEMA.names, row)) for row in rows]


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = make_turns(
        (1, 0, "user", "hello there"),
        (1, 1, "assistant", "hi"),
        (1, 1, "assistant", "hi"),
        (2, 7, "user", "hello there"),
        (2, 9, "assistant", "hi"),
        (3, None, "user", "hello there"),
        (3, -5, "assistant", "Hi"),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
        (5, 0, "user", "a"),
        (5, 1, "user", "b"),
        (6, 0, "user", "b"),
        (6, 1, "user", "a"),
        (7, None, None, None),
        (7, None, "user", "a"),
        (-8, 0, "", ""),
        (9, 0, "us", "era"),
        (10, 0, "user", "long " * 100_000),
        (11, 0, "user", "long " * 100_000),
        (12, 0, "user", "long " * 100_000 + "er"),
        (None, 0, "user", "of nobody"),
    )
    turns = with_conflicting_columns(
        create_dataframe(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS depth", "2 AS place", "3 AS count")
    conv_ids = create_dataframe(
        spark,
        [{"conv_id": conv_id} for conv_id in (1, -20, -20, None)],
        columns(conv_id=LONG),
    )
    assert_is_trie_of(
        PrefixTrie.of(turns, conv_ids), group_sorted_turns(rows) | {-20: ()}
    )


def test_long_conversations_and_high_fanout_nodes_are_split_across_tasks(
    spark, setting
):
    setting(BROADCAST_BYTES_KEY, "0")
    rng = random.Random(0)
    texts = {
        rng.getrandbits(60): rng.choices(
            ["yes", "no way", "go on now"], k=rng.randint(1, 4)
        )
        for _ in range(60)
    }
    texts |= {conv_id: [f"question {conv_id}"] for conv_id in range(10, 110)}
    texts |= {
        1: ["again"] * 150,
        2: ["again"] * 120 + ["stop"],
        3: ["again"] * 60,
        4: ["other"] + ["again"] * 149,
    }
    rows = make_turns(
        *(
            (conv_id, 3 * i, "user", text)
            for conv_id in texts
            for i, text in enumerate(texts[conv_id])
        )
    )
    assert_is_trie_of(
        PrefixTrie.of(
            create_dataframe(spark, rows, TURNS_SCHEMA).repartition(3), task_rows=60
        ),
        group_sorted_turns(rows),
    )


def test_empty_input_returns_no_nodes(spark):
    trie = PrefixTrie.of(create_dataframe(spark, [], TURNS_SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


@pytest.mark.parametrize("block_items", [400, 100_000])
def test_ranks_randomly_ordered_linked_list(spark, block_items):
    rng = random.Random(1)
    order = rng.sample(range(-5000, 5000), 2000)
    weights = [rng.randrange(9) for _ in range(2000)]
    rows = [
        {"item": item, "successor": successor, "w": w}
        for item, successor, w in zip(order, [*order[1:], None], weights)
    ]
    ranked = rank_list(
        create_dataframe(spark, rows, columns(item=LONG, successor=LONG, w=LONG)),
        ["w"],
        ["item"],
        block_items,
    )
    assert_same_rows(
        ranked,
        [
            {"item": item, "w": w}
            for item, w in zip(order, accumulate(weights, initial=0))
        ],
    )
