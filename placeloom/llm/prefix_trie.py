"""Build a trie of shared conversation prefixes and measure the savings from computing each prefix once.

A node is a distinct sequence of leading turns. Nodes are keyed by a 128-bit hash of that sequence to
avoid shuffling text. Subtree sums use an Euler tour, so deeper tries need no extra passes:

1. Create an entry arc and an exit arc for every node, each linked to the next arc of a depth-first
   traversal.
2. Apply list ranking to get each arc's position and the prefix sums over previously entered nodes.
3. Compute each subtree's total as the difference between the prefix sums at its root's two arcs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from placeloom.llm.frames import size_aware_join
from placeloom.llm.list_ranking import BLOCK_ITEMS, rank_list
from placeloom.llm.text import WORD_PATTERN, count_matches, text_or_empty
from placeloom.operators.numbering import with_row_number
from placeloom.operators.relational import Names, listed, skew_join, summarize
from placeloom.storage.scratch import stage_table

_HASH_COLUMNS = ("high", "low")
_PREFIX_KEY_EXPR = "struct(depth, high, low)"
_SUM_COLUMNS = ("arcs", "leaves", "savings")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, with the terminal node of each conversation.

    `nodes` is keyed by `depth` and `conv_id`, the smallest id among conversations with that prefix.
    That conversation's turn at `depth` is the node's last turn. Each node also has `parent_conv_id`,
    `n_convs`, `n_children` and the `n_words` of its last turn. `n_nodes`, `n_leaves` and `saved_tokens`
    are totals over its subtree, including itself; each node saves `(n_convs - 1) * n_words`. A subtree
    consists of the nodes whose `tour_enter` lies between its root's `tour_enter` and `tour_exit`.

    `ends` maps each conversation (`member`) to the `conv_id` and `depth` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        task_rows: int = BLOCK_ITEMS,
    ) -> "PrefixTrie":
        """Build a trie from rows with `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

        Turns are ordered by `turn`, nulls first, with ties broken by role and text. Duplicate rows count
        as separate turns. A null role or text is treated as empty, and texts are compared in full. Rows
        with a null `conv_id` are dropped. `conv_ids` may list additional conversations, which have no
        turns and end at the root. If there are no conversations, the trie has no nodes, not even a root.
        Each task sorts or ranks at most about `task_rows` rows of one conversation or of the Euler tour.
        """
        prefixes = _compute_prefix_hashes(
            _hash_turns(turns.where("conv_id IS NOT NULL")), task_rows
        )
        all_conv_ids = prefixes.where("depth = 1").select("conv_id")
        if conv_ids is not None:
            all_conv_ids = all_conv_ids.union(
                conv_ids.selectExpr("BIGINT(conv_id)").dropna()
            ).distinct()
        root_prefixes = all_conv_ids.selectExpr(
            "conv_id", "0L AS depth", "0L AS high", "0L AS low", "0L AS n_words"
        )
        all_prefixes = prefixes.unionByName(
            root_prefixes, allowMissingColumns=True
        ).selectExpr("*", f"{_PREFIX_KEY_EXPR} AS prefix")
        trie = stage_table(_build_trie_nodes(all_prefixes), "trie")
        nodes = trie.join(_compute_subtree_sums(trie, task_rows), "node").select(
            "conv_id",
            "prefix.depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "n_words",
            "n_nodes",
            "tour_enter",
            "tour_exit",
        )
        longest_prefixes = summarize(
            all_prefixes, ["conv_id"], prefix="max(prefix)"
        ).withColumnRenamed("conv_id", "member")
        terminal_nodes = skew_join(
            longest_prefixes, trie.select("prefix", "conv_id"), ["prefix"]
        )
        return cls(nodes, terminal_nodes.select("member", "conv_id", "prefix.depth"))


def with_turn_depth(
    turns: DataFrame, order_by: Names, task_rows: int = BLOCK_ITEMS
) -> DataFrame:
    """Add each turn's 1-based `depth` within its `conv_id`. Very long conversations use a distributed sort."""
    depth_expr = f"BIGINT(row_number() OVER (PARTITION BY conv_id ORDER BY {listed(order_by)})) AS depth"
    long_conv_ids = (
        turns.groupBy("conv_id").count().where(f"count > {task_rows}").select("conv_id")
    )
    if long_conv_ids.count() == 0:
        return turns.selectExpr("*", depth_expr)
    long_conv_ids = stage_table(long_conv_ids, "long-conversations")
    short_conv_turns, long_conv_turns = (
        size_aware_join(turns, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    numbered_long_turns = with_row_number(
        long_conv_turns, ["conv_id"], order_by
    ).selectExpr(*turns.columns, "position AS depth")
    return short_conv_turns.selectExpr("*", depth_expr).unionByName(numbered_long_turns)


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Reduce each turn to a digest and word count, keeping role and text in `tie` only where needed to break ties."""
    normalized_turns = turns.select(
        expr("struct(BIGINT(conv_id) AS conv_id, turn) AS place"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    duplicate_keys = stage_table(
        normalized_turns.groupBy("place").count().where("count > 1").hint("rebalance"),
        "tied-turns",
    )
    digests = size_aware_join(normalized_turns, duplicate_keys, ["place"]).select(
        "place.*",
        expr("IF(count > 1, struct(role, text), NULL) AS tie"),
        expr(
            "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32)) AS digest"
        ),
        count_matches(col("text"), WORD_PATTERN).alias("n_words"),
    )
    return stage_table(digests, "turn-digests")


def _compute_prefix_hashes(digests: DataFrame, task_rows: int) -> DataFrame:
    """Compute the hash (`high`, `low`) and `parent` key of the prefix ending at each turn.

    The prefix hash is the cumulative XOR of the turn hashes, each of which includes the turn's depth.
    Long conversations can therefore be scanned in chunks, and each chunk then combined with the
    totals of the preceding chunks.
    """

    def build_running_xor(column: str, partition_by: str, order_by: str) -> str:
        return f"bit_xor({column}) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    turn_hashes = with_turn_depth(digests, ["turn", "tie"], task_rows).selectExpr(
        "conv_id",
        "depth",
        "n_words",
        f"(depth - 1) DIV {task_rows} AS piece",
        *(f"xxhash64('{name}', depth, digest) AS own_{name}" for name in _HASH_COLUMNS),
    )
    chunk_xor_exprs = (
        f"{build_running_xor(f'own_{name}', 'conv_id, piece', 'depth')} AS {name}"
        for name in _HASH_COLUMNS
    )
    prefixes = stage_table(turn_hashes.selectExpr("*", *chunk_xor_exprs), "prefixes")
    full_chunk_totals = prefixes.where(f"depth % {task_rows} = 0")
    if full_chunk_totals.count():
        carries = full_chunk_totals.selectExpr(
            "conv_id",
            "piece + 1 AS piece",
            *(
                f"{build_running_xor(name, 'conv_id', 'depth')} AS carried_{name}"
                for name in _HASH_COLUMNS
            ),
        )
        prefixes = size_aware_join(
            prefixes, stage_table(carries, "carries"), ["conv_id", "piece"]
        ).withColumns(
            {
                name: expr(f"{name} ^ coalesce(carried_{name}, 0)")
                for name in _HASH_COLUMNS
            }
        )
    parent_expr = "struct(depth - 1 AS depth, high ^ own_high AS high, low ^ own_low AS low) AS parent"
    return prefixes.selectExpr(
        "conv_id", "depth", *_HASH_COLUMNS, "n_words", parent_expr
    )


def _build_trie_nodes(prefixes: DataFrame) -> DataFrame:
    """Return one row per `node`, linked to its first child and parent, with siblings numbered consecutively.

    Numbering uses a range-partitioned sort, so it scales to any number of children per node.
    """
    nodes = summarize(
        prefixes,
        ["prefix", "parent", "n_words"],
        conv_id="min(conv_id)",
        n_convs="count(*)",
    )
    nodes = with_row_number(nodes, [], ["parent", "conv_id"]).selectExpr(
        *nodes.columns, "position AS node"
    )
    child_stats = summarize(
        nodes, ["parent"], first_child="min(node)", n_children="count(*)"
    )
    nodes_with_stats = nodes.join(
        child_stats.withColumnRenamed("parent", "prefix"), "prefix", "left"
    ).fillna(0, ["n_children"])
    parent_lookup = nodes_with_stats.where("n_children > 0").selectExpr(
        "prefix AS parent",
        "node AS parent_node",
        "conv_id AS parent_conv_id",
        "first_child + n_children - 1 AS last_sibling",
    )
    return skew_join(nodes_with_stats, parent_lookup, ["parent"]).drop("parent")


def _compute_subtree_sums(trie: DataFrame, task_rows: int) -> DataFrame:
    """Compute each node's subtree totals using an Euler tour.

    Arc 2n enters node n and holds its values, and arc 2n + 1 exits it. The tour ends at the root's exit arc.
    """
    arcs = trie.selectExpr(
        "conv_id",
        "prefix.depth",
        "1L AS arcs",
        """stack(2,
        2 * node, coalesce(2 * first_child, 2 * node + 1), BIGINT(n_children = 0), (n_convs - 1) * n_words,
        2 * node + 1, IF(node < last_sibling, 2 * (node + 1), 2 * parent_node + 1), 0L, 0L
    ) AS (item, successor, leaves, savings)""",
    )
    ranked_arcs = rank_list(
        arcs, _SUM_COLUMNS, ["conv_id", "depth"], task_rows
    ).selectExpr("*", "item DIV 2 AS node")
    sum_exprs = {name: f"max({name}) - min({name})" for name in _SUM_COLUMNS}
    return summarize(
        ranked_arcs,
        ["node"],
        tour_enter="min(arcs)",
        tour_exit="max(arcs)",
        n_nodes=f"({sum_exprs['arcs']} + 1) DIV 2",
        n_leaves=sum_exprs["leaves"],
        saved_tokens=sum_exprs["savings"],
    )
