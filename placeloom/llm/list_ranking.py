"""Ranking a linked list that is spread over a cluster, by contraction and expansion.

A pass deals the items into blocks. Each task ranks the stretches of the list that lie within its
block and replaces every stretch by one item. Once the shorter list is ranked, an item's rank is
that of its stretch plus its offset there. Lists shrink geometrically, so the total work is linear.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, xxhash64

from placeloom.functions.chains import rank_chain_items
from placeloom.llm.frames import size_aware_join, get_shuffle_partitions
from placeloom.operators.relational import Names
from placeloom.storage.scratch import stage_table

BLOCK_ITEMS = 500_000


def rank_list(
    items: DataFrame,
    weight_columns: Names,
    range_columns: Names,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each `item` with the exclusive prefix sums of `weight_columns` in list order, under the same names.

    `item`, `successor` and the weights are bigints, and the last item's successor is null. `items`
    should be materialized. The first pass range-partitions by `range_columns`; the more adjacent
    items this co-locates, the fewer passes are needed. Blocks hold at most about `block_items` items.
    """
    n_blocks = max(get_shuffle_partitions(items), ceil(items.count() / block_items))
    blocks = items.repartitionByRange(n_blocks, *range_columns)
    levels = []
    while True:
        levels.append(stage_table(_rank_sublists(blocks, weight_columns), "stretches"))
        if n_blocks <= 1:
            break
        sublists = (
            levels[-1]
            .where("is_last")
            .selectExpr(
                "head AS item",
                "successor",
                *(f"{name} + before_{name} AS {name}" for name in weight_columns),
            )
        )
        n_blocks = ceil(sublists.count() / block_items)
        # Adjacent items are co-located if their shared id hashes lower than both their other ids (probability 1/3).
        partition_key = least(
            *(
                xxhash64(id_column, lit(len(levels)))
                for id_column in ("item", "successor")
            )
        )
        blocks = (
            sublists.repartition(n_blocks, partition_key)
            if n_blocks > 1
            else sublists.repartition(1)
        )
    ranked = levels.pop().selectExpr(
        "item", *(f"before_{name} AS {name}" for name in weight_columns)
    )
    while levels:
        joined = size_aware_join(
            levels.pop().drop(*weight_columns),
            ranked.withColumnRenamed("item", "head"),
            ["head"],
        )
        ranked = joined.selectExpr(
            "item", *(f"{name} + before_{name} AS {name}" for name in weight_columns)
        )
        ranked = stage_table(ranked, "ranks") if levels else ranked
    return ranked


def _rank_sublists(blocks: DataFrame, weight_columns: Names) -> DataFrame:
    """Add each item's sublist `head`, its exclusive prefix sums within the sublist, and an `is_last` flag."""
    input_columns = ["item", "successor", *weight_columns]
    bigint_columns = [
        *input_columns,
        "head",
        *(f"before_{name}" for name in weight_columns),
    ]

    def rank_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            block = pa.concat_batches(batches)
            successor = (
                pc.index_in(block["successor"], block["item"]).fill_null(-1).to_numpy()
            )
            head, prefix_sums = rank_chain_items(
                successor, np.column_stack([block[name] for name in weight_columns])
            )
            columns = [
                *block.columns,
                block["item"].take(head),
                *prefix_sums.T,
                successor < 0,
            ]
            yield pa.record_batch(columns, [*bigint_columns, "is_last"])

    schema = ", ".join(
        [*(f"{name} BIGINT" for name in bigint_columns), "is_last BOOLEAN"]
    )
    return blocks.select(input_columns).mapInArrow(rank_block, schema)
