"""Distributed row numbering that, unlike a window function, does not send a whole group to one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from placeloom.operators.relational import Names, listed, summarize
from placeloom.storage.scratch import materialize


def with_row_number(
    df: DataFrame, group_keys: Names, order_by: Names, **extra_scopes: Names
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `order_by` holds ascending sort expressions that must not produce ties. `group_keys` must be
    non-null and low-cardinality (e.g. country), but groups may be of any size. With no keys, all
    rows form one group. Each keyword in `extra_scopes` adds a row number column partitioned by the
    given prefix of `group_keys`.

    Rows are range-partitioned, sorted and materialized. Each partition's row numbers are then
    offset by the row counts of the preceding partitions.
    """
    sort_key = [expr(expression) for expression in (*group_keys, *order_by)]
    ordered = df.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    ordered = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    scopes = {"position": group_keys, **extra_scopes}
    run_keys = [*group_keys, "_range"]

    def build_partition_clause(scope: Names) -> str:
        return f"PARTITION BY {listed(scope)}" if scope else ""

    def build_offset_expr(scope: Names) -> str:
        return f"sum(n) OVER ({build_partition_clause(scope)} ORDER BY {listed(run_keys)}) - n + 1 - first_row"

    # Each group's rows are contiguous, so this table has fewer rows than partitions plus groups.
    offsets = materialize(
        summarize(ordered, run_keys, n="count(*)", first_row="min(_row)").selectExpr(
            *run_keys,
            f"sum(n) OVER ({build_partition_clause(group_keys)}) AS group_size",
            *(
                f"{build_offset_expr(scope)} AS {name}"
                for name, scope in scopes.items()
            ),
        )
    )
    return ordered.join(broadcast(offsets), run_keys).selectExpr(
        *df.columns, "group_size", *(f"_row + {name} AS {name}" for name in scopes)
    )


def flag_top_percent(
    df: DataFrame, group_keys: Names, score: str, tiebreaker: str
) -> DataFrame:
    """Add `flagged`, true for the top 1% of each group's rows by score, rounded up."""
    ranked = with_row_number(df, group_keys, [f"-{score}", tiebreaker])
    return ranked.selectExpr(
        *df.columns, "position <= (group_size + 99) DIV 100 AS flagged"
    )
