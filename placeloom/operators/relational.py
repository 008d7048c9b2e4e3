"""Ranking and join helpers that stay balanced on skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import StructType

from placeloom.functions.sql import literal

Names = Sequence[str]


def listed(*groups: Iterable[str]) -> str:
    return ", ".join(name for group in groups for name in group)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of `schema`, filling those missing from `df` with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def compute_once(df: DataFrame, col_name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that a pushed-down filter does not re-evaluate it for every reference."""
    return df.withColumn(col_name, explode(array(expression)))


def top_per_key(
    df: DataFrame, keys: Names, order_by: Names, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, with their row number in `rank_col`.

    Spark also applies the limit before the shuffle, so no task receives all rows of a hot key.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {listed(order_by)}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).where(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def min_cost_per_key(
    df: DataFrame,
    keys: Names,
    cost_col: str,
    tolerance: float,
    ties: Names,
    tiers: Names = (),
) -> DataFrame:
    """Return the minimum-cost row per key in the lowest `tiers`, breaking ties within `tolerance` by `ties`.

    The row's `cost_col` is set to the minimum cost. Tied rows fall in the three lowest cost bands of
    width `tolerance`, so a rank limit discards the other rows of each key before the shuffle.
    """
    partition_clause = f"PARTITION BY {listed(keys)}"
    tolerance_sql = literal(tolerance)
    band_expr = f"dense_rank() OVER ({partition_clause} ORDER BY {listed(tiers, [f'floor({cost_col} / {tolerance_sql})'])}) AS _band"
    min_cost_expr = (
        f"min({cost_col}) OVER (PARTITION BY {listed(keys, tiers)}) AS _least"
    )
    tied_rows = (
        df.selectExpr("*", band_expr)
        .where("_band <= 3")
        .selectExpr("*", min_cost_expr)
        .where(f"{cost_col} - _least <= {tolerance_sql}")
    )
    return first_per_key(
        tied_rows.selectExpr(
            f"* EXCEPT (_band, _least, {cost_col})", f"_least AS {cost_col}"
        ),
        keys,
        [*tiers, *ties],
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come straight from a shuffle and no later step
    relies on its partitioning. That rules out the most common case, a join to an aggregate on the
    same key. Adding a hash of the key to the join keys gives the join its own partitioning.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in on):
        raise TypeError(
            f"{listed(on)} must have the same types on both sides to hash alike"
        )
    hash_expr = f"xxhash64({listed(on)}) AS _digest"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), ["_digest", *on], how)
        .drop("_digest")
    )


def summarize(df: DataFrame, keys: Names, **aggregates: str) -> DataFrame:
    """Run `groupBy(keys).agg(...)` with the aggregates given as named SQL expressions."""
    return df.groupBy(*keys).agg(
        *(expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )
