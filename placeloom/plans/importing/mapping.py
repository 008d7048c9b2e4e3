"""Assign tagged geometries to a table's layers and extract their tags into typed columns."""

from pyspark.sql import DataFrame

from placeloom.functions.planar import vertices
from placeloom.functions.sql import literal
from placeloom.operators.relational import listed, summarize, union_all
from placeloom.plans.importing.rules import Field, Table

_N_POINTS = {"point": "1", "line": "size({})", "polygon": f"size({vertices('{}')})"}


def map_table(geometries_df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Return one row per geometry and matching layer, with the table's columns and `extra_columns` from the input."""

    def compile_field(field: Field) -> str:
        exprs = [field.compiled(table.geometry, layer)[1] for layer in table.layers]
        branches = " ".join(f"WHEN {i} THEN {expr}" for i, expr in enumerate(exprs))
        return f"{exprs[0] if len(set(exprs)) == 1 else f'CASE _layer {branches} END'} AS `{field.name}`"

    layer_matches = listed(
        f"IF({layer.condition()}, {i}, NULL)" for i, layer in enumerate(table.layers)
    )
    exploded_df = geometries_df.where(table.condition()).selectExpr(
        "*", f"explode(array({layer_matches})) AS _layer"
    )
    return exploded_df.where("_layer IS NOT NULL").selectExpr(
        "country_code", *map(compile_field, table.fields), *extra_columns
    )


def relation_members(relations_df: DataFrame) -> DataFrame:
    """Explode deduplicated relations into one row per member, as input for member tables."""
    return relations_df.selectExpr(
        "country_code",
        "relation_id AS osm_id",
        "tags",
        "posexplode(members) AS (member_index, member)",
    )


def summarize_import(
    imported_dfs: dict[str, DataFrame],
    table_specs: dict[str, Table],
    *extra_columns: str,
) -> DataFrame:
    """Return row, vertex and stored tag counts, plus `extra_columns`, per table (`target`), layer and element.

    Tables without a layer column use the table name as the layer.
    """

    def compute_row_metrics(name: str, df: DataFrame) -> DataFrame:
        layer_col, id_col, geometry_col, tags_col = map(
            table_specs[name].column_of, ("layer", "id", "geometry", "tags")
        )
        return df.selectExpr(
            "country_code",
            f"{literal(name)} AS target",
            f"{layer_col or literal(name)} AS layer",
            f"{id_col or 'NULL'} AS osm_id",
            f"{_N_POINTS[table_specs[name].geometry].format(geometry_col) if geometry_col else 0} AS n_points",
            f"coalesce({f'array_size(map_keys({tags_col}))' if tags_col else 'NULL'}, 0) AS n_tags",
            *(
                column if column in df.columns else f"NULL AS {column}"
                for column in extra_columns
            ),
        )

    return summarize(
        union_all(map(compute_row_metrics, imported_dfs, imported_dfs.values())),
        ["country_code", "target", "layer", "osm_id"],
        n_rows="count(*)",
        **{
            column: f"max({column})"
            for column in ("n_points", "n_tags", *extra_columns)
        },
    )
