"""The nine output tables shared by builds, dumps and the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from placeloom import countries
from placeloom.operators.relational import conform_to_schema
from placeloom.plans.hierarchy import ids
from placeloom.schemas import NAMED_TYPES, OBJECT_TYPES, OBJECTS

REGISTRY_TABLE = "object_registry"
ALIAS_TABLE = "alias_osm"
TABLE_NAMES = (*OBJECT_TYPES, REGISTRY_TABLE, ALIAS_TABLE)


@dataclass(frozen=True)
class AddressTables:
    """Final objects of all seven types, with their ID registry and source ID aliases."""

    objects: DataFrame
    registry: DataFrame
    aliases: DataFrame

    NAMES = (OBJECT_TYPES, (REGISTRY_TABLE,), (ALIAS_TABLE,))

    @classmethod
    def of(cls, objects_df: DataFrame) -> "AddressTables":
        """Build the tables from objects that already have IDs."""
        return cls(
            conform_to_schema(objects_df, OBJECTS),
            ids.build_registry(objects_df),
            ids.build_aliases(objects_df),
        )

    def only(self, codes: countries.CountryCodes | None) -> "AddressTables":
        return AddressTables(*(countries.only(df, codes) for df in vars(self).values()))

    def routed(self) -> list[tuple[DataFrame, tuple[str, ...]]]:
        """Return each DataFrame with a `table_name` routing column, paired with its target table names."""
        routed_dfs = (
            route_objects(self.objects),
            self.registry.selectExpr("*", f"'{REGISTRY_TABLE}' AS table_name"),
            self.aliases.selectExpr("*", f"'{ALIAS_TABLE}' AS table_name"),
        )
        return list(zip(routed_dfs, self.NAMES))


def route_objects(objects_df: DataFrame) -> DataFrame:
    """Conform objects to the output schema and add `table_name`. Unvalidated names default to valid."""
    is_named = col("object_type").isin(*NAMED_TYPES)
    return conform_to_schema(objects_df, OBJECTS).withColumns(
        {
            "validation_status": coalesce("validation_status", when(is_named, 0)),
            "validation_score": coalesce("validation_score", when(is_named, 1.0)),
            "table_name": col("object_type"),
        }
    )


def summarize_objects(objects_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each object's label, parent, IDs, importance and coordinates, plus any `extra_columns`."""
    parent_expr = """CASE object_type WHEN 'state' THEN country_osm_id WHEN 'street' THEN city_osm_id
        WHEN 'building' THEN street_osm_id ELSE state_osm_id END"""
    label_expr = "CASE object_type WHEN 'building' THEN housenumber WHEN 'postcode' THEN postcode ELSE name END"
    return objects_df.selectExpr(
        "country_code",
        "object_type",
        "osm_id",
        f"{parent_expr} AS parent_osm_id",
        f"{label_expr} AS label",
        "internal_id",
        "compact_id",
        "importance",
        "lon",
        "lat",
        *extra_columns,
    )
