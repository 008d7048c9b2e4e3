"""DDL for creating the nine tables in PostgreSQL with PostGIS and hstore."""

import re
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from placeloom import schemas
from placeloom.operators.relational import listed
from placeloom.plans.hierarchy.tables import ALIAS_TABLE, REGISTRY_TABLE
from placeloom.plans.publishing.merge import BULK_TYPES, SHARED_TYPES

_SQL_TYPES = {
    schemas.TEXT: "text",
    schemas.INT: "integer",
    schemas.LONG: "bigint",
    schemas.DOUBLE: "double precision",
    schemas.TIME: "timestamptz",
    schemas.TAGS: "hstore",
    schemas.GEOMETRY: f"geometry(Geometry, {schemas.DEGREES_SRID})",
}
_EXTENSIONS = {schemas.GEOMETRY: "postgis", schemas.TAGS: "hstore"}
_PRIMARY_KEY = re.compile(r"ALTER TABLE (\w+) ADD PRIMARY KEY \((\w+)\);")

# Indexes for address search lookups. Distances are measured in the Web Mercator projection.
_INDEXES = {
    "street_by_osm_id": "street (osm_id)",
    "street_by_internal_id": "street (internal_id)",
    "street_by_city": "street (city_osm_id)",
    "city_by_internal_id": "city (internal_id)",
    "building_by_osm_id": "building (osm_id)",
    "building_by_internal_id": "building (internal_id)",
    "building_by_street": "building (street_id)",
    "building_by_position": "building USING gist (ST_Transform(geometry, 3857))",
}


class SqlTable(NamedTuple):
    schema: StructType
    key: str | None


def sql_tables(compact_id: str = "compact_id") -> dict[str, SqlTable]:
    """Return the schemas and primary keys of the nine tables. `compact_id` names the compact id column."""
    object_schema = StructType(
        [
            (
                StructField(compact_id, field.dataType)
                if field.name == "compact_id"
                else field
            )
            for field in schemas.OBJECTS
        ]
    )
    primary_keys = dict.fromkeys(SHARED_TYPES, "osm_id") | dict.fromkeys(
        BULK_TYPES, compact_id
    )
    return {
        name: SqlTable(object_schema, primary_keys.get(name))
        for name in schemas.OBJECT_TYPES
    } | {
        REGISTRY_TABLE: SqlTable(schemas.REGISTRY, "internal_id"),
        ALIAS_TABLE: SqlTable(schemas.ALIASES, "osm_id"),
    }


def create_tables_sql(tables: dict[str, SqlTable]) -> str:
    """Return CREATE statements for the tables and the extensions their column types require."""

    def to_sql_type(data_type: DataType) -> str:
        return (
            f"{_SQL_TYPES[data_type.elementType]}[]"
            if isinstance(data_type, ArrayType)
            else _SQL_TYPES[data_type]
        )

    used_types = {field.dataType for table in tables.values() for field in table.schema}
    return "".join(
        [
            *(
                f"CREATE EXTENSION IF NOT EXISTS {name};\n"
                for data_type, name in _EXTENSIONS.items()
                if data_type in used_types
            ),
            *(
                f"CREATE TABLE IF NOT EXISTS {name} ({listed(f'{field.name} {to_sql_type(field.dataType)}' for field in schema)});\n"
                for name, (schema, _) in tables.items()
            ),
        ]
    )


def primary_keys_sql(tables: dict[str, SqlTable]) -> str:
    return "".join(
        f"ALTER TABLE {name} ADD PRIMARY KEY ({key});\n"
        for name, (_, key) in tables.items()
        if key
    )


def foreign_keys_and_indexes_sql() -> str:
    """Return the foreign key and index statements, which are best run after all rows are loaded."""
    foreign_key_sql = f"ALTER TABLE {ALIAS_TABLE} ADD FOREIGN KEY (internal_id) REFERENCES {REGISTRY_TABLE} (internal_id);\n"
    return foreign_key_sql + "".join(
        f"CREATE INDEX IF NOT EXISTS {name} ON {definition};\n"
        for name, definition in _INDEXES.items()
    )


def parse_primary_keys(statements: str) -> dict[str, str]:
    """Return the primary key columns declared in `statements`, keyed by table name."""
    return dict(_PRIMARY_KEY.findall(statements))
