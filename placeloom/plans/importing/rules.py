"""Import rules that define which elements to keep, which tags to drop and how to populate each table.

Each rule compiles to a SQL predicate or expression. `mapping_file` parses the rules from text.
"""

from dataclasses import dataclass

from pyspark.sql.types import BooleanType, DataType, StructType

from placeloom import schemas
from placeloom.functions.sql import literal, one_of
from placeloom.functions.text import as_boolean, as_integer, as_number, tag

ELEMENT_KINDS = ("node", "way", "relation", "area")
# Spark type of the geometry column for each geometry kind. Relation members have no geometry.
GEOMETRY_TYPES = {
    "point": schemas.POINT,
    "line": schemas.LINE,
    "polygon": schemas.POLYGONS,
    "member": None,
}

# Column types, grouped by source: the element, a relation member, or a converted tag value.
ELEMENT_COLUMN_TYPES = {"id": (schemas.LONG, "osm_id"), "tags": (schemas.TAGS, "tags")}
MEMBER_COLUMN_TYPES = {
    "member_id": (schemas.LONG, "member.ref_id"),
    "member_kind": (schemas.TEXT, "member.kind"),
    "member_role": (schemas.TEXT, "member.member_role"),
    "member_index": (schemas.INT, "member_index"),
}
TAG_COLUMN_TYPES = {
    "text": (schemas.TEXT, str),
    "integer": (schemas.INT, as_integer),
    "number": (schemas.DOUBLE, as_number),
    "boolean": (BooleanType(), as_boolean),
}


def column_types(geometry: str) -> list[str]:
    return [
        *ELEMENT_COLUMN_TYPES,
        "layer",
        "value",
        *TAG_COLUMN_TYPES,
        *(MEMBER_COLUMN_TYPES if geometry == "member" else ["geometry"]),
    ]


@dataclass(frozen=True)
class Tagged:
    """Matches elements whose tag `key` has one of `values`, or any value if `values` is empty."""

    key: str
    values: tuple[str, ...] = ()

    def condition(self) -> str:
        if not self.values:
            return f"{tag(self.key)} IS NOT NULL"
        return f"coalesce({one_of(tag(self.key), self.values)}, false)"


POLYGON_RELATION = Tagged("type", ("multipolygon", "boundary"))


@dataclass(frozen=True)
class Keep:
    """Keeps elements that match `tagged` and one of `kinds`: node, way, relation, or area (polygon relations)."""

    kinds: tuple[str, ...]
    tagged: Tagged


@dataclass(frozen=True)
class Layer:
    """Selects elements matching `tagged`, all of `requires` and none of `rejects`. Columns in `omits` are null."""

    name: str
    tagged: Tagged
    requires: tuple[Tagged, ...] = ()
    rejects: tuple[Tagged, ...] = ()
    omits: tuple[str, ...] = ()

    def condition(self) -> str:
        required = [rule.condition() for rule in (self.tagged, *self.requires)]
        return (
            "("
            + " AND ".join(
                required + [f"NOT ({rule.condition()})" for rule in self.rejects]
            )
            + ")"
        )


@dataclass(frozen=True)
class Field:
    """An output column whose `type` is one of `column_types`. Tag columns read the tag named by `tag_key`."""

    name: str
    type: str
    tag_key: str

    def compiled(self, geometry: str, layer: Layer) -> tuple[DataType, str]:
        """Return the column's Spark type and its SQL expression for `layer`."""
        tag_columns = {
            name: (data_type, convert(tag(self.tag_key)))
            for name, (data_type, convert) in TAG_COLUMN_TYPES.items()
        }
        layer_columns = {
            "layer": (schemas.TEXT, literal(layer.name)),
            "value": (schemas.TEXT, tag(layer.tagged.key)),
        }
        data_type, expr = (
            ELEMENT_COLUMN_TYPES | MEMBER_COLUMN_TYPES | tag_columns | layer_columns
        ).get(self.type, (GEOMETRY_TYPES[geometry], "way"))
        return data_type, (
            f"CAST(NULL AS {data_type.simpleString()})"
            if self.name in layer.omits
            else expr
        )


@dataclass(frozen=True)
class Table:
    geometry: str
    fields: tuple[Field, ...]
    layers: tuple[Layer, ...]

    @property
    def schema(self) -> StructType:
        data_types = {
            field.name: field.compiled(self.geometry, self.layers[0])[0]
            for field in self.fields
        }
        return schemas.columns(country_code=schemas.TEXT, **data_types)

    def condition(self) -> str:
        return " OR ".join(layer.condition() for layer in self.layers)

    def column_of(self, column_type: str) -> str | None:
        """Return the SQL-quoted name of the first column of `column_type`, or None if there is none."""
        return next(
            (f"`{field.name}`" for field in self.fields if field.type == column_type),
            None,
        )


@dataclass(frozen=True)
class ImportRules:
    """The complete rule set for an import."""

    keep: tuple[Keep, ...]
    dropped_tags: tuple[str, ...]
    tables: dict[str, Table]
    repair_polygons: bool = False
