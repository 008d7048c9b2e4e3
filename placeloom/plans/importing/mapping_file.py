"""Parse import rules from a TOML mapping file. See `addresses.toml` in this package for the format.

The file is fully validated before any job runs. Nothing is silently ignored: a misspelt setting
raises an error that reports its location and the allowed values.
"""

import re
import tomllib
from collections.abc import Collection
from importlib.resources import files

from pyspark.sql import SparkSession

from placeloom.plans.importing import rules
from placeloom.plans.importing.rules import (
    Field,
    ImportRules,
    Keep,
    Layer,
    Table,
    Tagged,
)
from placeloom.storage.files import Files

_TAG_SETTINGS = ("accept", "require", "reject")


class MappingError(ValueError):
    """Raised when a mapping file is missing, is malformed or contains an unknown setting or value."""


def load(spark: SparkSession, path: str) -> ImportRules:
    """Load import rules from a file on any file system that Spark can read."""
    if not (text := Files(spark, path).read_text(path)):
        raise MappingError(f"{path} is missing or empty")
    return parse_mapping(text)


def parse_mapping(text: str) -> ImportRules:
    try:
        spec = _validate_section(
            tomllib.loads(text),
            "the mapping",
            ["keep", "tables"],
            ["drop_tags", "repair_polygons"],
        )
    except tomllib.TOMLDecodeError as error:
        raise MappingError(f"the mapping is not TOML: {error}") from error
    entries = _validate_type(spec["keep"], list, "keep")
    tables = _validate_type(spec["tables"], dict, "tables")
    return ImportRules(
        keep=tuple(
            rule
            for i, entry in enumerate(entries)
            for rule in _parse_keep_rules(entry, f"keep[{i}]")
        ),
        dropped_tags=_parse_strings(spec.get("drop_tags", []), "drop_tags"),
        tables={
            _validate_identifier(name, "tables"): _parse_table(table, f"tables.{name}")
            for name, table in tables.items()
        },
        repair_polygons=_validate_type(
            spec.get("repair_polygons", False), bool, "repair_polygons"
        ),
    )


def _parse_keep_rules(spec: object, key_path: str) -> list[Keep]:
    spec = _validate_section(spec, key_path, ["kinds", "tags"])
    kinds = tuple(
        _validate_choice(kind, rules.ELEMENT_KINDS, f"{key_path}.kinds")
        for kind in _parse_strings(spec["kinds"], key_path)
    )
    return [
        Keep(kinds, tag_filter)
        for tag_filter in _parse_tag_rules(spec["tags"], f"{key_path}.tags")
    ]


def _parse_table(spec: object, key_path: str) -> Table:
    spec = _validate_section(spec, key_path, ["geometry", "columns", "layers"])
    geometry = _validate_choice(
        spec["geometry"], rules.GEOMETRY_TYPES, f"{key_path}.geometry"
    )
    fields = tuple(
        _field(
            _validate_identifier(name, f"{key_path}.columns"),
            column,
            geometry,
            f"{key_path}.columns.{name}",
        )
        for name, column in _validate_type(
            spec["columns"], dict, f"{key_path}.columns"
        ).items()
    )
    layers = tuple(
        layer
        for i, entry in enumerate(
            _validate_type(spec["layers"], list, f"{key_path}.layers")
        )
        for layer in _parse_layers(entry, spec["columns"], f"{key_path}.layers[{i}]")
    )
    return Table(geometry, fields, layers)


def _field(name: str, spec: object, geometry: str, key_path: str) -> Field:
    spec = _validate_section(
        {"type": spec} if isinstance(spec, str) else spec, key_path, ["type"], ["tag"]
    )
    column_type = _validate_choice(
        spec["type"],
        rules.TAG_COLUMN_TYPES if "tag" in spec else rules.column_types(geometry),
        key_path,
    )
    return Field(
        name, column_type, _validate_type(spec.get("tag", name), str, f"{key_path}.tag")
    )


def _parse_layers(spec: object, columns: Collection[str], key_path: str) -> list[Layer]:
    spec = _validate_section(
        spec, key_path, ["accept"], ["name", "require", "reject", "omit"]
    )
    accepts, requires, rejects = (
        _parse_tag_rules(spec.get(key, {}), f"{key_path}.{key}")
        for key in _TAG_SETTINGS
    )
    omits = tuple(
        _validate_choice(name, columns, f"{key_path}.omit")
        for name in _parse_strings(spec.get("omit", []), f"{key_path}.omit")
    )
    return [
        Layer(
            _validate_type(spec.get("name", tag_filter.key), str, key_path),
            tag_filter,
            requires,
            rejects,
            omits,
        )
        for tag_filter in accepts
    ]


def _parse_tag_rules(spec: object, key_path: str) -> tuple[Tagged, ...]:
    for key, values in _validate_type(spec, dict, key_path).items():
        if values != "*" and not (isinstance(values, list) and values):
            raise MappingError(
                f'{key_path}.{key} must be "*" or a list of at least one value'
            )
    return tuple(
        Tagged(key, () if values == "*" else _parse_strings(values, key_path))
        for key, values in spec.items()
    )


def _validate_section(
    spec: object,
    key_path: str,
    required: Collection[str],
    optional: Collection[str] = (),
) -> dict:
    for key in _validate_type(spec, dict, key_path):
        _validate_choice(key, [*required, *optional], key_path)
    if missing := [key for key in required if not spec.get(key)]:
        raise MappingError(f"{key_path} needs {' and '.join(missing)}")
    return spec


def _validate_choice(value: object, allowed: Collection[str], key_path: str) -> str:
    if _validate_type(value, str, key_path) not in allowed:
        raise MappingError(f"{key_path}: {value!r} is none of {', '.join(allowed)}")
    return value


def _validate_identifier(name: str, key_path: str) -> str:
    """Check that `name` is safe to use as a directory or column name."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name) or name == "country_code":
        raise MappingError(
            f"{key_path}: {name!r} is reserved, or more than lower-case letters, digits and underscores"
        )
    return name


def _parse_strings(values: object, key_path: str) -> tuple[str, ...]:
    return tuple(
        _validate_type(value, str, key_path)
        for value in _validate_type(values, list, key_path)
    )


def _validate_type[T](value: object, kind: type[T], key_path: str) -> T:
    if not isinstance(value, kind):
        raise MappingError(f"{key_path}: expected a {kind.__name__}, found {value!r}")
    return value


ADDRESS_MAPPING = files(__package__).joinpath("addresses.toml").read_text("utf-8")
ADDRESS_RULES = parse_mapping(ADDRESS_MAPPING)
