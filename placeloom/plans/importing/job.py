"""End-to-end import job: filter elements, clean tags, assemble geometries and map them to tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries
from placeloom.operators.relational import conform_to_schema
from placeloom.plans.importing import assembly, mapping, mapping_file
from placeloom.plans.importing.filtering import filter_elements, drop_rejected_tags
from placeloom.plans.importing.mapping_file import ADDRESS_RULES, MappingError
from placeloom.plans.importing.repair import repaired_polygons
from placeloom.plans.importing.rules import ImportRules
from placeloom.session import run_concurrently
from placeloom.sources.pbf_source import read_pbf
from placeloom.sources.tables import SCHEMAS, Elements, Layers, table_path
from placeloom.sources.xml import read_xml
from placeloom.storage import partitioned
from placeloom.storage.scratch import materialize, scratch_scope

READERS: dict[
    str, Callable[[SparkSession, str, countries.CountryCodes | None], Elements]
] = {
    "parquet": lambda spark, source_dir, codes: Elements.read(spark, source_dir).only(
        codes
    ),
    "pbf": read_pbf,
    "xml": read_xml,
}


def import_tables(
    elements: Elements, rules: ImportRules = ADDRESS_RULES
) -> dict[str, DataFrame]:
    """Build the declared tables for all countries in `elements`, assembling only the geometry types they need."""
    geometry_types = {table.geometry for table in rules.tables.values()}
    point_tables = [
        table for table in rules.tables.values() if table.geometry == "point"
    ]
    point_keys = {layer.tagged.key for table in point_tables for layer in table.layers}
    # All nodes of a retained way are kept, so only the few nodes that can become points need filtering.
    filtered = filter_elements(
        Elements(elements.nodes_with(point_keys), elements.ways, elements.relations),
        rules.keep,
    )
    nodes_df, ways_df, relations_df = (
        drop_rejected_tags(df, rules.dropped_tags) for df in filtered.by_kind().values()
    )
    geometries = {
        "point": assembly.project_nodes(nodes_df),
        "member": mapping.relation_members(relations_df),
    }
    if geometry_types & {"line", "polygon"}:
        geometries["line"] = materialize(
            assembly.assemble_lines(ways_df, elements.positions())
        )
    if "polygon" in geometry_types:
        assemble = (
            repaired_polygons if rules.repair_polygons else assembly.assemble_polygons
        )
        geometries["polygon"] = materialize(assemble(geometries["line"], relations_df))
    return {
        name: mapping.map_table(geometries[table.geometry], table)
        for name, table in rules.tables.items()
    }


def import_layers(elements: Elements, rules: ImportRules = ADDRESS_RULES) -> Layers:
    """Import the five tables that the address build reads."""
    if missing := Layers.__dataclass_fields__.keys() - rules.tables.keys():
        raise MappingError(
            f"the address build needs the tables {', '.join(sorted(missing))}"
        )
    tables = import_tables(elements, rules)
    return Layers(
        *(
            conform_to_schema(tables[name], SCHEMAS[f"imp_{name}"])
            for name in Layers.__dataclass_fields__
        )
    )


def import_files(
    spark: SparkSession,
    source_dir: str,
    mapping_path: str | None,
    target_dir: str,
    codes: countries.CountryCodes | None = None,
    source_format: str = "pbf",
) -> dict[str, DataFrame]:
    """Import extracts using a mapping file or the default address rules, then read back and return the tables.

    Each declared table overwrites `<target_dir>/imp_<table>.parquet`, or only the country partitions
    in `codes` if given. Other files in the directory are left unchanged.
    """
    rules = mapping_file.load(spark, mapping_path) if mapping_path else ADDRESS_RULES
    paths = {name: table_path(target_dir, f"imp_{name}") for name in rules.tables}
    with scratch_scope(spark):
        tables = import_tables(READERS[source_format](spark, source_dir, codes), rules)
        run_concurrently(
            spark,
            (
                partial(partitioned.write, tables[name], path, codes)
                for name, path in paths.items()
            ),
        )
    return {
        name: partitioned.read(spark, path, rules.tables[name].schema)
        for name, path in paths.items()
    }
